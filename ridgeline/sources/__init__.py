"""Input tables with declared schemas, and CSV sources and sinks."""
