"""The demand forecast applied to a scoring feed that arrives as a stream of files."""
