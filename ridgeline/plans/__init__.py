"""Queries and recipes over the input tables; each takes ``(spark, tables_dir)``."""
