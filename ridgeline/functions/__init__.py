"""Column expressions built only from native Spark SQL functions.

Each function takes and returns ``pyspark.sql.Column`` values, so it stays inside
whole-stage code generation and composes with any DataFrame.
"""
