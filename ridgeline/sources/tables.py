"""Declared schemas of the four input tables and their readers.

Tables are read with a declared schema rather than an inferred one, so a changed or
partly written input fails at read time instead of producing silently retyped columns.
Timestamps are wall-clock values without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RENTAL_FEED_FIELDS = (
    ("datetime", TimestampNTZType()),
    ("station_id", LongType()),
    ("system_id", LongType()),
    ("season", IntegerType()),
    ("holiday", IntegerType()),
    ("workingday", IntegerType()),
    ("weather", IntegerType()),
    ("temp", DoubleType()),
    ("atemp", DoubleType()),
    ("humidity", IntegerType()),
    ("windspeed", DoubleType()),
)
RENTAL_LABEL_FIELDS = (
    ("casual", IntegerType()),
    ("registered", IntegerType()),
    ("count", IntegerType()),
)
LOADED_AT_FIELD = ("loaded_at", TimestampNTZType())

#: Hourly rentals per station, training split (with the three rental counts).
RENTAL_HOURS_SCHEMA = _schema(*RENTAL_FEED_FIELDS, *RENTAL_LABEL_FIELDS, LOADED_AT_FIELD)
#: Hourly feed per station, scoring split (no rental counts).
RENTAL_HOURS_SCORING_SCHEMA = _schema(*RENTAL_FEED_FIELDS, LOADED_AT_FIELD)

#: Passenger manifest with outcome, training split.
PASSENGERS_SCHEMA = _schema(
    ("PassengerId", LongType()),
    ("Survived", IntegerType()),
    ("Pclass", IntegerType()),
    ("Name", StringType()),
    ("Sex", StringType()),
    ("Age", DoubleType()),
    ("SibSp", IntegerType()),
    ("Parch", IntegerType()),
    ("Ticket", StringType()),
    ("Fare", DoubleType()),
    ("Cabin", StringType()),
    ("Embarked", StringType()),
)
#: Passenger manifest, scoring split (no outcome).
PASSENGERS_SCORING_SCHEMA = StructType(
    [f for f in PASSENGERS_SCHEMA.fields if f.name != "Survived"]
)

SCHEMAS = {
    "rental_hours": RENTAL_HOURS_SCHEMA,
    "rental_hours_scoring": RENTAL_HOURS_SCORING_SCHEMA,
    "passengers": PASSENGERS_SCHEMA,
    "passengers_scoring": PASSENGERS_SCORING_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the four input tables from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def rental_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rental_hours")


def rental_hours_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rental_hours_scoring")


def passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passengers")


def passengers_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passengers_scoring")
