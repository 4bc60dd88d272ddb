"""Readers and small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.session import enable_checkpoints
from ridgeline.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def settled(df: DataFrame) -> DataFrame:
    """Write a narrow intermediate table once to the shared checkpoint folder and go on from it.

    Later passes read the stored rows instead of the texts, also after an executor is lost.
    """
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()
