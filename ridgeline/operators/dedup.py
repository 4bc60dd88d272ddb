"""Collapse a delivery feed to its current version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    version_col: str,
    cluster_by: list[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version_col``, columns unchanged.

    Written as ``row_number() = 1`` over a window, which Spark runs as a sort and a
    per-group limit after one shuffle. Rows equal in ``keys`` and ``version_col`` are
    expected to be identical copies, so which of them survives does not matter.

    Without ``cluster_by`` the shuffle is on ``keys``, and Spark adds a partial group limit
    before it so that re-sends sitting in one input partition are dropped map-side.
    ``cluster_by`` (a subset of ``keys``) shuffles on those columns instead: every later
    grouping or window whose keys include them then reuses this partitioning rather than
    shuffling again. Use it only where no single value of ``cluster_by`` holds an
    unbounded share of the rows.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    order = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    rank_col = "__version_rank"
    return (
        df.withColumn(rank_col, F.row_number().over(order))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
