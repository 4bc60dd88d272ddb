"""Shards of equal size in bytes, by a histogram sort.

Rows are ordered by a hash of their text, then by id, so equal texts are neighbours. The
boundaries between shards are found by counting: each pass sums the exact bytes between
candidate boundaries over all partitions and narrows every boundary's interval around its
goal. Only these sums, a few hundred numbers a boundary, reach the driver. When all
boundaries are close enough, the rows are exchanged once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.texts import documents, settled

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def count_gaps(rows: DataFrame, column: str, bounds: list[int]) -> pd.DataFrame:
    """Exact bytes of the rows between neighbouring ``bounds`` (sorted), by ``column``.

    Gap k holds the values from bound k - 1 up to, but without, bound k. Gaps without rows
    are left out; ``lowest`` and ``highest`` are the extreme values that occur in a gap.
    """
    edges = np.array([min(b, HIGHEST) for b in bounds], dtype=np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            gap = np.searchsorted(edges, batch["value"], side="right")
            by_gap = batch.groupby(gap)
            yield pd.DataFrame({
                "bytes": by_gap["size"].sum(),
                "lowest": by_gap["value"].min(),
                "highest": by_gap["value"].max(),
            }).rename_axis("gap").reset_index()

    return (
        rows.select(F.col(column).alias("value"), "size")
        .mapInPandas(count, "gap long, bytes long, lowest long, highest long")
        .groupBy("gap")
        .agg(F.sum("bytes").alias("bytes"), F.min("lowest").alias("lowest"),
             F.max("highest").alias("highest"))
        .orderBy("gap")
        .toPandas()
    )


def find_boundaries(
    rows: DataFrame, column: str, goals: list[int], total: int, slack: float, probes: int
) -> list[tuple[int, int, int]]:
    """For each goal below ``total`` the value of ``column`` below which the bytes come
    closest to it, as (value, bytes below it, bytes of the single value next to the goal).

    Each pass divides every open interval into ``probes`` parts and keeps the part that holds
    the goal, trimmed to the values that occur. The last number is 0 where the search ended
    within ``slack`` before it came down to a single value.
    """
    spans = [(LOWEST, 0, HIGHEST + 1, total)] * len(goals)
    while True:
        unsettled = [
            k for k, (low, below, high, upto) in enumerate(spans)
            if high - low > 1 and goals[k] - below > slack and upto - goals[k] > slack
        ]
        if not unsettled:
            break
        bounds = sorted({
            spans[k][0] + (spans[k][2] - spans[k][0]) * i // probes
            for k in unsettled for i in range(probes + 1)
        })
        gaps = count_gaps(rows, column, bounds)
        upto = gaps["bytes"].cumsum().to_numpy()
        for k in unsettled:
            at = int(np.searchsorted(upto, goals[k], side="right"))
            gap = gaps.iloc[at]
            spans[k] = (
                int(gap["lowest"]), int(upto[at] - gap["bytes"]), int(gap["highest"]) + 1, int(upto[at])
            )
    found = []
    for goal, (low, below, high, upto) in zip(goals, spans):
        inside = upto - below if high - low == 1 else 0
        found.append((high, upto, inside) if upto - goal < goal - below else (low, below, inside))
    return found


def find_splitters(
    rows: DataFrame, shards: int, tolerance: float, split_above: float, probes: int
) -> list[tuple[int, int]]:
    """The first (text_key, doc_id) of shards 1, 2, ...; a group of equal texts is cut only
    where whole groups would leave a boundary ``split_above`` of a shard or more off its goal."""
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    share = total / shards
    if not total:
        return []
    goals = [int(share * k) for k in range(1, shards)]
    splitters = []
    for goal, (key, below, inside) in zip(
        goals, find_boundaries(rows, "text_key", goals, total, tolerance * share, probes)
    ):
        if abs(below - goal) > split_above * share:
            group_key, group_start = (key, below) if below <= goal else (key - 1, below - inside)
            group = rows.where(F.col("text_key") == group_key)
            doc_id, _, _ = find_boundaries(
                group, "order_id", [goal - group_start], inside, tolerance * share, probes
            )[0]
            splitters.append((group_key, doc_id))
        else:
            splitters.append((key, LOWEST))
    return splitters


def shard_documents(
    docs: DataFrame,
    shards: int = 8,
    tolerance: float = 0.001,
    split_above: float = 0.01,
    probes: int = 256,
) -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal bytes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document's size is
    its text's UTF-8 length plus one, so empty and NULL texts (alike here) count as one byte.
    Boundaries are within ``tolerance`` of a shard's share, or as close as whole documents
    and whole groups of equal texts (see :func:`find_splitters`) allow. An empty table gives
    an empty result; rows repeated with the same id and text may end up in one shard.

    Returns doc_id, size, text_crc32, shard and slot. Slots count a shard's rows from 0 without
    gaps, ordered by a hash of the text and then by doc_id, so equal texts stand together.
    """
    text = F.coalesce("text", F.lit(""))
    rows = settled(docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(LOWEST)).alias("order_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    ))
    splitters = find_splitters(rows, shards, tolerance, split_above, probes)
    order = ["shard", "text_key", "order_id"]
    # Ranges split by id as well, so a text with very many copies fills several parts.
    sorted_rows = rows.withColumn("shard", _shard(splitters)).repartitionByRange(*order).sortWithinPartitions(*order)
    # Each id holds the part's number and, in its lowest 33 bits, the row's place in it.
    numbered = settled(sorted_rows.withColumn("at", F.monotonically_increasing_id())).withColumn(
        "part", F.shiftright("at", 33)
    )
    runs = numbered.groupBy("shard", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("shard", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    # One or two rows of three numbers for each part.
    return numbered.join(F.broadcast(starts), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("at") + F.col("shift")).alias("slot")
    )


def _shard(splitters: list[tuple[int, int]]) -> Column:
    shard = F.lit(0)
    for key, doc_id in splitters:
        past = (F.col("text_key") > F.lit(key)) | (
            (F.col("text_key") == F.lit(key)) & (F.col("order_id") >= F.lit(doc_id))
        )
        shard = shard + past.cast("int")
    return shard


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; equal texts stay neighbours."""
    placed = shard_documents(documents(spark, tables_dir))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
