"""Mix sources to target weights by exact subset-sum budgets.

Each source gets a budget in words. Whole copies of the source are taken while they fit; the
rest of the budget is a subset-sum problem over document lengths. Documents are counted by
exact length, every length gives its proportional share, and a bounded-knapsack table picks
further documents so that the words add up to the budget. Which documents of a length are
taken is decided by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.texts import documents, settled

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float
) -> dict[str | None, float]:
    """Words to take from each source.

    ``weights`` repeat over the sources in code-point order, NULL last. Together the targets
    make up ``share`` of all words; none exceeds ``most`` times its source's words, and what
    a capped source cannot take is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets, free = {}, [s for s in order if sizes[s] > 0]
    left = share * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] >= most * sizes[s]]
        for s in full:
            targets[s] = most * float(sizes[s])
            left -= targets[s]
        if not full:
            targets |= {s: unit * weight[s] for s in free}
            break
        free = [s for s in free if s not in targets]
    return {s: targets.get(s, 0.0) for s in order}


def picks_by_length(
    lengths: np.ndarray, counts: np.ndarray, budget: int, table: int = 1 << 16
) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to
    ``budget`` from below.

    Every length first gives the same share of its documents; the largest remainders are
    rounded up until at most ``table`` words are left, and those are filled by a
    bounded-knapsack table over the documents still free. If words stay unfilled, half of the
    documents taken are set free again and the table is filled anew, as long as it can hold
    what is left. So the result is the best possible for budgets up to ``table`` words; for
    larger ones, a few words may stay unfilled where lengths are few.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    exact = counts * (budget / total)
    kept = np.floor(exact).astype(np.int64)
    best, unfilled = kept, budget + 1
    while True:
        picks = kept.copy()
        left = budget - int((picks * lengths).sum())
        for i in np.argsort(picks - exact, kind="stable"):
            if left <= table:
                break
            if lengths[i] <= left and picks[i] < counts[i]:
                picks[i] += 1
                left -= int(lengths[i])
        picks += knapsack(lengths, counts - picks, left)
        short = budget - int((picks * lengths).sum())
        if short < unfilled:
            best, unfilled = picks, short
        fewer = kept // 2
        if not unfilled or not kept.any() or budget - int((fewer * lengths).sum()) > table:
            return best
        kept = fewer


def knapsack(lengths: np.ndarray, free: np.ndarray, budget: int) -> np.ndarray:
    """How many of the ``free`` documents of each length fill ``budget`` words best."""
    items = []
    for i in np.flatnonzero((lengths <= budget) & (lengths > 0) & (free > 0)):
        some, n = min(int(free[i]), budget // int(lengths[i])), 1
        while some > 0:
            items.append((i, min(n, some)))
            some -= n
            n *= 2
    reached = np.zeros(budget + 1, dtype=bool)
    reached[0] = True
    via = np.zeros(budget + 1, dtype=np.int64)
    for k, (i, n) in enumerate(items):
        words = n * int(lengths[i])
        if words <= budget:
            new = np.flatnonzero(reached[: budget + 1 - words] & ~reached[words:]) + words
            reached[new] = True
            via[new] = k
        if reached[budget]:
            break
    picks = np.zeros_like(free)
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, n = items[via[at]]
        picks[i] += n
        at -= n * int(lengths[i])
    return picks


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 7,
    cells: int = 256,
) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Sizes are
    words (NULL and empty texts: 0; those are never taken). See :func:`source_targets` for
    ``weights``, ``share`` and ``most``. Totals per source, one row for each source that has
    a weight, are read by the driver. Documents of one source and length are spread over
    ``cells`` cells by a seeded hash, and cells are filled in order, so that a length shared
    by very many documents is never ranked in one task. The same rows and seed give the same
    mix; repeated rows count as documents of their own.

    Returns doc_id, size, source_size, target and copies (0 to ``most``).
    """
    rows = settled(docs.select(
        "doc_id",
        F.concat(F.lit("="), "source").alias("named"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).select(
        "doc_id", "size",
        F.coalesce("named", F.lit("")).alias("source_key"),
        F.xxhash64("doc_id", F.lit(seed)).alias("order_key"),
    ).withColumn("cell", F.pmod("order_key", F.lit(cells)).cast("int")))
    found = rows.groupBy("source_key").agg(F.sum("size").alias("words")).collect()
    sizes = {r["source_key"][1:] if r["source_key"] else None: r["words"] for r in found}
    targets = source_targets(sizes, weights, share, most)

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        key = group["source_key"].iloc[0]
        source = key[1:] if key else None
        whole = int(targets[source] // sizes[source]) if sizes[source] else 0
        budget = round(targets[source] - whole * sizes[source])
        lengths, counts = group["size"].to_numpy(), group["docs"].to_numpy()
        return pd.DataFrame({
            "source_key": key, "size": lengths, "whole": whole,
            "picks": picks_by_length(lengths, counts, budget) if budget else 0,
            "source_size": sizes[source], "target": targets[source],
        })

    in_cells = rows.groupBy("source_key", "size", "cell").agg(F.count("*").alias("docs"))
    plan = (
        in_cells.groupBy("source_key", "size").agg(F.sum("docs").alias("docs"))
        .groupBy("source_key")
        .applyInPandas(fill, "source_key string, size long, whole int, picks long, "
                             "source_size long, target double")
    )
    earlier = (
        Window.partitionBy("source_key", "size").orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quotas = (
        in_cells.withColumn("before", F.coalesce(F.sum("docs").over(earlier), F.lit(0)))
        .join(plan, ["source_key", "size"])
        .select("source_key", "size", "cell", "whole", "source_size", "target",
                (F.col("picks") - F.col("before")).alias("quota"))
    )
    in_cell = Window.partitionBy("source_key", "size", "cell").orderBy("order_key", "doc_id")
    return (
        rows.withColumn("nth", F.row_number().over(in_cell))
        .join(quotas, ["source_key", "size", "cell"])
        .select(
            "doc_id", "size", "source_size", "target",
            F.when(F.col("size") == 0, 0)
            .otherwise(F.col("whole") + (F.col("nth") <= F.col("quota")).cast("int"))
            .alias("copies"),
        )
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, at 150% of the corpus in total."""
    mixed = mix_sources(documents(spark, tables_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )
