"""Group statistics and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Number of rows that a merged row stands for.
ROWS = "rows"


def spread_name(label: str) -> str:
    return f"{label}_spread"


def add_equal(rows: DataFrame, keys: list[str], labels: list[str]) -> DataFrame:
    """One row for each combination of ``keys``, with the number of rows and the sums of each label
    and of its square (``<label>_spread``).

    Sums are in whole billionths, so they are the same in whatever order the rows arrive, and rows
    that were added up before can be added up again by fewer keys.
    """
    names = [ROWS, *labels, *map(spread_name, labels)]
    if spread_name(labels[0]) not in rows.columns:
        def whole(value: Column) -> Column:
            return F.round(value * 1e9).cast("long")

        rows = rows.withColumns(
            {ROWS: F.lit(1)} | {c: whole(F.col(c)) for c in labels} | {spread_name(c): whole(F.col(c) * F.col(c)) for c in labels}
        )
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in names])


def merge_equal(rows: DataFrame, keys: list[str], labels: list[str]) -> DataFrame:
    """One row for each combination of ``keys``, with the number of rows and the mean of each label.

    ``<label>_spread`` is the sum of the labels' squared distances from that mean. ``rows`` may be
    single ones or sums by :func:`add_equal`, with the same result.
    """
    totals = {c: F.col(c) / 1e9 for c in [*labels, *map(spread_name, labels)]}
    sums = add_equal(rows, keys, labels).withColumns(totals)
    spreads = {
        spread_name(c): F.greatest(F.lit(0.0), F.col(spread_name(c)) - F.col(c) * F.col(c) / F.col(ROWS)) for c in labels
    }
    return sums.withColumns(spreads | {c: F.col(c) / F.col(ROWS) for c in labels})


def group_total(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Sum of ``value`` per ``key`` (NULL keys form one group), aggregated map-side first."""
    return df.groupBy(key).agg(F.sum(value).alias(name))


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column, in one pass.

    One row per column: ``column, n, mean, stddev, min, max``; values are doubles, NULLs
    are skipped, and ``stddev`` is NULL below two values.
    """
    aggs = []
    for name in columns:
        value = F.col(name).cast("double")
        aggs += [
            F.count(value).alias(f"{name}__n"),
            F.avg(value).alias(f"{name}__mean"),
            F.stddev_samp(value).alias(f"{name}__stddev"),
            F.min(value).alias(f"{name}__min"),
            F.max(value).alias(f"{name}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"{name}__n").alias("n"),
                F.col(f"{name}__mean").alias("mean"),
                F.col(f"{name}__stddev").alias("stddev"),
                F.col(f"{name}__min").alias("min"),
                F.col(f"{name}__max").alias("max"),
            )
            for name in columns
        ]
    )
    return wide.select(F.inline(rows))


def outcome_rate(df: DataFrame, key: str, outcome: str = "Survived") -> DataFrame:
    """Rows, positive outcomes and their share per ``key`` (NULL keys form one group)."""
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("passengers"),
            F.count(F.when(F.col(outcome) == 1, True)).alias("survivors"),
        )
        .withColumn("rate", F.col("survivors") / F.col("passengers"))
    )


def running_sums(rows: DataFrame, group: str, value: str, columns: list[str], ranges: int = 200) -> DataFrame:
    """Add ``<column>_upto``: the column's sum over the group's rows with a ``value`` up to the own.

    Each group's values are cut into ``ranges`` ranges of about as many rows, and a range's sum
    goes in front of the next, so no task sorts a whole group. Values must be distinct within a
    group and not NULL.
    """
    steps = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    cuts = rows.groupBy(group).agg(F.percentile_approx(value, steps, F.lit(10 * ranges)).alias("_cuts"))
    placed = rows.join(cuts, group).withColumn(
        "_range", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))
    ).drop("_cuts")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(group, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in columns]).select(
        group, "_range", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns]
    )
    upto = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(before, [group, "_range"]).select(
        *rows.columns, *[(F.col(f"_{c}") + F.sum(c).over(upto)).alias(f"{c}_upto") for c in columns]
    )
