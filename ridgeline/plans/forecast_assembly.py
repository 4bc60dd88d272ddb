"""Assemble the demand forecast from predictions that were stored separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.log_scale import count_from_log, weighted_blend
from ridgeline.sources.csv import write_sorted_csvs

STATION_HOUR = ["station_id", "datetime"]


def join_components(casual: DataFrame, registered: DataFrame, name: str = "count") -> DataFrame:
    """Rentals per station-hour, as ``name``, from two stored component predictions.

    Both tables have ``station_id``, ``datetime`` and ``prediction`` (on the log scale), with
    one row per station-hour. Each is turned into a whole count before they are added.
    Station-hours that one table lacks are left out.
    """
    counts = [t.select(*STATION_HOUR, count_from_log(F.col("prediction")).alias(c))
              for t, c in ((casual, "_casual"), (registered, "_registered"))]
    total = (F.col("_casual") + F.col("_registered")).alias(name)
    return counts[0].join(counts[1], STATION_HOUR).select(*STATION_HOUR, total)


def join_forecasts(forest: DataFrame, boosted: DataFrame, forest_weight: str = "0.2") -> DataFrame:
    """Blend two stored forecasts (``forest`` and ``boosted``) of the same station-hours."""
    count = weighted_blend(F.col("forest"), F.col("boosted"), forest_weight)
    return forest.join(boosted, STATION_HOUR).select(*STATION_HOUR, "forest", "boosted", count.alias("count"))


def write_assembled_forecast(
    predictions: dict[tuple[str, str], DataFrame], output_dir: str, files: int = 8
) -> None:
    """Join the four stored predictions and write the forecast as several sorted CSV files.

    ``predictions`` is keyed by family (forest, boosted) and component (casual, registered).
    Fails before writing anything if ``output_dir`` exists. All joins use one key, so each
    table is shuffled once.
    """
    forest, boosted = (
        join_components(predictions[f, "casual"], predictions[f, "registered"], f)
        for f in ("forest", "boosted")
    )
    rows = join_forecasts(forest, boosted).select(
        F.date_format("datetime", "yyyy-MM-dd HH:mm:ss").alias("datetime"),
        "station_id", "forest", "boosted", "count",
    )
    write_sorted_csvs(rows, output_dir, ["datetime", "station_id"], files)
