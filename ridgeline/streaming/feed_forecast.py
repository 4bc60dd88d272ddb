"""Forecast scoring deliveries as they arrive.

A fitted :class:`~ridgeline.plans.demand_models.DemandForecast` is applied to a streaming
read of the scoring feed. Every step of scoring is stateless per row (calendar parts,
flag corrections, a broadcast lookup of the learned season totals, the four models and
the integer steps), so each micro-batch is scored independently and no streaming state
is kept. Each delivery gets its own forecast keyed by ``station_id, datetime, loaded_at``;
a consumer that keeps the row with the latest ``loaded_at`` per station-hour sees what the
batch job gives: its forecast, or the reason why a correction left it without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeline.plans.demand_features import classified_rows
from ridgeline.plans.demand_models import (
    DemandForecast,
    blended_count,
    forecast_components,
    train_forecast,
)
from ridgeline.session import new_output_dir
from ridgeline.sources.tables import RENTAL_HOURS_SCORING_SCHEMA, rental_hours, table_path


def forecast_deliveries(model: DemandForecast, feed: DataFrame) -> DataFrame:
    """``station_id, datetime, loaded_at, count, reason`` for every delivered row of a
    (streaming or batch) scoring feed. ``count`` is NULL where ``reason`` says why the row
    cannot be forecast."""
    scored = forecast_components(model.models, classified_rows(feed, model.totals))
    count = F.when(F.col("reason").isNull(), blended_count())
    return scored.select("station_id", "datetime", "loaded_at", count.alias("count"), "reason")


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Parquet files of the scoring feed dropped into ``source_dir``, read as a stream with
    the declared schema."""
    return (
        spark.readStream.schema(RENTAL_HOURS_SCORING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def start_forecast_stream(
    spark: SparkSession,
    model: DemandForecast,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Score files arriving in ``source_dir`` and append the forecasts to ``output_dir``
    as parquet. ``checkpoint_dir`` (on shared storage) records progress, so a restarted
    query resumes where it stopped and every delivery is written exactly once."""
    stream = forecast_deliveries(model, read_feed_stream(spark, source_dir)).withColumn(
        "scored_at", F.current_timestamp()
    )
    writer = (
        stream.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def demand_forecast_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the demand models, then forecast the scoring feed as a stream with them.

    Returns every delivery, re-sends and corrections included, with a count or a reason.
    """
    out = new_output_dir(spark, "demand_forecast_stream")
    train_forecast(rental_hours(spark, tables_dir)).save(f"{out}/models")
    # As a pattern, the path may name a single file; a stream otherwise reads only folders.
    feed = f"{table_path(tables_dir, 'rental_hours_scoring')}*"
    start_forecast_stream(
        spark, DemandForecast.load(spark, f"{out}/models"), feed, f"{out}/forecasts", f"{out}/progress", available_now=True,
    ).awaitTermination()
    return spark.read.parquet(f"{out}/forecasts").drop("scored_at")
