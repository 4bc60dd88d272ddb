"""Descriptive reports over the rental feed and checks of the forecast's final steps.

Reports over the current feed first collapse re-sends and corrections to one row per
station-hour. Distinct-station counts are two-level aggregations (per station first, then
per group), so a bike-share system holding a large share of the rows is pre-aggregated
per station before any shuffle on the group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ridgeline.functions.log_scale import log_target, sum_components, weighted_blend
from ridgeline.operators.evaluate import rmse
from ridgeline.operators.group_stats import profile_columns
from ridgeline.plans.demand_features import (
    latest_rows,
    with_corrected_flags,
    with_demand_flags,
)
from ridgeline.sources.tables import rental_hours

NUMERIC_FEED_COLUMNS = [
    "season", "holiday", "workingday", "weather", "temp", "atemp", "humidity",
    "windspeed", "casual", "registered", "count",
]


def _safe_ratio(numerator, denominator):
    return F.when(denominator != 0, numerator / denominator)


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_rows(rental_hours(spark, tables_dir))


def _per_station_then_group(df: DataFrame, group: list[str], sums: dict[str, str]) -> DataFrame:
    """Rows, distinct stations and NULL-skipping sums per group, in two aggregation steps."""
    per_station = df.groupBy(*group, "station_id").agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.sum(src).alias(f"__{name}") for name, src in sums.items()],
        F.count("count").alias("__counted"),
    )
    return per_station.groupBy(*group).agg(
        F.sum("__rows").alias("station_hours"),
        F.count(F.lit(1)).alias("stations"),
        *[F.sum(f"__{name}").alias(name) for name in sums],
        F.sum("__counted").alias("__counted"),
    )


def peak_share_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals in peak and off-peak hours per season, and their share of the season."""
    feed = with_demand_flags(with_corrected_flags(rental_hours(spark, tables_dir)))
    groups = (
        feed.filter(F.col("season").isNotNull())
        .groupBy("season", "peak")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("count").alias("rentals"))
    )
    # The grouped table has a handful of rows per season, so this window is tiny.
    season_total = F.sum("rentals").over(Window.partitionBy("season"))
    return groups.withColumn("share", _safe_ratio(F.col("rentals"), season_total))


def system_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals, station-hours and stations per bike-share system and season."""
    out = _per_station_then_group(
        _latest(spark, tables_dir), ["system_id", "season"], {"rentals": "count"}
    )
    return out.select(
        "system_id", "season", "station_hours", "stations", "rentals",
        _safe_ratio(F.col("rentals"), F.col("__counted")).alias("mean_count"),
    )


def daily_system_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rentals per system, split into casual and member rentals."""
    dated = _latest(spark, tables_dir).withColumn(
        "date", F.date_format("datetime", "yyyy-MM-dd")
    )
    out = _per_station_then_group(
        dated,
        ["system_id", "date"],
        {"rentals": "count", "casual": "casual", "registered": "registered"},
    )
    return out.select(
        "system_id", "date", "station_hours", "stations", "rentals", "casual", "registered"
    )


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and largest rentals by hour of day on working and non-working days."""
    current = with_corrected_flags(_latest(spark, tables_dir)).filter(
        F.col("count").isNotNull()
    )
    return current.groupBy("workingday", F.hour("datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("count").alias("mean_count"),
        F.max("count").alias("max_count"),
    )


def weather_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rentals and temperature per season and weather code."""
    current = _latest(spark, tables_dir).filter(F.col("count").isNotNull())
    return current.groupBy("season", "weather").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("count").alias("mean_count"),
        F.avg("temp").alias("mean_temp"),
    )


def rental_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum of each numeric feed column."""
    return profile_columns(rental_hours(spark, tables_dir), NUMERIC_FEED_COLUMNS)


def forecast_blend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast's 20/80 half-up blend, applied to casual and member rentals standing
    in for the forest and boosted forecasts."""
    current = _latest(spark, tables_dir).filter(
        F.col("casual").isNotNull() & F.col("registered").isNotNull()
    )
    return current.select(
        "station_id",
        F.date_format("datetime", "yyyy-MM-dd HH:mm:ss").alias("datetime"),
        "casual",
        "registered",
        weighted_blend(F.col("casual"), F.col("registered")).alias("count"),
    )


def component_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast's component step on known counts: back from log scale, truncated,
    and added."""
    current = _latest(spark, tables_dir).filter(
        F.col("casual").isNotNull() & F.col("registered").isNotNull()
    )
    back = {c: F.expm1(log_target(F.col(c))) for c in ("casual", "registered")}
    return current.select(
        "station_id",
        F.date_format("datetime", "yyyy-MM-dd HH:mm:ss").alias("datetime"),
        "casual",
        "registered",
        sum_components(back["casual"], back["registered"]).alias("count"),
    )


def rmsle_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSLE of member rentals standing in as a forecast of all rentals, through the
    regression evaluator the demand tuning uses."""
    rows = rental_hours(spark, tables_dir).filter(
        F.col("count").isNotNull() & F.col("registered").isNotNull()
    )
    logged = rows.select(
        log_target(F.col("count")).alias("label"),
        log_target(F.col("registered")).alias("prediction"),
    ).persist()
    try:
        n = logged.count()
        value = rmse(logged, "label", "prediction") if n else None
    finally:
        logged.unpersist()
    schema = StructType([StructField("rows", LongType()), StructField("rmsle", DoubleType())])
    return spark.createDataFrame([(n, value)], schema)


# ------------------------------------------------------------------ reference SQL

_LATEST_SQL = """(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, datetime ORDER BY loaded_at DESC) AS rn
  FROM rental_hours) WHERE rn = 1)"""

PEAK_SHARE_BY_SEASON_SQL = """
WITH flagged AS (
  SELECT season, count,
    CASE WHEN wd IS NULL THEN NULL
      WHEN wd = 1 THEN CASE WHEN hour(datetime) IN (8, 12, 17, 18) THEN 1 ELSE 0 END
      WHEN wd = 0 THEN CASE WHEN hour(datetime) BETWEEN 10 AND 19 THEN 1 ELSE 0 END
      ELSE 0 END AS peak
  FROM (SELECT *, CASE WHEN workingday IS NULL THEN NULL
      WHEN CAST(datetime AS DATE) IN (DATE '2011-04-15', DATE '2012-04-16') THEN 1
      WHEN CAST(datetime AS DATE) IN (DATE '2011-11-25', DATE '2012-11-23') THEN 0
      WHEN month(datetime) = 12 AND day(datetime) IN (24, 31) THEN 0
      ELSE workingday END AS wd FROM rental_hours)
  WHERE season IS NOT NULL
), totals AS (SELECT season, SUM(count) AS count_season FROM rental_hours GROUP BY season)
SELECT f.season, CAST(f.peak AS INTEGER) AS peak, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(SUM(f.count) AS BIGINT) AS rentals,
  CASE WHEN MAX(t.count_season) = 0 THEN NULL
    ELSE CAST(SUM(f.count) AS DOUBLE) / MAX(t.count_season) END AS share
FROM flagged f JOIN totals t ON f.season = t.season
GROUP BY f.season, f.peak"""

SYSTEM_SEASON_TOTALS_SQL = f"""
SELECT system_id, season, CAST(COUNT(*) AS BIGINT) AS station_hours,
  CAST(COUNT(DISTINCT station_id) AS BIGINT) AS stations,
  CAST(SUM(count) AS BIGINT) AS rentals, AVG(count) AS mean_count
FROM {_LATEST_SQL} GROUP BY system_id, season"""

DAILY_SYSTEM_RENTALS_SQL = f"""
SELECT system_id, strftime(datetime, '%Y-%m-%d') AS date,
  CAST(COUNT(*) AS BIGINT) AS station_hours,
  CAST(COUNT(DISTINCT station_id) AS BIGINT) AS stations,
  CAST(SUM(count) AS BIGINT) AS rentals, CAST(SUM(casual) AS BIGINT) AS casual,
  CAST(SUM(registered) AS BIGINT) AS registered
FROM {_LATEST_SQL} GROUP BY 1, 2"""

HOURLY_PROFILE_SQL = f"""
SELECT CAST(CASE WHEN workingday IS NULL THEN NULL
      WHEN CAST(datetime AS DATE) IN (DATE '2011-04-15', DATE '2012-04-16') THEN 1
      WHEN CAST(datetime AS DATE) IN (DATE '2011-11-25', DATE '2012-11-23') THEN 0
      WHEN month(datetime) = 12 AND day(datetime) IN (24, 31) THEN 0
      ELSE workingday END AS INTEGER) AS workingday,
  CAST(hour(datetime) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS rows,
  AVG(count) AS mean_count, MAX(count) AS max_count
FROM {_LATEST_SQL} WHERE count IS NOT NULL GROUP BY 1, 2"""

WEATHER_EFFECT_SQL = f"""
SELECT season, weather, CAST(COUNT(*) AS BIGINT) AS rows, AVG(count) AS mean_count,
  AVG(temp) AS mean_temp
FROM {_LATEST_SQL} WHERE count IS NOT NULL GROUP BY season, weather"""

RENTAL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CAST(COUNT("{c}") AS BIGINT) AS n,
  AVG(CAST("{c}" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("{c}" AS DOUBLE)) AS stddev,
  MIN(CAST("{c}" AS DOUBLE)) AS min, MAX(CAST("{c}" AS DOUBLE)) AS max FROM rental_hours"""
    for c in NUMERIC_FEED_COLUMNS
)

FORECAST_BLEND_SQL = f"""
SELECT station_id, strftime(datetime, '%Y-%m-%d %H:%M:%S') AS datetime, casual, registered,
  CAST((2 * casual + 8 * registered + 5) // 10 AS INTEGER) AS count
FROM {_LATEST_SQL} WHERE casual IS NOT NULL AND registered IS NOT NULL"""

RMSLE_EVALUATION_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
  sqrt(AVG(pow(ln(1 + registered) - ln(1 + count), 2))) AS rmsle
FROM rental_hours WHERE count IS NOT NULL AND registered IS NOT NULL"""
