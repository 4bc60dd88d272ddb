"""What a station did before: runs of reporting hours, outages, and past rentals as inputs.

A station has at most one row for each hour of the feed's time span, so both tables are dealt out
by station once and every step after that stays within a station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.plans.demand_features import STATION_HOUR, latest_rows
from ridgeline.sources.tables import rental_hours, rental_hours_scoring

HISTORY_DAYS = 28


def reporting_days(feed: DataFrame) -> DataFrame:
    """One row for each station and day with rows in ``feed``: bit h of ``hours`` is set if it reported in hour h."""
    return feed.groupBy("station_id", F.unix_date(F.to_date("datetime")).cast("long").alias("day")).agg(
        F.expr("bit_or(shiftleft(1, hour(datetime)))").alias("hours")
    )


def reporting_runs(feed: DataFrame) -> DataFrame:
    """Unbroken runs of hours in which a station has rows in ``feed`` (station_id, datetime).

    Returns station_id, first_hour, last_hour, hours, and silent_hours: how long nothing came after
    the run, NULL after a station's last one. Any number of rows in an hour count once.
    """
    def hours_in(bits: str) -> F.Column:
        return F.expr(f"filter(sequence(0, 23), h -> getbit({bits}, h) = 1)")

    # Within a day, a stretch starts where the hour before is missing and ends where the next one is.
    starts, ends = hours_in("hours & ~shiftleft(hours, 1)"), hours_in("hours & ~shiftright(hours, 1)")
    stretches = reporting_days(feed).select(
        "station_id", "day", F.inline(F.arrays_zip(starts, ends)).alias("first", "last")
    ).select("station_id", *[(F.col("day") * 24 + F.col(c)).alias(c) for c in ("first", "last")])
    # Along a run, the hour and the number of hours reported before it grow alike.
    earlier = Window.partitionBy("station_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    reported = F.coalesce(F.sum(F.col("last") - F.col("first") + 1).over(earlier), F.lit(0))
    runs = stretches.withColumn("run", F.col("first") - reported).groupBy("station_id", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    after = F.lead("first").over(Window.partitionBy("station_id").orderBy("first"))

    def time_of(hour: str) -> F.Column:
        return F.expr(f"timestamp_ntz'1970-01-01' + make_dt_interval(cast({hour} div 24 as int), cast({hour} % 24 as int))")

    return runs.withColumn("after", after).select(
        "station_id", time_of("first").alias("first_hour"), time_of("last").alias("last_hour"),
        (F.col("last") - F.col("first") + 1).alias("hours"),
        (F.col("after") - F.col("last") - 1).alias("silent_hours"),
    )


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's runs of reporting hours over both feed tables, and the silence after each."""
    return reporting_runs(
        rental_hours(spark, tables_dir).select(*STATION_HOUR)
        .unionByName(rental_hours_scoring(spark, tables_dir).select(*STATION_HOUR))
    )


STATION_OUTAGES_SQL = """
WITH hours AS (
  SELECT DISTINCT station_id, date_trunc('hour', datetime) AS hour
  FROM (SELECT station_id, datetime FROM rental_hours UNION ALL SELECT station_id, datetime FROM rental_hours_scoring)
), marked AS (
  SELECT *, CASE WHEN lag(hour) OVER w = hour - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts
  FROM hours WINDOW w AS (PARTITION BY station_id ORDER BY hour)
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY station_id ORDER BY hour) AS run FROM marked
), runs AS (
  SELECT station_id, MIN(hour) AS first_hour, MAX(hour) AS last_hour, COUNT(*) AS hours
  FROM numbered GROUP BY station_id, run
)
SELECT *, date_diff('hour', last_hour, lead(first_hour) OVER (PARTITION BY station_id ORDER BY first_hour)) - 1 AS silent_hours
FROM runs"""


def with_history(rows: DataFrame, past: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Add the station's past rentals at the same time of day to ``rows``.

    ``rows`` has split, station_id and datetime, ``past`` one count for each station and time. Only
    counts of whole days earlier are used, the day before at the latest; days without a count
    stay gaps.
    """
    both = rows.withColumns({"past": F.lit(None).cast("int"), "wanted": F.lit(True)}).unionByName(
        past.select(F.lit(None).cast("string").alias("split"), *STATION_HOUR, F.col("count").alias("past"), F.lit(False).alias("wanted"))
    )
    same_time = Window.partitionBy("station_id", F.date_format("datetime", "HHmmssSSSSSS")).orderBy(
        F.unix_date(F.to_date("datetime"))
    )

    def days_before(most: int, least: int) -> Window:
        return same_time.rangeBetween(-most, -least)

    return both.repartition("station_id").select(
        "split", *STATION_HOUR, "wanted",
        F.max("past").over(days_before(1, 1)).alias("day_before"),
        F.max("past").over(days_before(7, 7)).alias("week_before"),
        F.count("past").over(days_before(days, 1)).alias("recent"),
        F.avg("past").over(days_before(days, 1)).alias("recent_mean"),
    ).where("wanted").select(
        "split", *STATION_HOUR, "day_before", "week_before", F.col("recent").cast("int").alias("recent_days"), "recent_mean"
    )


def demand_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals one day and one week earlier and their recent mean, for every station-hour of both tables."""
    feed = rental_hours(spark, tables_dir)
    rows = feed.select(F.lit("train").alias("split"), *STATION_HOUR).unionByName(
        rental_hours_scoring(spark, tables_dir).select(F.lit("score").alias("split"), *STATION_HOUR)
    )
    return with_history(rows.distinct(), latest_rows(feed))


DEMAND_HISTORY_FEATURES_SQL = """
WITH latest AS (
  SELECT station_id, datetime, count FROM rental_hours
  QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY loaded_at DESC) = 1
), wanted AS (
  SELECT DISTINCT 'train' AS split, station_id, datetime FROM rental_hours
  UNION ALL SELECT DISTINCT 'score', station_id, datetime FROM rental_hours_scoring
)
SELECT w.split, w.station_id, w.datetime,
  MAX(p.count) FILTER (d.d = 1) AS day_before, MAX(p.count) FILTER (d.d = 7) AS week_before,
  CAST(COUNT(p.count) AS INTEGER) AS recent_days, AVG(p.count) AS recent_mean
FROM wanted w CROSS JOIN range(1, 29) d(d)
LEFT JOIN latest p ON p.station_id = w.station_id AND p.datetime = w.datetime - to_days(CAST(d.d AS INTEGER))
GROUP BY ALL"""
