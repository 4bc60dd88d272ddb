"""Daily rentals of every system, kept right while the feed streams in.

Each batch is reduced to the latest row of a station-hour for every day on which it was loaded,
and added to a table. The totals follow from that table whenever they are asked for. Since the
latest delivery wins whatever the order, no state is held between batches, a repeated batch does
no harm, and no row comes too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.session import new_output_dir
from ridgeline.sources.tables import RENTAL_HOURS_SCHEMA, table_path

#: A station-hour as one system reported it on one day.
REPORT = ["station_id", "datetime", "system_id", "loaded_on"]
DAY = ["system_id", "date", "loaded_on"]


def latest_reports(feed: DataFrame) -> DataFrame:
    """The last ``loaded_at`` and ``count`` of every station-hour, system and loading day."""
    rows = feed.withColumn("loaded_on", F.to_date("loaded_at"))
    latest = F.max(F.struct("loaded_at", "count")).alias("latest")
    return rows.groupBy(*REPORT).agg(latest).select(*REPORT, "latest.loaded_at", "latest.count")


def collect_reports(stream: DataFrame, reports_dir: str, checkpoint_dir: str) -> None:
    """Reduce what has arrived of a streamed feed, batch by batch, into the table ``reports_dir``.

    A query restarted with the same ``checkpoint_dir`` goes on where the last one stopped.
    """
    def store(batch: DataFrame, _: int) -> None:
        latest_reports(batch).write.mode("append").parquet(reports_dir)

    stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def revisions(reports: DataFrame) -> DataFrame:
    """Each system's daily figures as known at the end of every day on which rows of it arrived.

    A station-hour adds its newest report to the day that report was loaded on and takes the one
    before away again; running sums over the loading days give the figures.
    """
    of_hour = Window.partitionBy("station_id", "datetime")
    days = latest_reports(reports.repartition("station_id"))
    newest = F.row_number().over(
        Window.partitionBy("station_id", "datetime", "loaded_on").orderBy(F.desc("loaded_at"), "system_id")
    )
    steps = days.withColumn("nth", newest).where("nth = 1").withColumn(
        "before", F.lag(F.struct("system_id", "count")).over(of_hour.orderBy("loaded_on"))
    )
    date = F.to_date("datetime").alias("date")

    def step(system: str, count: str, sign: int, rows: DataFrame) -> DataFrame:
        rentals = F.coalesce(F.col(count), F.lit(0)).cast("long") * sign
        return rows.select(
            F.col(system).alias("system_id"), date, "loaded_on", F.lit(sign).cast("long").alias("hours"),
            rentals.alias("rentals"), F.lit(0).alias("present"),
        )

    changes = (
        step("system_id", "count", 1, steps)
        .unionByName(step("before.system_id", "before.count", -1, steps.where("before is not null")))
        .unionByName(days.select(
            "system_id", date, "loaded_on", F.lit(0).cast("long").alias("hours"),
            F.lit(0).cast("long").alias("rentals"), F.lit(1).alias("present"),
        ))
    )
    summed = changes.groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in ("hours", "rentals", "present")])
    in_order = Window.partitionBy("system_id", "date").orderBy("loaded_on")
    known = summed.withColumns({
        "station_hours": F.sum("hours").over(in_order), "rentals": F.sum("rentals").over(in_order),
    }).where("present > 0")
    return known.select(
        "system_id", F.col("date").cast("string").alias("date"), F.col("loaded_on").cast("string").alias("loaded_on"),
        "station_hours", "rentals",
        (F.col("rentals") - F.coalesce(F.lag("rentals").over(in_order), F.lit(0))).alias("change"),
    )


def daily_total_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the rental feed and return how every daily total changed with later deliveries."""
    out = new_output_dir(spark, "daily_total_revisions")
    # As a pattern, the path may name a single file; a stream otherwise reads only folders.
    feed = spark.readStream.schema(RENTAL_HOURS_SCHEMA).option("maxFilesPerTrigger", 100).parquet(
        f"{table_path(tables_dir, 'rental_hours')}*"
    )
    collect_reports(feed.select("station_id", "datetime", "system_id", "loaded_at", "count"), f"{out}/reports", f"{out}/progress")
    return revisions(spark.read.parquet(f"{out}/reports"))


DAILY_TOTAL_REVISIONS_SQL = """
WITH days AS (SELECT DISTINCT system_id, CAST(datetime AS DATE) AS date, CAST(loaded_at AS DATE) AS loaded_on FROM rental_hours),
loadings AS (SELECT DISTINCT date, loaded_on FROM days),
known AS (
  SELECT l.date, l.loaded_on, r.system_id, r.count
  FROM loadings l JOIN rental_hours r ON CAST(r.datetime AS DATE) = l.date AND CAST(r.loaded_at AS DATE) <= l.loaded_on
  QUALIFY row_number() OVER (PARTITION BY l.loaded_on, r.station_id, r.datetime ORDER BY r.loaded_at DESC) = 1
), sums AS (
  SELECT d.system_id, d.date, d.loaded_on, COUNT(k.date) AS station_hours, CAST(COALESCE(SUM(k.count), 0) AS BIGINT) AS rentals
  FROM days d LEFT JOIN known k USING (system_id, date, loaded_on) GROUP BY ALL
)
SELECT system_id, CAST(date AS VARCHAR) AS date, CAST(loaded_on AS VARCHAR) AS loaded_on, station_hours, rentals,
  rentals - COALESCE(lag(rentals) OVER (PARTITION BY system_id, date ORDER BY loaded_on), 0) AS change
FROM sums"""
