"""Station outages, past rentals, filled weather and daily revisions against reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from ridgeline.plans import station_history
from ridgeline.plans.demand_features import unforecastable_scoring_rows
from ridgeline.sources.tables import RENTAL_HOURS_SCHEMA
from ridgeline.streaming import daily_totals


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (station_history.station_outages, station_history.STATION_OUTAGES_SQL),
    (station_history.demand_history_features, station_history.DEMAND_HISTORY_FEATURES_SQL),
    (daily_totals.daily_total_revisions, daily_totals.DAILY_TOTAL_REVISIONS_SQL),
], ids=["station_outages", "demand_history_features", "daily_total_revisions"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables_dir), duck(tables_dir, sql))


def test_outages_keep_one_row_for_a_station_and_day(spark):
    # Made-up reports: hours 20 to 50 but for hour 30, each twice; 49 and 50 lie on the third day.
    feed = spark.range(20, 51).where("id != 30").crossJoin(spark.range(2).select(F.lit(1).alias("station_id"))).select(
        "station_id", F.expr("timestamp_ntz'2011-01-01' + make_dt_interval(0, cast(id as int), 59)").alias("datetime")
    )
    days = station_history.reporting_days(feed).orderBy("day").collect()
    assert [bin(d.hours).count("1") for d in days] == [4, 23, 3]
    runs = station_history.reporting_runs(feed).orderBy("first_hour").collect()
    assert [(r.first_hour.hour, r.last_hour.hour, r.hours, r.silent_hours) for r in runs] == [(20, 5, 10, 1), (7, 2, 20, None)]


def test_revisions_follow_corrections_in_any_order(spark, scratch):
    # A made-up feed: a correction to NULL, one that moves the station-hour to another system, and a re-send.
    def row(station, system, loaded, count):
        return (f"2012-01-01 0{station}:00:00", station, system, count, f"2012-01-0{loaded} 12:00:00")

    rows = [row(1, 1, 1, 10), row(1, 1, 3, None), row(2, 1, 1, 5), row(2, 2, 2, 7), row(2, 2, 2, 7), row(3, 1, 4, 1)]
    source = os.path.join(scratch, "revision-feed")
    for part in (rows[3:], rows[:3]):
        spark.createDataFrame(part, "datetime string, station_id long, system_id long, count int, loaded_at string").withColumns(
            {c: F.col(c).cast("timestamp_ntz") for c in ("datetime", "loaded_at")}).write.mode("append").parquet(source)
    stream = spark.readStream.schema(RENTAL_HOURS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    reports = os.path.join(scratch, "revision-reports")
    daily_totals.collect_reports(stream, reports, os.path.join(scratch, "revision-progress"))
    got = sorted(tuple(r) for r in daily_totals.revisions(spark.read.parquet(reports)).collect())
    day = "2012-01-01"
    assert got == [
        (1, day, "2012-01-01", 2, 15, 15), (1, day, "2012-01-03", 1, 0, -15),
        (1, day, "2012-01-04", 2, 1, 1), (2, day, "2012-01-02", 1, 7, 7),
    ]
