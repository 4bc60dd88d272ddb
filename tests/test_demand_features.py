"""Demand feature tables and reports against their reference SQL, plus boundary cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from ridgeline.functions.calendar import (
    HOLIDAY_RULES,
    WORKINGDAY_RULES,
    calendar_parts,
    override_flag,
    peak_flag,
)
from ridgeline.functions.log_scale import sum_components, weighted_blend
from ridgeline.functions.weather import ideal_flag, sticky_flag
from ridgeline.plans import demand_features as d
from ridgeline.plans import demand_reports as r

CASES = [
    (d.calendar_features, d.CALENDAR_FEATURES_SQL),
    (d.calendar_overrides, d.CALENDAR_OVERRIDES_SQL),
    (d.override_audit, d.OVERRIDE_AUDIT_SQL),
    (d.demand_flags, d.DEMAND_FLAGS_SQL),
    (d.log_targets, d.LOG_TARGETS_SQL),
    (d.season_totals, d.SEASON_TOTALS_SQL),
    (d.season_total_lookup, d.SEASON_TOTAL_LOOKUP_SQL),
    (d.demand_training_features, d.DEMAND_TRAINING_FEATURES_SQL),
    (d.demand_scoring_features, d.DEMAND_SCORING_FEATURES_SQL),
    (d.demand_feature_vectors, d.DEMAND_FEATURE_VECTORS_SQL),
    (d.rental_hours_latest, d.RENTAL_HOURS_LATEST_SQL),
    (d.unforecastable_scoring_rows, d.UNFORECASTABLE_SCORING_ROWS_SQL),
    (r.peak_share_by_season, r.PEAK_SHARE_BY_SEASON_SQL),
    (r.system_season_totals, r.SYSTEM_SEASON_TOTALS_SQL),
    (r.daily_system_rentals, r.DAILY_SYSTEM_RENTALS_SQL),
    (r.hourly_profile, r.HOURLY_PROFILE_SQL),
    (r.weather_effect, r.WEATHER_EFFECT_SQL),
    (r.rental_profile, r.RENTAL_PROFILE_SQL),
    (r.forecast_blend, r.FORECAST_BLEND_SQL),
    (r.rmsle_evaluation, r.RMSLE_EVALUATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables_dir), duck(tables_dir, sql), rel=1e-9)


def _one(spark, exprs: dict, rows: list[tuple], schema: str) -> list:
    df = spark.createDataFrame(rows, schema)
    return [tuple(r) for r in df.select(*[e.alias(k) for k, e in exprs.items()]).collect()]


def test_calendar_parts_boundaries(spark):
    rows = [(dt.datetime(2011, 1, 3, 5),), (dt.datetime(2011, 1, 2, 23),), (dt.datetime(2011, 1, 1),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = df.select(*[v.alias(k) for k, v in calendar_parts(F.col("ts")).items()]).collect()
    assert got[0]["dow"] == 1 and got[0]["hour"] == 5
    assert got[1]["dow"] == 7 and got[1]["date"] == "2011-01-02"
    assert got[2]["woy"] == 52 and got[2]["year"] == 2011


def test_override_rules(spark):
    rows = [
        (dt.datetime(2011, 4, 15, 9), 0, 1),
        (dt.datetime(2012, 11, 23, 9), 1, 0),
        (dt.datetime(2015, 12, 31, 9), 1, 0),
        (dt.datetime(2012, 12, 26, 9), 1, 0),
        (dt.datetime(2012, 10, 30, 9), 1, 0),
        (dt.datetime(2012, 4, 16, 9), 0, 1),
        (dt.datetime(2012, 12, 25, 9), 1, 0),
        (dt.datetime(2012, 12, 24, 9), None, None),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, wd int, hol int")
    got = df.select(
        override_flag(F.col("wd"), F.col("ts"), WORKINGDAY_RULES).alias("wd"),
        override_flag(F.col("hol"), F.col("ts"), HOLIDAY_RULES).alias("hol"),
    ).collect()
    assert [r["wd"] for r in got] == [1, 0, 0, 1, 1, 1, 1, None]
    assert [r["hol"] for r in got] == [0, 1, 1, 1, 1, 0, 0, None]


def test_flags_boundaries(spark):
    peak = _one(
        spark,
        {"p": peak_flag(F.col("h"), F.col("w"))},
        [(8, 1), (9, 1), (12, 1), (9, 0), (10, 0), (19, 0), (20, 0), (3, None)],
        "h int, w int",
    )
    assert [p[0] for p in peak] == [1, 0, 1, 0, 1, 1, 0, None]
    ideal = _one(
        spark,
        {"i": ideal_flag(F.col("t"), F.col("w"))},
        [(27.0, 10.0), (27.1, 29.9), (28.0, 30.0), (float("nan"), 10.0), (30.0, float("nan")), (None, 1.0)],
        "t double, w double",
    )
    assert [i[0] for i in ideal] == [0, 1, 0, 0, 0, None]
    sticky = _one(
        spark,
        {"s": sticky_flag(F.col("h"), F.col("w"))},
        [(60, 1), (59, 1), (90, 0), (None, 1)],
        "h int, w int",
    )
    assert [s[0] for s in sticky] == [1, 0, 0, None]


def test_component_steps(spark):
    sums = _one(spark, {"s": sum_components(F.col("a"), F.col("b"))}, [(10.9, 20.9), (-0.7, 5.2)], "a double, b double")
    assert [s[0] for s in sums] == [30, 5]
    blends = _one(spark, {"b": weighted_blend(F.col("a"), F.col("b"))}, [(10, 20), (3, 0), (2, 0)], "a int, b int")
    assert [b[0] for b in blends] == [18, 1, 0]


def test_component_sum_within_rounding(spark, sf01):
    df = r.component_sum(spark, sf01)
    bad = df.filter(
        (F.col("count") > F.col("casual") + F.col("registered"))
        | (F.col("count") < F.col("casual") + F.col("registered") - 2)
    )
    assert bad.count() == 0
    latest = duck(sf01, d.RENTAL_HOURS_LATEST_SQL)
    expected = latest.dropna(subset=["casual", "registered"])
    assert df.count() == len(expected)


def test_latest_ignores_input_order(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/rental_hours.parquet")
    shuffled = feed.orderBy(F.rand(7)).repartition(5)
    a = d.latest_rows(feed).select("station_id", "datetime", "loaded_at")
    b = d.latest_rows(shuffled).select("station_id", "datetime", "loaded_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_season_lookup_is_broadcast(spark, sf01):
    plan = d.demand_scoring_features(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
