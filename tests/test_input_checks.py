"""Input drift, calendar flags, travelling groups and the assembly of stored predictions."""

from __future__ import annotations

import csv
import glob
import math
import os
import random
from bisect import bisect_right

import pytest

from conftest import assert_same_rows, duck
from ridgeline.plans import input_checks, travel_groups
from ridgeline.plans.forecast_assembly import write_assembled_forecast


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (input_checks.calendar_flag_check, input_checks.CALENDAR_FLAG_CHECK_SQL),
    (travel_groups.travel_group_features, travel_groups.TRAVEL_GROUP_FEATURES_SQL),
], ids=["calendar_flag_check", "travel_group_features"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables_dir), duck(tables_dir, sql))


def test_drift_by_hand(spark):
    schema = "x int, empty double, kind string"
    train = spark.createDataFrame([(1, None, "a"), (2, None, "a"), (3, None, "b"), (None, 1.0, None)], schema)
    score = spark.createDataFrame([(3, None, "b"), (4, None, "c")], schema)
    got = {r["feature"]: tuple(r)[1:] for r in input_checks.drift(train, score, ["x", "empty"], ["kind"]).collect()}
    assert got["x"] == pytest.approx((0.25, 0.0, 0.5, 2 / 3))
    assert got["empty"] == (0.75, 1.0, None, None)
    assert got["kind"] == pytest.approx((0.25, 0.0, 0.5, (2 / 3 + 1 / 6 + 1 / 2) / 2))


def test_drift_of_many_values_matches_a_full_comparison(spark):
    rng = random.Random(5)
    old = [round(rng.gauss(0, 40), 1) for _ in range(6000)] + [math.nan] * 3
    new = [round(rng.gauss(9, 50), 1) for _ in range(4000)] + [math.inf, -math.inf]
    tables = [spark.createDataFrame([(v,) for v in values], "x double") for values in (old, new)]
    got = input_checks.drift(*tables, ["x"]).first()
    ranks = [sorted(math.inf if math.isnan(v) else v for v in values) for values in (old, new)]
    shares = [[bisect_right(r, v) / len(r) for v in {*old, *new} if v < math.inf] for r in ranks]
    assert got["distance"] == pytest.approx(max(abs(a - b) for a, b in zip(*shares)))
    assert got["unseen"] == pytest.approx(sum(v not in set(old) for v in new) / len(new))


def test_drift_covers_every_input(spark, odd):
    got = input_checks.input_drift(spark, odd).toPandas()
    assert len(got) == 18 and not got.duplicated(["dataset", "feature"]).any()
    assert got[["train_null", "score_null", "unseen", "distance"]].stack().between(0, 1).all()


def test_stored_predictions_join_on_station_and_time(spark, scratch):
    # Made-up predictions: all stations share their timestamps, and one table lacks a row.
    def stored(count: int, stations: int):
        rows = [(s, f"2012-01-01 {h:02}:00:00", math.log(count + 1.5)) for s in range(stations) for h in range(24)]
        return spark.createDataFrame(rows, "station_id long, datetime string, prediction double").selectExpr(
            "station_id", "cast(datetime as timestamp_ntz) as datetime", "prediction")

    tables = {("forest", "casual"): stored(3, 20), ("forest", "registered"): stored(10, 20),
              ("boosted", "casual"): stored(10, 20), ("boosted", "registered"): stored(13, 19)}
    out = os.path.join(scratch, "assembled")
    write_assembled_forecast(tables, out, files=3)
    parts = [list(csv.reader(open(f))) for f in sorted(glob.glob(f"{out}/*.csv"))]
    assert len(parts) == 3
    assert all(p[0] == ["datetime", "station_id", "forest", "boosted", "count"] for p in parts)
    rows = [(r[0], int(r[1]), *r[2:]) for p in parts for r in p[1:]]
    assert len(rows) == 19 * 24 and rows == sorted(rows)
    assert {r[2:] for r in rows} == {("13", "23", "21")}
    with pytest.raises(Exception, match="exist"):
        write_assembled_forecast(tables, out)
