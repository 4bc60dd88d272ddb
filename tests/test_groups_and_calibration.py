"""Station groups against their definition, and calibrated survival against what happened."""

from __future__ import annotations

import os

import numpy as np
import pytest

from ridgeline.plans import station_groups as sg


def by_definition(profiles: np.ndarray, groups: np.ndarray) -> np.ndarray:
    distance = ((profiles[:, None] - profiles) ** 2).sum(axis=2)
    out = np.zeros(len(groups))
    for i, own in enumerate(groups):
        mates = (groups == own) & (np.arange(len(groups)) != i)
        if mates.any() and len(set(groups)) > 1:
            a = distance[i, mates].mean()
            b = min(distance[i, groups == g].mean() for g in set(groups) - {own})
            out[i] = (b - a) / max(a, b)
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_groups_are_stable_and_silhouettes_right(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    profiles = {r["station_id"]: r["profile"] for r in sg.station_profiles(sg.rental_hours_latest(spark, tables_dir)).collect()}
    got = sg.station_profile_groups(spark, tables_dir).toPandas().sort_values("station_id")
    assert got["station_id"].tolist() == sorted(profiles)
    x, groups = np.array([profiles[s] for s in got["station_id"]]), got["station_group"].to_numpy()
    assert np.allclose(x.sum(axis=1), 1)
    centres = np.stack([x[groups == g].mean(axis=0) for g in range(1, groups.max() + 1)])
    distance = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (distance[np.arange(len(x)), groups - 1] <= distance.min(axis=1) + 1e-9).all()
    assert np.allclose(got["silhouette"], by_definition(x, groups), atol=1e-9)
    sizes = np.bincount(groups)[1:]
    assert 2 <= len(sizes) <= 8 and (np.diff(sizes) <= 0).all()


def test_fits_pass_over_few_partitions(spark):
    # Made-up profiles: 60 stations with a peak at one of three hours, dealt over 50 partitions.
    rows = [(i, [0.5 if h == i % 3 * 8 else 0.5 / 23 + i * h * 1e-6 for h in range(24)]) for i in range(60)]
    profiles = spark.createDataFrame(rows, "station_id bigint, profile array<double>").repartition(50)
    context = spark.sparkContext
    context.setJobGroup("station-groups", "fits of station groups")
    try:
        assert sg.group_profiles(profiles).select("station_group").distinct().count() == 3
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    told = context.statusTracker()
    stages = {s for j in told.getJobIdsForGroup("station-groups") for s in told.getJobInfo(j).stageIds}
    wide = [s for s in stages if (info := told.getStageInfo(s)) and info.numCompletedTasks >= 50]
    assert len(stages) > 20 and len(wide) <= 3


def test_groups_of_equal_and_few_profiles(spark):
    # Made-up stations: one kind of day, then two kinds, then none at all.
    day, night = [1 / 24] * 24, [1.0] + [0.0] * 23
    def groups(rows):
        table = spark.createDataFrame(list(enumerate(rows)), "station_id long, profile array<double>")
        return {r["station_id"]: (r["station_group"], r["silhouette"]) for r in sg.group_profiles(table).collect()}
    assert groups([day] * 3) == {0: (1, 0.0), 1: (1, 0.0), 2: (1, 0.0)}
    assert groups([night, day, day]) == {0: (2, 0.0), 1: (1, 1.0), 2: (1, 1.0)}
    assert groups([]) == {}
