"""Passenger feature tables, reports and metric checks."""

from __future__ import annotations

import csv
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from ridgeline.functions.passenger import age_band, class_sex, family_size, title
from ridgeline.plans import passenger_features as p

CASES = [
    (p.passenger_titles, p.PASSENGER_TITLES_SQL),
    (p.age_bands, p.AGE_BANDS_SQL),
    (p.passenger_rule_features, p.PASSENGER_RULE_FEATURES_SQL),
    (p.category_index, p.CATEGORY_INDEX_SQL),
    (p.survival_feature_vectors, p.SURVIVAL_FEATURE_VECTORS_SQL),
    (p.vector_category_slots, p.VECTOR_CATEGORY_SLOTS_SQL),
    (p.passenger_profile, p.PASSENGER_PROFILE_SQL),
    (p.survival_rate_by_title, p.SURVIVAL_RATE_BY_TITLE_SQL),
    (p.survival_rate_by_class_sex, p.SURVIVAL_RATE_BY_CLASS_SEX_SQL),
    (p.age_band_survival, p.AGE_BAND_SURVIVAL_SQL),
    (p.f1_evaluation, p.F1_EVALUATION_SQL),
    (p.auc_evaluation, p.AUC_EVALUATION_SQL),
    (p.passenger_csv_round_trip, p.PASSENGER_CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables_dir), duck(tables_dir, sql), rel=1e-9)


def test_title_boundaries(spark):
    rows = [
        ("Doe, Mlle. A", "female"),
        ("Doe, Capt. A", "male"),
        ("Doe, Dona. A", "female"),
        ("Doe, Mr. A", "female"),
        ("Doe, Dr. A, Jr. B", "male"),
        ("Doe", "male"),
        ("Doe, mr. A", "female"),
        ("Doe, Mr. A", "Male"),
        ("Doe, Mr. A", "male "),
        ("Doe, Mr. A", None),
        ("Doe,  Master . A", "male"),
        (None, "male"),
    ]
    df = spark.createDataFrame(rows, "name string, sex string")
    got = [r[0] for r in df.select(title(F.col("name"), F.col("sex"))).collect()]
    assert got == ["Miss", "Col", "Mrs", "Mrs", "Mr", "Mr", "Mrs", "Mrs", "Mrs", "Mrs", "Master", None]


def test_age_band_and_family(spark):
    ages = [12.9, 13.0, 30.5, 31.0, 60.5, 61.0, 0.17, None]
    df = spark.createDataFrame([(a,) for a in ages], "age double")
    got = [r[0] for r in df.select(age_band(F.col("age"))).collect()]
    assert got == ["child", "adult", "adult", "senior", "senior", "aged", "child", None]
    fam = spark.createDataFrame([(0, 0, 3, "male"), (8, 2, 3, None)], "s int, p int, c int, x string")
    out = fam.select(family_size(F.col("s"), F.col("p")), class_sex(F.col("c"), F.col("x"))).collect()
    assert [tuple(r) for r in out] == [(0, "3male"), (10, None)]


def test_feature_vectors_by_brute_force(spark, sf01):
    """Rebuild the encoded arrays in pandas from the category index and compare."""
    got = p.survival_feature_vectors(spark, sf01).toPandas().set_index("PassengerId")
    index = p.category_index(spark, sf01).toPandas()
    derived = p.with_rule_features(spark.read.parquet(f"{sf01}/passengers.parquet")).toPandas()
    score_fare = pd.read_parquet(f"{sf01}/passengers_scoring.parquet")["Fare"].mean()
    known = derived[derived["Age"].notna() & derived["Sex"].notna()]
    assert len(known) == len(got)
    for _, row in known.iterrows():
        expected = []
        for feature in p.CATEGORICAL:
            values = index[index.feature == feature].sort_values("index")
            k = len(values)
            slot = int(values[values.value == str(row[feature])]["index"].iloc[0])
            expected += [1.0 if i == slot else 0.0 for i in range(k - 1)]
        fare = row["Fare"] if pd.notna(row["Fare"]) else score_fare
        expected += [row["Age"], row["SibSp"], row["Parch"], fare, row["FamilySize"]]
        actual = list(got.loc[row["PassengerId"], "features"])
        assert actual == pytest.approx(expected, rel=1e-12)
        assert got.loc[row["PassengerId"], "Survived"] == row["Survived"]


def test_auc_exact_by_pairs(spark, sf001):
    """Compare the evaluator with a direct count over all pairs on a small table."""
    got = p.auc_evaluation(spark, sf001).first()
    scored = p._rule_score(spark.read.parquet(f"{sf001}/passengers.parquet")).toPandas()
    pos = scored[scored.label == 1]["score"].tolist()
    neg = scored[scored.label == 0]["score"].tolist()
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    assert got["rows"] == len(scored)
    assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-9)
