"""Checks of what the models are fed: drift between the tables, and doubtful calendar flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators.group_stats import running_sums
from ridgeline.plans.demand_features import latest_rows
from ridgeline.plans.passenger_features import CATEGORICAL, with_rule_features
from ridgeline.session import enable_checkpoints
from ridgeline.sources.tables import (
    passengers,
    passengers_scoring,
    rental_hours,
    rental_hours_scoring,
)

RENTAL_INPUTS = ["season", "holiday", "workingday", "weather", "temp", "atemp", "humidity", "windspeed"]
PASSENGER_NUMBERS = ["Age", "SibSp", "Parch", "Fare"]


def _values(df: DataFrame, numbers: list[str], texts: list[str], is_train: bool) -> DataFrame:
    """One row per input row and feature, with the value as ``number`` or ``text``."""
    def value(name: str, number: Column, text: Column) -> Column:
        return F.struct(
            F.lit(name).alias("feature"), number.cast("double").alias("number"),
            text.cast("string").alias("text"),
        )

    none = F.lit(None)
    cells = [value(c, F.col(c), none) for c in numbers] + [value(c, none, F.col(c)) for c in texts]
    return df.select(F.inline(F.array(*cells)), F.lit(is_train).alias("is_train"))


def drift(train: DataFrame, score: DataFrame, numbers: list[str], texts: list[str] = ()) -> DataFrame:
    """How each feature differs between two tables, one row per feature.

    ``train_null`` and ``score_null`` are the shares of NULLs. ``unseen`` is the share of
    scoring values that training lacks. ``distance`` is the Kolmogorov-Smirnov distance of
    numbers and the total variation distance of texts. The last two ignore NULLs and are NULL
    if either table has nothing else.

    Rows are counted per distinct value first; everything else works on these counts, which are
    stored once.
    """
    enable_checkpoints(train.sparkSession)
    counts = (
        _values(train, numbers, texts, True).unionByName(_values(score, numbers, texts, False))
        .groupBy("feature", "number", "text")
        .agg(F.count_if("is_train").alias("train"), F.count_if(~F.col("is_train")).alias("score"))
        .withColumn("known", F.col("number").isNotNull() | F.col("text").isNotNull())
        .checkpoint()
    )

    def known(table: str) -> Column:
        return F.sum(F.when(F.col("known"), F.col(table)).otherwise(0))

    totals = counts.groupBy("feature").agg(
        *[known(t).alias(f"all_{t}") for t in ("train", "score")],
        *[F.try_divide(F.sum(t) - known(t), F.sum(t)).alias(f"{t}_null") for t in ("train", "score")],
    )

    def gap(suffix: str) -> Column:
        shares = [F.try_divide(f"{t}{suffix}", f"all_{t}") for t in ("train", "score")]
        return F.abs(shares[0] - shares[1])

    def compared(values: DataFrame, distance: Column) -> DataFrame:
        new = F.sum(F.when(F.col("train") == 0, F.col("score")).otherwise(0))
        return values.join(totals, "feature").where("all_train > 0").groupBy("feature").agg(
            F.try_divide(new, F.first("all_score")).alias("unseen"), distance.alias("distance")
        )

    ordered = running_sums(counts.where("number IS NOT NULL"), "feature", "number", ["train", "score"])
    measures = compared(ordered, F.max(gap("_upto"))).unionByName(
        compared(counts.where("text IS NOT NULL"), F.sum(gap("")) / 2)
    )
    return totals.join(measures, "feature", "left").select(
        "feature", "train_null", "score_null", "unseen", "distance"
    )


def input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of every model input between the training and scoring tables of both recipes."""
    rentals = drift(rental_hours(spark, tables_dir), rental_hours_scoring(spark, tables_dir), RENTAL_INPUTS)
    people = drift(
        with_rule_features(passengers(spark, tables_dir)),
        with_rule_features(passengers_scoring(spark, tables_dir)),
        PASSENGER_NUMBERS, CATEGORICAL,
    )
    return rentals.select(F.lit("rentals").alias("dataset"), "*").unionByName(
        people.select(F.lit("passengers").alias("dataset"), "*")
    )


def calendar_flag_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates whose hourly rentals look more like those of the other working-day flag.

    Candidates for the calendar override rules. A profile is the share of rentals in each
    hour; its distance to the typical profile of a flag is half the sum of differences.
    """
    counted = latest_rows(rental_hours(spark, tables_dir)).where(F.col("count").isNotNull())
    in_hour = [F.sum(F.when(F.hour("datetime") == h, F.col("count")).otherwise(0)) for h in range(24)]
    dates = counted.groupBy(F.date_format("datetime", "yyyy-MM-dd").alias("date"), "workingday").agg(
        F.sum("count").alias("rentals"), F.array(*in_hour).alias("hours")
    )
    hours = dates.select("date", "workingday", "rentals", F.posexplode("hours").alias("hour", "n"))
    whole_day = Window.partitionBy()  # over the 24 hours

    def typical(flag: int) -> Column:
        return F.sum(F.when(F.col("workingday") == flag, F.col("n")))

    shares = hours.groupBy("hour").agg(typical(1).alias("working"), typical(0).alias("free")).select(
        "hour", *[F.try_divide(c, F.sum(c).over(whole_day)).alias(c) for c in ("working", "free")]
    )
    share = F.try_divide("n", "rentals")

    def distance(flag: str) -> Column:
        return (F.sum(F.abs(share - F.col(flag))) / 2).alias(f"{flag}_distance")

    own_less_other = F.when(F.col("workingday") == 1, 1).otherwise(-1) * (
        F.col("working_distance") - F.col("free_distance")
    )
    return (
        hours.join(shares, "hour").groupBy("date", "workingday", "rentals")
        .agg(distance("working"), distance("free"))
        .withColumn("suspect", F.coalesce(own_less_other > 1e-9, F.lit(False)))
        .select("date", "workingday", "rentals", "working_distance", "free_distance", "suspect")
    )


# ------------------------------------------------------------------ reference SQL

CALENDAR_FLAG_CHECK_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, datetime ORDER BY loaded_at DESC) AS rn
    FROM rental_hours) WHERE rn = 1 AND count IS NOT NULL
), by_hour AS (
  SELECT strftime(datetime, '%Y-%m-%d') AS date, workingday, hour(datetime) AS hour, SUM(count) AS n
  FROM latest GROUP BY ALL
), dates AS (SELECT date, workingday, SUM(n) AS rentals FROM by_hour GROUP BY ALL),
typical AS (
  SELECT h.hour,
    SUM(n) FILTER (workingday = 1) / NULLIF((SELECT SUM(n) FROM by_hour WHERE workingday = 1), 0) AS working,
    SUM(n) FILTER (workingday = 0) / NULLIF((SELECT SUM(n) FROM by_hour WHERE workingday = 0), 0) AS free
  FROM range(24) h(hour) LEFT JOIN by_hour b ON b.hour = h.hour GROUP BY h.hour
), compared AS (
  SELECT d.date, d.workingday, CAST(d.rentals AS BIGINT) AS rentals,
    CASE WHEN d.rentals > 0 THEN SUM(ABS(COALESCE(b.n, 0) / d.rentals - COALESCE(t.working, 0))) / 2 END AS w,
    CASE WHEN d.rentals > 0 THEN SUM(ABS(COALESCE(b.n, 0) / d.rentals - COALESCE(t.free, 0))) / 2 END AS f
  FROM dates d CROSS JOIN typical t
  LEFT JOIN by_hour b ON b.date = d.date AND b.workingday = d.workingday AND b.hour = t.hour
  GROUP BY d.date, d.workingday, d.rentals
)
SELECT date, workingday, rentals, w AS working_distance, f AS free_distance,
  COALESCE(CASE WHEN workingday = 1 THEN w - f ELSE f - w END > 1e-9, false) AS suspect
FROM compared"""
