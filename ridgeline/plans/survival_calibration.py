"""Turn the survival classifier's scores into probabilities that match observed survival.

Every training passenger is scored by a forest that never saw them, and an isotonic regression
translates scores into the share that survived. For a training passenger the regression, too, is
fitted without their fold.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.tuning import FOLD_COL, fold_of
from ridgeline.plans.survival_models import (
    FOLDS,
    KEY,
    LABEL,
    PARALLELISM,
    Prepared,
    fit_once,
    forest_learner,
    forest_search,
    prepare_tables,
)
from ridgeline.session import new_output_dir, run_concurrently


def _raw(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def held_out_scores(prepared: Prepared, params: dict[str, object]) -> DataFrame:
    """Training passengers (PassengerId, Survived, fold) with ``raw`` from a forest fitted on the
    other folds."""
    train = prepared.train.withColumn(FOLD_COL, fold_of([KEY], FOLDS))
    fold = F.col(FOLD_COL)

    def scored(i: int):
        def run() -> DataFrame:
            model = fit_once(train.where(fold != i), forest_learner().copy().setParams(**params))
            return _raw(model, train.where(fold == i)).select(KEY, LABEL, FOLD_COL, "raw")
        return run

    parts = run_concurrently([scored(i) for i in range(FOLDS)], PARALLELISM)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fit_calibration(scores: DataFrame) -> IsotonicRegressionModel:
    """Rising relation between ``raw`` and the share that survived; equal scores are one point."""
    points = scores.groupBy("raw").agg(F.avg(LABEL).alias("share"), F.count("*").cast("double").alias("n"))
    return IsotonicRegression(
        featuresCol="raw", labelCol="share", weightCol="n", predictionCol="calibrated"
    ).fit(points)


def calibrate_held_out(scores: DataFrame) -> DataFrame:
    """Add ``calibrated`` to scores with a fold, each fold by a relation learnt from the others."""
    fold = F.col(FOLD_COL)
    fits = run_concurrently(
        [(lambda i=i: fit_calibration(scores.where(fold != i))) for i in range(FOLDS)], PARALLELISM
    )
    parts = [model.transform(scores.where(fold == i)) for i, model in enumerate(fits)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reliability(calibrated: DataFrame) -> DataFrame:
    """Number, mean probability and share that survived per tenth of the scale, for raw and calibrated."""
    both = calibrated.select(LABEL, F.inline(F.array(*[
        F.struct(F.lit(c).alias("score"), F.col(c).alias("probability")) for c in ("raw", "calibrated")
    ])))
    tenth = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return both.groupBy("score", tenth.alias("tenth")).agg(
        F.count("*").alias("passengers"), F.avg("probability").alias("mean_probability"), F.avg(LABEL).alias("survived")
    )


def run_calibration(prepared: Prepared, reliability_dir: str) -> DataFrame:
    """Calibrate both manifests and write the training passengers' reliability table as Parquet.

    Returns split, PassengerId, raw and calibrated.
    """
    best = forest_search(prepared)
    scores = held_out_scores(prepared, best.best_params).persist()
    train = calibrate_held_out(scores)
    reliability(train).coalesce(1).write.mode("errorifexists").parquet(reliability_dir)
    score = fit_calibration(scores).transform(_raw(best.model, prepared.score))
    columns = [KEY, "raw", "calibrated"]
    return train.select(F.lit("train").alias("split"), *columns).unionByName(
        score.select(F.lit("score").alias("split"), *columns)
    )


def survival_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and calibrated probability of survival of every passenger of both manifests."""
    return run_calibration(prepare_tables(spark, tables_dir), new_output_dir(spark, "survival_reliability"))
