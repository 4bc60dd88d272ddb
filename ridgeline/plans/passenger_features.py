"""Passenger feature tables, outcome reports and metric checks of the survival job."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ridgeline.functions.passenger import age_band, cabin_flag, class_sex, family_size, title
from ridgeline.operators.encode import as_array, category_frequencies, encoding_stages, slot_cardinality
from ridgeline.operators.evaluate import accuracy, area_under_roc, weighted_f1
from ridgeline.operators.group_stats import outcome_rate, profile_columns
from ridgeline.operators.impute import fill_mean, fit_mean_filler
from ridgeline.session import new_output_dir
from ridgeline.sources.csv import read_csv, write_single_csv
from ridgeline.sources.tables import PASSENGERS_SCHEMA, passengers, passengers_scoring

#: Categorical inputs of the classifier, one-hot encoded in this order.
CATEGORICAL = ["Pclass", "Sex", "Cabin", "Title", "PclassSex", "IsChild"]
#: Numeric inputs of the classifier, after the one-hot blocks.
NUMERIC = ["Age", "SibSp", "Parch", "Fare", "FamilySize"]
NUMERIC_MANIFEST_COLUMNS = ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
#: Port of embarkation assumed when none is recorded.
DEFAULT_PORT = "S"


def with_rule_features(df: DataFrame) -> DataFrame:
    """Cabin flag, filled port, title, age band (from the current Age), family size and
    class-sex cross. ``Cabin`` and ``Embarked`` are replaced in place."""
    c = F.col
    return df.withColumns(
        {
            "Cabin": cabin_flag(c("Cabin")),
            "Embarked": F.coalesce(c("Embarked"), F.lit(DEFAULT_PORT)),
            "Title": title(c("Name"), c("Sex")),
            "IsChild": age_band(c("Age")),
            "FamilySize": family_size(c("SibSp"), c("Parch")),
            "PclassSex": class_sex(c("Pclass"), c("Sex")),
        }
    )


def fare_filled(train: DataFrame, score: DataFrame, fare_source: DataFrame):
    """Both manifests with NULL fares replaced by the mean fare of ``fare_source``."""
    model = fit_mean_filler(fare_source, "Fare")
    return fill_mean(model, train, "Fare"), fill_mean(model, score, "Fare")


# ---------------------------------------------------------------------------- queries


def passenger_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Honorific title of each training passenger."""
    df = passengers(spark, tables_dir)
    return df.select("PassengerId", title(F.col("Name"), F.col("Sex")).alias("Title"))


def age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age band of each training passenger from the given age."""
    df = passengers(spark, tables_dir)
    return df.select("PassengerId", "Age", age_band(F.col("Age")).alias("IsChild"))


def passenger_rule_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based features of the scoring manifest, NULL fares filled with its mean fare."""
    score = passengers_scoring(spark, tables_dir)
    filled = fill_mean(fit_mean_filler(score, "Fare"), score, "Fare")
    return with_rule_features(filled).select(
        "PassengerId", "Cabin", "Embarked", "Fare", "Title", "IsChild", "FamilySize", "PclassSex"
    )


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-ranked index of every categorical classifier input, fitted on training."""
    derived = with_rule_features(passengers(spark, tables_dir))
    return category_frequencies(derived, CATEGORICAL)


def known_age_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded classifier inputs of training passengers with known age and sex.

    Encoders are fitted on every training passenger (NULL values are not indexed), so a
    block has one slot fewer than its feature has values.
    """
    train, score = passengers(spark, tables_dir), passengers_scoring(spark, tables_dir)
    train, _ = fare_filled(train, score, score)
    derived = with_rule_features(train)
    encoder = Pipeline(stages=encoding_stages(CATEGORICAL, NUMERIC, handle_invalid="error"))
    model = encoder.fit(derived)
    known = derived.filter(F.col("Age").isNotNull() & F.col("Sex").isNotNull())
    return model.transform(known)


def survival_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot and numeric classifier inputs of training passengers with known age."""
    encoded = known_age_vectors(spark, tables_dir)
    return encoded.select(
        "PassengerId", as_array("features").alias("features"), "Survived"
    )


def vector_category_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which slots of the classifier input arrays hold at most ten distinct values."""
    return slot_cardinality(survival_feature_vectors(spark, tables_dir), "features", 10)


def passenger_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum of each numeric column."""
    return profile_columns(passengers(spark, tables_dir), NUMERIC_MANIFEST_COLUMNS)


def survival_rate_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = passengers(spark, tables_dir).withColumn("Title", title(F.col("Name"), F.col("Sex")))
    return outcome_rate(df, "Title")


def survival_rate_by_class_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = passengers(spark, tables_dir).withColumn(
        "PclassSex", class_sex(F.col("Pclass"), F.col("Sex"))
    )
    return outcome_rate(df, "PclassSex")


def age_band_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rate and mean fare per age band, before any imputation."""
    df = passengers(spark, tables_dir).withColumn("IsChild", age_band(F.col("Age")))
    return df.groupBy("IsChild").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count(F.when(F.col("Survived") == 1, True)).alias("survivors"),
        (F.count(F.when(F.col("Survived") == 1, True)) / F.count(F.lit(1))).alias("rate"),
        F.avg("Fare").alias("mean_fare"),
    )


def _rule_prediction(df: DataFrame) -> DataFrame:
    female = F.coalesce(F.col("Sex") == "female", F.lit(False))
    return df.select(
        F.col("Survived").cast("double").alias("label"),
        F.when(female | (F.col("Pclass") == 1), 1.0).otherwise(0.0).alias("prediction"),
    )


def f1_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted F1 and accuracy of a fixed sex-or-first-class rule."""
    scored = _rule_prediction(passengers(spark, tables_dir)).persist()
    try:
        n = scored.count()
        f1 = weighted_f1(scored, "label", "prediction") if n else None
        acc = accuracy(scored, "label", "prediction") if n else None
    finally:
        scored.unpersist()
    schema = StructType(
        [StructField("rows", LongType()), StructField("f1", DoubleType()), StructField("accuracy", DoubleType())]
    )
    return spark.createDataFrame([(n, f1, acc)], schema)


def _rule_score(df: DataFrame) -> DataFrame:
    female = F.when(F.col("Sex") == "female", 2.0).otherwise(0.0)
    fare = F.coalesce(F.col("Fare"), F.lit(0.0)) / 1000
    return df.select(
        F.col("Survived").cast("double").alias("label"),
        (female + (4 - F.col("Pclass")) + fare).alias("score"),
    )


def auc_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of a fixed passenger score."""
    scored = _rule_score(passengers(spark, tables_dir)).persist()
    try:
        n = scored.count()
        auc = area_under_roc(scored, "label", "score", num_bins=0) if n else None
    finally:
        scored.unpersist()
    schema = StructType([StructField("rows", LongType()), StructField("auc", DoubleType())])
    return spark.createDataFrame([(n, auc)], schema)


def passenger_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the training manifest as one headed CSV file in a new folder and read it
    back with the declared column types."""
    path = new_output_dir(spark, "passengers_csv")
    write_single_csv(passengers(spark, tables_dir), path)
    return read_csv(spark, path, PASSENGERS_SCHEMA)


# ------------------------------------------------------------------ reference SQL

TITLE_SQL = """CASE WHEN Name IS NULL THEN NULL ELSE COALESCE(
    CASE trim(regexp_extract(Name, '.*,(.*?)\\.', 1))
      WHEN 'Mrs' THEN 'Mrs' WHEN 'Lady' THEN 'Mrs' WHEN 'Mme' THEN 'Mrs'
      WHEN 'Ms' THEN 'Ms' WHEN 'Miss' THEN 'Miss' WHEN 'Mlle' THEN 'Miss'
      WHEN 'Master' THEN 'Master' WHEN 'Rev' THEN 'Rev' WHEN 'Don' THEN 'Mr'
      WHEN 'Sir' THEN 'Sir' WHEN 'Dr' THEN 'Dr' WHEN 'Col' THEN 'Col'
      WHEN 'Capt' THEN 'Col' WHEN 'Major' THEN 'Col' END,
    CASE WHEN Sex = 'male' THEN 'Mr' ELSE 'Mrs' END) END"""

AGE_BAND_SQL = """CASE WHEN Age IS NULL OR isnan(Age) THEN NULL
  WHEN trunc(Age) <= 12 THEN 'child' WHEN trunc(Age) <= 30 THEN 'adult'
  WHEN trunc(Age) <= 60 THEN 'senior' ELSE 'aged' END"""

PASSENGER_TITLES_SQL = f"SELECT PassengerId, {TITLE_SQL} AS Title FROM passengers"

AGE_BANDS_SQL = f"SELECT PassengerId, Age, {AGE_BAND_SQL} AS IsChild FROM passengers"

PASSENGER_RULE_FEATURES_SQL = f"""
SELECT PassengerId,
  CASE WHEN Cabin IS NULL THEN 'NO' ELSE 'YES' END AS Cabin,
  COALESCE(Embarked, 'S') AS Embarked,
  COALESCE(Fare, (SELECT AVG(Fare) FROM passengers_scoring)) AS Fare,
  {TITLE_SQL} AS Title, {AGE_BAND_SQL} AS IsChild,
  CAST(SibSp + Parch AS INTEGER) AS FamilySize,
  CAST(Pclass AS VARCHAR) || Sex AS PclassSex
FROM passengers_scoring"""

_DERIVED_SQL = f"""(SELECT CAST(Pclass AS VARCHAR) AS Pclass, Sex,
  CASE WHEN Cabin IS NULL THEN 'NO' ELSE 'YES' END AS Cabin, {TITLE_SQL} AS Title,
  CAST(Pclass AS VARCHAR) || Sex AS PclassSex, {AGE_BAND_SQL} AS IsChild
FROM passengers)"""

CATEGORY_INDEX_SQL = f"""
WITH long AS (
  UNPIVOT {_DERIVED_SQL} ON Pclass, Sex, Cabin, Title, PclassSex, IsChild
  INTO NAME feature VALUE value
), counts AS (
  SELECT feature, value, CAST(COUNT(*) AS BIGINT) AS frequency FROM long
  WHERE value IS NOT NULL GROUP BY feature, value
)
SELECT feature, value, frequency,
  CAST(row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, value) - 1 AS INTEGER)
    AS index
FROM counts"""

PASSENGER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CAST(COUNT("{c}") AS BIGINT) AS n,
  AVG(CAST("{c}" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("{c}" AS DOUBLE)) AS stddev,
  MIN(CAST("{c}" AS DOUBLE)) AS min, MAX(CAST("{c}" AS DOUBLE)) AS max FROM passengers"""
    for c in NUMERIC_MANIFEST_COLUMNS
)

SURVIVAL_RATE_BY_TITLE_SQL = f"""
SELECT {TITLE_SQL} AS Title, CAST(COUNT(*) AS BIGINT) AS passengers,
  CAST(COUNT(*) FILTER (WHERE Survived = 1) AS BIGINT) AS survivors,
  COUNT(*) FILTER (WHERE Survived = 1) / COUNT(*) AS rate
FROM passengers GROUP BY 1"""

SURVIVAL_RATE_BY_CLASS_SEX_SQL = """
SELECT CAST(Pclass AS VARCHAR) || Sex AS PclassSex, CAST(COUNT(*) AS BIGINT) AS passengers,
  CAST(COUNT(*) FILTER (WHERE Survived = 1) AS BIGINT) AS survivors,
  COUNT(*) FILTER (WHERE Survived = 1) / COUNT(*) AS rate
FROM passengers GROUP BY 1"""

AGE_BAND_SURVIVAL_SQL = f"""
SELECT {AGE_BAND_SQL} AS IsChild, CAST(COUNT(*) AS BIGINT) AS passengers,
  CAST(COUNT(*) FILTER (WHERE Survived = 1) AS BIGINT) AS survivors,
  COUNT(*) FILTER (WHERE Survived = 1) / COUNT(*) AS rate, AVG(Fare) AS mean_fare
FROM passengers GROUP BY 1"""

F1_EVALUATION_SQL = """
WITH p AS (
  SELECT Survived AS y,
    CASE WHEN COALESCE(Sex = 'female', false) OR Pclass = 1 THEN 1 ELSE 0 END AS yhat
  FROM passengers
), per_class AS (
  SELECT c,
    (SELECT COUNT(*) FROM p WHERE y = c) AS support,
    (SELECT COUNT(*) FROM p WHERE yhat = c AND y = c) AS tp,
    (SELECT COUNT(*) FROM p WHERE yhat = c) AS predicted
  FROM (VALUES (0), (1)) t(c)
), f AS (
  SELECT support,
    CASE WHEN predicted = 0 OR support = 0 OR tp = 0 THEN 0.0
      ELSE 2.0 * (tp / predicted) * (tp / support) / ((tp / predicted) + (tp / support))
    END AS f1
  FROM per_class
)
SELECT CAST((SELECT COUNT(*) FROM p) AS BIGINT) AS rows,
  (SELECT SUM(support * f1) FROM f) / (SELECT COUNT(*) FROM p) AS f1,
  (SELECT COUNT(*) FILTER (WHERE y = yhat) FROM p) / (SELECT COUNT(*) FROM p) AS accuracy"""

AUC_EVALUATION_SQL = """
WITH s AS (
  SELECT Survived AS y,
    CASE WHEN Sex = 'female' THEN 2.0 ELSE 0.0 END + (4 - Pclass) + COALESCE(Fare, 0.0) / 1000
      AS score
  FROM passengers
), ranked AS (SELECT y, rank() OVER (ORDER BY score) AS lo,
    COUNT(*) OVER (PARTITION BY score) AS ties FROM s)
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
  (SUM(CASE WHEN y = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END)
    - COUNT(*) FILTER (WHERE y = 1) * (COUNT(*) FILTER (WHERE y = 1) + 1) / 2.0)
  / (COUNT(*) FILTER (WHERE y = 1) * COUNT(*) FILTER (WHERE y = 0)) AS auc
FROM ranked"""

PASSENGER_CSV_ROUND_TRIP_SQL = "SELECT * FROM passengers"


def _one_hot_block_sql(feature: str) -> str:
    """k - 1 slots for a feature with k indexed values: 1.0 at the row's index."""
    return (
        f"list_transform(range(k.{feature} - 1), "
        f"lambda s: CASE WHEN i_{feature}.index = s THEN 1.0 ELSE 0.0 END)"
    )


SURVIVAL_FEATURE_VECTORS_SQL = f"""
WITH idx AS ({CATEGORY_INDEX_SQL}),
k AS (
  SELECT {", ".join(f"COUNT(*) FILTER (WHERE feature = '{c}') AS {c}" for c in CATEGORICAL)}
  FROM idx
),
derived AS (
  SELECT PassengerId, Survived, CAST(Pclass AS VARCHAR) AS Pclass, Sex,
    CASE WHEN Cabin IS NULL THEN 'NO' ELSE 'YES' END AS Cabin, {TITLE_SQL} AS Title,
    CAST(Pclass AS VARCHAR) || Sex AS PclassSex, {AGE_BAND_SQL} AS IsChild,
    CAST(Age AS DOUBLE) AS Age, CAST(SibSp AS DOUBLE) AS SibSp, CAST(Parch AS DOUBLE) AS Parch,
    CAST(COALESCE(Fare, (SELECT AVG(Fare) FROM passengers_scoring)) AS DOUBLE) AS Fare,
    CAST(SibSp + Parch AS DOUBLE) AS FamilySize
  FROM passengers
  WHERE Age IS NOT NULL AND Sex IS NOT NULL
)
SELECT d.PassengerId,
  CAST({" || ".join(_one_hot_block_sql(c) for c in CATEGORICAL)}
    || [d.Age, d.SibSp, d.Parch, d.Fare, d.FamilySize] AS DOUBLE[]) AS features,
  d.Survived
FROM derived d CROSS JOIN k
{chr(10).join(f"JOIN idx i_{c} ON i_{c}.feature = '{c}' AND i_{c}.value = d.{c}" for c in CATEGORICAL)}"""

VECTOR_CATEGORY_SLOTS_SQL = f"""
WITH cells AS (
  SELECT generate_subscripts(features, 1) - 1 AS slot, unnest(features) AS value
  FROM ({SURVIVAL_FEATURE_VECTORS_SQL})
)
SELECT CAST(slot AS INTEGER) AS slot, CAST(COUNT(DISTINCT value) AS BIGINT) AS distinct_values,
  COUNT(DISTINCT value) <= 10 AS categorical
FROM cells GROUP BY slot"""
