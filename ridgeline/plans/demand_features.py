"""Feature tables of the hourly demand forecast.

Every table here is a projection of the feed plus one learned statistic, the training
rentals per season. That statistic is a tiny aggregate, computed once and broadcast behind
a row-count check, so neither feed table is shuffled to attach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.calendar import (
    HOLIDAY_RULES,
    WORKINGDAY_RULES,
    calendar_parts,
    override_dates_filter,
    override_flag,
    peak_flag,
)
from ridgeline.functions.log_scale import log_target
from ridgeline.functions.weather import ideal_flag, sticky_flag
from ridgeline.operators.dedup import latest_per_key
from ridgeline.operators.group_stats import group_total
from ridgeline.sources.tables import rental_hours, rental_hours_scoring

ROW_ID = ["station_id", "datetime", "loaded_at"]
STATION_HOUR = ["station_id", "datetime"]
CALENDAR_COLUMNS = ["month", "hour", "dow", "day", "woy", "date", "year"]
WEATHER_COLUMNS = ["weather", "temp", "atemp", "humidity", "windspeed"]
LOG_TARGETS = {"casual_log": "casual", "registered_log": "registered", "count_log": "count"}

#: Inputs of the forest models, in vector order.
FOREST_INPUTS = [
    "weather", "temp", "atemp", "windspeed", "workingday", "season",
    "holiday", "sticky", "hour", "dow", "woy", "peak",
]
#: Inputs of the boosted models, in vector order.
BOOSTED_INPUTS = [
    "weather", "temp", "atemp", "humidity", "windspeed", "holiday", "workingday",
    "season", "hour", "dow", "year", "ideal", "count_season",
]

SCORING_FEATURE_COLUMNS = [
    *ROW_ID, *WEATHER_COLUMNS, "season", "holiday", "workingday", *CALENDAR_COLUMNS,
    "count_season", "peak", "ideal", "sticky",
]
TRAINING_FEATURE_COLUMNS = [*SCORING_FEATURE_COLUMNS, *LOG_TARGETS]


def _c(name: str) -> Column:
    return F.col(name)


def with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(calendar_parts(_c("datetime")))


def with_corrected_flags(df: DataFrame) -> DataFrame:
    """Working-day and holiday flags after the calendar override rules."""
    return df.withColumns(
        {
            "workingday": override_flag(_c("workingday"), _c("datetime"), WORKINGDAY_RULES),
            "holiday": override_flag(_c("holiday"), _c("datetime"), HOLIDAY_RULES),
        }
    )


def with_demand_flags(df: DataFrame) -> DataFrame:
    """Peak, ideal and sticky flags; call after :func:`with_corrected_flags`."""
    return df.withColumns(
        {
            "peak": peak_flag(F.hour(_c("datetime")), _c("workingday")),
            "ideal": ideal_flag(_c("temp"), _c("windspeed")),
            "sticky": sticky_flag(_c("humidity"), _c("workingday")),
        }
    )


def with_log_targets(df: DataFrame) -> DataFrame:
    return df.withColumns({name: log_target(_c(src)) for name, src in LOG_TARGETS.items()})


def season_totals_of(train: DataFrame) -> DataFrame:
    """Training rentals per season: every row counts, NULL counts are skipped."""
    return group_total(train, "season", "count", "count_season")


def known_season_totals(train: DataFrame) -> DataFrame:
    """Season totals of non-NULL seasons, computed once and kept (one row per season).

    Spark knows the size of a kept table and so picks the join with it by itself.
    """
    totals = season_totals_of(train.filter(_c("season").isNotNull())).persist()
    totals.count()
    return totals


def feature_table(df: DataFrame, totals: DataFrame, columns: list[str]) -> DataFrame:
    """Calendar parts, corrected flags, derived flags and the season total of each row
    whose season has a total; other rows are dropped."""
    joined = df.join(totals, "season")
    return with_demand_flags(with_corrected_flags(with_calendar(joined))).select(*columns)


def training_features_of(train: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    totals = known_season_totals(train) if totals is None else totals
    return feature_table(with_log_targets(train), totals, TRAINING_FEATURE_COLUMNS)


def scoring_features_of(score: DataFrame, totals: DataFrame) -> DataFrame:
    return feature_table(score, totals, SCORING_FEATURE_COLUMNS)


def latest_rows(df: DataFrame) -> DataFrame:
    """The current row of each station-hour: the latest delivery wins.

    The feed is clustered by station: a station has at most one row per hour of the feed's
    fixed time span (plus re-sends), so no station can grow into a hot key, unlike a
    bike-share system. Per-station aggregates downstream then need no further shuffle.
    """
    return latest_per_key(df, STATION_HOUR, "loaded_at", cluster_by=["station_id"])


def classified_rows(latest_score: DataFrame, totals: DataFrame) -> DataFrame:
    """Scoring features of current scoring rows plus ``reason``, NULL when the forecast
    can score the row: ``season`` when the season is NULL or absent from training, else
    ``missing_input`` when a weather input is NULL."""
    marked = totals.withColumn("__known_season", F.lit(True))
    looked_up = latest_score.join(marked, "season", "left")
    reason = (
        F.when(_c("__known_season").isNull(), F.lit("season"))
        .when(
            F.greatest(*[_c(c).isNull().cast("int") for c in WEATHER_COLUMNS]) == 1,
            F.lit("missing_input"),
        )
    )
    classified = looked_up.withColumn("reason", reason).drop("__known_season")
    features = with_demand_flags(with_corrected_flags(with_calendar(classified)))
    return features.select(*SCORING_FEATURE_COLUMNS, "reason")


def forecastable_split(
    latest_score: DataFrame, totals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split current scoring rows into those the forecast can score and a quarantine that
    lists each rejected station-hour once with its reason (see :func:`classified_rows`)."""
    classified = classified_rows(latest_score, totals)
    quarantine = classified.filter(_c("reason").isNotNull()).select(*ROW_ID, "reason")
    usable = classified.filter(_c("reason").isNull()).drop("reason")
    return usable, quarantine


# ---------------------------------------------------------------------------- queries


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of every rental hour (repeats included)."""
    return with_calendar(rental_hours(spark, tables_dir)).select(*ROW_ID, *CALENDAR_COLUMNS)


def calendar_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working-day and holiday flags of every rental hour after the override rules."""
    df = with_corrected_flags(rental_hours(spark, tables_dir))
    return df.select(
        *ROW_ID,
        F.date_format(_c("datetime"), "yyyy-MM-dd").alias("date"),
        "workingday",
        "holiday",
    )


def override_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed flags before and after the override rules, per override date present in
    either feed table."""
    cols = ["datetime", "workingday", "holiday"]
    feed = rental_hours(spark, tables_dir).select(*cols).unionByName(
        rental_hours_scoring(spark, tables_dir).select(*cols)
    )
    on_override = feed.filter(
        override_dates_filter(_c("datetime"), WORKINGDAY_RULES, HOLIDAY_RULES)
    )
    per_date = on_override.groupBy(
        F.date_format(_c("datetime"), "yyyy-MM-dd").alias("date")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("workingday").alias("workingday_before"),
        F.min("holiday").alias("holiday_before"),
        F.min("datetime").alias("__day"),
    )
    return per_date.select(
        "date",
        "rows",
        "workingday_before",
        "holiday_before",
        override_flag(_c("workingday_before"), _c("__day"), WORKINGDAY_RULES).alias(
            "workingday_after"
        ),
        override_flag(_c("holiday_before"), _c("__day"), HOLIDAY_RULES).alias("holiday_after"),
    )


def demand_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak, ideal and sticky flags of every rental hour, from the corrected working day."""
    df = with_demand_flags(with_corrected_flags(rental_hours(spark, tables_dir)))
    return df.select(*ROW_ID, "workingday", "peak", "ideal", "sticky")


def log_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(1 + x) of the three rental counts of every training row."""
    return with_log_targets(rental_hours(spark, tables_dir)).select(*ROW_ID, *LOG_TARGETS)


def season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rentals per season, NULL season included as its own group."""
    return season_totals_of(rental_hours(spark, tables_dir))


def season_total_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring rows with their season's training total; unknown seasons are dropped."""
    totals = known_season_totals(rental_hours(spark, tables_dir))
    joined = rental_hours_scoring(spark, tables_dir).join(totals, "season")
    return joined.select(*ROW_ID, "season", "count_season")


def demand_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand job's full training feature table."""
    return training_features_of(rental_hours(spark, tables_dir))


def demand_scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand job's scoring feature table, with totals learned on training."""
    totals = known_season_totals(rental_hours(spark, tables_dir))
    return scoring_features_of(rental_hours_scoring(spark, tables_dir), totals)


def usable_training_rows(train_features: DataFrame) -> DataFrame:
    """Training rows with both component labels and every model input present."""
    needed = ["casual_log", "registered_log", *dict.fromkeys(FOREST_INPUTS + BOOSTED_INPUTS)]
    condition = F.lit(True)
    for name in needed:
        condition = condition & _c(name).isNotNull()
    return train_features.filter(condition)


def demand_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered numeric inputs of the forest and boosted models, with their log labels."""
    rows = usable_training_rows(training_features_of(rental_hours(spark, tables_dir)))
    return rows.select(
        *ROW_ID,
        F.array(*[_c(c).cast("double") for c in FOREST_INPUTS]).alias("forest_features"),
        F.array(*[_c(c).cast("double") for c in BOOSTED_INPUTS]).alias("boosted_features"),
        "casual_log",
        "registered_log",
    )


def rental_hours_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per station-hour: re-sends and superseded corrections removed."""
    return latest_rows(rental_hours(spark, tables_dir))


def unforecastable_scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current scoring station-hours the forecast cannot score, with the reason."""
    totals = known_season_totals(rental_hours(spark, tables_dir))
    _, quarantine = forecastable_split(
        latest_rows(rental_hours_scoring(spark, tables_dir)), totals
    )
    return quarantine


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over tables registered under their own names, stating what each query
# returns; tests compare the Spark queries with them.

WORKINGDAY_SQL = """CASE WHEN workingday IS NULL THEN NULL
  WHEN CAST(datetime AS DATE) IN (DATE '2011-04-15', DATE '2012-04-16') THEN 1
  WHEN CAST(datetime AS DATE) IN (DATE '2011-11-25', DATE '2012-11-23') THEN 0
  WHEN month(datetime) = 12 AND day(datetime) IN (24, 31) THEN 0
  ELSE workingday END"""

HOLIDAY_SQL = """CASE WHEN holiday IS NULL THEN NULL
  WHEN CAST(datetime AS DATE) IN (DATE '2011-04-15', DATE '2012-04-16') THEN 0
  WHEN CAST(datetime AS DATE) IN (DATE '2011-11-25', DATE '2012-11-23') THEN 1
  WHEN CAST(datetime AS DATE) IN (DATE '2012-05-21', DATE '2012-06-01', DATE '2012-10-30') THEN 1
  WHEN month(datetime) = 12 AND day(datetime) IN (24, 26, 31) THEN 1
  ELSE holiday END"""

CALENDAR_SQL = """CAST(month(datetime) AS INTEGER) AS month,
  CAST(hour(datetime) AS INTEGER) AS hour,
  CAST(isodow(datetime) AS INTEGER) AS dow,
  CAST(day(datetime) AS INTEGER) AS day,
  CAST(weekofyear(datetime) AS INTEGER) AS woy,
  strftime(datetime, '%Y-%m-%d') AS date,
  CAST(year(datetime) AS INTEGER) AS year"""

FLAGS_SQL = """CASE WHEN workingday IS NULL THEN NULL
    WHEN workingday = 1 THEN CASE WHEN hour(datetime) IN (8, 12, 17, 18) THEN 1 ELSE 0 END
    WHEN workingday = 0 THEN CASE WHEN hour(datetime) BETWEEN 10 AND 19 THEN 1 ELSE 0 END
    ELSE 0 END AS peak,
  CASE WHEN temp IS NULL OR windspeed IS NULL THEN NULL
    WHEN isnan(temp) OR isnan(windspeed) THEN 0
    WHEN temp > 27 AND windspeed < 30 THEN 1 ELSE 0 END AS ideal,
  CASE WHEN humidity IS NULL OR workingday IS NULL THEN NULL
    WHEN workingday = 1 AND humidity >= 60 THEN 1 ELSE 0 END AS sticky"""

CALENDAR_FEATURES_SQL = f"""
SELECT station_id, datetime, loaded_at, {CALENDAR_SQL}
FROM rental_hours"""

CALENDAR_OVERRIDES_SQL = f"""
SELECT station_id, datetime, loaded_at, strftime(datetime, '%Y-%m-%d') AS date,
  CAST({WORKINGDAY_SQL} AS INTEGER) AS workingday,
  CAST({HOLIDAY_SQL} AS INTEGER) AS holiday
FROM rental_hours"""

OVERRIDE_AUDIT_SQL = f"""
WITH feed AS (
  SELECT datetime, workingday, holiday FROM rental_hours
  UNION ALL
  SELECT datetime, workingday, holiday FROM rental_hours_scoring
), per_date AS (
  SELECT strftime(datetime, '%Y-%m-%d') AS date, COUNT(*) AS rows,
    MIN(workingday) AS workingday, MIN(holiday) AS holiday, MIN(datetime) AS datetime
  FROM feed
  WHERE CAST(datetime AS DATE) IN (DATE '2011-04-15', DATE '2012-04-16', DATE '2011-11-25',
      DATE '2012-11-23', DATE '2012-05-21', DATE '2012-06-01', DATE '2012-10-30')
    OR (month(datetime) = 12 AND day(datetime) IN (24, 26, 31))
  GROUP BY 1
)
SELECT date, CAST(rows AS BIGINT) AS rows,
  CAST(workingday AS INTEGER) AS workingday_before, CAST(holiday AS INTEGER) AS holiday_before,
  CAST({WORKINGDAY_SQL} AS INTEGER) AS workingday_after,
  CAST({HOLIDAY_SQL} AS INTEGER) AS holiday_after
FROM per_date"""

DEMAND_FLAGS_SQL = f"""
WITH corrected AS (
  SELECT station_id, datetime, loaded_at, temp, windspeed, humidity,
    CAST({WORKINGDAY_SQL} AS INTEGER) AS workingday
  FROM rental_hours
)
SELECT station_id, datetime, loaded_at, workingday,
  CAST(peak AS INTEGER) AS peak, CAST(ideal AS INTEGER) AS ideal, CAST(sticky AS INTEGER) AS sticky
FROM (SELECT *, {FLAGS_SQL} FROM corrected)"""

LOG_TARGETS_SQL = """
SELECT station_id, datetime, loaded_at,
  ln(1 + casual) AS casual_log, ln(1 + registered) AS registered_log, ln(1 + count) AS count_log
FROM rental_hours"""

SEASON_TOTALS_SQL = """
SELECT season, CAST(SUM(count) AS BIGINT) AS count_season
FROM rental_hours GROUP BY season"""

SEASON_TOTAL_LOOKUP_SQL = f"""
WITH totals AS ({SEASON_TOTALS_SQL} HAVING season IS NOT NULL)
SELECT s.station_id, s.datetime, s.loaded_at, s.season, t.count_season
FROM rental_hours_scoring s JOIN totals t ON s.season = t.season"""


def _feature_table_sql(table: str, with_logs: bool) -> str:
    logs = (
        ", ln(1 + casual) AS casual_log, ln(1 + registered) AS registered_log,"
        " ln(1 + count) AS count_log"
        if with_logs
        else ""
    )
    log_cols = ", casual_log, registered_log, count_log" if with_logs else ""
    return f"""
WITH totals AS ({SEASON_TOTALS_SQL} HAVING season IS NOT NULL),
corrected AS (
  SELECT r.station_id, r.datetime, r.loaded_at, r.weather, r.temp, r.atemp, r.humidity,
    r.windspeed, r.season,
    CAST({HOLIDAY_SQL} AS INTEGER) AS holiday,
    CAST({WORKINGDAY_SQL} AS INTEGER) AS workingday,
    {CALENDAR_SQL}, t.count_season{logs}
  FROM {table} r JOIN totals t ON r.season = t.season
)
SELECT station_id, datetime, loaded_at, weather, temp, atemp, humidity, windspeed, season,
  holiday, workingday, month, hour, dow, day, woy, date, year, count_season,
  CAST(peak AS INTEGER) AS peak, CAST(ideal AS INTEGER) AS ideal,
  CAST(sticky AS INTEGER) AS sticky{log_cols}
FROM (SELECT *, {FLAGS_SQL} FROM corrected)"""


DEMAND_TRAINING_FEATURES_SQL = _feature_table_sql("rental_hours", with_logs=True)
DEMAND_SCORING_FEATURES_SQL = _feature_table_sql("rental_hours_scoring", with_logs=False)

DEMAND_FEATURE_VECTORS_SQL = f"""
SELECT station_id, datetime, loaded_at,
  [CAST(weather AS DOUBLE), temp, atemp, windspeed, CAST(workingday AS DOUBLE),
   CAST(season AS DOUBLE), CAST(holiday AS DOUBLE), CAST(sticky AS DOUBLE),
   CAST(hour AS DOUBLE), CAST(dow AS DOUBLE), CAST(woy AS DOUBLE),
   CAST(peak AS DOUBLE)] AS forest_features,
  [CAST(weather AS DOUBLE), temp, atemp, CAST(humidity AS DOUBLE), windspeed,
   CAST(holiday AS DOUBLE), CAST(workingday AS DOUBLE), CAST(season AS DOUBLE),
   CAST(hour AS DOUBLE), CAST(dow AS DOUBLE), CAST(year AS DOUBLE), CAST(ideal AS DOUBLE),
   CAST(count_season AS DOUBLE)] AS boosted_features,
  casual_log, registered_log
FROM ({DEMAND_TRAINING_FEATURES_SQL})
WHERE casual_log IS NOT NULL AND registered_log IS NOT NULL
  AND weather IS NOT NULL AND temp IS NOT NULL AND atemp IS NOT NULL AND humidity IS NOT NULL
  AND windspeed IS NOT NULL AND workingday IS NOT NULL AND holiday IS NOT NULL
  AND sticky IS NOT NULL AND peak IS NOT NULL AND ideal IS NOT NULL
  AND count_season IS NOT NULL"""

RENTAL_HOURS_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, datetime ORDER BY loaded_at DESC) AS rn
  FROM rental_hours
) WHERE rn = 1"""

LATEST_SCORING_SQL = RENTAL_HOURS_LATEST_SQL.replace("rental_hours", "rental_hours_scoring")

UNFORECASTABLE_SCORING_ROWS_SQL = f"""
WITH seasons AS (SELECT DISTINCT season FROM rental_hours WHERE season IS NOT NULL),
latest AS ({LATEST_SCORING_SQL})
SELECT l.station_id, l.datetime, l.loaded_at,
  CASE WHEN s.season IS NULL THEN 'season' ELSE 'missing_input' END AS reason
FROM latest l LEFT JOIN seasons s ON l.season = s.season
WHERE s.season IS NULL OR l.weather IS NULL OR l.temp IS NULL OR l.atemp IS NULL
  OR l.humidity IS NULL OR l.windspeed IS NULL"""
