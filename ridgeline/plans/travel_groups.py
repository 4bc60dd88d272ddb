"""Passengers who travel on one ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.tables import passengers, passengers_scoring


def travel_group_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, fare per person and known outcomes of the others, for every passenger's group.

    A group is everyone in both manifests with the same ticket. A passenger's own outcome is
    taken out of the group's, so the features can be used to predict it. Tickets are counted
    first and joined back, so a ticket that many share makes no large group of rows.
    """
    columns = ["PassengerId", "split", "Ticket", "Fare", "Survived"]
    train = passengers(spark, tables_dir).withColumn("split", F.lit("train"))
    score = passengers_scoring(spark, tables_dir).withColumns(
        {"split": F.lit("score"), "Survived": F.lit(None).cast("int")}
    )
    everyone = train.select(columns).unionByName(score.select(columns))
    tickets = everyone.groupBy("Ticket").agg(
        F.count("*").alias("group_size"),
        F.count("Survived").alias("known"),
        F.count_if(F.col("Survived") == 1).alias("survivors"),
    )
    own_known = F.col("Survived").isNotNull().cast("long")
    own_survived = F.coalesce((F.col("Survived") == 1).cast("long"), F.lit(0))
    return everyone.join(tickets, "Ticket").select(
        "PassengerId", "split", "group_size",
        (F.col("Fare") / F.col("group_size")).alias("fare_per_person"),
        (F.col("known") - own_known).alias("others_known"),
        (F.col("survivors") - own_survived).alias("others_survived"),
    ).withColumn("others_rate", F.try_divide("others_survived", "others_known"))


TRAVEL_GROUP_FEATURES_SQL = """
WITH everyone AS (
  SELECT PassengerId, 'train' AS split, Ticket, Fare, Survived FROM passengers
  UNION ALL SELECT PassengerId, 'score', Ticket, Fare, NULL FROM passengers_scoring
)
SELECT a.PassengerId, a.split, COUNT(*) AS group_size, ANY_VALUE(a.Fare) / COUNT(*) AS fare_per_person,
  COUNT(b.Survived) FILTER (b.PassengerId <> a.PassengerId OR b.split <> a.split) AS others_known,
  COUNT(*) FILTER (b.Survived = 1 AND (b.PassengerId <> a.PassengerId OR b.split <> a.split)) AS others_survived,
  others_survived / NULLIF(others_known, 0) AS others_rate
FROM everyone a JOIN everyone b ON a.Ticket = b.Ticket GROUP BY a.PassengerId, a.split"""
