"""Groups of stations with alike daily rental profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.plans.demand_features import rental_hours_latest
from ridgeline.session import cache_for_training, run_concurrently

GROUP_COUNTS = range(2, 9)


def station_profiles(feed: DataFrame) -> DataFrame:
    """Share of each station's rentals in each hour of the day, for stations that have any."""
    hour = F.hour("datetime")
    total = F.sum("count")
    shares = F.array(*[F.coalesce(F.sum(F.when(hour == h, F.col("count"))), F.lit(0)) / total for h in range(24)])
    return feed.groupBy("station_id").agg(total.alias("rentals"), F.when(total > 0, shares).alias("profile")).where(
        "rentals > 0"
    ).select("station_id", "profile")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def silhouettes(grouped: DataFrame) -> DataFrame:
    """``grouped`` (station_id, profile, group) with ``silhouette``: how much nearer a profile is to
    its own group's others than to the next group, from -1 to 1; 0 where it has no others.

    Mean squared distances follow from each group's sums, so no pairs of stations are formed.
    """
    sums = grouped.groupBy("group").agg(
        F.count("*").alias("n"), F.sum(_dot(F.col("profile"), F.col("profile"))).alias("squares"),
        F.array(*[F.sum(F.get("profile", F.lit(h))) for h in range(24)]).alias("total"),
    )
    # One row a group, eight at most.
    groups = sums.agg(F.collect_list(F.struct("group", "n", "squares", "total")).alias("groups"))
    own_square = _dot(F.col("profile"), F.col("profile"))

    def distance(g: Column) -> Column:
        """Sum of the squared distances to a group's stations, over the number of others in it."""
        others = g["n"] - (g["group"] == F.col("group")).cast("int")
        total = g["n"] * own_square + g["squares"] - 2 * _dot(F.col("profile"), g["total"])
        return F.greatest(F.lit(0.0), total) / others

    rows = grouped.join(F.broadcast(groups), how="left").withColumn(
        "own", F.filter("groups", lambda g: g["group"] == F.col("group"))[0]
    )
    others = F.transform(F.filter("groups", lambda g: g["group"] != F.col("group")), distance)
    rows = rows.withColumns({"b": F.array_min(others), "a": F.when(F.col("own.n") > 1, distance(F.col("own")))})
    value = (F.col("b") - F.col("a")) / F.greatest("a", "b")
    return rows.select(
        "station_id", "profile", "group", F.when(F.greatest("a", "b") > 0, F.coalesce(value, F.lit(0.0))).otherwise(0.0).alias("silhouette")
    )


def group_profiles(profiles: DataFrame, counts: range = GROUP_COUNTS, seed: int = 3) -> DataFrame:
    """The k-means groups of ``profiles`` for the number of groups with the best mean silhouette.

    Returns station_id, station_group (numbered from 1 by falling size, ties by smallest station_id)
    and silhouette. Equal profiles share a group; if all are equal there is one.
    """
    spark = profiles.sparkSession
    # Every step of every fit passes over the profiles, so they lie in few partitions.
    kept = cache_for_training(profiles)
    data = kept.withColumn("features", array_to_vector("profile"))
    try:
        distinct = data.select("profile").distinct().limit(max(counts)).count()

        def grouped(k: int):
            def run() -> tuple[float, DataFrame]:
                assigned = data.withColumn("group", F.lit(0))
                if k > 1:
                    # Without tolerance the centres settle, so that every group keeps its own stations.
                    learner = KMeans(k=k, seed=seed, tol=0.0, maxIter=200, predictionCol="group", initSteps=5)
                    assigned = learner.fit(data).transform(data)
                scored = silhouettes(assigned.select("station_id", "profile", "group")).persist()
                return scored.agg(F.avg("silhouette")).first()[0], scored
            return run

        tasks = [grouped(k) for k in counts if k <= distinct] or ([grouped(1)] if distinct else [])
        results = run_concurrently(tasks)
        if not results:
            return spark.createDataFrame([], "station_id bigint, station_group int, silhouette double")
        best = max(results, key=lambda r: r[0])[1]
        for _, scored in results:
            if scored is not best:
                scored.unpersist()
        sizes = best.groupBy("group").agg(F.count("*").alias("size"), F.min("station_id").alias("least"))
        numbers = sizes.withColumn("station_group", F.row_number().over(Window.orderBy(F.desc("size"), "least")))
        return best.join(F.broadcast(numbers), "group").select("station_id", "station_group", "silhouette")
    finally:
        kept.unpersist()


def station_profile_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations grouped by the shape of their day, to see where one demand model does not fit all."""
    return group_profiles(station_profiles(rental_hours_latest(spark, tables_dir)))
