"""Cluster stations into types, such as residential or office, by their daily usage profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.analytics.grains import aggregate_station_hours
from spokehouse.functions.clock import hour_of_day
from spokehouse.sources.scratch import materialize

HOURS_OF_DAY = range(24)


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each station's mean bike count per UTC hour of day, normalized by its peak hour.

    Stations that have no data for some hour of the day, or never had a bike, are excluded.
    """
    hourly_df = (
        aggregate_station_hours(readings)
        .groupBy("station_id", hour_of_day("data_hour").alias("hour"))
        .agg(F.avg("avg_bikes").alias("bikes"))
    )
    daily_df = hourly_df.groupBy("station_id").agg(
        F.sort_array(F.collect_list(F.struct("hour", "bikes")))["bikes"].alias("day"),
        F.max("bikes").alias("peak"),
    )
    complete_df = daily_df.filter(
        (F.size("day") == len(HOURS_OF_DAY)) & (F.col("peak") > 0)
    )
    normalized_profile = F.transform("day", lambda bikes: bikes / F.col("peak"))
    return complete_df.select("station_id", normalized_profile.alias("profile"))


def cluster_stations(
    readings: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each station's k-means ``cluster`` and its Euclidean ``distance`` to the centroid.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` seeded runs is used.
    """
    profiles_df = materialize(compute_daily_profiles(readings), "profiles")
    if profiles_df.isEmpty():
        clustered_df = profiles_df.withColumn("cluster", F.lit(0))
    else:
        features_df = profiles_df.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(
            k=num_clusters, predictionCol="cluster", maxIter=100, tol=1e-6, initSteps=3
        )
        models = [kmeans.setSeed(seed).fit(features_df) for seed in range(num_runs)]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        clustered_df = best_model.transform(features_df)

    centroids_df = clustered_df.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS_OF_DAY)).alias(
            "centre"
        )
    )
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster, regardless of input size.
    return clustered_df.join(F.broadcast(centroids_df), "cluster").select(
        "station_id", "cluster", distance.alias("distance")
    )
