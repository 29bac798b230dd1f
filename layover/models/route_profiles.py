"""Cluster routes by the hourly distribution of their incidents."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.clock import hour_of, is_valid_time
from layover.functions.measures import count_incidents
from layover.operators.cleaning import ROUTE_KEY
from layover.storage.parallel import run_concurrently
from layover.storage.scratch import checkpoint

HOURS = range(24)
# k-means can waste a cluster on a single outlier, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)
# The block solver fails when there are fewer distinct profiles than clusters.
KMEANS_PARAMS = {"solver": "row", "maxIter": 100, "tol": 1e-6}


def build_hourly_profiles(road_reports: DataFrame) -> DataFrame:
    """Return each route's ``incidents`` with a valid time, 24 hourly ``shares`` and peak hour."""
    time = F.col("time_text")
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "incidents")))
    shares = F.transform(
        F.lit(list(HOURS)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0))
        / F.col("incidents"),
    )
    return (
        road_reports.filter(F.col("route").isNotNull() & is_valid_time(time))
        .groupBy(*ROUTE_KEY, hour_of(time).alias("hour"))
        .agg(count_incidents())
        .groupBy(*ROUTE_KEY)
        .agg(F.sum("incidents").alias("incidents"), by_hour.alias("by_hour"))
        .select(*ROUTE_KEY, "incidents", shares.alias("shares"))
        .withColumn(
            "peak_hour", F.expr("int(array_position(shares, array_max(shares))) - 1")
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add each profile's k-means ``cluster`` and its Euclidean ``distance`` to the centroid."""
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    features_df = profiles.withColumn("features", array_to_vector(F.col("shares")))
    estimators = [
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster", **KMEANS_PARAMS)
        for seed in SEEDS
    ]
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )

    mean = F.array(*(F.expr(f"avg(shares[{hour}])") for hour in HOURS))
    centroids = predictions.groupBy("cluster").agg(mean.alias("mean"))
    squared_diffs = F.zip_with(
        "shares", "mean", lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return predictions.join(F.broadcast(centroids), "cluster").select(
        *profiles.columns, "cluster", distance.alias("distance")
    )


def route_profile_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Return each route's peak hour, hourly profile cluster and distance to the centroid."""
    profiles = build_hourly_profiles(datasets.read_road_rows(spark, data_dir))
    return cluster_profiles(profiles, num_clusters).drop("shares")
