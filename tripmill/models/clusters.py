"""Cluster pickup zones by their hourly demand profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from tripmill.catalog import query
from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import materialize
from tripmill.sources.tables import load
from tripmill.trips import valid_trips

HOURS = range(24)
MAX_KMEANS_ATTEMPTS = 20


def build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Compute the share of trips per hour of day (`profile`) for zones with at least `min_trips`."""
    hourly_counts = map_from_entries(collect_list(struct("hour", "count")))
    hourly_shares = transform(
        sequence(lit(HOURS[0]), lit(HOURS[-1])),
        lambda hour: coalesce(try_element_at("per_hour", hour), lit(0))
        / col("trip_count"),
    )
    return (
        valid_trips(trips, "PULocationID", "pickup_datetime")
        .groupBy("PULocationID", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("PULocationID")
        .agg(F.sum("count").alias("trip_count"), hourly_counts.alias("per_hour"))
        .filter(col("trip_count") >= min_trips)
        .select("PULocationID", "trip_count", hourly_shares.alias("profile"))
    )


def cluster_zones(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster zone profiles with k-means, returning each zone's cluster and distance to its centroid."""
    profiles = materialize(build_hourly_profiles(trips, min_trips))
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        assignments = profiles.withColumn("cluster_id", lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector(col("profile")))
        assignments = _fit_without_empty_cluster(features, num_clusters).transform(
            features
        )

    mean_profile = array(*(avg(col("profile")[hour]) for hour in HOURS))
    centroids = assignments.groupBy("cluster_id").agg(mean_profile.alias("centre"))
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return lookup_join(assignments, centroids, ["cluster_id"]).select(
        "PULocationID", "trip_count", "cluster_id", distance.alias("distance")
    )


def _fit_without_empty_cluster(features: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    for seed in range(MAX_KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters, seed=seed, tol=1e-9, maxIter=500, predictionCol="cluster_id"
        )
        model = kmeans.fit(features)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means left a cluster empty from each of {MAX_KMEANS_ATTEMPTS} starts"
    )


@query
def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four demand clusters, such as commuter and nightlife zones."""
    return cluster_zones(load(spark, data_dir, "trips"))
