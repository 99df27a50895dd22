"""Cluster zones by their daily utilization profile, so that similar zones can share a tariff."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from chargetide.columns import ZONE_KEYS
from chargetide.models.fitting import feature_vector
from chargetide.operators.zones import filter_measured_hours
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources.storage import materialize

HOURS_PER_DAY = 24

# About one in ten initializations converges to a poor local optimum, so keep the best of several runs.
NUM_RESTARTS = 4


def build_hourly_profiles(hourly_df: DataFrame) -> DataFrame:
    """Compute each zone's mean utilization by hour of day, keeping only zones with data for all 24 hours."""
    return (
        filter_measured_hours(hourly_df)
        .groupBy(*ZONE_KEYS, F.hour("hour_start").alias("hour_of_day"))
        .agg(avg("utilization").alias("usual"))
        .groupBy(*ZONE_KEYS)
        .agg(
            avg("usual").alias("mean_utilization"),
            sort_array(collect_list(struct("hour_of_day", "usual")))["usual"].alias(
                "signature"
            ),
        )
        .filter(size("signature") == HOURS_PER_DAY)
    )


def cluster_zones_by_usage(
    hourly_df: DataFrame, num_clusters: int = 4, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster zones across all networks with k-means, returning each zone's cluster and distance to its centroid."""
    hourly_features = [get("signature", hour) for hour in range(HOURS_PER_DAY)]
    profiles_df = materialize(build_hourly_profiles(hourly_df)).withColumn(
        "features", feature_vector(hourly_features)
    )
    if profiles_df.isEmpty():
        clustered_df = profiles_df.withColumn("cluster_id", lit(0))
    else:
        clustered_df = _fit_best_kmeans(profiles_df, num_clusters, settings).transform(
            profiles_df
        )

    centroid = array(*map(avg, hourly_features))
    centroids_df = clustered_df.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_diffs = zip_with(
        "signature",
        "centre",
        lambda zone_value, centroid_value: (zone_value - centroid_value) ** 2,
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # There is one centroid per cluster, so the broadcast is only a few rows.
    with_centroids_df = clustered_df.join(broadcast(centroids_df), "cluster_id")
    return with_centroids_df.select(
        *ZONE_KEYS, "mean_utilization", "cluster_id", distance.alias("distance")
    )


def _fit_best_kmeans(
    profiles_df: DataFrame, num_clusters: int, settings: Settings
) -> KMeansModel:
    # The default block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=num_clusters, maxIter=100, tol=1e-3, solver="row", predictionCol="cluster_id"
    )
    models = (
        kmeans.setSeed(settings.seed + restart).fit(profiles_df)
        for restart in range(NUM_RESTARTS)
    )
    return min(models, key=lambda model: model.summary.trainingCost)
