"""Cluster stations by their normalised working-day traffic profiles."""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roadtally.functions import clock
from roadtally.models.catalog import SEED

DEFAULT_CLUSTERS = 4

# Distances below this tolerance are treated as floating-point error.
_EPSILON = 1e-12


def working_day_profiles(hourly_traffic: DataFrame) -> DataFrame:
    """Compute each hour's share of a station's mean working-day volume.

    Only stations with data for all 24 hours and non-zero traffic are included.
    """
    hourly_means = (
        hourly_traffic.filter(~clock.is_weekend(F.col("date_time")))
        .groupBy("station_id", F.hour("date_time").alias("hour"))
        .agg(F.avg("traffic_volume").alias("mean"))
        .groupBy("station_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"].alias(
                "means"
            )
        )
        .filter("size(means) = 24 AND array_max(means) > 0")
        .withColumn(
            "total", F.aggregate("means", F.lit(0.0), lambda acc, mean: acc + mean)
        )
    )
    return hourly_means.select(
        "station_id",
        F.transform("means", lambda mean: mean / F.col("total")).alias("profile"),
        (F.array_position("means", F.array_max("means")) - 1)
        .cast("int")
        .alias("peak_hour"),
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = DEFAULT_CLUSTERS
) -> DataFrame:
    """Run k-means to convergence. Clusters are numbered in order of their smallest station id.

    Each iteration aggregates ``profiles`` to one row per cluster, so the input should be materialised. While
    there are too few clusters, initially or after one becomes empty, each iteration adds a centroid using
    k-means++. MLlib's k-means does not reseed empty clusters and fails with fewer distinct profiles than clusters.
    """
    centroids = np.zeros((1, 24))
    while clusters := _summarise_clusters(
        _assign_nearest_centre(profiles, centroids), len(centroids)
    ):
        means = np.array([cluster.mean for cluster in clusters])
        candidate = max(cluster.drawn for cluster in clusters)
        if len(clusters) < n_clusters and candidate.odds > 0:
            centroids = np.vstack([means, candidate.profile])
        elif (
            means.shape != centroids.shape or np.abs(means - centroids).max() > _EPSILON
        ):
            centroids = means
        else:
            break
    return _assign_nearest_centre(profiles, centroids)


def _assign_nearest_centre(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    literals = ", ".join(
        f"array({', '.join(f'{share!r}D' for share in centroid)})"
        for centroid in centroids.tolist()
    )
    distance = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> a - b), 0D, (total, d) -> total + d * d))"
    return profiles.withColumn(
        "distances", F.expr(f"transform(array({literals}), centre -> {distance})")
    ).selectExpr(
        *profiles.columns,
        "int(array_position(distances, array_min(distances))) AS cluster_number",
        "array_min(distances) AS centre_distance",
    )


def _summarise_clusters(assignments: DataFrame, sampling_round: int) -> list[Row]:
    """Collect each cluster's mean profile and one sampled member, weighted by squared distance to the centroid."""
    uniform = f"(pmod(xxhash64({SEED}, {sampling_round}, station_id), 1000000000) + 0.5D) / 1e9"
    sampling_key = f"if(centre_distance > {_EPSILON}, centre_distance * centre_distance / -ln({uniform}), 0)"
    clusters = assignments.groupBy("cluster_number").agg(
        F.expr(
            f"array({', '.join(f'avg(profile[{hour}])' for hour in range(24))}) AS mean"
        ),
        F.expr("min(station_id) AS first_station"),
        F.expr(f"max(struct({sampling_key} AS odds, profile)) AS drawn"),
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.first_station)
