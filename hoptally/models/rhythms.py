"""Clustering of destinations by their hour-of-day traffic profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    reduce,
    sqrt,
    zip_with,
)

from hoptally.functions.epoch import hour_of_day
from hoptally.models.convergence import warn_if_not_converged
from hoptally.session import materialize

_HOURS = range(24)
_KMEANS_ATTEMPTS = 10


def cluster_hourly_profiles(
    clicks: DataFrame, k: int = 4, min_clicks: int = 20, max_iterations: int = 1000
) -> DataFrame:
    """Cluster destinations with k-means on their share of clicks in each of the 24 UTC hours.

    Returns each host's ``clicks``, its ``cluster_name`` (the cluster's alphabetically first host)
    and its Euclidean ``distance`` from the centroid. Training stops when cluster assignments no
    longer change, or with a warning at ``max_iterations``.
    """
    shares = [expr(f"sum(if(hour = {hour}, count, 0)) / sum(count)") for hour in _HOURS]
    profiles = materialize(
        clicks.groupBy("dest_host", hour_of_day("ts_ms").alias("hour"))
        .count()
        .groupBy("dest_host")
        .agg(F.sum("count").alias("clicks"), array(*shares).alias("profile"))
        .filter(col("clicks") >= min_clicks)
    )
    assignments = _assign_clusters(profiles, k, max_iterations)
    clusters = assignments.groupBy("cluster").agg(
        F.min("dest_host").alias("cluster_name"),
        array(*[expr(f"avg(profile[{h}])") for h in _HOURS]).alias("centre"),
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(reduce(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(clusters), "cluster").select(
        "dest_host", "clicks", "cluster_name", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, k: int, max_iterations: int) -> DataFrame:
    """Add a ``cluster`` column with ``k`` distinct values, or one per distinct profile if fewer."""
    if profiles.select("profile").distinct().count() <= k:
        return profiles.withColumn("cluster", col("profile"))
    points = profiles.withColumn("features", array_to_vector("profile"))
    for seed in range(_KMEANS_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed, tol=0.0, maxIter=max_iterations, solver="row"
        ).fit(points)
        warn_if_not_converged(
            "the rhythm clustering", model.summary.numIter, max_iterations
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(points).withColumnRenamed("prediction", "cluster")
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_KMEANS_ATTEMPTS} attempts"
    )
