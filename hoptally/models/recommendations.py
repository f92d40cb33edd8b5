"""Recommendations of referrers that are likely to start sending traffic to a destination."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, least, lit, sequence, when

from hoptally.models.convergence import warn_if_not_converged
from hoptally.operators.groups import (
    skew_safe_join,
    group_row_number,
    add_window_measures,
    top_k_per_group,
)
from hoptally.session import materialize, get_shuffle_partitions

_EDGES_PER_BLOCK = 500_000

# Ranks are exploded in chunks of this size, to spread high-degree destinations across tasks.
_PLACES_PER_ROW = 10_000


def recommend_referrers(
    edges: DataFrame,
    k: int = 10,
    min_referrers: int = 5,
    num_audiences: int = 12,
    cross_audience_weight: float = 0.05,
    als_iterations: int = 6,
    max_iterations: int = 200,
) -> DataFrame:
    """Return the top ``k`` new referrers for each destination with at least ``min_referrers``.

    Destinations are clustered into audiences by their referrers. A referrer's ``score`` is the
    number of destinations it links to in that audience, plus ``cross_audience_weight`` for each one
    outside it. Each audience thus has one ranked list, and the exact top ``k`` for a destination
    with ``n`` known referrers is within the first ``n + k + 1`` entries. This avoids scoring each
    destination against all referrers, so the work stays proportional to the number of edges.

    Spark's ALS has no convergence tolerance, so it always runs ``als_iterations`` iterations.
    Clustering stops when the centroids converge, or with a warning at ``max_iterations``.
    """
    links = edges.select("source", "dest")
    destinations = materialize(
        _assign_audience_clusters(links, num_audiences, als_iterations, max_iterations)
    )
    weight = when(col("fed") == col("audience"), 1.0).otherwise(cross_audience_weight)
    scores = (
        skew_safe_join(links, destinations, ["dest"])
        .groupBy("source", col("audience").alias("fed"))
        .count()
        .withColumn("audience", explode(lit(list(range(num_audiences)))))
        .groupBy("audience", "source")
        .agg(F.round(F.sum(weight * col("count")), 6).alias("score"))
    )
    ranked = add_window_measures(
        scores, ["audience"], [desc("score"), "source"], place=group_row_number()
    )
    max_rank = col("referrers") + k + 1
    chunk_end = col("start") + _PLACES_PER_ROW - 1
    candidates = (
        destinations.filter(col("referrers") >= min_referrers)
        .withColumn("start", explode(sequence(lit(1), max_rank, lit(_PLACES_PER_ROW))))
        .repartition(get_shuffle_partitions(edges.sparkSession), "dest", "start")
        .withColumn("place", explode(sequence("start", least(chunk_end, max_rank))))
        .join(ranked, ["audience", "place"])
        .filter("source <> dest")
        .join(links, ["source", "dest"], "left_anti")
    )
    return top_k_per_group(candidates, ["dest"], ["place"], k).select(
        col("dest").alias("dest_host"),
        "rank",
        col("source").alias("source_host"),
        "score",
    )


def _assign_audience_clusters(
    links: DataFrame, num_audiences: int, als_iterations: int, max_iterations: int
) -> DataFrame:
    """Return each destination's number of ``referrers`` and its ``audience`` cluster.

    Audiences are k-means clusters of the latent factors from implicit-feedback ALS on the referral
    matrix. ALS requires 32-bit ids; a hash collision only makes two hosts share their factors.
    """
    destinations = links.groupBy("dest").agg(count("*").alias("referrers"))
    num_edges = links.count()
    if not num_edges:
        return destinations.withColumn("audience", lit(0))
    num_blocks = 1 + num_edges // _EDGES_PER_BLOCK
    als_model = ALS(
        rank=num_audiences,
        maxIter=als_iterations,
        implicitPrefs=True,
        alpha=5.0,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    ).fit(links.selectExpr("hash(dest) AS user", "hash(source) AS item", "1 AS rating"))
    vectors = als_model.userFactors.select(
        "id", array_to_vector("features").alias("factors")
    )
    points = materialize(
        Normalizer(inputCol="factors", outputCol="features").transform(vectors)
    )
    # The default solver fails if it finds fewer centroids than requested.
    kmeans_model = KMeans(
        k=num_audiences, maxIter=max_iterations, seed=0, solver="row"
    ).fit(points)
    warn_if_not_converged(
        "the audience clustering", kmeans_model.summary.numIter, max_iterations
    )
    assignments = kmeans_model.transform(points).select(
        "id", col("prediction").alias("audience")
    )
    return (
        destinations.withColumn("id", F.hash("dest")).join(assignments, "id").drop("id")
    )
