"""Community detection: find groups of hosts that exchange more clicks than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from hoptally.functions.columns import sum_where
from hoptally.graph.edges import build_self_loops, reverse_edges
from hoptally.graph.reach import (
    compose_label_mappings,
    name_groups_by_min_host,
    relabel_edges,
)
from hoptally.operators.groups import skew_safe_join
from hoptally.session import materialize, materialize_as_table


def detect_communities(edges: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Cluster hosts by modularity, based on the Louvain method (Blondel et al., 2008).

    Hosts repeatedly move to the neighbouring community with the highest modularity gain. Each
    community is then collapsed into one node and the process repeats. Both loops continue while
    an iteration improves the measured modularity by at least ``min_gain``.

    Returns each host's ``community`` (its minimum hostname), ``community_hosts``, the host's
    ``clicks`` in both directions, and ``inside_share``, the intra-community fraction of them.
    """
    undirected_edges = edges.unionByName(reverse_edges(edges))
    level_edges = materialize_as_table(_sum_edge_weights(undirected_edges))
    total_weight = level_edges.agg(F.sum("clicks")).first()[0] or 1
    level_labels = []
    modularity = _modularity(level_edges, total_weight)
    while True:
        labels, level_edges, new_modularity = _move_nodes(
            level_edges, total_weight, modularity, min_gain
        )
        level_labels.append(labels)
        if new_modularity - modularity < min_gain:
            break
        modularity = new_modularity

    members = materialize(
        name_groups_by_min_host(compose_label_mappings(level_labels), "community")
    )
    labels = members.select("hostname", col("community").alias("label"))
    internal_clicks = sum_where(col("source") == col("dest"), "clicks")
    host_stats = (
        relabel_edges(undirected_edges.withColumn("hostname", col("source")), labels)
        .groupBy("hostname")
        .agg(
            F.sum("clicks").alias("clicks"),
            (internal_clicks / F.sum("clicks")).alias("inside_share"),
        )
    )
    return members.join(host_stats, "hostname")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "dest").agg(F.sum("clicks").alias("clicks"))


def _modularity(edges: DataFrame, total_weight: int) -> float:
    """Compute the modularity of a graph in which each node represents a community."""
    internal_clicks = sum_where(col("source") == col("dest"), "clicks")
    expected_share = (F.sum("clicks") / total_weight) ** 2
    terms = edges.groupBy("source").agg(
        (internal_clicks / total_weight - expected_share).alias("q")
    )
    return terms.agg(F.sum("q")).first()[0] or 0.0


def _move_nodes(
    edges: DataFrame, total_weight: int, modularity: float, min_gain: float
) -> tuple[DataFrame, DataFrame, float]:
    """Run the local moving phase, starting from singleton communities at ``modularity``.

    Two nodes moving simultaneously could swap communities indefinitely. To prevent oscillation,
    a node moves only if its best candidate community is larger than its current one.

    Returns the best labels found, the aggregated community graph and its modularity.
    """
    nodes = edges.groupBy(col("source").alias("hostname")).agg(
        F.sum("clicks").alias("degree")
    )
    labels = nodes.withColumn("label", col("hostname"))
    # A zero-weight self-loop makes each node's current community one of its candidates.
    neighbours = materialize(
        edges.filter("source <> dest").unionByName(
            build_self_loops(nodes).withColumn("clicks", lit(0))
        )
    )
    candidate = col("choice")
    degree = col("degree").cast("double")
    is_current = candidate == col("label")
    volume_without_node = col("choice_volume") - when(is_current, degree).otherwise(0)
    move_gain = col("clicks") - degree * volume_without_node / total_weight
    is_larger = struct("choice_volume", "choice") > struct(
        col("volume").alias("choice_volume"), col("label").alias("choice")
    )
    next_label = when(is_larger, candidate).otherwise(col("label")).alias("outcome")
    community_edges, gain = edges, min_gain
    while gain >= min_gain:
        volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
        labels_with_volume = skew_safe_join(labels, volumes, ["label"])
        candidates = labels_with_volume.selectExpr(
            "hostname AS source", "label AS choice", "volume AS choice_volume"
        )
        candidate_weights = (
            skew_safe_join(neighbours, candidates, ["source"])
            .groupBy(col("dest").alias("hostname"), "choice", "choice_volume")
            .agg(F.sum("clicks").alias("clicks"))
        )
        updated_labels = materialize_as_table(
            skew_safe_join(candidate_weights, labels_with_volume, ["hostname"])
            .groupBy("hostname", "degree")
            .agg(
                F.max(struct(move_gain, is_current, next_label))["outcome"].alias(
                    "label"
                )
            )
        )
        updated_edges = materialize_as_table(
            _sum_edge_weights(relabel_edges(edges, updated_labels))
        )
        gain = _modularity(updated_edges, total_weight) - modularity
        if gain > 0:
            labels = updated_labels
            community_edges = updated_edges
            modularity = modularity + gain
    return labels, community_edges, modularity
