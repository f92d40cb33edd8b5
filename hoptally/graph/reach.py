"""Reachability in the referral graph: connected components and referral distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, xxhash64

from hoptally.graph.edges import (
    MessagePassingGraph,
    get_distinct_hosts,
    build_self_loops,
    reverse_edges,
)
from hoptally.operators.groups import skew_safe_join
from hoptally.session import materialize, materialize_as_table

_STEPS_PER_CHECKPOINT = 6


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``label``."""
    for endpoint in ("source", "dest"):
        joined = skew_safe_join(
            edges, labels.select(col("hostname").alias(endpoint), "label"), [endpoint]
        )
        edges = joined.withColumn(endpoint, col("label")).drop("label")
    return edges


def compose_label_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Resolve each host's final label through mappings that each relabel the previous one.

    A label missing from the next mapping is final. The smallest mappings are joined first.
    """
    labels = mappings[-1].select("hostname", "label")
    for mapping in reversed(mappings[:-1]):
        joined = skew_safe_join(
            mapping, labels.toDF("label", "final"), ["label"], "left"
        )
        labels = joined.select("hostname", coalesce("final", "label").alias("label"))
    return labels


def name_groups_by_min_host(labels: DataFrame, group_col: str) -> DataFrame:
    """Name each group after its minimum hostname, and count its hosts in ``<group_col>_hosts``."""
    members = materialize(labels)
    groups = members.groupBy("label").agg(
        F.min("hostname").alias(group_col), count("*").alias(f"{group_col}_hosts")
    )
    return skew_safe_join(members, groups, ["label"]).drop("label")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each host's weakly connected ``component`` and the component's host count.

    Each iteration labels every host with the lowest-hash host in its neighbourhood, then contracts
    hosts that share a label into one node. Rehashing on each iteration shrinks the graph by a
    constant factor regardless of topology, so even a long chain takes O(log n) iterations.
    """
    mappings = []
    remaining_edges = edges.select("source", "dest")
    while not mappings or not remaining_edges.isEmpty():
        hosts = get_distinct_hosts(remaining_edges)
        graph = MessagePassingGraph(
            remaining_edges.unionByName(reverse_edges(remaining_edges)).unionByName(
                build_self_loops(hosts)
            )
        )
        priority = struct(
            xxhash64("hostname", lit(len(mappings))).alias("draw"), "hostname"
        )
        state = hosts.withColumn("lot", priority)
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = graph.step(state, F.min("lot").alias("lot"))
        mappings.append(
            materialize(state.select("hostname", col("lot.hostname").alias("label")))
        )
        contracted = (
            relabel_edges(remaining_edges, mappings[-1])
            .filter("source <> dest")
            .distinct()
        )
        remaining_edges = materialize_as_table(contracted)
    return name_groups_by_min_host(compose_label_mappings(mappings), "component")


def compute_referral_distances(edges: DataFrame, origins: int = 10) -> DataFrame:
    """Return each host's nearest ``origin`` among the top referrers, and the distance in ``hops``.

    Both are null for unreachable hosts. The breadth-first search runs until its frontier is empty,
    with no depth limit.
    """
    hosts = materialize(get_distinct_hosts(edges))
    graph = MessagePassingGraph(
        edges.select("source", "dest").unionByName(build_self_loops(hosts))
    )
    hops = col("path.hops") + (col("dest") != col("hostname")).cast("int")
    shortest_path = F.min(struct(hops.alias("hops"), "path.origin")).alias("path")

    initial_path = struct(lit(0).alias("hops"), col("hostname").alias("origin"))
    frontier = visited = materialize(
        edges.groupBy(col("source").alias("hostname"))
        .agg(F.sum("clicks").alias("clicks"))
        .orderBy(desc("clicks"), "hostname")
        .limit(origins)
        .select("hostname", initial_path.alias("path"))
    )
    depth = 0
    while not frontier.isEmpty():
        for _ in range(_STEPS_PER_CHECKPOINT):
            frontier = graph.step(frontier, shortest_path)
        depth += _STEPS_PER_CHECKPOINT
        discovered = materialize(frontier.join(visited, "hostname", "left_anti"))
        visited = visited.unionByName(discovered)
        frontier = discovered.filter(col("path.hops") == depth)
    return hosts.join(visited, "hostname", "left").select("hostname", "path.*")
