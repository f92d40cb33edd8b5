"""Referral graph edges and the message-passing step shared by the iterative algorithms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, count, explode, struct

from hoptally.functions.columns import evaluated_once
from hoptally.functions.urls import is_real_host
from hoptally.operators import groups
from hoptally.session import materialize


def build_referral_edges(clicks: DataFrame) -> DataFrame:
    """Count ``clicks`` per (``source``, ``dest``) host pair and materialize the result for reuse.

    Direct visits, unparseable URLs and self-referrals are excluded.
    """
    edge = struct(col("source_host").alias("source"), col("dest_host").alias("dest"))
    return materialize(
        clicks.filter(col("source_url") != "direct")
        .select(evaluated_once(edge).alias("edge"))
        .select("edge.*")
        .filter(
            is_real_host("source")
            & is_real_host("dest")
            & (col("source") != col("dest"))
        )
        .groupBy("source", "dest")
        .agg(count("*").alias("clicks"))
    )


def get_distinct_hosts(edges: DataFrame) -> DataFrame:
    """Return each distinct ``hostname`` that appears as a source or destination."""
    return edges.select(explode(array("source", "dest")).alias("hostname")).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the source and destination of every edge."""
    return edges.withColumns({"source": col("dest"), "dest": col("source")})


def build_self_loops(hosts: DataFrame) -> DataFrame:
    """Build a self-loop for each host so that it retains its state during message passing."""
    return hosts.select(col("hostname").alias("source"), col("hostname").alias("dest"))


class MessagePassingGraph:
    """Graph for iterative message passing between hosts.

    The edges are counted once and broadcast if small enough. Otherwise each step is a shuffle
    join, in which Spark splits partitions skewed by high-degree hosts, and all steps up to the
    next checkpoint reuse one shuffle of the edges.
    """

    def __init__(self, edges: DataFrame):
        materialized = materialize(edges.withColumnRenamed("source", "hostname"))
        self._is_small = materialized.count() <= groups.BROADCAST_ROWS
        self._edges = broadcast(materialized) if self._is_small else materialized
        self._receiver = col("dest").alias("hostname")

    def step(self, state: DataFrame, *aggregates: Column) -> DataFrame:
        """Send each host's ``state`` row along its outgoing edges and aggregate by destination."""
        if self._is_small:
            messages = self._edges.join(state, "hostname")
        else:
            messages = groups.skew_safe_join(self._edges, state, ["hostname"])
        return messages.groupBy(self._receiver).agg(*aggregates)
