"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from hoptally.session import materialize_as_table


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for every node in ``edges(a, b)``; connected nodes share a label.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node takes the label of
    its neighbour with the lowest hash, and nodes with the same label are merged. Rehashing shrinks
    the graph by a constant factor in each pass, whatever its shape. High-degree nodes are
    partially aggregated before the shuffle, and Spark can split the skewed joins they cause.
    """
    levels = []
    edges = materialize_as_table(edges)
    while not edges.isEmpty():
        salt = lit(len(levels))
        priority = least(
            *[struct(xxhash64(end, salt), col(end).alias("end")) for end in "ab"]
        )
        candidates = edges.select(
            explode(array("a", "b")).alias("node"), priority.alias("lot")
        )
        labels = materialize_as_table(
            candidates.groupBy("node").agg(F.min("lot")["end"].alias("label"))
        )
        levels.append(labels)
        labeled_edges = edges.join(labels.toDF("a", "x"), "a").join(
            labels.toDF("b", "y"), "b"
        )
        endpoints = least("x", "y").alias("a"), greatest("x", "y").alias("b")
        edges = materialize_as_table(
            labeled_edges.filter("x <> y").select(*endpoints).distinct()
        )

    labels = levels.pop() if levels else edges.toDF("node", "label")
    for level in reversed(levels):
        joined = level.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return labels
