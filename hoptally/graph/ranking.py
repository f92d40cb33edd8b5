"""Link analysis on the referral graph: PageRank and HITS (hubs and authorities)."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from hoptally.graph.edges import (
    MessagePassingGraph,
    get_distinct_hosts,
    build_self_loops,
    reverse_edges,
)
from hoptally.operators.groups import grand_total, skew_safe_join, with_total
from hoptally.session import materialize

_STEPS_PER_CYCLE = 6
_EXTRAPOLATION_HISTORY_SIZE = 4
_MAX_EXTRAPOLATION_CYCLES = 40
_ITERATIONS_PER_CHECKPOINT = 5


def _normalize_scores(df: DataFrame, score_col: str) -> DataFrame:
    scores = materialize(df)
    return scores.select(
        "hostname", (col(score_col) / grand_total(scores, score_col)).alias(score_col)
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each host's click-weighted PageRank ``score`` to a relative error near ``tolerance``.

    Teleportation and dangling nodes both contribute equally to every host, so the scores are the
    solution of ``mass = 1 + inflow(mass)``, normalized to sum to 1. Most hosts are either pure
    sources, which have mass 1, or sinks, which propagate nothing. Only the core of hosts with both
    incoming and outgoing edges is therefore iterated.
    """
    transitions = materialize(
        with_total(edges, ["source"], "clicks", "sent").select(
            "source", "dest", (damping * col("clicks") / col("sent")).alias("share")
        )
    )
    core = materialize(edges.select("source").intersect(edges.select("dest")))

    def join_source_mass(masses: DataFrame) -> DataFrame:
        return skew_safe_join(
            transitions, masses.toDF("source", "mass"), ["source"], "left"
        )

    # Inflow from outside the core is constant, so store it on each core host's self-loop.
    is_core_edge = col("mass").isNotNull()
    core_edges = (
        skew_safe_join(
            join_source_mass(core.withColumn("mass", lit(0.0))),
            core.toDF("dest"),
            ["dest"],
        )
        .select(
            when(is_core_edge, col("source")).otherwise(col("dest")).alias("source"),
            "dest",
            when(is_core_edge, col("share")).otherwise(0.0).alias("share"),
            when(is_core_edge, 0.0).otherwise(col("share")).alias("given"),
        )
        .union(build_self_loops(core.toDF("hostname")).selectExpr("*", "0D", "1D"))
        .groupBy("source", "dest")
        .agg(F.sum("share").alias("share"), F.sum("given").alias("given"))
    )
    inflows = (
        join_source_mass(
            _iterate_core_masses(
                MessagePassingGraph(core_edges), core.toDF("hostname"), tolerance
            )
        )
        .groupBy(col("dest").alias("hostname"))
        .agg(F.sum(col("share") * coalesce("mass", lit(1.0))).alias("inflow"))
    )
    masses = get_distinct_hosts(edges).join(inflows, "hostname", "left")
    return _normalize_scores(
        masses.withColumn("score", 1 + zeroifnull("inflow")), "score"
    )


def _iterate_core_masses(
    graph: MessagePassingGraph, hosts: DataFrame, tolerance: float
) -> DataFrame:
    """Iterate the masses in multi-step cycles until every relative change is within ``tolerance``.

    Plain iteration reduces the error by only 15% per step where hosts form closed loops. Anderson
    acceleration (Anderson, 1965) starts each cycle from the combination of recent results that
    minimizes the residual, roughly halving the number of steps. Late cycles fall back to plain
    iteration, which always converges.
    """
    updated_mass = F.sum(col("share") * col("mass") + col("given")).alias("mass")
    residual = (col("mass") - col("start")) / greatest(F.abs("mass"), lit(1.0))
    history_entry = struct("mass", residual.alias("change"))
    state = hosts.withColumns({"start": lit(1.0), "past": array()})
    for cycle in itertools.count(1):
        masses = state.select("hostname", col("start").alias("mass"))
        for _ in range(_STEPS_PER_CYCLE):
            masses = graph.step(masses, updated_mass)
        history_size = (
            min(cycle, _EXTRAPOLATION_HISTORY_SIZE)
            if cycle <= _MAX_EXTRAPOLATION_CYCLES
            else 1
        )
        history = F.slice(concat(array(history_entry), "past"), 1, history_size).alias(
            "past"
        )
        state = materialize(masses.join(state, "hostname").select("hostname", history))

        index_pairs = itertools.product(range(history_size), repeat=2)
        max_residual, *inner_products = state.selectExpr(
            "max(abs(past[0].change))",
            *[f"sum(past[{i}].change * past[{j}].change)" for i, j in index_pairs],
        ).first()
        if (max_residual or 0) <= tolerance:
            return state.selectExpr("hostname", "past[0].mass")
        weights = _solve_extrapolation_weights(
            np.reshape(inner_products, (history_size, history_size))
        )
        extrapolated = sum(
            float(weight) * col("past")[i]["mass"] for i, weight in enumerate(weights)
        )
        state = state.withColumn("start", extrapolated)


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the norm of the weighted sum of residuals."""
    norms = np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


def compute_hits_scores(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute HITS ``hub`` and ``authority`` scores (Kleinberg, 1999), each normalized to sum to 1.

    Edges are unweighted. Normalization commutes with the sums, so it is done only at checkpoints.
    """
    forward = MessagePassingGraph(edges.select("source", "dest"))
    backward = MessagePassingGraph(reverse_edges(edges.select("source", "dest")))
    authority_agg = F.sum("hub").alias("authority")
    hub_agg = F.sum("authority").alias("hub")

    authorities = edges.groupBy(col("dest").alias("hostname")).agg(
        count("*").cast("double").alias("authority")
    )
    for iteration in range(1, iterations):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            authorities = _normalize_scores(authorities, "authority")
        authorities = forward.step(backward.step(authorities, hub_agg), authority_agg)
    authorities = _normalize_scores(authorities, "authority")
    hubs = _normalize_scores(backward.step(authorities, hub_agg), "hub")
    return hubs.join(authorities, "hostname", "full").fillna(0.0, ["hub", "authority"])
