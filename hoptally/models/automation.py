"""Crawler and click inflation detection, per combination of user agent, location and referrer."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, nullif, sqrt, when

from hoptally.functions.columns import explode_labelled_values, most_frequent, sum_where
from hoptally.functions.epoch import MINUTE_MS, floor_to
from hoptally.functions.headers import classify_device
from hoptally.operators.groups import skew_safe_join
from hoptally.operators.traffic import click_count_aggs
from hoptally.session import materialize

CLIENT_KEY_COLUMNS = ("user_agent", "country_code", "city", "source_host")

# Behaviour that is normal at low rates. Each signal counts a subset of a client's clicks: those
# without a cookie, to its top destination, in its peak minute, or with a duplicate click id. The
# values are prior rates, which serve as the baseline when a client has few peers.
AUTOMATION_SIGNALS = {
    "cookieless": 0.5,
    "one_target": 0.5,
    "burst": 0.05,
    "replayed": 0.02,
}

_PRIOR_PEER_CLICKS = 10
_DECLARED_ROBOT_SCORE = 0.9
_WILSON_Z_SCORE = 3.0


def _wilson_lower_bound(count: Column, total: Column) -> Column:
    """Return the lower bound of the Wilson score interval, which stays near 0 for small samples."""
    margin = _WILSON_Z_SCORE * sqrt(
        count * (1 - count / total) + _WILSON_Z_SCORE**2 / 4
    )
    return (count + _WILSON_Z_SCORE**2 / 2 - margin) / (total + _WILSON_Z_SCORE**2)


def _aggregate_client_behaviour(clicks: DataFrame) -> DataFrame:
    facets = {
        "target": "dest_host",
        "minute": floor_to("ts_ms", MINUTE_MS).cast("string"),
        "id": nullif("click_id", lit("")),
    }
    facet, count = col("facet"), col("clicks")
    is_target = facet == "target"
    return (
        clicks.fillna("", list(CLIENT_KEY_COLUMNS))
        .select(
            *CLIENT_KEY_COLUMNS,
            "first_visit",
            explode_labelled_values("facet", "value", facets),
        )
        .filter(col("value").isNotNull())
        .groupBy(*CLIENT_KEY_COLUMNS, "facet", "value")
        .agg(*click_count_aggs())
        .groupBy(*CLIENT_KEY_COLUMNS)
        .agg(
            sum_where(is_target, count).alias("clicks"),
            most_frequent(when(is_target, col("value")), count).alias("top_dest_host"),
            sum_where(is_target, "first_visits").alias("cookieless"),
            F.max(when(is_target, count)).alias("one_target"),
            F.max(when(facet == "minute", count - 1)).alias("burst"),
            sum_where(facet == "id", count - 1).alias("replayed"),
        )
    )


def score_clients(clicks: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Compute a ``score`` from 0 to 1 per client, and flag those at or above ``threshold``.

    Each client is compared with its peers, the other clients of the same referrer, because a site
    may legitimately send all its traffic to one destination, or send only new visitors. Each signal
    is the Wilson lower bound of the client's rate, rescaled so that the peer rate is 0 and 100%
    is 1. A self-declared bot user agent is an additional signal. Signals are combined by noisy-OR,
    which assumes independence. ``top_dest_host`` is the client's most clicked destination.
    """
    clients = materialize(_aggregate_client_behaviour(clicks))
    sum_cols = [
        name for name in ("clicks", *AUTOMATION_SIGNALS) if name != "one_target"
    ]
    referrers = clients.groupBy("source_host").agg(
        *[F.sum(c).alias(f"all_{c}") for c in sum_cols]
    )
    dest_totals = clicks.groupBy(
        "source_host", col("dest_host").alias("top_dest_host")
    ).agg(F.count("*").alias("all_one_target"))
    with_totals = skew_safe_join(clients, referrers, ["source_host"])
    with_totals = skew_safe_join(
        with_totals, dest_totals, ["source_host", "top_dest_host"]
    )

    signals = {
        "declared": when(
            classify_device("user_agent") == "robot", _DECLARED_ROBOT_SCORE
        ).otherwise(0.0)
    }
    peer_clicks = col("all_clicks") - col("clicks") + _PRIOR_PEER_CLICKS
    for name, prior in AUTOMATION_SIGNALS.items():
        peer_rate = (
            col(f"all_{name}") - col(name) + prior * _PRIOR_PEER_CLICKS
        ) / peer_clicks
        excess = (_wilson_lower_bound(col(name), col("clicks")) - peer_rate) / (
            1 - peer_rate
        )
        signals[name] = greatest(excess, lit(0.0))
    return (
        with_totals.withColumns(signals)
        .withColumn("score", 1 - reduce(mul, [1 - col(name) for name in signals]))
        .withColumn("flagged", col("score") >= threshold)
        .select(
            *CLIENT_KEY_COLUMNS, "clicks", "top_dest_host", *signals, "score", "flagged"
        )
    )
