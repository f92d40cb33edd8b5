"""Visitor-level reports. Visitors are identified by user agent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, lit, struct, when

from hoptally.functions.epoch import MINUTE_MS, floor_to
from hoptally.operators.groups import (
    skew_safe_join,
    group_row_number,
    add_window_measures,
)


def sessionize(visits: DataFrame, pause_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Split each visitor's clicks into sessions at inactivity gaps of ``pause_ms`` or more.

    A session has the referrer and destination of its first click and the destination of its last;
    timestamp ties are broken by those hosts. Visits without a user agent are skipped.

    A time bucket of width ``pause_ms`` cannot contain such a gap, so clicks are pre-aggregated per
    bucket before the shuffle. Only one row per bucket is sorted, even for high-volume visitors.
    """
    buckets = (
        visits.filter(col("user_agent").isNotNull())
        .groupBy("user_agent", floor_to("ts_ms", pause_ms).alias("stretch"))
        .agg(
            count("*").alias("clicks"),
            F.min(struct("ts_ms", "source_host", "dest_host")).alias("entry"),
            F.max(struct("ts_ms", "source_host", "dest_host")).alias("exit"),
        )
    )
    visitor_window = Window.partitionBy("user_agent").orderBy("stretch")
    gap_ms = col("entry.ts_ms") - lag("exit.ts_ms").over(visitor_window)
    first_click = F.min("entry")
    last_click = F.max("exit")
    return (
        buckets.withColumn("session", count_if(gap_ms >= pause_ms).over(visitor_window))
        .groupBy("user_agent", "session")
        .agg(
            first_click["ts_ms"].alias("start_ms"),
            last_click["ts_ms"].alias("end_ms"),
            F.sum("clicks").alias("clicks"),
            first_click["source_host"].alias("source_host"),
            first_click["dest_host"].alias("entry_host"),
            last_click["dest_host"].alias("exit_host"),
        )
        .drop("session")
    )


def compare_ranks_without_bots(
    visits: DataFrame, bot_scores: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Compute each destination's daily clicks and ``rank``, with and without bot traffic.

    A user agent is a bot if its ``probability`` in ``bot_scores`` is at least ``threshold``.
    Visits without a score are treated as human. Ties are broken by hostname.
    """
    bots = (
        bot_scores.filter(col("probability") >= threshold)
        .select("user_agent")
        .distinct()
    )
    counts = visits.groupBy("day", "dest_host", "user_agent").count()
    flagged = skew_safe_join(
        counts, bots.withColumn("automated", lit(True)), ["user_agent"], "left"
    )
    hosts = flagged.groupBy("day", "dest_host").agg(
        F.sum("count").alias("clicks"),
        F.sum(when(col("automated"), 0).otherwise(col("count"))).alias("human_clicks"),
    )
    hosts = add_window_measures(
        hosts, ["day"], [desc("clicks"), "dest_host"], rank=group_row_number()
    )
    return add_window_measures(
        hosts,
        ["day"],
        [desc("human_clicks"), "dest_host"],
        human_rank=group_row_number(),
    )
