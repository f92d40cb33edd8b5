"""Sessionization of clicks into bursts per referrer and destination, split by an inactivity gap.

Spark's session windows need a watermark, after which a late click can no longer merge two bursts.
However, clicks in the same gap-sized time bucket always belong to the same burst. The stream
therefore keeps one partial aggregate per host pair and bucket in Spark's state store, and these are
merged on read. A batch updates only the affected aggregates and never reads earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if
from pyspark.sql.streaming import StreamingQuery

from hoptally.functions.epoch import MINUTE_MS, floor_to, utc_day
from hoptally.operators.traffic import click_count_aggs, count_rollup_aggs
from hoptally.sources.tables import UpsertTable
from hoptally.streaming.runner import StreamRun

_HOST_PAIR_KEYS = ("source_host", "dest_host")


def _time_range_aggs(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first_ms"), F.max(end_col).alias("last_ms")]


def merge_bursts(bursts: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Merge the bursts in each group that overlap or are at most ``gap_ms`` apart."""
    window_spec = Window.partitionBy(*keys).orderBy("first_ms")
    prev_end_ms = F.max("last_ms").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn("after_pause", col("first_ms") - prev_end_ms > gap_ms)
        .withColumn("burst", count_if("after_pause").over(window_spec))
        .groupBy(*keys, "burst")
        .agg(*_time_range_aggs("first_ms", "last_ms"), *count_rollup_aggs())
        .drop("burst")
    )


class ReferralBursts:
    """The table of bursts, including open ones, and the streaming query that updates it."""

    def __init__(self, spark: SparkSession, path: str, gap_ms: int = 5 * MINUTE_MS):
        self._gap_ms = gap_ms
        self.pieces = UpsertTable(
            spark,
            path,
            key="day date, source_host string, dest_host string, stretch_ms bigint",
            values="first_ms bigint, last_ms bigint, clicks bigint, first_visits bigint",
        )

    def start(self, clicks: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that upserts partial aggregates from a click stream."""
        partial_bursts = (
            clicks.groupBy(
                *_HOST_PAIR_KEYS, floor_to("ts_ms", self._gap_ms).alias("stretch_ms")
            )
            .agg(*_time_range_aggs("ts_ms", "ts_ms"), *click_count_aggs())
            .withColumns({"day": utc_day("stretch_ms"), "version": array("clicks")})
        )
        self.pieces.create()
        return run.for_each_batch(
            partial_bursts, lambda df, _: self.pieces.upsert(df), "update"
        )

    def read(self) -> DataFrame:
        """Return one row per burst."""
        return merge_bursts(self.pieces.read(), _HOST_PAIR_KEYS, self._gap_ms)
