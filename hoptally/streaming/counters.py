"""Streams that increment counter tables. There is no watermark, so late clicks always count."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from hoptally.functions.columns import sum_where
from hoptally.functions.epoch import MINUTE_MS, floor_to, utc_day
from hoptally.operators.clicks import click_fingerprint, decode_messages
from hoptally.operators.counters import count_hosts_by_minute
from hoptally.sources.tables import Batch, CounterTable
from hoptally.streaming.runner import StreamRun


def start_host_counts(
    clicks: DataFrame, table: CounterTable, run: StreamRun
) -> StreamingQuery:
    """Start a query that adds clicks to the per-minute host counters, on top of existing counts."""
    table.create()
    return run.for_each_batch(
        clicks.select("ts_ms", "source_host", "dest_host", "first_visit"),
        lambda df, batch: table.add(count_hosts_by_minute(df), batch),
    )


def start_deduplicated_host_counts(
    clicks: DataFrame, table: CounterTable, run: StreamRun
) -> StreamingQuery:
    """Like ``start_host_counts``, but deduplicate redelivered clicks, however late they arrive.

    Spark's state store tracks the first and last batch containing each click, and the click is
    counted only when the two match. This uses an aggregation rather than ``dropDuplicates``,
    which would shuffle every duplicate of a click to a single task.
    """
    deduplicated_clicks = (
        clicks.withColumn("batch_time", current_timestamp())
        .groupBy(
            click_fingerprint(), "ts_ms", "source_host", "dest_host", "first_visit"
        )
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
    table.create()
    return run.for_each_batch(
        deduplicated_clicks,
        lambda df, batch: table.add(count_hosts_by_minute(df), batch),
        output_mode="update",
    )


class FeedVolumeMonitor:
    """Unions several feeds and counts each feed's rows per minute of arrival."""

    def __init__(self, spark: SparkSession, path: str, feeds: Mapping[str, DataFrame]):
        """``feeds`` maps arbitrary names to streams with ``received_at`` and ``value`` columns."""
        self._feeds = feeds
        counters = [*(f"{name}_rows" for name in feeds), "clicks", "first_visits"]
        self._table = CounterTable(spark, path, "day date, minute_ms bigint", counters)

    def start(self, run: StreamRun) -> StreamingQuery:
        """Start the query. Rows are not deduplicated, so a click in two feeds counts twice."""
        tagged_feeds = [
            feed.select(lit(name).alias("feed"), "received_at", "value")
            for name, feed in self._feeds.items()
        ]
        decoded_df = decode_messages(reduce(DataFrame.unionByName, tagged_feeds))
        self._table.create()
        return run.for_each_batch(
            decoded_df.select("feed", "received_at", "is_click", "first_visit"),
            self._add,
        )

    def read(self) -> DataFrame:
        """Return per-minute row counts for each feed, plus total clicks and first visits."""
        return self._table.read().drop("day")

    def _add(self, df: DataFrame, batch: Batch) -> None:
        minute_ms = floor_to(unix_millis("received_at"), MINUTE_MS).alias("minute_ms")
        counts = df.groupBy(minute_ms).agg(
            *[
                count_if(col("feed") == name).alias(f"{name}_rows")
                for name in self._feeds
            ],
            count_if("is_click").alias("clicks"),
            sum_where(col("is_click"), "first_visit").alias("first_visits"),
        )
        self._table.add(counts.withColumn("day", utc_day("minute_ms")), batch)
