"""Delivery audit for the live publisher: per-line delivery counts and latency.

A stream-stream join would match every line with every identical message, which is quadratic for a
frequently repeated payload, and its watermark would make the result depend on the read order.
Instead, the stream only appends both inputs to an event log keyed by payload digest, so no batch
reads earlier output. Delivery counts are computed on read as the difference of two running counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    sha2,
    unhex,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from hoptally.functions.epoch import (
    DAY_MS,
    MINUTE_MS,
    epoch_ms_to_date,
    date_to_epoch_ms,
    explode_periods,
    utc_day,
)
from hoptally.functions.json_text import filter_json_objects
from hoptally.operators.groups import skew_safe_join
from hoptally.sources.tables import LogTable
from hoptally.streaming.runner import StreamRun

# Time slot length, in deadlines. To limit skew, a repeated payload is partitioned by slot.
_DEADLINES_PER_SLOT = 3


def _digest(column: str) -> Column:
    return unhex(sha2(column, 224)).alias("digest")


def build_delivery_events(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Union publishable lines and messages as ``digest``, ``at_ms`` and a line or message ID."""
    line_events = filter_json_objects(lines, "line").select(
        _digest("line"), unix_millis("read_at").alias("at_ms"), "line_id"
    )
    msg_events = messages.select(
        _digest("value"), unix_millis("received_at").alias("at_ms"), "message_id"
    )
    return line_events.unionByName(
        msg_events.filter(col("value").isNotNull()), allowMissingColumns=True
    )


class DeliveryAudit:
    """Counts the identical messages received within ``deadline_ms`` after each line was read."""

    def __init__(
        self, spark: SparkSession, root: str, deadline_ms: int = 5 * MINUTE_MS
    ):
        self._deadline_ms = deadline_ms
        self._slot_ms = _DEADLINES_PER_SLOT * deadline_ms
        self._sightings = LogTable(
            spark,
            f"{root}/sightings",
            "day date, digest binary, at_ms bigint, line_id bigint, message_id bigint",
        )

    def start(
        self, lines: DataFrame, messages: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        """Start auditing the stream of ``lines`` against the stream of their topic's messages."""
        self._sightings.create()
        events = build_delivery_events(lines, messages).withColumn(
            "day", utc_day("at_ms")
        )
        return run.for_each_batch(events, self._sightings.add)

    def read(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return ``deliveries`` so far and first-delivery ``delay_ms`` per line in a date range."""
        scan_end = end_date and epoch_ms_to_date(
            date_to_epoch_ms(end_date) + DAY_MS + self._deadline_ms
        )
        results = self._judge(
            self._by_line_slot(self._sightings.read(start_date, scan_end))
        )
        if end_date:
            results = results.filter(col("day") <= end_date)
        return results.select("line_id", "deliveries", "delay_ms")

    def _by_line_slot(self, events: DataFrame) -> DataFrame:
        """Assign each line to its time slot, and each message to every slot it could match in."""
        at_ms = col("at_ms")
        earliest = when(col("line_id").isNull(), at_ms - self._deadline_ms).otherwise(
            at_ms
        )
        return events.withColumn(
            "slot", explode_periods(earliest, at_ms, self._slot_ms)
        )

    def _judge(self, events: DataFrame) -> DataFrame:
        """Compute per-line delivery metrics, pre-aggregating by timestamp to bound window size."""
        keys = ["digest", "slot", "at_ms"]
        at_or_after = Window.partitionBy("digest", "slot").orderBy(desc("at_ms"))
        past_deadline = at_or_after.rangeBetween(
            Window.unboundedPreceding, -self._deadline_ms - 1
        )
        msg_count = F.sum("messages")
        deliveries = msg_count.over(at_or_after) - zeroifnull(
            msg_count.over(past_deadline)
        )
        next_ms = F.min(when(col("messages") > 0, col("at_ms"))).over(at_or_after)
        timestamp_stats = (
            events.groupBy(*keys)
            .agg(count("message_id").alias("messages"))
            .withColumns({"deliveries": deliveries, "next_ms": next_ms})
        )
        lines = skew_safe_join(
            events.filter(col("line_id").isNotNull()), timestamp_stats, keys
        )
        delay_ms = when(col("deliveries") > 0, col("next_ms") - col("at_ms"))
        return lines.withColumn("delay_ms", delay_ms)
