"""Ingestion streams that publish the live feed to a topic and load click tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from hoptally.functions.epoch import MINUTE_MS, floor_to, utc_day
from hoptally.functions.json_text import filter_json_objects
from hoptally.operators.clicks import decode_messages
from hoptally.session import run_concurrently
from hoptally.sources.archive import (
    FILE_NAME_PATTERN,
    extract_archive_lines,
    build_ledger_from_counts,
)
from hoptally.sources.tables import Batch, LogTable
from hoptally.sources.topics import Topics
from hoptally.streaming.runner import StreamRun, cached

_CLICK_SCHEMA = (
    "day date, ts_ms bigint, source_host string, dest_host string, known_user int, "
    "country_code string"
)
_CLICK_COLUMNS = ("ts_ms", "source_host", "dest_host", "known_user", "country_code")


def start_live_publisher(
    lines: DataFrame, topics: Topics, topic: str, run: StreamRun
) -> StreamingQuery:
    """Publish each ``line`` that is exactly one JSON object, unchanged, and drop the others."""
    json_lines = filter_json_objects(lines.select(col("line").alias("value")), "value")
    return run.for_each_batch(
        json_lines, lambda df, batch: topics.send(df, topic, batch)
    )


class ArchiveIngest:
    """Loads archive files into a click table as they arrive, and keeps a ledger of the files."""

    def __init__(
        self, spark: SparkSession, root: str, name_pattern: str = FILE_NAME_PATTERN
    ):
        self._name_pattern = name_pattern
        self.clicks = LogTable(
            spark,
            f"{root}/clicks",
            f"{_CLICK_SCHEMA}, file_name string, line_no bigint",
        )
        self.ledger = LogTable(
            spark,
            f"{root}/ledger",
            "file_name string, status string, lines_read bigint, clicks bigint, "
            "first_ms bigint, last_ms bigint, archive_year int",
            partition="archive_year",
        )

    def start(self, files: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start ingestion. The checkpoint tracks processed files, so none is loaded twice."""
        self.clicks.create()
        self.ledger.create()
        return run.for_each_batch(files, self.load)

    def load(self, files: DataFrame, batch: Batch) -> None:
        """Load one batch of files. Ledger entries are written only after the clicks are stored."""
        lines = decode_messages(
            extract_archive_lines(files, self._name_pattern, keep_empty=True), "line"
        )
        with cached(
            lines.select("file_name", "line_no", "is_click", *_CLICK_COLUMNS)
        ) as decoded:
            clicks = decoded.filter("is_click").withColumn("day", utc_day("ts_ms"))
            self.clicks.add(clicks, batch, clustered=True)
            click_ms = when(col("is_click"), col("ts_ms"))
            file_stats = decoded.groupBy("file_name").agg(
                count("line_no").alias("lines_read"),
                count(click_ms).alias("clicks"),
                F.min(click_ms).alias("first_ms"),
                F.max(click_ms).alias("last_ms"),
            )
            entries = build_ledger_from_counts(files, file_stats, self._name_pattern)
            self.ledger.add(entries.fillna(0, ["clicks"]), batch)


class LatenessRouter:
    """Routes each click to one of three tables by the lag between event time and arrival time.

    A click is ``early`` if its event time is after its arrival time, ``late`` if the lag exceeds
    the allowed lateness, and ``on_time`` otherwise. No click is dropped.
    """

    ROUTES = ("on_time", "late", "early")

    def __init__(
        self, spark: SparkSession, root: str, allowed_lateness_ms: int = 5 * MINUTE_MS
    ):
        self._spark = spark
        self._allowance_ms = allowed_lateness_ms
        schema = (
            f"{_CLICK_SCHEMA}, message_id bigint, topic string, received_at timestamp"
        )
        self.tables = {
            route: LogTable(spark, f"{root}/{route}", schema) for route in self.ROUTES
        }

    def start(self, clicks: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start routing a stream of decoded messages."""
        for table in self.tables.values():
            table.create()
        lag_us = unix_micros("received_at") - col("ts_ms") * 1000
        route = when(lag_us < 0, "early").when(
            lag_us > self._allowance_ms * 1000, "late"
        )
        routed = clicks.select(
            route.otherwise("on_time").alias("route"),
            utc_day("ts_ms").alias("day"),
            "message_id",
            "topic",
            "received_at",
            *_CLICK_COLUMNS,
        )
        return run.for_each_batch(routed, self._route)

    def tally(self) -> DataFrame:
        """Count the clicks in each table by topic and event-time minute."""
        route_dfs = [
            table.read().select("topic", "ts_ms", lit(route).alias("route"))
            for route, table in self.tables.items()
        ]
        return (
            reduce(DataFrame.unionByName, route_dfs)
            .groupBy("topic", floor_to("ts_ms", MINUTE_MS).alias("minute_ms"))
            .agg(
                *[count_if(col("route") == r).alias(f"{r}_clicks") for r in self.ROUTES]
            )
        )

    def _route(self, df: DataFrame, batch: Batch) -> None:
        with cached(df) as routed:
            writes = [
                partial(table.add, routed.filter(col("route") == route), batch)
                for route, table in self.tables.items()
            ]
            run_concurrently(self._spark, *writes)
