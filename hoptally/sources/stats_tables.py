"""The three statistics tables behind the dashboard, each partitioned by UTC day."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from hoptally.session import run_concurrently
from hoptally.sources.tables import CounterTable, SnapshotTable


class StatsTables:
    """The statistics tables under one root directory.

    * ``host_counts``: total and first-visit clicks per host and minute.
    * ``top_hosts``: snapshots of the top referrer and destination hosts, as two maps.
    * ``general_stats``: snapshots of the distinct counts of destination hosts and countries.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.host_counts = CounterTable(
            spark,
            f"{self.root}/host_counts",
            key="day date, hostname string, minute_ms bigint",
            counters=["total", "first_visits"],
        )
        self.top_hosts = SnapshotTable(
            spark,
            f"{self.root}/top_hosts",
            "inbound map<string,bigint>, outbound map<string,bigint>",
        )
        self.general_stats = SnapshotTable(
            spark, f"{self.root}/general_stats", "dest_hosts bigint, countries bigint"
        )

    def __iter__(self) -> Iterator[CounterTable | SnapshotTable]:
        return iter((self.host_counts, self.top_hosts, self.general_stats))

    def create(self) -> None:
        """Create any tables that don't exist yet."""
        for table in self:
            table.create()

    def compact(self, first: date | None = None, last: date | None = None) -> None:
        """Compact a date range (default: all) in place. Other days are neither read nor written.

        The stream that writes the tables must be stopped, and can resume afterwards. Query results
        are unchanged, even if compaction is interrupted or repeated.
        """
        run_concurrently(
            self.spark, *[partial(table.compact, first, last) for table in self]
        )

    def compact_into(self, target: StatsTables) -> None:
        """Write compacted copies of the tables to another root; a stopped stream can resume there."""
        run_concurrently(
            self.spark,
            *[partial(src.compact_into, dest) for src, dest in zip(self, target)],
        )
