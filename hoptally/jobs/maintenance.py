"""Jobs that load, compact and repair the stored statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hoptally.operators.counters import count_hosts_by_minute, merge_increments
from hoptally.operators.snapshots import to_versioned_snapshots
from hoptally.session import materialize
from hoptally.sources.tables import CounterTable, PartitionedTable, UpsertTable

COMPACTED_SCHEMA = "day date, minute_ms bigint, hostname string, total bigint, first_visits bigint, writes bigint"


def compact_counter_writes(writes: DataFrame, output: str) -> PartitionedTable:
    """Compact a log of increments into one row per host and minute. Reruns are idempotent."""
    table = PartitionedTable(writes.sparkSession, output, COMPACTED_SCHEMA)
    table.replace(merge_increments(writes))
    return table


def load_snapshot_writes(writes: DataFrame, table: UpsertTable) -> None:
    """Upsert a batch of logged writes. Batches may arrive out of order or be replayed."""
    table.upsert(to_versioned_snapshots(writes))


def rebuild_counter_days(clicks: DataFrame, table: CounterTable) -> DataFrame:
    """Recompute the counters for every day in ``clicks``, and fully overwrite those partitions.

    Returns the updated table's rows, each with its previous total in ``old_total``.
    """
    new_counts = materialize(count_hosts_by_minute(clicks))
    # Click timestamps fit in 32 bits, so at most 50,000 days are collected.
    days = [day for (day,) in new_counts.select("day").distinct().collect()]
    is_rebuilt_day = col("day").isin(days)
    # This read is pinned to the current files, which the overwrite supersedes but doesn't delete.
    old_counts = (
        table.read()
        .filter(is_rebuilt_day)
        .select(*table.key, col("total").alias("old_total"))
    )
    table.replace(new_counts)
    old_total = when(is_rebuilt_day, col("old_total")).otherwise(col("total"))
    return (
        table.read()
        .join(old_counts, table.key, "left")
        .withColumn("old_total", old_total)
    )
