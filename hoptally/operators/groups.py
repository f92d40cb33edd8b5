"""Ranks, totals and running aggregates over groups that may be too large for one task.

A window function sends each group to a single task. That is fine where a group is bounded, such
as the days of one host, but not for the hosts of one day or the messages of one shard.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from hoptally.functions.columns import as_column
from hoptally.session import materialize

# Maximum number of rows to broadcast, assuming a few narrow columns per row.
BROADCAST_ROWS = 300_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``BROADCAST_ROWS``."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize and count a join input, adding a broadcast hint if it is small enough."""
    materialized = materialize(df)
    return broadcast_if_small(materialized, materialized.count())


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit inside each task before the shuffle, so large groups are safe.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one or a few rows per key.

    Spark splits a skewed join only if both sides come directly from a shuffle, which a table
    that was just aggregated by the same keys does not. Joining on a struct of the keys forces
    that shuffle. A small lookup table is still broadcast. Null keys match each other.
    """
    join_key = struct(*keys).alias("_key")
    keyed_lookup = lookup.select(
        join_key, *[name for name in lookup.columns if name not in keys]
    )
    return df.select("*", join_key).join(keyed_lookup, "_key", how).drop("_key")


def with_total(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's sum of ``value_col`` to its rows as ``output_col``."""
    return skew_safe_join(
        df, df.groupBy(*keys).agg(F.sum(value_col).alias(output_col)), keys
    )


def grand_total(df: DataFrame, value_col: Column | str) -> Column:
    """Return the sum of ``value_col`` over all rows, as a scalar subquery."""
    return df.select(as_column(value_col).alias("amount")).agg(F.sum("amount")).scalar()


@dataclass(frozen=True)
class Measure:
    """A window aggregate that ``add_window_measures`` computes per partition and then merges."""

    value: Column
    aggregate: Callable[[Column], Column]
    complete: Callable[[Column, Column], Column]
    frame_end: int

    def over(self, window: WindowSpec, value: Column) -> Column:
        """Aggregate ``value`` from the start of the window to ``frame_end``."""
        frame = window.rowsBetween(Window.unboundedPreceding, self.frame_end)
        return self.aggregate(value).over(frame)


def _add(offset: Column, local: Column) -> Column:
    return zeroifnull(offset) + zeroifnull(local)


def group_row_number() -> Measure:
    """Return a measure for the 1-based row number within the group."""
    return Measure(lit(1), F.sum, lambda offset, local: _add(offset, local) + 1, -1)


def preceding_sum(value: Column | str) -> Measure:
    """Return a measure for the sum over the group's preceding rows; 0 for its first row."""
    return Measure(as_column(value), F.sum, _add, -1)


def preceding_max(value: Column | str) -> Measure:
    """Return a measure for the maximum preceding non-null value in the group, or null if none."""
    return Measure(as_column(value), F.max, greatest, -1)


def group_sum(value: Column | str) -> Measure:
    """Return a measure for the sum over the whole group."""
    return Measure(as_column(value), F.sum, coalesce, Window.unboundedFollowing)


def group_min(value: Column | str) -> Measure:
    """Return a measure for the minimum non-null value in the whole group."""
    return Measure(as_column(value), F.min, coalesce, Window.unboundedFollowing)


def add_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Add exact window measures over ordered groups of any size.

    Rows are range-partitioned by ``keys`` and ``order_by`` into partitions of similar size, so a
    large group is spread over many tasks. Measures are computed per partition, then merged with
    the aggregates of the group's other partitions. ``order_by`` must be unique within a group.
    """
    # Range boundaries are sampled, so materialize: both branches must see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_chunk", spark_partition_id()
        )
    )
    join_key = struct("_chunk", *keys).alias("_part")

    group_window = Window.partitionBy(*keys)
    cross_partition_aggs = (
        partitioned.groupBy("_chunk", *keys)
        .agg(*[m.aggregate(m.value).alias(name) for name, m in measures.items()])
        .select(
            join_key,
            count("*").over(group_window).alias("_parts"),
            *[
                m.over(group_window.orderBy("_chunk"), col(name)).alias(
                    f"_across_{name}"
                )
                for name, m in measures.items()
            ],
        )
        .filter(col("_parts") > 1)
    )

    local_window = Window.partitionBy("_chunk", *keys).orderBy(*order_by)
    measure_cols = [
        m.complete(col(f"_across_{name}"), m.over(local_window, m.value)).alias(name)
        for name, m in measures.items()
    ]
    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    joined = partitioned.select("*", join_key).join(
        broadcast(cross_partition_aggs), "_part", "left"
    )
    return joined.select(*df.columns, *measure_cols)
