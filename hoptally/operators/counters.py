"""Per-minute host counters: aggregation, merging of logged increments and rollups.

Counters have the columns ``day``, ``minute_ms``, ``hostname``, ``total`` and ``first_visits``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, unix_millis

from hoptally.functions.columns import sum_where
from hoptally.functions.epoch import MINUTE_MS, floor_to, utc_day
from hoptally.operators.clicks import explode_by_direction

COUNTER_COLUMNS = ("day", "minute_ms", "hostname", "total", "first_visits")

# Bucket widths of the long-range charts, in minutes.
CHART_WIDTHS = (5, 60, 360, 1440)


def sum_by_host_and_minute(counts: DataFrame) -> DataFrame:
    """Aggregate rows of ``hostname``, ``ts_ms``, ``clicks`` and ``first_visits`` into counters."""
    return (
        counts.groupBy(floor_to("ts_ms", MINUTE_MS).alias("minute_ms"), "hostname")
        .agg(
            F.sum("clicks").alias("total"), F.sum("first_visits").alias("first_visits")
        )
        .withColumn("day", utc_day("minute_ms"))
        .select(*COUNTER_COLUMNS)
    )


def count_hosts_by_minute(clicks: DataFrame) -> DataFrame:
    """Count each click once for its referrer and once for its destination.

    Counters are not keyed by direction, so a self-referral adds 2 to its host.
    ``first_visits`` is a sum of flags, not a count of distinct visitors.
    """
    increments = {"clicks": lit(1), "first_visits": col("first_visit")}
    return sum_by_host_and_minute(explode_by_direction(clicks).withColumns(increments))


def merge_increments(writes: DataFrame) -> DataFrame:
    """Sum a log of counter writes, and count each counter's ``writes``.

    Retried writes have the same batch, host, minute and amounts, and are deduplicated.
    """
    minute_ms = unix_millis("minute").alias("minute_ms")
    return (
        writes.select("batch_id", minute_ms, "hostname", "total", "first_visits")
        .distinct()
        .groupBy("minute_ms", "hostname")
        .agg(
            F.sum("total").alias("total"),
            F.sum("first_visits").alias("first_visits"),
            count("*").alias("writes"),
        )
        .withColumn("day", utc_day("minute_ms"))
        .select(*COUNTER_COLUMNS, "writes")
    )


def roll_up_counters(
    counters: DataFrame, widths: Sequence[int] = CHART_WIDTHS
) -> DataFrame:
    """Sum minute counters into epoch-aligned buckets of several widths, given in minutes.

    Counters are pre-aggregated at the widths' greatest common divisor, so only that result is
    exploded per width.
    """
    sums = [F.sum("total").alias("total"), F.sum("first_visits").alias("first_visits")]
    base_buckets = counters.groupBy(
        floor_to("minute_ms", gcd(*widths) * MINUTE_MS).alias("start_ms"), "hostname"
    ).agg(*sums, count("*").alias("minutes"), F.max("total").alias("peak"))
    bucket_ms = floor_to("start_ms", col("width_minutes").cast("long") * MINUTE_MS)
    return (
        base_buckets.withColumn("width_minutes", explode(lit(list(widths))))
        .groupBy("width_minutes", bucket_ms.alias("bucket_ms"), "hostname")
        .agg(
            *sums,
            F.sum("minutes").alias("active_minutes"),
            F.max("peak").alias("peak_total"),
        )
    )


def pivot_series(counters: DataFrame, hosts: Mapping[str, str]) -> DataFrame:
    """Pivot per-minute totals into one column per host; ``hosts`` maps column names to hosts.

    Only minutes in which at least one of the hosts has a counter are included.
    """
    hostname = col("hostname")
    return (
        counters.filter(hostname.isin(*hosts.values()))
        .groupBy("minute_ms")
        .agg(
            *[
                sum_where(hostname == host, "total").alias(name)
                for name, host in hosts.items()
            ]
        )
    )
