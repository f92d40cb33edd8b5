"""Approximate distinct counts from sketches: rollups, rolling reach, overlaps and accuracy."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
    xxhash64,
)

from hoptally.functions.columns import (
    ONE_PERCENT,
    explode_labelled_values,
    reaches_share,
)
from hoptally.functions.distinct import (
    INDEX_BITS,
    distinct_sketch,
    estimate_merged_distinct,
    standard_error,
)
from hoptally.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    day_start_ms,
    floor_to,
    utc_day,
    week_start,
)
from hoptally.operators.groups import grand_total
from hoptally.session import materialize

# Maps the name of each hourly distinct count to its source click column.
HOURLY_DISTINCT_COLUMNS = {
    "dest_hosts": "dest_host",
    "countries": "country_code",
    "dest_urls": "dest_url",
}


def build_hourly_sketches(clicks: DataFrame) -> DataFrame:
    """Compute hourly click counts, latest click times and ``HOURLY_DISTINCT_COLUMNS`` sketches."""
    return (
        clicks.groupBy(floor_to("ts_ms", HOUR_MS).alias("hour_ms"))
        .agg(
            count("*").alias("clicks"),
            F.max("ts_ms").alias("ts_ms"),
            *[
                distinct_sketch(column).alias(name)
                for name, column in HOURLY_DISTINCT_COLUMNS.items()
            ],
        )
        .withColumn("day", utc_day("hour_ms"))
    )


def roll_up_sketches(hourly_sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches into hourly, daily, weekly and all-time distinct count estimates."""
    periods = {
        "hour": "hour_ms",
        "day": floor_to("hour_ms", DAY_MS),
        "week": day_start_ms(week_start("day")),
        "all": lit(0).cast("long"),
    }
    return (
        hourly_sketches.select(
            "*", explode_labelled_values("grain", "period_ms", periods)
        )
        .groupBy("grain", "period_ms")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.max("ts_ms").alias("ts_ms"),
            *[
                estimate_merged_distinct(name).alias(name)
                for name in HOURLY_DISTINCT_COLUMNS
            ],
        )
    )


def rolling_reach(clicks: DataFrame, days: int = 7) -> DataFrame:
    """Count clicks and estimate distinct referrers and countries over the last ``days`` days.

    Returns one row per destination and active day.
    """
    window = (
        Window.partitionBy("dest_host")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    distinct_cols = {"referrers": "source_host", "countries": "country_code"}
    return (
        clicks.groupBy("dest_host", "day")
        .agg(
            count("*").alias("clicks"),
            *[
                distinct_sketch(column).alias(name)
                for name, column in distinct_cols.items()
            ],
        )
        .select(
            "dest_host",
            "day",
            F.sum("clicks").over(window).alias("clicks"),
            *[
                hll_sketch_estimate(hll_union_agg(n).over(window)).alias(n)
                for n in distinct_cols
            ],
        )
    )


def referrer_overlap(clicks: DataFrame, min_share: Fraction = ONE_PERCENT) -> DataFrame:
    """Estimate the referrer union and intersection sizes for each pair of top destinations.

    A top destination has at least ``min_share`` of all clicks, so there are at most
    ``1 / min_share`` of them regardless of input size. Each gets one theta sketch, which unlike
    a HyperLogLog supports intersection.
    """
    pair_counts = materialize(
        clicks.groupBy("dest_host", "source_host").agg(count("*").alias("clicks"))
    )
    top_hosts = (
        pair_counts.groupBy("dest_host")
        .agg(F.sum("clicks").alias("clicks"))
        .filter(reaches_share("clicks", grand_total(pair_counts, "clicks"), min_share))
    )
    collected_sketches = (
        pair_counts.join(broadcast(top_hosts), "dest_host", "left_semi")
        .groupBy("dest_host")
        .agg(theta_sketch_agg(xxhash64("source_host"), INDEX_BITS).alias("sketch"))
        .agg(sort_array(collect_list(struct("dest_host", "sketch"))).alias("majors"))
    )
    remaining_sketches = F.slice("majors", col("index") + 2, size("majors"))
    union_size = theta_sketch_estimate(theta_union("a.sketch", "b.sketch", INDEX_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.sketch", "b.sketch")
    )
    return (
        collected_sketches.select("majors", posexplode("majors").alias("index", "a"))
        .select("a", explode(remaining_sketches).alias("b"))
        .select(
            col("a.dest_host").alias("host_a"),
            col("b.dest_host").alias("host_b"),
            union_size.alias("either_count"),
            least(intersection_size, union_size).alias("both_count"),
        )
    )


def audit_sketch_accuracy(
    clicks: DataFrame, precisions: Sequence[int] = (8, 10, 12, 14)
) -> DataFrame:
    """Compare exact daily distinct destination counts with HLL estimates at several precisions."""
    estimates = [
        struct(
            lit(bits).alias("index_bits"),
            hll_sketch_estimate(distinct_sketch("dest_host", bits)).alias(
                "estimated_hosts"
            ),
        )
        for bits in precisions
    ]
    return (
        clicks.select("day", "dest_host")
        .distinct()
        .groupBy("day")
        .agg(count("*").alias("exact_hosts"), array(*estimates).alias("estimates"))
        .select("day", "exact_hosts", inline("estimates"))
        .select(
            "day",
            "index_bits",
            "exact_hosts",
            "estimated_hosts",
            standard_error("index_bits").alias("standard_error"),
            (col("estimated_hosts") / col("exact_hosts") - 1).alias("relative_error"),
        )
    )
