"""Feed and archive health checks: schema drift, message loss, late data, lag and throughput."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from hoptally.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    explode_periods,
    utc_day,
)
from hoptally.functions.json_text import explode_json_members
from hoptally.operators.clicks import click_fingerprint
from hoptally.operators.groups import preceding_max, add_window_measures, with_total
from hoptally.session import materialize

# Candidate lateness thresholds for an event-time watermark, in seconds.
LATENESS_THRESHOLDS = (0, 4, 60, 300, 3600)

_OFFSETS_PER_BUCKET = 1 << 16

_WORD_BITS = 64


def profile_keys(messages: DataFrame) -> DataFrame:
    """Report the frequency and first-seen time of each top-level JSON key and type, per topic."""
    counts = materialize(
        explode_json_members(messages, "value")
        .groupBy("topic", "json_key", "json_type")
        .agg(
            count("*").alias("messages"),
            count_if("is_last").alias("last_in"),
            F.min("received_at").alias("first_seen"),
        )
    )
    return (
        with_total(counts, ["topic"], "last_in", "objects")
        .filter("json_key IS NOT NULL")
        .select(
            "topic",
            "json_key",
            "json_type",
            "messages",
            (col("messages") / col("objects")).alias("share"),
            unix_millis("first_seen").alias("first_seen_ms"),
        )
    )


def find_gaps(df: DataFrame, keys: Sequence[str], sequence_col: Column) -> DataFrame:
    """Find each group's ranges of missing integers, from ``first_missing`` to ``last_missing``.

    Values are packed into 64-bit bitmaps before the shuffle, which shrinks a dense sequence
    64-fold and removes duplicates. Only gaps between a group's minimum and maximum are reported.
    """
    bit_index = pmod(sequence_col, lit(_WORD_BITS)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    start = col("start")
    bitmaps = df.groupBy(*keys, floor_to(sequence_col, _WORD_BITS).alias("start")).agg(
        bit_or(bit_mask).alias("bits"), F.max(sequence_col).alias("greatest")
    )
    with_previous = add_window_measures(
        bitmaps, keys, ["start"], before=preceding_max("greatest")
    )
    is_contiguous = (col("bits") == -1) & (col("before") + 1).eqNullSafe(start)
    present_values = F.filter(
        sequence(start, col("greatest")), lambda _, index: bit_get("bits", index) == 1
    )
    previous_value = when(col("index") == 0, col("before")).otherwise(
        get("present", col("index") - 1)
    )
    return (
        with_previous.filter(~is_contiguous)
        .withColumn("present", present_values)
        .select("*", posexplode("present").alias("index", "number"))
        .filter(previous_value + 1 < col("number"))
        .select(
            *keys,
            (previous_value + 1).alias("first_missing"),
            (col("number") - 1).alias("last_missing"),
        )
        .withColumn("missing", col("last_missing") - col("first_missing") + 1)
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets per topic and shard."""
    return find_gaps(messages, ["topic", "shard"], col("msg_offset"))


def _gaps_to_time_ranges(gaps: DataFrame, unit_ms: int, duration_col: str) -> DataFrame:
    return gaps.select(
        (col("first_missing") * unit_ms).alias("start_ms"),
        ((col("last_missing") + 1) * unit_ms).alias("end_ms"),
        col("missing").alias(duration_col),
    )


def find_hours_without_clicks(clicks: DataFrame) -> DataFrame:
    """Find intervals ``[start_ms, end_ms)`` of whole hours with no clicks, between two clicks."""
    gaps = find_gaps(clicks, [], floor(col("ts_ms") / HOUR_MS))
    return _gaps_to_time_ranges(gaps, HOUR_MS, "gap_hours")


def find_minutes_without_writes(writes: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Find intervals ``[start_ms, end_ms)`` of at least ``min_minutes`` with no counter writes."""
    gaps = find_gaps(writes, [], floor(unix_millis("minute") / MINUTE_MS))
    return _gaps_to_time_ranges(
        gaps.filter(col("missing") >= min_minutes), MINUTE_MS, "silent_minutes"
    )


def summarize_redeliveries(clicks: DataFrame) -> DataFrame:
    """Summarize duplicate deliveries per topic, including the longest time between duplicates.

    ``max_spread_ms`` is how long a consumer must retain deduplication state to catch them all.
    """
    arrival_ms = unix_millis("received_at")
    return (
        clicks.groupBy("topic", click_fingerprint())
        .agg(
            count("*").alias("copies"),
            (F.max(arrival_ms) - F.min(arrival_ms)).alias("spread"),
        )
        .groupBy("topic")
        .agg(
            F.sum("copies").alias("deliveries"),
            count("*").alias("clicks"),
            count_if(col("copies") > 1).alias("repeated_clicks"),
            F.max("copies").alias("max_copies"),
            F.max("spread").alias("max_spread_ms"),
        )
    )


def summarize_late_clicks(
    clicks: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS
) -> DataFrame:
    """Count the clicks per topic whose lateness exceeds each threshold, given in seconds.

    Lateness is measured against the latest event time seen so far in the shard. Shards are split
    into fixed offset buckets. A click is compared with the preceding clicks in its bucket and with
    the maximum of all preceding buckets, so the clicks are materialized once and shuffled once.
    """
    bucket = struct(
        "topic", "shard", floor_to("msg_offset", _OFFSETS_PER_BUCKET).alias("offset")
    )
    bucketed = materialize(
        clicks.select(bucket.alias("stretch"), "msg_offset", "message_id", "ts_ms")
    )

    def max_preceding_ts(window: WindowSpec) -> Column:
        return F.max("ts_ms").over(window.rowsBetween(Window.unboundedPreceding, -1))

    shard_window = Window.partitionBy("stretch.topic", "stretch.shard").orderBy(
        "stretch.offset"
    )
    bucket_maxima = bucketed.groupBy("stretch").agg(F.max("ts_ms").alias("ts_ms"))
    prior_maxima = bucket_maxima.select(
        "stretch", max_preceding_ts(shard_window).alias("carried_ms")
    )
    local_max_ms = max_preceding_ts(
        Window.partitionBy("stretch").orderBy("msg_offset", "message_id")
    )
    with_running_max = bucketed.join(prior_maxima, "stretch").select(
        "stretch.topic",
        "ts_ms",
        greatest("carried_ms", local_max_ms).alias("newest_ms"),
    )
    lateness_ms = col("newest_ms") - col("ts_ms")
    late_counts = [
        struct(
            lit(seconds).alias("allowance_s"),
            count_if(lateness_ms > seconds * SECOND_MS).alias("late_clicks"),
        )
        for seconds in thresholds
    ]
    return (
        with_running_max.groupBy("topic")
        .agg(count("*").alias("clicks"), array(*late_counts).alias("late"))
        .select("topic", "clicks", inline("late"))
        .select("topic", "allowance_s", "clicks", "late_clicks")
        .withColumn("late_share", col("late_clicks") / col("clicks"))
    )


def lag_quantiles(clicks: DataFrame, bucket_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Compute the p50, p95, p99 and maximum click-to-arrival lag per topic and time bucket.

    The quantiles come from mergeable sketches and have a rank error of at most 0.1%.
    """
    arrival_ms = unix_millis("received_at")
    lag_ms = arrival_ms - col("ts_ms")
    quantiles = percentile_approx(lag_ms, [0.5, 0.95, 0.99], 2000)
    return clicks.groupBy(
        "topic", floor_to(arrival_ms, bucket_ms).alias("bucket_ms")
    ).agg(
        count("*").alias("clicks"),
        *[
            quantiles[i].alias(name)
            for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
        ],
        F.max(lag_ms).alias("max_lag_ms"),
    )


def peak_rates(clicks: DataFrame, window_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Find each day's peak clicks per second and per trailing window, and that window's end second.

    Each window partition holds one day's per-second counts plus those just before the day
    starts: about 87,000 rows, regardless of traffic volume.
    """
    second = col("second_ms")
    day_window = Window.partitionBy("day_ms").orderBy("second_ms")
    running_total = F.sum("clicks").over(day_window)
    expired = F.sum("clicks").over(
        day_window.rangeBetween(Window.unboundedPreceding, -window_ms)
    )
    peak = F.max(struct("window_clicks", (-second).alias("earliness")))
    return (
        clicks.groupBy(floor_to("ts_ms", SECOND_MS).alias("second_ms"))
        .agg(count("*").alias("clicks"))
        .withColumn("day_ms", explode_periods(second, second + window_ms - 1, DAY_MS))
        .withColumn("window_clicks", running_total - zeroifnull(expired))
        .filter(second >= col("day_ms"))
        .groupBy("day_ms")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.max("clicks").alias("peak_second_clicks"),
            peak.alias("peak"),
        )
        .select(
            utc_day("day_ms").alias("day"),
            "clicks",
            "peak_second_clicks",
            col("peak.window_clicks").alias("peak_window_clicks"),
            (-col("peak.earliness")).alias("peak_ms"),
        )
    )
