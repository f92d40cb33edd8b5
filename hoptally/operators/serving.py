"""Queries for the dashboard's three endpoints, at a single timestamp or for a table of API calls.

These queries never read the system clock: each request supplies its own reference time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    map_keys,
    sort_array,
    split,
    struct,
    try_element_at,
    unix_millis,
    when,
    zeroifnull,
)

from hoptally.functions.epoch import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    explode_periods,
    utc_day,
)
from hoptally.functions.public_json import (
    counter_record,
    general_stats_json,
    top_hosts_json,
)
from hoptally.operators.clicks import DIRECTIONS
from hoptally.operators.groups import (
    skew_safe_join,
    preceding_max,
    group_row_number,
    add_window_measures,
)
from hoptally.operators.snapshots import to_ranked_array

COUNTS_ROUTE = "/stats/counts"
TOP_HOSTS_ROUTE = "/stats/topk"
GENERAL_ROUTE = "/stats/general"

# Chart defaults for calls that omit these parameters.
DEFAULT_HOSTS = (
    "alerts.stormdesk.example",
    "lab.orbitworks.example",
    "civichall.example",
)
DEFAULT_SPAN_MINUTES = 30

POLL_INTERVAL_MS = 3 * SECOND_MS

_BUCKET_GROWTH = 8


def get_recent_counts(
    counters: DataFrame,
    now_ms: int,
    hosts: Sequence[str] = DEFAULT_HOSTS,
    span_minutes: int = DEFAULT_SPAN_MINUTES,
) -> DataFrame:
    """Return the hosts' counters in ``(now - span, now]``, pruning other day partitions."""
    after_ms = now_ms - span_minutes * MINUTE_MS
    return counters.filter(
        col("day").between(utc_day(lit(after_ms)), utc_day(lit(now_ms)))
        & col("minute_ms").between(after_ms + 1, now_ms)
        & col("hostname").isin(*hosts)
    )


def _top_hosts_visible_ms() -> Column:
    return greatest(col("first_end_ms"), col("ts_ms") + 1)


def _get_latest_snapshot_of_day(
    snapshots: DataFrame, visible_ms: Column, now_ms: int
) -> DataFrame:
    visible = snapshots.filter(
        (col("day") == utc_day(lit(now_ms))) & (visible_ms <= now_ms)
    )
    return visible.orderBy(
        desc("ts_ms"), desc("window_end_ms"), desc("write_id")
    ).limit(1)


def latest_top_hosts(snapshots: DataFrame, now_ms: int) -> DataFrame:
    """Return the day's latest snapshot of a completed window with ``ts_ms < now_ms``, if any."""
    return _get_latest_snapshot_of_day(snapshots, _top_hosts_visible_ms(), now_ms)


def latest_general_stats(snapshots: DataFrame, now_ms: int) -> DataFrame:
    """Return the day's latest snapshot of a completed window, if any."""
    return _get_latest_snapshot_of_day(snapshots, col("first_end_ms"), now_ms)


def parse_counts_requests(
    calls: DataFrame, default_hosts: Sequence[str] = DEFAULT_HOSTS
) -> DataFrame:
    """Return one row per counts call and requested host, with its range ``(after_ms, now_ms]``.

    Missing or malformed parameters fall back to their defaults. Empty ranges produce no rows.
    """
    is_number = col("n").rlike(r"^[+-]?[0-9]{1,9}\z")
    minutes = when(is_number, col("n").try_cast("long")).otherwise(DEFAULT_SPAN_MINUTES)
    hosts = array_distinct(coalesce(split("hostnames", ","), lit(list(default_hosts))))
    now_ms = unix_millis("asked_at")
    requests = calls.filter((col("route") == COUNTS_ROUTE) & (minutes > 0)).select(
        "call_id",
        hosts.alias("hosts"),
        (now_ms - minutes * MINUTE_MS).alias("after_ms"),
        now_ms.alias("now_ms"),
    )
    return requests.withColumn("hostname", explode("hosts")).drop("hosts")


def join_requests_to_counters(requests: DataFrame, counters: DataFrame) -> DataFrame:
    """Join each request to its host's counters within the requested time range.

    This range join runs as an equi-join on host and time bucket. Ranges vary from a minute to
    centuries, so each request uses its own bucket width, a power of eight minutes, and covers at
    most nine buckets. A host's counters are bucketed once per width requested for that host.
    """
    level = floor(
        log(float(_BUCKET_GROWTH), (col("now_ms") - col("after_ms")) / MINUTE_MS)
    )
    with_width = requests.withColumn(
        "width", F.pow(_BUCKET_GROWTH, level).cast("long") * MINUTE_MS
    )
    width = col("width")
    bucketed_requests = with_width.withColumn(
        "bucket", explode_periods("after_ms", "now_ms", width)
    )
    counters_by_width = skew_safe_join(
        counters, with_width.select("hostname", "width").distinct(), ["hostname"]
    )
    return (
        counters_by_width.withColumn("bucket", floor_to("minute_ms", width))
        # Force a sort-merge join: Spark would broadcast the requests based on their pre-explode size.
        .join(bucketed_requests.hint("merge"), ["hostname", "width", "bucket"])
        .filter("minute_ms > after_ms AND minute_ms <= now_ms")
        .select("call_id", "hostname", "minute_ms", "total", "first_visits")
    )


def build_counts_responses(calls: DataFrame, matches: DataFrame) -> DataFrame:
    """Build one response per counts call, with a ``body`` of counters sorted by time and host.

    Each response is a single JSON list whose size depends on the request. Nothing else is collected.
    """
    records = matches.select("call_id", counter_record().alias("record"))
    return (
        calls.filter(col("route") == COUNTS_ROUTE)
        .select("call_id")
        .unionByName(records, allowMissingColumns=True)
        .groupBy("call_id")
        .agg(sort_array(collect_list("record")).alias("body"))
    )


def zero_fill_counts(matches: DataFrame) -> DataFrame:
    """Align each call's hosts on the minutes where any of them has data, filling gaps with 0.

    Only a call's hosts are collected, and the request bounds their number. The time axis of a call
    that spans years is distributed across many tasks.
    """
    totals = map_from_entries(collect_list(struct("hostname", "total"))).alias("totals")
    time_axis = add_window_measures(
        matches.groupBy("call_id", "minute_ms").agg(totals),
        ["call_id"],
        ["minute_ms"],
        axis_position=group_row_number(),
    )
    hosts_per_call = (
        time_axis.select("call_id", explode(map_keys("totals")).alias("hostname"))
        .groupBy("call_id")
        .agg(collect_set("hostname").alias("hosts"))
    )
    return (
        skew_safe_join(time_axis, hosts_per_call, ["call_id"])
        .withColumn("hostname", explode("hosts"))
        .select(
            "call_id",
            "hostname",
            "minute_ms",
            col("axis_position").cast("int"),
            zeroifnull(try_element_at("totals", "hostname")).alias("total"),
        )
    )


def _as_of_join_snapshots(
    requests: DataFrame,
    snapshots: DataFrame,
    visible_ms: Column,
    *payload_cols: Column | str,
) -> DataFrame:
    """As-of join ``requests(call_id, at_ms)`` to snapshots without generating candidate pairs.

    Both are unioned into one timeline per day, with each snapshot at the time it becomes visible.
    A call's ``answer`` is then the running maximum of the preceding snapshots.
    """
    snapshot_struct = struct("ts_ms", "window_end_ms", "write_id", *payload_cols).alias(
        "offer"
    )
    snapshot_events = snapshots.select(
        "day", visible_ms.alias("at_ms"), snapshot_struct
    ).distinct()
    timeline = add_window_measures(
        snapshot_events.unionByName(
            requests.withColumn("day", utc_day("at_ms")), allowMissingColumns=True
        ),
        ["day"],
        ["at_ms", asc_nulls_first("call_id"), "offer.ts_ms", "offer.write_id"],
        answer=preceding_max("offer"),
    )
    status = when(col("answer").isNull(), 404).otherwise(200).alias("status")
    return timeline.filter(col("call_id").isNotNull()).select(
        "call_id", status, "answer.*"
    )


def _build_snapshot_responses(
    calls: DataFrame, snapshots: DataFrame, visible_ms: Column, body: Column
) -> DataFrame:
    requests = calls.select("call_id", unix_millis("asked_at").alias("at_ms"))
    responses = _as_of_join_snapshots(
        requests, snapshots, visible_ms, body.alias("body")
    )
    return responses.select("call_id", "status", "ts_ms", "body")


def generate_dashboard_polls(
    counters: DataFrame, interval_ms: int = POLL_INTERVAL_MS
) -> DataFrame:
    """Generate an open dashboard's refresh times (``poll_ms``) for each hour that has a counter."""
    hour = col("hour_ms")
    return (
        counters.select(floor_to("minute_ms", HOUR_MS).alias("hour_ms"))
        .distinct()
        .select(
            explode_periods(hour + interval_ms - 1, hour + HOUR_MS - 1, interval_ms)
        )
        .toDF("poll_ms")
    )


def build_poll_responses(
    polls: DataFrame, top_hosts: DataFrame, general_stats: DataFrame, slide_ms: int
) -> DataFrame:
    """Return both snapshots of the day's latest completed window as of each poll.

    The snapshots are the ``windows`` of the two tables. Only windows present in both are eligible.
    """
    join_keys = ["day", "first_end_ms"]
    joined = top_hosts.join(
        general_stats.select(*join_keys, "dest_hosts", "countries"), join_keys
    )
    payload_cols = [
        *(to_ranked_array(name).alias(name) for name in DIRECTIONS),
        "dest_hosts",
        "countries",
    ]
    requests = polls.selectExpr("poll_ms AS call_id", "poll_ms AS at_ms")
    responses = _as_of_join_snapshots(
        requests, joined, col("first_end_ms"), *payload_cols
    ).drop("write_id")
    window_end_ms = when(
        col("status") == 200, least("window_end_ms", floor_to("call_id", slide_ms))
    )
    return responses.withColumn("window_end_ms", window_end_ms).withColumnRenamed(
        "call_id", "poll_ms"
    )


def build_top_hosts_responses(calls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return ``latest_top_hosts`` per top-hosts call as status, ``ts_ms`` and JSON ``body``."""
    route_calls = calls.filter(col("route") == TOP_HOSTS_ROUTE)
    return _build_snapshot_responses(
        route_calls, snapshots, _top_hosts_visible_ms(), top_hosts_json()
    )


def build_general_stats_responses(calls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return ``latest_general_stats`` per general call as status, ``ts_ms`` and JSON ``body``."""
    route_calls = calls.filter(col("route") == GENERAL_ROUTE)
    return _build_snapshot_responses(
        route_calls, snapshots, col("first_end_ms"), general_stats_json()
    )


def compute_freshness(
    calls: DataFrame, responses: DataFrame, stale_after_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute unanswered and stale call counts and snapshot age per day and route."""
    request_ms = unix_millis("asked_at")
    age_ms = request_ms - col("ts_ms")
    return (
        calls.join(responses, "call_id")
        .groupBy(utc_day(request_ms).alias("day"), "route")
        .agg(
            count("*").alias("calls"),
            count_if(col("status") == 404).alias("unanswered_calls"),
            count_if(age_ms > stale_after_ms).alias("stale_calls"),
            avg(age_ms).alias("mean_age_ms"),
            F.max(age_ms).alias("max_age_ms"),
        )
    )
