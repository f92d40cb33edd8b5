"""Jobs that publish the statistics as API responses and JSON Lines exports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, unix_millis

from hoptally.functions.columns import explode_labelled_values
from hoptally.functions.epoch import MINUTE_MS, epoch_ms_to_date
from hoptally.functions.public_json import (
    counter_json,
    general_stats_json,
    top_hosts_json,
)
from hoptally.operators import serving
from hoptally.operators.clicks import DIRECTIONS
from hoptally.session import materialize
from hoptally.sources.lines import overwrite_text_partitions
from hoptally.sources.stats_tables import StatsTables


def answer_count_calls(
    requests: DataFrame, counters: DataFrame, output: str
) -> DataFrame:
    """Write one JSON line, ``{"call_id":..,"body":[..]}``, per counts request.

    ``output`` must not exist yet. Returns one row per counter in the responses.
    """
    matches = materialize(
        serving.join_requests_to_counters(
            serving.parse_counts_requests(requests), counters
        )
    )
    serving.build_counts_responses(requests, matches).write.json(output)
    return matches


def _get_date_range(timestamps: DataFrame) -> tuple[date, date]:
    """Return the earliest and latest dates in a column of epoch milliseconds."""
    min_ms, max_ms = timestamps.toDF("ms").agg(F.min("ms"), F.max("ms")).first()
    return epoch_ms_to_date(min_ms or 0), epoch_ms_to_date(max_ms or 0)


def answer_calls(requests: DataFrame, tables: StatsTables, output: str) -> None:
    """Write each route's responses to ``counts``, ``topk`` or ``general`` under ``output``.

    Reads are pruned to the date range that the requests cover.
    """
    request_times = requests.select(unix_millis("asked_at"))
    counts_date_range = _get_date_range(
        request_times.union(serving.parse_counts_requests(requests).select("after_ms"))
    )
    answer_count_calls(
        requests, tables.host_counts.read(*counts_date_range), f"{output}/counts"
    )
    date_range = _get_date_range(request_times)
    serving.build_top_hosts_responses(
        requests, tables.top_hosts.windows(*date_range)
    ).write.json(f"{output}/topk")
    general_responses = serving.build_general_stats_responses(
        requests, tables.general_stats.windows(*date_range)
    )
    general_responses.write.json(f"{output}/general")


def answer_polls(polls: DataFrame, tables: StatsTables, slide_ms: int) -> DataFrame:
    """Answer ``polls(poll_ms)`` from the streaming job's tables, pruned to the polls' dates."""
    date_range = _get_date_range(polls)
    snapshots = tables.top_hosts.windows(*date_range), tables.general_stats.windows(
        *date_range
    )
    return serving.build_poll_responses(polls, *snapshots, slide_ms)


def build_dashboard_view(
    tables: StatsTables, now_ms: int, hosts: Sequence[str], lookback_minutes: int
) -> DataFrame:
    """Return the latest general statistics, top hosts and recent host counters as JSON lines."""
    start_date = epoch_ms_to_date(now_ms - lookback_minutes * MINUTE_MS)
    today = epoch_ms_to_date(now_ms)
    general_stats = serving.latest_general_stats(
        tables.general_stats.windows(today, today), now_ms
    )
    top_hosts = serving.latest_top_hosts(tables.top_hosts.windows(today, today), now_ms)
    counters = tables.host_counts.read(start_date, today)
    counts = serving.get_recent_counts(counters, now_ms, hosts, lookback_minutes)
    return (
        general_stats.select(general_stats_json().alias("body"))
        .union(top_hosts.select(top_hosts_json()))
        .union(counts.select(counter_json()))
    )


def export_stats(
    tables: StatsTables,
    output: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Export ``start_date`` through ``end_date`` (all days by default) in the public JSON formats.

    Only those days are read, and only their partitions ``<output>/kind=<kind>/day=<day>`` are
    overwritten. Returns the full export as ``kind``, ``day`` and ``body``.
    """
    exports_by_kind = {
        "counts": (tables.host_counts, counter_json()),
        "topk": (tables.top_hosts, top_hosts_json()),
        "general": (tables.general_stats, general_stats_json()),
    }
    export_dfs = [
        table.read(start_date, end_date).select(
            body.alias("body"), lit(kind).alias("kind"), "day"
        )
        for kind, (table, body) in exports_by_kind.items()
    ]
    combined = reduce(DataFrame.unionByName, export_dfs).hint(
        "rebalance", "kind", "day"
    )
    return overwrite_text_partitions(combined, output).select("kind", "day", "body")


def read_unpivoted_stats(tables: StatsTables) -> DataFrame:
    """Read all three tables in long format: ``stat``, ``day``, ``ts_ms``, ``hostname``, ``value``.

    General statistics are not tied to a host, so their ``hostname`` is an empty string.
    """

    def unpivot(*columns: str) -> Column:
        return explode_labelled_values(
            "stat", "value", {name: name for name in columns}
        )

    counts = tables.host_counts.read().select(
        "day",
        col("minute_ms").alias("ts_ms"),
        "hostname",
        unpivot("total", "first_visits"),
    )
    top_hosts = (
        tables.top_hosts.read()
        .select("day", "ts_ms", unpivot(*DIRECTIONS))
        .select("day", "ts_ms", "stat", explode("value").alias("hostname", "value"))
    )
    general_stats = tables.general_stats.read().select(
        "day", "ts_ms", lit("").alias("hostname"), unpivot("dest_hosts", "countries")
    )
    return reduce(DataFrame.unionByName, [counts, top_hosts, general_stats]).select(
        "stat", "day", "ts_ms", "hostname", "value"
    )
