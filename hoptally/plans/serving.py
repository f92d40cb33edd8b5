"""Queries that build responses to logged statistics API calls and export the statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoptally.jobs.maintenance import load_snapshot_writes
from hoptally.jobs.publishing import answer_count_calls, export_stats
from hoptally.operators import serving
from hoptally.operators.snapshots import to_versioned_snapshots
from hoptally.plans import inputs
from hoptally.session import run_concurrently, new_work_dir
from hoptally.sources.datasets import read_dataset
from hoptally.sources.stats_tables import StatsTables

_MATCHES = f"""{inputs.STORED_COUNTERS_CTE},
requests AS (
    SELECT DISTINCT call_id, epoch_ms(asked_at) AS now_ms,
           if(regexp_full_match(n, '[+-]?[0-9]{{1,9}}'), try_cast(n AS BIGINT), 30) AS minutes,
           unnest(ifnull(string_split(hostnames, ','), {list(serving.DEFAULT_HOSTS)})) AS hostname
    FROM api_calls WHERE route = '/stats/counts'),
matches AS (
    SELECT call_id, hostname, minute_ms, total, first_visits
    FROM requests JOIN counters USING (hostname)
    WHERE minute_ms > now_ms - minutes * 60000 AND minute_ms <= now_ms)"""

_TOP_HOSTS_BODY = """json_object(
    'ts', epoch_ms(ts),
    'inbound', map_from_entries(list_sort(map_entries(inbound))),
    'outbound', map_from_entries(list_sort(map_entries(outbound))))::VARCHAR"""

_GENERAL_BODY = """json_object(
    'ts', epoch_ms(ts), 'governmentHosts', ifnull(dest_hosts, 0),
    'countryCodes', ifnull(countries, 0))::VARCHAR"""


def _responses_sql(route: str, writes_table: str, condition: str, body: str) -> str:
    return f"""
    SELECT call_id, if(ts IS NULL, 404, 200) AS status, epoch_ms(ts) AS ts_ms, body
    FROM api_calls LEFT JOIN (SELECT *, {body} AS body FROM {writes_table})
      ON {inputs.day_sql("epoch_ms(ts)")} = {inputs.day_sql("epoch_ms(asked_at)")} AND {condition}
    WHERE route = '{route}'
    QUALIFY row_number() OVER (
        PARTITION BY call_id ORDER BY ts DESC, window_end DESC, write_id DESC) = 1"""


def serve_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON response for each counts call, and return the counters in the responses."""
    return answer_count_calls(
        read_dataset(spark, data_dir, "api_calls"),
        inputs.read_stored_counters(spark, data_dir),
        new_work_dir(spark, "responses"),
    )


SERVE_HOST_COUNTS_SQL = f"WITH {_MATCHES} SELECT * FROM matches"


def zero_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the hosts of each counts call on one time axis, filling missing counters with 0."""
    requests = serving.parse_counts_requests(read_dataset(spark, data_dir, "api_calls"))
    counters = inputs.read_stored_counters(spark, data_dir)
    return serving.zero_fill_counts(
        serving.join_requests_to_counters(requests, counters)
    )


ZERO_FILLED_SERIES_SQL = f"""
WITH {_MATCHES},
axis AS (
    SELECT DISTINCT call_id, minute_ms,
           dense_rank() OVER (PARTITION BY call_id ORDER BY minute_ms)::INTEGER AS axis_position
    FROM matches)
SELECT call_id, hostname, minute_ms, axis_position, ifnull(total, 0) AS total
FROM axis JOIN (SELECT DISTINCT call_id, hostname FROM matches) USING (call_id)
LEFT JOIN matches USING (call_id, hostname, minute_ms)
"""


def serve_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest same-day snapshot available as of each top-hosts call, as JSON."""
    writes = to_versioned_snapshots(read_dataset(spark, data_dir, "topk_writes"))
    return serving.build_top_hosts_responses(
        read_dataset(spark, data_dir, "api_calls"), writes
    )


SERVE_TOP_HOSTS_SQL = _responses_sql(
    "/stats/topk",
    "topk_writes",
    "window_end <= asked_at AND ts < asked_at",
    _TOP_HOSTS_BODY,
)


def serve_general_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest same-day distinct counts as of each general-stats call, as JSON."""
    writes = to_versioned_snapshots(read_dataset(spark, data_dir, "gen_stats_writes"))
    return serving.build_general_stats_responses(
        read_dataset(spark, data_dir, "api_calls"), writes
    )


SERVE_GENERAL_STATS_SQL = _responses_sql(
    "/stats/general", "gen_stats_writes", "window_end <= asked_at", _GENERAL_BODY
)


def serving_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the two snapshot routes returned no data or data over a minute old."""
    responses = serve_top_hosts(spark, data_dir).union(
        serve_general_stats(spark, data_dir)
    )
    return serving.compute_freshness(
        read_dataset(spark, data_dir, "api_calls"), responses
    )


SERVING_FRESHNESS_SQL = f"""
WITH responses AS (({SERVE_TOP_HOSTS_SQL}) UNION ALL ({SERVE_GENERAL_STATS_SQL}))
SELECT {inputs.day_sql("epoch_ms(asked_at)")} AS day, route, count(*) AS calls,
       count(*) - count(age) AS unanswered_calls, count(*) FILTER (age > 60000) AS stale_calls,
       avg(age) AS mean_age_ms, max(age) AS max_age_ms
FROM (SELECT *, epoch_ms(asked_at) - ts_ms AS age FROM api_calls JOIN responses USING (call_id))
GROUP BY ALL
"""


def stats_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three statistics tables from the logged writes, and export them as JSON lines."""
    work_dir = new_work_dir(spark, "export")
    tables = StatsTables(spark, f"{work_dir}/stats")
    read_writes = partial(read_dataset, spark, data_dir)
    run_concurrently(
        spark,
        partial(
            tables.host_counts.replace, inputs.read_stored_counters(spark, data_dir)
        ),
        partial(load_snapshot_writes, read_writes("topk_writes"), tables.top_hosts),
        partial(
            load_snapshot_writes, read_writes("gen_stats_writes"), tables.general_stats
        ),
    )
    return export_stats(tables, f"{work_dir}/json")


STATS_JSON_EXPORT_SQL = f"""
WITH {inputs.STORED_COUNTERS_CTE}
SELECT 'counts' AS kind, day, json_object(
    'ts', minute_ms, 'hostname', hostname, 'total', total, 'unique', first_visits)::VARCHAR AS body
FROM counters
UNION ALL SELECT 'topk', day, {_TOP_HOSTS_BODY} FROM ({inputs.snapshots_sql("topk_writes")})
UNION ALL SELECT 'general', day, {_GENERAL_BODY} FROM ({inputs.snapshots_sql("gen_stats_writes")})
"""
