"""Shared query inputs, as DataFrames and as common table expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.operators.clicks import decode_clicks, extract_clicks
from hoptally.operators.counters import merge_increments
from hoptally.sources.datasets import (
    read_dataset,
    repartition_small_input,
    stream_dataset,
)


def read_history_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid clicks from the historical redirect log."""
    return extract_clicks(
        repartition_small_input(read_dataset(spark, data_dir, "redirect_log"))
    )


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw feed messages, repartitioning small inputs for parallel parsing."""
    return repartition_small_input(read_dataset(spark, data_dir, "feed_messages"))


def read_feed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feed messages and decode the valid clicks."""
    return decode_clicks(feed_messages(spark, data_dir))


def stream_feed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feed messages as a stream and decode the valid clicks."""
    return decode_clicks(stream_dataset(spark, data_dir, "feed_messages"))


def read_stored_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged increments and aggregate them into counters."""
    return merge_increments(read_dataset(spark, data_dir, "counter_writes")).drop(
        "writes"
    )


# Grammar for a URI with a host, per RFC 2396 and RFC 2732. Group 1 captures the host.
_USERINFO_CHAR = r"[A-Za-z0-9_.!~*''();:&=+$,-]|%[0-9A-Fa-f]{2}|[^\x00-\x9f\pZ]"
_OCTET = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?"
_HOSTNAME = rf"(?:{_LABEL}|(?:{_LABEL}\.)+[A-Za-z](?:[A-Za-z0-9-]*[A-Za-z0-9])?)\.?"
_URI = (
    rf"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:(?:{_USERINFO_CHAR})*@)?"
    rf"(\[[0-9A-Fa-f.]*:[0-9A-Fa-f:.]+\]|{_OCTET}(?:\.{_OCTET}){{3}}|{_HOSTNAME})(?::\d{{0,9}})?"
    rf"(?:/(?:{_USERINFO_CHAR}|[/@])*)?(?:\?(?:{_USERINFO_CHAR}|[/@?\[\]])*)?(?:#(?:{_USERINFO_CHAR}|[/@?\[\]])*)?$"
)


def host_sql(url: str) -> str:
    """Build SQL that extracts the host from a URL column."""
    host = f"nullif(regexp_extract(split_part({url}, ' ', 1), '{_URI}', 1), '')"
    bare_host = f"regexp_replace({host}, '^www[.]', '')"
    return f"if({url} = 'direct', 'DIRECT', ifnull({bare_host}, 'INVALID'))"


def day_sql(ts_ms: str) -> str:
    """Build SQL that converts epoch milliseconds to a UTC date."""
    return f"epoch_ms({ts_ms})::DATE"


def is_json_object_sql(json_col: str) -> str:
    """Build a SQL check for one JSON object. DuckDB alone would allow NaN and trailing commas."""
    masked_json = rf"""regexp_replace({json_col}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return (
        rf"(json_valid({json_col}) AND regexp_matches({json_col}, '^\s*[{{]') "
        rf"AND NOT regexp_matches({masked_json}, '(?i),\s*[\]}}]|nan|inf'))"
    )


def parse_json_sql(relation: str, json_col: str) -> str:
    """Build SQL that adds each row's JSON object as ``doc`` and raw values as ``raw_<key>``."""
    raw_columns = ", ".join(
        f"list_last(list_filter(members, lambda m: m[1] = '{key}'))[2]::VARCHAR AS raw_{key}"
        for key in ("t", "r", "u", "nk", "c", "_id")
    )
    return f"""
    SELECT * EXCLUDE (members), {raw_columns} FROM (
        SELECT *, list_zip(json_keys(doc), json_extract(doc, '$.*')) AS members
        FROM (SELECT *, if({is_json_object_sql(json_col)}, {json_col}, NULL) AS doc FROM {relation}))"""


def _clicks_sql(relation: str) -> str:
    return f"""
    SELECT *, t * 1000 AS ts_ms, t // 60 * 60000 AS minute_ms, {day_sql("t * 1000")} AS day,
           {host_sql("r")} AS source_host, {host_sql("u")} AS dest_host,
           (nk <> 1)::INTEGER AS first_visit
    FROM {relation}
    WHERE t BETWEEN 0 AND 4294967295
      AND r IS NOT NULL AND u IS NOT NULL AND nk IS NOT NULL AND c IS NOT NULL"""


def decode_clicks_sql(relation: str, json_col: str) -> str:
    """Build SQL that decodes valid clicks from a relation's JSON string column."""
    integer_columns = [
        f"try_cast(if(raw_{key} SIMILAR TO '-?[0-9]+', raw_{key}, NULL) AS {sql_type}) AS {key}"
        for key, sql_type in (("t", "BIGINT"), ("nk", "INTEGER"))
    ]
    string_columns = [
        f"""if(raw_{key} LIKE '"%', raw_{key}::JSON ->> '$', NULL) AS {key}"""
        for key in ("r", "u", "c", "_id")
    ]
    typed_columns = ", ".join(integer_columns + string_columns)
    return _clicks_sql(
        f"(SELECT *, {typed_columns} FROM ({parse_json_sql(relation, json_col)}))"
    )


HISTORY_CLICKS_CTE = f"clicks AS MATERIALIZED ({_clicks_sql('redirect_log')})"

VISITOR_CLICKS_CTE = f"clicks AS MATERIALIZED ({_clicks_sql('visitor_log')})"

FEED_CLICKS_CTE = (
    f"clicks AS MATERIALIZED ({decode_clicks_sql('feed_messages', 'value')})"
)

DIRECTED_CLICKS_CTE = """directed AS (
    SELECT *, 'inbound' AS direction, source_host AS hostname FROM clicks
    UNION ALL SELECT *, 'outbound', dest_host FROM clicks)"""

HOST_COUNTS_CTE = f"""{DIRECTED_CLICKS_CTE}, counted AS (
    SELECT day, minute_ms, hostname, count(*) AS total, sum(first_visit)::BIGINT AS first_visits
    FROM directed GROUP BY ALL)"""

STORED_COUNTERS_CTE = f"""counters AS (
    SELECT {day_sql("epoch_ms(minute)")} AS day, epoch_ms(minute) AS minute_ms, hostname,
           sum(total)::BIGINT AS total, sum(first_visits)::BIGINT AS first_visits,
           count(*) AS writes
    FROM (SELECT DISTINCT * FROM counter_writes) GROUP BY ALL)"""


def snapshots_sql(write_log: str) -> str:
    """Build SQL that selects the latest snapshot per timestamp from a write log."""
    return f"""
    SELECT * REPLACE ({day_sql("epoch_ms(ts)")} AS day),
           epoch_ms(ts) AS ts_ms, epoch_ms(window_end) AS window_end_ms
    FROM {write_log}
    QUALIFY row_number() OVER (PARTITION BY ts_ms ORDER BY window_end DESC, write_id DESC) = 1"""
