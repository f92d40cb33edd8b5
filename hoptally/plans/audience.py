"""Audience reports over the click history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.operators import audience
from hoptally.operators.clicks import extract_clicks
from hoptally.operators.visitors import sessionize
from hoptally.plans.inputs import (
    HISTORY_CLICKS_CTE,
    VISITOR_CLICKS_CTE,
    read_history_clicks,
)
from hoptally.sources.datasets import read_dataset, repartition_small_input


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per 1-degree and 10-degree grid cell, with each cell's top destination."""
    return audience.count_by_grid_cell(read_history_clicks(spark, data_dir))


GEO_GRID_COUNTS_SQL = f"""
WITH {HISTORY_CLICKS_CTE},
located AS (
    SELECT *, unnest([1, 10]) AS cell_degrees FROM clicks
    WHERE len(ll) = 2 AND abs(ll[1]) <= 90 AND abs(ll[2]) <= 180 AND (ll[1] <> 0 OR ll[2] <> 0)),
counts AS (
    SELECT cell_degrees, floor(ll[1] / cell_degrees)::INTEGER * cell_degrees AS south,
           floor(ll[2] / cell_degrees)::INTEGER * cell_degrees AS west,
           dest_host, count(*) AS n, sum(first_visit) AS firsts
    FROM located GROUP BY ALL)
SELECT cell_degrees, south, west, sum(n)::BIGINT AS clicks, sum(firsts)::BIGINT AS first_visits,
       first(dest_host ORDER BY n DESC, dest_host) AS top_host
FROM counts GROUP BY ALL
"""


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks by country, local weekday and local hour."""
    return audience.count_by_local_hour(read_history_clicks(spark, data_dir))


LOCAL_HOUR_PROFILE_SQL = f"""
WITH {HISTORY_CLICKS_CTE},
zoned AS MATERIALIZED (
    SELECT * FROM clicks WHERE tz LIKE '%/%' AND tz IN (SELECT name FROM pg_timezone_names())),
counts AS (
    SELECT c AS country_code, isodow(wall)::INTEGER AS local_weekday,
           hour(wall)::INTEGER AS local_hour, count(*) AS clicks
    FROM (SELECT c, timezone(tz, to_timestamp(t)) AS wall FROM zoned) GROUP BY ALL)
SELECT *, clicks / sum(clicks) OVER (PARTITION BY country_code) AS share FROM counts
"""


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of clicks by preferred language for each destination."""
    return audience.language_shares(read_history_clicks(spark, data_dir))


LANGUAGE_MIX_SQL = f"""
WITH {HISTORY_CLICKS_CTE},
entries AS (
    SELECT line_id, unnest(parts) AS entry, generate_subscripts(parts, 1) AS place
    FROM (SELECT line_id, string_split(replace(al, ' ', ''), ',') AS parts FROM clicks)),
weighted AS (
    SELECT *, ifnull(try_cast(split_part(entry, ';q=', 2) AS DOUBLE), 1) AS weight FROM entries
    WHERE regexp_full_match(entry, '[A-Za-z]{{1,8}}(-[A-Za-z0-9]+)*(;q=[0-9]([.][0-9]+)?)?')),
preferred AS (
    SELECT line_id, regexp_extract(lower(first(entry ORDER BY -weight, place)), '[a-z]+') AS best
    FROM weighted WHERE weight > 0 GROUP BY line_id),
counts AS (
    SELECT dest_host, ifnull(best, 'und') AS lang, count(*) AS clicks
    FROM clicks LEFT JOIN preferred USING (line_id) GROUP BY ALL)
SELECT *, clicks / sum(clicks) OVER (PARTITION BY dest_host) AS share FROM counts
"""


def user_agent_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by device class and browser, with subtotals."""
    return audience.agent_breakdown(read_history_clicks(spark, data_dir))


USER_AGENT_BREAKDOWN_SQL = f"""
WITH {HISTORY_CLICKS_CTE},
agents AS (
    SELECT day, first_visit, unnest(['browser', 'device', 'day']) AS detail,
           if(a LIKE '%/%', split_part(a, '/', 1), 'unknown') AS product, CASE
               WHEN a IS NULL OR a NOT LIKE '%/%' THEN 'unknown'
               WHEN regexp_matches(a, '(?i)bot') THEN 'robot'
               WHEN regexp_matches(a, '(?i)tablet') THEN 'tablet'
               WHEN regexp_matches(a, '(?i)mobile') THEN 'phone'
               ELSE 'desktop' END AS kind
    FROM clicks)
SELECT day, detail, if(detail = 'day', '', kind) AS device,
       if(detail = 'browser', product, '') AS browser,
       count(*) AS clicks, sum(first_visit)::BIGINT AS first_visits
FROM agents GROUP BY ALL
"""


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize visitor clicks using a 30-minute inactivity gap, with entry and exit hosts."""
    return sessionize(
        extract_clicks(
            repartition_small_input(read_dataset(spark, data_dir, "visitor_log"))
        )
    )


VISITOR_SESSIONS_SQL = f"""
WITH {VISITOR_CLICKS_CTE},
paused AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY a ORDER BY ts_ms) AS pause_ms
    FROM clicks WHERE a IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms >= 1800000) OVER (PARTITION BY a ORDER BY ts_ms) AS number
    FROM paused)
SELECT a AS user_agent, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS clicks,
       first(source_host ORDER BY ts_ms, source_host) AS source_host,
       first(dest_host ORDER BY ts_ms, source_host, dest_host) AS entry_host,
       last(dest_host ORDER BY ts_ms, source_host, dest_host) AS exit_host
FROM numbered GROUP BY a, number
"""
