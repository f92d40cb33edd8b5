"""Link, creator and campaign reports over the click history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.operators import links
from hoptally.plans.inputs import HISTORY_CLICKS_CTE, read_history_clicks


def link_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's creation time and its first, median and last click times."""
    return links.compute_link_lifecycles(read_history_clicks(spark, data_dir))


LINK_LIFECYCLE_SQL = f"""
WITH {HISTORY_CLICKS_CTE},
dated AS (
    SELECT *, min(hc) FILTER (hc BETWEEN 0 AND 4294967295) OVER (PARTITION BY g) AS created
    FROM clicks WHERE g IS NOT NULL)
SELECT g AS link, count(*) AS clicks, count(DISTINCT h) AS short_links,
       min(created) * 1000 AS created_ms, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       quantile_disc(ts_ms, 0.5) AS half_ms,
       sum((t - created BETWEEN 0 AND 86399)::INTEGER)::BIGINT AS first_day_clicks
FROM dated GROUP BY g
"""


def link_creator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach metrics and the most-clicked short link for each creator account."""
    return links.compute_creator_reach(read_history_clicks(spark, data_dir))


LINK_CREATOR_REPORT_SQL = f"""
WITH {HISTORY_CLICKS_CTE},
made AS (
    SELECT *, ifnull(l, '') AS creator, count(h) OVER (PARTITION BY creator, h) AS link_clicks
    FROM clicks)
SELECT creator, count(*) AS clicks, sum(first_visit)::BIGINT AS first_visits,
       count(DISTINCT h) AS short_links, count(DISTINCT dest_host) AS dest_hosts,
       count(DISTINCT c) AS countries, count(DISTINCT day) AS active_days,
       first(h ORDER BY link_clicks DESC, h) AS best_link,
       nullif(max(link_clicks), 0) AS best_link_clicks
FROM made GROUP BY creator
"""


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks by the UTM campaign and source in their destination URLs."""
    return links.count_campaign_clicks(read_history_clicks(spark, data_dir))


def _utm_param_sql(name: str) -> str:
    raw = f"list_filter(pieces, lambda piece: starts_with(piece, '{name}='))[1][{len(name) + 2}:]"
    well_formed = f"regexp_full_match({raw}, '([^%]|%[0-9A-Fa-f]{{2}})*')"
    decoded = f"try(url_decode(replace({raw}, '+', ' ')))"
    return f"coalesce(if({well_formed}, {decoded}, NULL), {raw}, '')"


CAMPAIGN_REPORT_SQL = f"""
WITH {HISTORY_CLICKS_CTE},
split AS (
    SELECT *, string_split(regexp_extract(split_part(u, '#', 1), '(?s)[?](.*)', 1), '&') AS pieces
    FROM clicks),
tagged AS (
    SELECT *, {_utm_param_sql("utm_campaign")} AS campaign, {_utm_param_sql("utm_source")} AS campaign_source
    FROM split)
SELECT dest_host, campaign, campaign_source, count(*) AS clicks,
       sum(first_visit)::BIGINT AS first_visits, min(day) AS first_day, max(day) AS last_day
FROM tagged WHERE campaign <> '' GROUP BY ALL
"""
