"""Host and page traffic reports over the click history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.operators import traffic
from hoptally.plans.inputs import (
    DIRECTED_CLICKS_CTE,
    HISTORY_CLICKS_CTE,
    read_history_clicks,
)


def daily_host_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic per host and direction, with share, rank and running total."""
    return traffic.compute_daily_host_stats(read_history_clicks(spark, data_dir))


DAILY_HOST_REPORT_SQL = f"""
WITH {HISTORY_CLICKS_CTE}, {DIRECTED_CLICKS_CTE},
counts AS (
    SELECT day, direction, hostname, count(*) AS clicks, sum(first_visit)::BIGINT AS first_visits,
           count(DISTINCT c) AS countries
    FROM directed GROUP BY ALL)
SELECT *, clicks / sum(clicks) OVER (PARTITION BY day, direction) AS share,
       (rank() OVER (PARTITION BY day, direction ORDER BY clicks DESC, hostname))::INTEGER AS rank,
       (sum(clicks) OVER (PARTITION BY direction, hostname ORDER BY day))::BIGINT AS running_clicks
FROM counts
"""


def referral_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by referrer and destination, and rank referrers per destination."""
    return traffic.compute_referral_flows(read_history_clicks(spark, data_dir))


REFERRAL_FLOWS_SQL = f"""
WITH {HISTORY_CLICKS_CTE},
pairs AS (
    SELECT source_host, dest_host, count(*) AS clicks, sum(first_visit)::BIGINT AS first_visits,
           min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
    FROM clicks GROUP BY ALL)
SELECT *, clicks / sum(clicks) OVER (PARTITION BY source_host) AS share_of_source,
       clicks / sum(clicks) OVER (PARTITION BY dest_host) AS share_of_dest,
       (rank() OVER (PARTITION BY dest_host ORDER BY clicks DESC, source_host))::INTEGER AS rank
FROM pairs
"""


def traffic_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each destination's daily clicks into direct, invalid, own, sister and external."""
    return traffic.compute_source_mix(read_history_clicks(spark, data_dir))


TRAFFIC_SOURCE_MIX_SQL = f"""
WITH {HISTORY_CLICKS_CTE},
classed AS (
    SELECT *, CASE
        WHEN source_host IN ('DIRECT', 'INVALID') THEN source_host
        WHEN source_host = dest_host THEN 'own'
        WHEN source_host IN (SELECT dest_host FROM clicks) THEN 'sister' END AS kind
    FROM clicks)
SELECT day, dest_host, count(*) AS clicks,
       count(*) FILTER (kind = 'DIRECT') AS direct_clicks,
       count(*) FILTER (kind = 'INVALID') AS invalid_clicks,
       count(*) FILTER (kind = 'own') AS own_clicks,
       count(*) FILTER (kind = 'sister') AS sister_clicks,
       count(*) FILTER (kind IS NULL) AS external_clicks
FROM classed GROUP BY ALL
"""


def top_destinations_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top destinations, with lift relative to their overall click share."""
    return traffic.rank_destinations_by_country(read_history_clicks(spark, data_dir))


TOP_DESTINATIONS_PER_COUNTRY_SQL = f"""
WITH {HISTORY_CLICKS_CTE},
counts AS (
    SELECT c AS country_code, dest_host, count(*) AS clicks,
           sum(count(*)) OVER (PARTITION BY c) AS country_clicks,
           sum(count(*)) OVER (PARTITION BY dest_host) / sum(count(*)) OVER () AS overall_share,
           (rank() OVER (PARTITION BY c ORDER BY count(*) DESC, dest_host))::INTEGER AS rank
    FROM clicks GROUP BY c, dest_host)
SELECT country_code, rank, dest_host, clicks, clicks / country_clicks AS share,
       share / overall_share AS lift
FROM counts WHERE rank <= 10 AND clicks * 100 >= country_clicks
"""


def domain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up destination traffic to every level of the domain hierarchy."""
    return traffic.compute_domain_totals(read_history_clicks(spark, data_dir))


DOMAIN_ROLLUP_SQL = f"""
WITH {HISTORY_CLICKS_CTE},
sites AS (
    SELECT first_visit, string_split(regexp_replace(lower(dest_host), '[.]$', ''), '.') AS labels
    FROM clicks WHERE NOT regexp_full_match(dest_host, 'DIRECT|INVALID|[0-9.]+|[[].*')),
levels AS (SELECT *, unnest(generate_series(1, len(labels)))::INTEGER AS depth FROM sites)
SELECT array_to_string(labels[-depth:], '.') AS domain_name, depth, count(*) AS clicks,
       sum(first_visit)::BIGINT AS first_visits,
       count(*) FILTER (depth = len(labels)) AS own_clicks, count(DISTINCT labels) AS sites
FROM levels GROUP BY ALL
"""


def trending_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by day-over-day click gain, per day and direction."""
    return traffic.find_trending_hosts(read_history_clicks(spark, data_dir))


TRENDING_HOSTS_SQL = f"""
WITH {HISTORY_CLICKS_CTE}, {DIRECTED_CLICKS_CTE},
counts AS (SELECT day, direction, hostname, count(*) AS clicks FROM directed GROUP BY ALL),
gains AS (
    SELECT today.*, ifnull(before.clicks, 0) AS previous_clicks,
           today.clicks - previous_clicks AS gain
    FROM counts today LEFT JOIN counts before
      ON (before.day + 1, before.direction, before.hostname)
       = (today.day, today.direction, today.hostname))
SELECT day, direction,
       (rank() OVER (PARTITION BY day, direction ORDER BY gain DESC, hostname))::INTEGER AS rank,
       hostname, clicks, previous_clicks, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 10
"""


def host_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly traffic spikes against each destination's trailing 24-hour baseline."""
    return traffic.detect_hourly_spikes(read_history_clicks(spark, data_dir))


HOST_TRAFFIC_SPIKES_SQL = f"""
WITH {HISTORY_CLICKS_CTE},
hours AS (SELECT dest_host, t // 3600 AS hour, count(*) AS clicks FROM clicks GROUP BY ALL),
baselines AS (
    SELECT busy.dest_host, busy.hour, busy.clicks, ifnull(hours.clicks, 0) AS earlier
    FROM (SELECT *, unnest(generate_series(1, 24)) AS back FROM hours WHERE clicks >= 10) busy
    LEFT JOIN hours ON hours.dest_host = busy.dest_host AND hours.hour = busy.hour - back)
SELECT dest_host, hour * 3600000 AS hour_ms, clicks,
       avg(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_sd
FROM baselines GROUP BY dest_host, hour, clicks
HAVING 24 * clicks - sum(earlier) > 3 * sqrt(24 * sum(earlier ** 2) - sum(earlier) ** 2)
"""


def referrer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new referrers."""
    return traffic.compute_referrer_retention(read_history_clicks(spark, data_dir))


REFERRER_RETENTION_SQL = f"""
WITH {HISTORY_CLICKS_CTE},
visits AS (
    SELECT source_host, date_trunc('week', day)::DATE AS week,
           min(week) OVER (PARTITION BY source_host) AS cohort_week
    FROM clicks WHERE source_host NOT IN ('DIRECT', 'INVALID')),
cohorts AS (
    SELECT cohort_week, count(DISTINCT source_host) AS cohort_hosts FROM visits GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT source_host) AS active_hosts, count(*) AS clicks, cohort_hosts,
       active_hosts / cohort_hosts AS retention
FROM visits JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_hosts
"""


def top_urls_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most clicked pages for each destination."""
    return traffic.get_top_pages(read_history_clicks(spark, data_dir))


TOP_URLS_PER_HOST_SQL = f"""
WITH {HISTORY_CLICKS_CTE},
counts AS (
    SELECT dest_host, regexp_extract(u, '^[^?#]*') AS page, count(*) AS clicks,
           sum(first_visit)::BIGINT AS first_visits
    FROM clicks WHERE dest_host NOT IN ('DIRECT', 'INVALID') GROUP BY ALL)
SELECT dest_host,
       (rank() OVER (PARTITION BY dest_host ORDER BY clicks DESC, page))::INTEGER AS rank,
       page, clicks, first_visits, clicks / sum(clicks) OVER (PARTITION BY dest_host) AS share
FROM counts QUALIFY rank <= 10
"""
