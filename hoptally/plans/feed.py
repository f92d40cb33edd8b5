"""Feed health queries: JSON keys, missing and duplicate messages, lag, throughput and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.operators import feed_health
from hoptally.plans import inputs
from hoptally.sources.datasets import read_dataset


def feed_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types observed in each topic."""
    return feed_health.profile_keys(inputs.feed_messages(spark, data_dir))


FEED_KEY_PROFILE_SQL = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS objects
    FROM ({inputs.parse_json_sql("feed_messages", "value")}) WHERE doc IS NOT NULL),
members AS (
    SELECT message_id, topic, received_at, objects, unnest(json_keys(doc)) AS json_key,
           unnest(json_type(doc, '$.*')) AS kind, generate_subscripts(json_keys(doc), 1) AS place
    FROM objects),
last_uses AS (
    SELECT * FROM members QUALIFY place = max(place) OVER (PARTITION BY message_id, json_key))
SELECT topic, json_key, CASE
           WHEN kind = 'VARCHAR' THEN 'string'
           WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(kind) END AS json_type,
       count(*) AS messages, count(*) / max(objects) AS share,
       epoch_ms(min(received_at)) AS first_seen_ms
FROM last_uses GROUP BY ALL
"""


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that the consumer never received."""
    return feed_health.find_offset_gaps(read_dataset(spark, data_dir, "feed_messages"))


FEED_OFFSET_GAPS_SQL = """
SELECT topic, shard, previous + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - previous - 1 AS missing
FROM (
    SELECT *, lag(msg_offset) OVER (PARTITION BY topic, shard ORDER BY msg_offset) AS previous
    FROM feed_messages)
WHERE msg_offset - previous > 1
"""


def feed_disorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late clicks an event-time watermark would drop at several delay thresholds."""
    return feed_health.summarize_late_clicks(inputs.read_feed_clicks(spark, data_dir))


FEED_DISORDER_REPORT_SQL = f"""
WITH {inputs.FEED_CLICKS_CTE},
delays AS (
    SELECT topic,
           max(t) OVER (PARTITION BY topic, shard ORDER BY msg_offset, message_id) - t AS lateness
    FROM clicks)
SELECT topic, allowance_s, count(*) AS clicks,
       count(*) FILTER (lateness > allowance_s) AS late_clicks, late_clicks / count(*) AS late_share
FROM (SELECT *, unnest([0, 4, 60, 300, 3600]) AS allowance_s FROM delays)
GROUP BY topic, allowance_s
"""


def feed_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered clicks per topic, with the longest span from first to last delivery."""
    return feed_health.summarize_redeliveries(inputs.read_feed_clicks(spark, data_dir))


FEED_REDELIVERY_REPORT_SQL = f"""
WITH {inputs.FEED_CLICKS_CTE},
copies AS (
    SELECT topic, count(*) AS n, epoch_ms(max(received_at)) - epoch_ms(min(received_at)) AS spread
    FROM clicks GROUP BY topic, _id, t, r, u, nk, c, if(_id <> '', NULL, message_id))
SELECT topic, sum(n)::BIGINT AS deliveries, count(*) AS clicks,
       count(*) FILTER (n > 1) AS repeated_clicks, max(n) AS max_copies,
       max(spread) AS max_spread_ms
FROM copies GROUP BY topic
"""


def counter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least five minutes with no counter writes for any host."""
    return feed_health.find_minutes_without_writes(
        read_dataset(spark, data_dir, "counter_writes")
    )


COUNTER_OUTAGES_SQL = """
SELECT lag(end_ms) OVER (ORDER BY end_ms) + 60000 AS start_ms, end_ms,
       (end_ms - start_ms) // 60000 AS silent_minutes
FROM (SELECT DISTINCT epoch_ms(minute) // 60000 * 60000 AS end_ms FROM counter_writes)
QUALIFY silent_minutes >= 5
"""


def feed_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail click-to-arrival latency per topic and five-minute window."""
    return feed_health.lag_quantiles(inputs.read_feed_clicks(spark, data_dir))


def peak_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily 1-second and 5-minute click peaks for sizing the stream's rate limit."""
    return feed_health.peak_rates(inputs.read_history_clicks(spark, data_dir))


PEAK_CLICK_RATES_SQL = f"""
WITH {inputs.HISTORY_CLICKS_CTE},
rates AS (
    SELECT day, ts_ms, count(*) OVER (PARTITION BY t) AS in_second,
           count(*) OVER (ORDER BY t RANGE 299 PRECEDING) AS in_window
    FROM clicks)
SELECT day, count(*) AS clicks, max(in_second) AS peak_second_clicks,
       max(in_window) AS peak_window_clicks, first(ts_ms ORDER BY in_window DESC, ts_ms) AS peak_ms
FROM rates GROUP BY day
"""
