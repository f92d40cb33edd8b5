"""Streaming feed monitoring queries: volume, routing, bursts, new hosts, surges and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoptally.plans import inputs
from hoptally.session import new_work_dir
from hoptally.sources.datasets import read_dataset, stream_dataset
from hoptally.streaming.bursts import ReferralBursts
from hoptally.streaming.counters import FeedVolumeMonitor
from hoptally.streaming.delivery import DeliveryAudit
from hoptally.streaming.ingest import LatenessRouter
from hoptally.streaming.new_hosts import NewHostRegistry
from hoptally.streaming.runner import StreamRun
from hoptally.streaming.surges import SurgeAlerts


def stream_union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the topic stream and the live feed, and count each source's rows per minute."""
    work_dir = new_work_dir(spark, "feed-meter")
    live_lines = stream_dataset(spark, data_dir, "live_lines")
    feeds = {
        "topic": stream_dataset(spark, data_dir, "feed_messages"),
        "live": live_lines.withColumnsRenamed(
            {"read_at": "received_at", "line": "value"}
        ),
    }
    monitor = FeedVolumeMonitor(spark, f"{work_dir}/meter", feeds)
    monitor.start(StreamRun(f"{work_dir}/checkpoint")).awaitTermination()
    return monitor.read()


STREAM_UNION_FEEDS_SQL = f"""
WITH united AS (
    SELECT 'topic' AS feed, epoch_ms(received_at) // 60000 * 60000 AS arrival, value
    FROM feed_messages
    UNION ALL SELECT 'live', epoch_ms(read_at) // 60000 * 60000, line FROM live_lines),
marks AS (
    SELECT arrival, feed FROM united
    UNION ALL BY NAME SELECT arrival, first_visit FROM ({inputs.decode_clicks_sql("united", "value")}))
SELECT arrival AS minute_ms, count(*) FILTER (feed = 'topic') AS topic_rows,
       count(*) FILTER (feed = 'live') AS live_rows, count(first_visit) AS clicks,
       count(*) FILTER (first_visit = 1) AS first_visits
FROM marks GROUP BY arrival
"""


def stream_late_click_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route on-time, late and early clicks to separate tables, and count the clicks in each."""
    work_dir = new_work_dir(spark, "routing")
    router = LatenessRouter(spark, work_dir)
    clicks = inputs.stream_feed_clicks(spark, data_dir)
    router.start(clicks, StreamRun(f"{work_dir}/checkpoint")).awaitTermination()
    return router.tally()


STREAM_LATE_CLICK_ROUTING_SQL = f"""
WITH {inputs.FEED_CLICKS_CTE}
SELECT topic, minute_ms, count(*) FILTER (lag_ms BETWEEN 0 AND 300000) AS on_time_clicks,
       count(*) FILTER (lag_ms > 300000) AS late_clicks,
       count(*) FILTER (lag_ms < 0) AS early_clicks
FROM (SELECT *, epoch_us(received_at) / 1000 - ts_ms AS lag_ms FROM clicks) GROUP BY ALL
"""


def stream_referral_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize clicks into bursts per referrer and destination, using a five-minute gap."""
    work_dir = new_work_dir(spark, "bursts")
    bursts = ReferralBursts(spark, f"{work_dir}/bursts")
    clicks = inputs.stream_feed_clicks(spark, data_dir)
    bursts.start(clicks, StreamRun(f"{work_dir}/checkpoint")).awaitTermination()
    return bursts.read()


STREAM_REFERRAL_BURSTS_SQL = f"""
WITH {inputs.FEED_CLICKS_CTE},
pauses AS (
    SELECT *, t - lag(t) OVER (PARTITION BY source_host, dest_host ORDER BY t) AS pause
    FROM clicks),
numbered AS (
    SELECT *, count(*) FILTER (pause > 300)
        OVER (PARTITION BY source_host, dest_host ORDER BY t) AS burst
    FROM pauses)
SELECT source_host, dest_host, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       count(*) AS clicks, sum(first_visit)::BIGINT AS first_visits
FROM numbered GROUP BY source_host, dest_host, burst
"""


def stream_new_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that appear in the feed but not in the stored counters."""
    work_dir = new_work_dir(spark, "new-hosts")
    registry = NewHostRegistry(spark, f"{work_dir}/register")
    clicks = inputs.stream_feed_clicks(spark, data_dir)
    known_hosts = read_dataset(spark, data_dir, "counter_writes")
    registry.start(
        clicks, known_hosts, StreamRun(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return registry.read()


STREAM_NEW_HOSTS_SQL = f"""
WITH {inputs.FEED_CLICKS_CTE}, {inputs.DIRECTED_CLICKS_CTE}
SELECT hostname, min(ts_ms) AS first_ms,
       first(message_id ORDER BY ts_ms, message_id) AS first_message_id,
       count(*) FILTER (direction = 'inbound') AS inbound_clicks,
       count(*) FILTER (direction = 'outbound') AS outbound_clicks
FROM directed ANTI JOIN counter_writes USING (hostname)
WHERE hostname NOT IN ('DIRECT', 'INVALID') GROUP BY hostname
"""


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes when a destination's click share exceeds 3x that of the prior 30 minutes."""
    work_dir = new_work_dir(spark, "surges")
    alerts = SurgeAlerts(spark, work_dir)
    clicks = inputs.stream_feed_clicks(spark, data_dir)
    alerts.start(clicks, StreamRun(f"{work_dir}/checkpoint")).awaitTermination()
    return alerts.read()


STREAM_SURGE_ALERTS_SQL = f"""
WITH {inputs.FEED_CLICKS_CTE},
counts AS (SELECT dest_host, minute_ms, count(*) AS clicks FROM clicks GROUP BY ALL)
SELECT *, (sum(clicks) OVER (PARTITION BY minute_ms))::BIGINT AS all_clicks,
       ifnull(sum(clicks) OVER (PARTITION BY dest_host ORDER BY minute_ms
           RANGE BETWEEN 1800000 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS prior_clicks,
       ifnull(sum(clicks) OVER (ORDER BY minute_ms
           RANGE BETWEEN 1800000 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS prior_all_clicks
FROM counts
QUALIFY clicks >= 3 AND clicks * 100 >= all_clicks
    AND clicks * prior_all_clicks > 3 * prior_clicks * all_clicks
"""


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic delivery count and minimum latency of each publishable live feed line."""
    work_dir = new_work_dir(spark, "delivery")
    audit = DeliveryAudit(spark, work_dir)
    lines = stream_dataset(spark, data_dir, "live_lines")
    messages = stream_dataset(spark, data_dir, "feed_messages").filter(
        col("topic") == "live"
    )
    audit.start(lines, messages, StreamRun(f"{work_dir}/checkpoint")).awaitTermination()
    return audit.read()


STREAM_DELIVERY_AUDIT_SQL = f"""
SELECT line_id, count(message_id) AS deliveries,
       min(epoch_ms(received_at) - epoch_ms(read_at)) AS delay_ms
FROM live_lines LEFT JOIN feed_messages ON topic = 'live' AND value = line
    AND epoch_ms(received_at) - epoch_ms(read_at) BETWEEN 0 AND 300000
WHERE {inputs.is_json_object_sql("line")} GROUP BY line_id
"""
