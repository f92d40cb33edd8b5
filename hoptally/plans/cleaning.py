"""Queries that parse raw records into clicks and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode

from hoptally.functions.urls import host_of
from hoptally.jobs.clicks import (
    load_click_table,
    quarantine_messages,
    write_deduplicated_history,
)
from hoptally.plans import inputs
from hoptally.session import new_work_dir
from hoptally.sources.datasets import (
    read_dataset,
    repartition_small_input,
    stream_dataset,
)
from hoptally.sources.topics import FolderTopics
from hoptally.streaming.ingest import start_live_publisher
from hoptally.streaming.runner import StreamRun


def decode_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid feed messages into clicks with timestamp, hosts, known-user flag and country."""
    return inputs.read_feed_clicks(spark, data_dir).select(
        "message_id", "ts_ms", "source_host", "dest_host", "known_user", "country_code"
    )


DECODE_CLICKS_SQL = f"""
WITH {inputs.FEED_CLICKS_CTE}
SELECT message_id, ts_ms, source_host, dest_host, nk AS known_user, c AS country_code FROM clicks
"""


def extract_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct referrer or destination URL with its host and occurrence count."""
    return (
        read_dataset(spark, data_dir, "redirect_log")
        .select(explode(array("r", "u")).alias("url"))
        .filter(col("url").isNotNull())
        .groupBy("url")
        .agg(count("*").alias("uses"))
        .select("url", host_of("url").alias("hostname"), "uses")
    )


EXTRACT_HOSTS_SQL = f"""
SELECT url, {inputs.host_sql("url")} AS hostname, count(*) AS uses
FROM (SELECT unnest([r, u]) AS url FROM redirect_log) WHERE url IS NOT NULL GROUP BY url
"""


def click_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a validated, day-partitioned click table, and read it back."""
    log = repartition_small_input(read_dataset(spark, data_dir, "redirect_log"))
    return load_click_table(log, new_work_dir(spark, "clicks")).read()


CLICK_TABLE_LOAD_SQL = f"""
WITH {inputs.HISTORY_CLICKS_CTE}
SELECT line_id, day, t // 3600 * 3600000 AS hour_ms, minute_ms, ts_ms AS second_ms,
       source_host, dest_host, first_visit, c AS country_code
FROM clicks
"""


def duplicate_click_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history deduplicated by click ID and return the retained records."""
    log = read_dataset(spark, data_dir, "redirect_log")
    deduplicated = write_deduplicated_history(log, new_work_dir(spark, "first-copies"))
    return deduplicated.select("line_id", "click_id", "t", "u", "copies")


DUPLICATE_CLICK_REMOVAL_SQL = """
SELECT line_id, click_id, t, u, if(click_id <> '', count(*) OVER same_id, 1) AS copies
FROM redirect_log
WINDOW same_id AS (PARTITION BY click_id)
QUALIFY ifnull(click_id, '') = '' OR line_id = min(line_id) OVER same_id
"""


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undecodable messages to a quarantine table and return their rejection reasons."""
    messages = inputs.feed_messages(spark, data_dir)
    table = quarantine_messages(messages, new_work_dir(spark, "quarantine"))
    return table.read().select("message_id", "topic", "reason", "field")


FEED_QUARANTINE_SQL = f"""
WITH parsed AS ({inputs.parse_json_sql("feed_messages", "value")}),
checked AS (
    SELECT message_id, topic, place, if(doc IS NULL, NULL, key) AS field, CASE
        WHEN value IS NULL THEN 'no_value'
        WHEN doc IS NULL THEN 'not_object'
        WHEN ifnull(raw, 'null') = 'null' THEN 'missing'
        WHEN low IS NULL THEN if(raw LIKE '"%', NULL, 'wrong_type')
        WHEN NOT regexp_full_match(raw, '-?[0-9]+') THEN 'wrong_type'
        WHEN try_cast(raw AS DOUBLE) NOT BETWEEN low AND high THEN 'out_of_range' END AS reason
    FROM parsed, LATERAL (VALUES
        (1, 't', raw_t, 0, 4294967295), (2, 'r', raw_r, NULL, NULL), (3, 'u', raw_u, NULL, NULL),
        (4, 'nk', raw_nk, -2147483648, 2147483647), (5, 'c', raw_c, NULL, NULL)
    ) AS required (place, key, raw, low, high))
SELECT message_id, topic, reason, field FROM checked WHERE reason IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY message_id)
"""


def live_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live feed's JSON objects to a topic and count messages per distinct payload."""
    root = new_work_dir(spark, "live")
    topics = FolderTopics(f"{root}/topics")
    lines = stream_dataset(spark, data_dir, "live_lines")
    start_live_publisher(
        lines, topics, "live", StreamRun(f"{root}/checkpoint")
    ).awaitTermination()
    return topics.read(spark, "live").groupBy("value").agg(count("*").alias("messages"))


LIVE_FEED_PUBLISH_SQL = f"""
SELECT line AS value, count(*) AS messages
FROM live_lines WHERE {inputs.is_json_object_sql("line")} GROUP BY line
"""
