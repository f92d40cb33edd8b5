"""Queries that count clicks per host and minute and maintain the stored counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.jobs.maintenance import compact_counter_writes, rebuild_counter_days
from hoptally.operators.counters import (
    COUNTER_COLUMNS,
    count_hosts_by_minute,
    pivot_series,
    roll_up_counters,
)
from hoptally.operators.serving import DEFAULT_HOSTS
from hoptally.plans import inputs
from hoptally.session import new_work_dir
from hoptally.sources.datasets import read_dataset
from hoptally.sources.stats_tables import StatsTables
from hoptally.streaming.counters import (
    start_deduplicated_host_counts,
    start_host_counts,
)
from hoptally.streaming.runner import StreamRun


def host_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and first-visit clicks per host and minute over the full history."""
    return count_hosts_by_minute(inputs.read_history_clicks(spark, data_dir))


HOST_MINUTE_COUNTS_SQL = (
    f"WITH {inputs.HISTORY_CLICKS_CTE}, {inputs.HOST_COUNTS_CTE} SELECT * FROM counted"
)


def stream_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a counter table, and read the counters back."""
    root = new_work_dir(spark, "host-counts")
    table = StatsTables(spark, root).host_counts
    clicks = inputs.stream_feed_clicks(spark, data_dir)
    start_host_counts(clicks, table, StreamRun(f"{root}/checkpoint")).awaitTermination()
    return table.read().select(*COUNTER_COLUMNS)


STREAM_HOST_COUNTS_SQL = (
    f"WITH {inputs.FEED_CLICKS_CTE}, {inputs.HOST_COUNTS_CTE} SELECT * FROM counted"
)


def stream_dedup_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``stream_host_counts``, but deduplicate redelivered and replayed clicks."""
    root = new_work_dir(spark, "deduplicated-counts")
    table = StatsTables(spark, root).host_counts
    clicks = inputs.stream_feed_clicks(spark, data_dir)
    run = StreamRun(f"{root}/checkpoint")
    start_deduplicated_host_counts(clicks, table, run).awaitTermination()
    return table.read().select("minute_ms", "hostname", "total", "first_visits")


STREAM_DEDUP_HOST_COUNTS_SQL = f"""
WITH clicks AS (
    SELECT * FROM ({inputs.decode_clicks_sql("feed_messages", "value")})
    QUALIFY ifnull(_id, '') = '' OR row_number() OVER (PARTITION BY _id, t, r, u, nk, c) = 1),
{inputs.HOST_COUNTS_CTE}
SELECT * EXCLUDE (day) FROM counted
"""


def counter_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the logged increments to one stored row per host and minute."""
    writes = read_dataset(spark, data_dir, "counter_writes")
    return compact_counter_writes(writes, new_work_dir(spark, "compacted")).read()


COUNTER_COMPACTION_SQL = f"WITH {inputs.STORED_COUNTERS_CTE} SELECT * FROM counters"


def counter_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with the logged counters, merge in streamed click counts, and read it back."""
    root = new_work_dir(spark, "continued-counts")
    table = StatsTables(spark, root).host_counts
    table.replace(inputs.read_stored_counters(spark, data_dir))
    clicks = inputs.stream_feed_clicks(spark, data_dir)
    start_host_counts(clicks, table, StreamRun(f"{root}/checkpoint")).awaitTermination()
    return table.read().select(*COUNTER_COLUMNS)


COUNTER_FEED_MERGE_SQL = f"""
WITH {inputs.FEED_CLICKS_CTE}, {inputs.HOST_COUNTS_CTE}, {inputs.STORED_COUNTERS_CTE}
SELECT day, minute_ms, hostname,
       sum(total)::BIGINT AS total, sum(first_visits)::BIGINT AS first_visits
FROM (SELECT * FROM counted UNION ALL BY NAME SELECT * FROM counters) GROUP BY ALL
"""


def counter_day_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with the logged counters, then rebuild each day present in the click history."""
    table = StatsTables(spark, new_work_dir(spark, "rebuilt-counts")).host_counts
    table.replace(inputs.read_stored_counters(spark, data_dir))
    rebuilt = rebuild_counter_days(inputs.read_history_clicks(spark, data_dir), table)
    return rebuilt.select(*COUNTER_COLUMNS, "old_total")


COUNTER_DAY_REBUILD_SQL = f"""
WITH {inputs.HISTORY_CLICKS_CTE}, {inputs.HOST_COUNTS_CTE}, {inputs.STORED_COUNTERS_CTE},
rebuilt AS (
    SELECT * FROM counted
    UNION ALL SELECT * EXCLUDE (writes) FROM counters WHERE day NOT IN (SELECT day FROM counted))
SELECT rebuilt.*, counters.total AS old_total
FROM rebuilt LEFT JOIN counters USING (minute_ms, hostname)
"""


def counter_grain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored counters into 5-minute, 1-hour, 6-hour and 1-day buckets."""
    return roll_up_counters(inputs.read_stored_counters(spark, data_dir))


COUNTER_GRAIN_ROLLUP_SQL = f"""
WITH {inputs.STORED_COUNTERS_CTE}
SELECT width_minutes, minute_ms - minute_ms % (width_minutes * 60000) AS bucket_ms, hostname,
       sum(total)::BIGINT AS total, sum(first_visits)::BIGINT AS first_visits,
       count(*) AS active_minutes, max(total) AS peak_total
FROM (SELECT *, unnest([5, 60, 360, 1440]) AS width_minutes FROM counters) GROUP BY ALL
"""


def series_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot per-minute totals for the dashboard hosts into one column per host."""
    hosts_by_column = {
        f"{host.partition('.')[0]}_total": host for host in DEFAULT_HOSTS
    }
    return pivot_series(inputs.read_stored_counters(spark, data_dir), hosts_by_column)


SERIES_PIVOT_SQL = f"""
WITH {inputs.STORED_COUNTERS_CTE}
SELECT minute_ms,
       sum(if(hostname = 'alerts.stormdesk.example', total, 0))::BIGINT AS alerts_total,
       sum(if(hostname = 'lab.orbitworks.example', total, 0))::BIGINT AS lab_total,
       sum(if(hostname = 'civichall.example', total, 0))::BIGINT AS civichall_total
FROM counters WHERE hostname IN {DEFAULT_HOSTS} GROUP BY minute_ms
"""
