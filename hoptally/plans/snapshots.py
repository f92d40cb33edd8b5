"""Queries over the logged snapshot writes and their leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hoptally.jobs.maintenance import load_snapshot_writes
from hoptally.operators import snapshots
from hoptally.plans import inputs
from hoptally.session import new_work_dir
from hoptally.sources.datasets import read_dataset, stream_dataset
from hoptally.sources.stats_tables import StatsTables
from hoptally.streaming.runner import StreamRun
from hoptally.streaming.snapshots import start_snapshot_upserts

_BOARDS = f"""snapshots AS (
    SELECT *, row_number() OVER (ORDER BY ts_ms) AS place
    FROM ({inputs.snapshots_sql("topk_writes")})),
entries AS (
    SELECT ts_ms, place, 'inbound' AS direction, unnest(map_entries(inbound)) AS e FROM snapshots
    UNION ALL SELECT ts_ms, place, 'outbound', unnest(map_entries(outbound)) FROM snapshots),
boards AS (
    SELECT ts_ms, place, direction, e.key AS hostname, e.value::BIGINT AS clicks,
           row_number() OVER (
               PARTITION BY ts_ms, direction ORDER BY e.value DESC NULLS LAST, e.key
           )::INTEGER AS rank
    FROM entries)"""


def _read_top_host_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.get_latest_writes(read_dataset(spark, data_dir, "topk_writes"))


def top_hosts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of logged top-host writes, and summarize each stored snapshot."""
    work_dir = new_work_dir(spark, "top-host-writes")
    table = StatsTables(spark, work_dir).top_hosts
    writes = stream_dataset(spark, data_dir, "topk_writes")
    start_snapshot_upserts(
        writes, table, StreamRun(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return snapshots.summarize_leaderboards(table.read())


TOP_HOSTS_UPSERT_SQL = f"""
SELECT day, ts_ms, window_end_ms, write_id,
       ifnull(cardinality(inbound), 0)::INTEGER AS inbound_hosts,
       ifnull(cardinality(outbound), 0)::INTEGER AS outbound_hosts,
       ifnull(list_sum(map_values(inbound)), 0)::BIGINT AS inbound_clicks,
       ifnull(list_sum(map_values(outbound)), 0)::BIGINT AS outbound_clicks
FROM ({inputs.snapshots_sql("topk_writes")})
"""


def general_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged distinct-count writes in two batches, and return the resulting table."""
    table = StatsTables(spark, new_work_dir(spark, "general-writes")).general_stats
    writes = read_dataset(spark, data_dir, "gen_stats_writes")
    in_first_batch = F.hash("write_id") < 0
    for batch in (writes.filter(in_first_batch), writes.filter(~in_first_batch)):
        load_snapshot_writes(batch, table)
    return table.read().withColumns(
        {c: col(c).cast("int") for c in ("dest_hosts", "countries")}
    )


GENERAL_STATS_UPSERT_SQL = f"""
SELECT day, ts_ms, window_end_ms, write_id, dest_hosts, countries
FROM ({inputs.snapshots_sql("gen_stats_writes")})
"""


def snapshot_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the inbound and outbound maps of each stored top-host snapshot into ranked rows."""
    return snapshots.explode_leaderboards(
        _read_top_host_snapshots(spark, data_dir)
    ).select("ts_ms", "direction", "rank", "hostname", "clicks")


SNAPSHOT_LEADERBOARDS_SQL = f"""
WITH {_BOARDS} SELECT ts_ms, direction, rank, hostname, clicks FROM boards
"""


def leaderboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that entered, left or moved on a leaderboard between consecutive snapshots."""
    return snapshots.compute_rank_changes(_read_top_host_snapshots(spark, data_dir))


LEADERBOARD_CHANGES_SQL = f"""
WITH {_BOARDS},
before AS (SELECT place + 1 AS place, direction, hostname, rank AS old_rank FROM boards),
after AS (SELECT place, direction, hostname, rank AS new_rank FROM boards)
SELECT ts_ms, direction, hostname, old_rank, new_rank, CASE
    WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
    WHEN new_rank < old_rank THEN 'up' ELSE 'down' END AS movement
FROM (SELECT * FROM before FULL JOIN after USING (place, direction, hostname))
JOIN snapshots USING (place)
WHERE old_rank IS DISTINCT FROM new_rank
"""


def leader_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's leaderboard streaks, with their length and best rank."""
    return snapshots.compute_leaderboard_streaks(
        _read_top_host_snapshots(spark, data_dir)
    )


LEADER_TENURE_SQL = f"""
WITH {_BOARDS},
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY direction, hostname ORDER BY place) AS run
    FROM boards)
SELECT direction, hostname, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       count(*) AS snapshots, min(rank) AS best_rank
FROM runs GROUP BY direction, hostname, run
"""


def snapshot_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the top-hosts and general-stats snapshot tables."""
    return snapshots.find_snapshot_mismatches(
        snapshots.to_versioned_snapshots(read_dataset(spark, data_dir, "topk_writes")),
        snapshots.to_versioned_snapshots(
            read_dataset(spark, data_dir, "gen_stats_writes")
        ),
    )


SNAPSHOT_TABLE_AUDIT_SQL = f"""
WITH t AS ({inputs.snapshots_sql("topk_writes")}), g AS ({inputs.snapshots_sql("gen_stats_writes")})
SELECT ts_ms, t.window_end_ms AS topk_window_end_ms, g.window_end_ms AS general_window_end_ms, CASE
    WHEN g.window_end_ms IS NULL THEN 'topk_only' WHEN t.window_end_ms IS NULL THEN 'general_only'
    ELSE 'different_window' END AS finding
FROM t FULL JOIN g USING (ts_ms)
WHERE t.window_end_ms IS DISTINCT FROM g.window_end_ms
"""
