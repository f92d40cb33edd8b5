"""Batch and streaming queries over five-minute sliding windows of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoptally.functions.epoch import SECOND_MS, utc_day
from hoptally.operators import windows as sliding
from hoptally.operators.clicks import DIRECTIONS, OUTBOUND
from hoptally.operators.frequency import estimate_heavy_hitters
from hoptally.operators.snapshots import explode_leaderboards
from hoptally.operators.windows import COUNTRY, SlidingWindows
from hoptally.plans import inputs
from hoptally.session import materialize, new_work_dir
from hoptally.sources.stats_tables import StatsTables
from hoptally.streaming.runner import StreamRun
from hoptally.streaming.snapshots import WindowStats

_WINDOWS = SlidingWindows()


def _windowed_sql(slide_seconds: int) -> str:
    """Build a CTE that expands each feed click to one row per window containing it."""
    first_window_end = f"t - t % {slide_seconds} + {slide_seconds}"
    return f"""clicks AS MATERIALIZED (
    SELECT ts_ms, source_host, dest_host, c,
           1000 * unnest(generate_series({first_window_end}, t + 300, {slide_seconds})) AS window_end_ms
    FROM ({inputs.decode_clicks_sql("feed_messages", "value")}))"""


_HITTERS = f"""{_windowed_sql(4)}, {inputs.DIRECTED_CLICKS_CTE},
windows AS (
    SELECT window_end_ms, {inputs.day_sql("max(ts_ms)")} AS day, max(ts_ms) AS ts_ms,
           count(*) AS window_clicks
    FROM clicks GROUP BY window_end_ms),
hitters AS (
    SELECT *, row_number() OVER (
        PARTITION BY window_end_ms, direction ORDER BY clicks DESC, hostname)::INTEGER AS rank
    FROM (SELECT window_end_ms, direction, hostname, count(*) AS clicks FROM directed GROUP BY ALL)
    JOIN windows USING (window_end_ms) WHERE clicks * 100 >= window_clicks)"""


def _compute_windows_and_hosts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    clicks = inputs.read_feed_clicks(spark, data_dir)
    pane_counts = materialize(sliding.count_pane_facets(clicks, _WINDOWS, DIRECTIONS))
    return materialize(
        sliding.compute_window_totals(pane_counts, _WINDOWS)
    ), sliding.count_pane_hosts(pane_counts)


def _compute_windows_and_heavy_hitters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    totals, host_counts = _compute_windows_and_hosts(spark, data_dir)
    return totals, sliding.find_heavy_hitters(
        sliding.contenders(host_counts, _WINDOWS), totals, _WINDOWS
    )


def sliding_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with at least 1% of a window's clicks, using a four-second slide."""
    return _compute_windows_and_heavy_hitters(spark, data_dir)[1]


SLIDING_HEAVY_HITTERS_SQL = f"""
WITH {_HITTERS} SELECT window_end_ms, direction, hostname, clicks, window_clicks FROM hitters
"""


def sliding_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per window with its exact top ten referrers and destinations."""
    return sliding.with_top_hosts(
        *_compute_windows_and_heavy_hitters(spark, data_dir)
    ).select(
        "window_end_ms",
        utc_day("ts_ms").alias("day"),
        "ts_ms",
        "window_clicks",
        *DIRECTIONS,
    )


SLIDING_TOP_HOSTS_SQL = f"""
WITH {_HITTERS},
boards AS (
    SELECT window_end_ms, direction, list(struct_pack(hostname, clicks) ORDER BY rank) AS board
    FROM hitters WHERE rank <= 10 GROUP BY ALL)
SELECT w.*, ifnull(i.board, []) AS inbound, ifnull(o.board, []) AS outbound
FROM windows w
LEFT JOIN boards i ON i.window_end_ms = w.window_end_ms AND i.direction = 'inbound'
LEFT JOIN boards o ON o.window_end_ms = w.window_end_ms AND o.direction = 'outbound'
"""


def sliding_sketch_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``sliding_top_hosts``, but ranked by estimates from merged Count-Min sketches."""
    totals, host_counts = _compute_windows_and_hosts(spark, data_dir)
    return sliding.with_top_hosts(
        totals, estimate_heavy_hitters(host_counts, totals, _WINDOWS)
    )


def sliding_general_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click rate and exact distinct destinations and countries per window (8s slide)."""
    windows = SlidingWindows(slide_ms=8 * SECOND_MS)
    clicks = inputs.read_feed_clicks(spark, data_dir)
    pane_counts = materialize(
        sliding.count_pane_facets(clicks, windows, [OUTBOUND, COUNTRY])
    )
    return (
        sliding.compute_window_totals(pane_counts, windows)
        .join(sliding.exact_distinct_counts(pane_counts, windows), "window_end_ms")
        .select(
            "window_end_ms",
            "ts_ms",
            col("window_clicks").alias("clicks"),
            (col("window_clicks") / (windows.length_ms / SECOND_MS)).alias(
                "clicks_per_second"
            ),
            "dest_hosts",
            "countries",
        )
    )


SLIDING_GENERAL_STATS_SQL = f"""
WITH {_windowed_sql(8)}
SELECT window_end_ms, max(ts_ms) AS ts_ms, count(*) AS clicks, count(*) / 300 AS clicks_per_second,
       count(DISTINCT dest_host) AS dest_hosts, count(DISTINCT c) AS countries
FROM clicks GROUP BY window_end_ms
"""


def stream_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the top-host snapshot table, and return the stored leaderboards."""
    work_dir = new_work_dir(spark, "top-hosts")
    table = StatsTables(spark, work_dir).top_hosts
    stats = WindowStats(spark, f"{work_dir}/panes", top_hosts=table)
    clicks = inputs.stream_feed_clicks(spark, data_dir)
    stats.start(clicks, StreamRun(f"{work_dir}/checkpoint")).awaitTermination()
    return explode_leaderboards(table.read()).select(
        "day", "ts_ms", "window_end_ms", "direction", "hostname", "rank", "clicks"
    )


STREAM_TOP_HOSTS_SQL = f"""
WITH {_HITTERS}
SELECT day, ts_ms, window_end_ms, direction, hostname, rank, clicks FROM hitters
WHERE rank <= 10 AND window_end_ms IN (SELECT max(window_end_ms) FROM windows GROUP BY ts_ms)
"""


def stream_general_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the distinct-count snapshot table, and return its contents."""
    work_dir = new_work_dir(spark, "general-stats")
    table = StatsTables(spark, work_dir).general_stats
    stats = WindowStats(spark, f"{work_dir}/panes", general_stats=table)
    clicks = inputs.stream_feed_clicks(spark, data_dir)
    stats.start(clicks, StreamRun(f"{work_dir}/checkpoint")).awaitTermination()
    return table.read().drop("write_id")
