"""Queries that run the live pipeline: the realtime job, table maintenance, topics and consumers."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_millis, when

from hoptally.jobs.archive import publish_archive
from hoptally.jobs.publishing import answer_polls, read_unpivoted_stats
from hoptally.operators.serving import generate_dashboard_polls
from hoptally.session import materialize, run_concurrently, new_work_dir
from hoptally.sources.datasets import dataset_path, read_dataset, stream_dataset
from hoptally.sources.stats_tables import StatsTables
from hoptally.sources.topics import DEFAULT_SEND_BATCH, FolderTopics
from hoptally.streaming.consumers import ConsumerGroups, Subscription
from hoptally.streaming.ingest import start_live_publisher
from hoptally.streaming.realtime import RealtimeSettings, start_realtime_stats
from hoptally.streaming.runner import StreamRun, stop_when_idle

# 2024-03-07 00:30:30 UTC, not aligned to a minute or window slide boundary.
MAINTENANCE_MS = 1_709_771_430_000

_CENTURY_SECONDS = 100 * 365 * 86_400


def _build_settings(root: str, source: str, **overrides: str) -> RealtimeSettings:
    """Build realtime settings with no rate limit, defaulting to all topics of a recorded table."""
    paths = {
        "source": source,
        "checkpoint": f"{root}/checkpoint",
        "output": f"{root}/stats",
    }
    defaults = RealtimeSettings(**paths, source_kind="recorded", topics="", max_rate=0)
    return replace(defaults, **overrides)


def _run_until_drained(spark: SparkSession, settings: RealtimeSettings) -> StatsTables:
    start_realtime_stats(spark, settings, drain=True).awaitTermination()
    return StatsTables(spark, settings.output)


def realtime_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the realtime job over all feed topics and return its unpivoted metrics."""
    settings = _build_settings(
        new_work_dir(spark, "realtime"), dataset_path(data_dir, "feed_messages")
    )
    return read_unpivoted_stats(_run_until_drained(spark, settings))


def live_dashboard_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses to a dashboard polling the realtime job's tables every three seconds."""
    settings = _build_settings(
        new_work_dir(spark, "polls"), dataset_path(data_dir, "feed_messages")
    )
    tables = _run_until_drained(spark, settings)
    polls = materialize(generate_dashboard_polls(tables.host_counts.stored()))
    return answer_polls(polls, tables, settings.windows.slide_ms)


def stats_table_compaction(
    spark: SparkSession, data_dir: str, stop_ms: int = MAINTENANCE_MS
) -> DataFrame:
    """Stop the realtime job, compact its tables and resume it, returning metrics for each stage."""
    root = new_work_dir(spark, "compaction")
    settings = _build_settings(root, f"{root}/inbox")
    stage_stats = []
    messages = read_dataset(spark, data_dir, "feed_messages")
    arrival_ms = unix_millis("received_at")
    batch_id_col = (
        when(arrival_ms < stop_ms - 90_000, 0)
        .when(arrival_ms < stop_ms, 1)
        .otherwise(2)
    )

    def process_batch(batch_id: int) -> StatsTables:
        messages.filter(batch_id_col == batch_id).write.mode("append").parquet(
            settings.source
        )
        return _run_until_drained(spark, settings)

    def capture_stats(stage: str, tables: StatsTables) -> None:
        # Safe to evaluate lazily: the file list is fixed at read time and no files are deleted.
        stage_stats.append(
            read_unpivoted_stats(tables).select(lit(stage).alias("stage"), "*")
        )

    process_batch(0)
    tables = process_batch(1)
    capture_stats("stopped", tables)
    tables.compact()
    capture_stats("compacted", tables)
    capture_stats("resumed", process_batch(2))
    return reduce(DataFrame.union, stage_stats)


def consumer_group_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the feed backlog with two rate-limited consumer groups, restarting after one batch."""
    root = new_work_dir(spark, "catchup")
    backlog = read_dataset(spark, data_dir, "feed_messages")
    quarter_backlog_size = max(math.ceil(backlog.count() / 4), 1)
    topics = FolderTopics(
        f"{root}/topics", min(quarter_backlog_size, DEFAULT_SEND_BATCH)
    )
    topics.restore(backlog)
    groups = ConsumerGroups(spark, topics, root)

    def catch_up(subscription: Subscription) -> None:
        stop_when_idle(groups.start(subscription, _CENTURY_SECONDS))
        groups.start(subscription).awaitTermination()

    run_concurrently(
        spark,
        partial(catch_up, Subscription("stats", ["rawdata"], 30_000)),
        partial(
            catch_up,
            Subscription("audit", ["rawdata", "live", "replay"], quarter_backlog_size),
        ),
    )
    return groups.read().select(
        "consumer_group", "message_id", "topic", "shard", "msg_offset", "batch_no"
    )


def shared_topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive and live feed to one topic and sum the realtime job's counts per host."""
    root = new_work_dir(spark, "replay")
    files = read_dataset(spark, data_dir, "archive_files")
    topics = FolderTopics(f"{root}/topics")
    in_first_batch = F.hash("file_name") < 0
    settings = _build_settings(
        root, topics.root, source_kind="folder", topics="clicks", clock="processing"
    )
    lines = stream_dataset(spark, data_dir, "live_lines")
    run = StreamRun(f"{root}/publisher")

    publish_archive(files.filter(in_first_batch), topics, "clicks")
    start_live_publisher(lines, topics, "clicks", run).awaitTermination()
    _run_until_drained(spark, settings)
    publish_archive(files.filter(~in_first_batch), topics, "clicks")
    counters = _run_until_drained(spark, settings).host_counts.read()
    return counters.groupBy("hostname").agg(
        *[F.sum(c).alias(c) for c in ("total", "first_visits")]
    )
