"""Test that streams match batch results despite out-of-order data, restarts and retries."""

import random
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hoptally.jobs.publishing import read_unpivoted_stats
from hoptally.operators.counters import COUNTER_COLUMNS
from hoptally.operators.snapshots import summarize_leaderboards
from hoptally.plans import (
    cleaning,
    counters,
    inputs,
    live,
    monitors,
    snapshots,
    windows,
)
from hoptally.sources.datasets import dataset_path, read_dataset, stream_dataset
from hoptally.sources.stats_tables import StatsTables
from hoptally.sources.tables import UpsertTable
from hoptally.sources.topics import FolderTopics
from hoptally.streaming.bursts import ReferralBursts
from hoptally.streaming.counters import (
    FeedVolumeMonitor,
    start_deduplicated_host_counts,
    start_host_counts,
)
from hoptally.streaming.delivery import DeliveryAudit
from hoptally.streaming.ingest import (
    ArchiveIngest,
    LatenessRouter,
    start_live_publisher,
)
from hoptally.streaming.new_hosts import NewHostRegistry
from hoptally.streaming.realtime import RealtimeSettings, start_realtime_stats
from hoptally.streaming.runner import StreamRun
from hoptally.streaming.snapshots import start_snapshot_upserts
from hoptally.streaming.surges import SurgeAlerts
from tests import brute_force
from tests.support import (
    assert_estimates_are_close,
    to_multiset,
    collect_records,
    run_sql,
)


class UnreliableFeed:
    """Delivers datasets in three shuffled parts, with the stream stopped in between.

    After the second part, the latest checkpoint commit is deleted to simulate a crash just before
    the commit was written, forcing that micro-batch to be replayed.
    """

    PARTS = 3

    def __init__(self, spark, source: str, root: Path):
        self.spark = spark
        self.source = source
        self.inbox = str(root / "inbox")
        self.output = str(root / "output")
        self.run = StreamRun(str(root / "checkpoint" / "stream"))

    def stream(self, name):
        return stream_dataset(self.spark, self.inbox, name)

    def clicks(self):
        return inputs.stream_feed_clicks(self.spark, self.inbox)

    def deliver(self, part: int):
        for file in Path(self.source).glob("*.parquet"):
            table = pq.read_table(file)
            shuffled_indices = random.Random(file.name).sample(
                range(len(table)), len(table)
            )
            dataset_dir = Path(self.inbox, file.name)
            dataset_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(shuffled_indices[part :: self.PARTS]),
                dataset_dir / f"{part}.parquet",
            )

    def drive(self, start_query):
        for part in range(self.PARTS):
            self.deliver(part)
            start_query().awaitTermination()
            if part == 1:
                commits_dir = Path(self.run.checkpoint, "commits")
                last_commit = max(
                    commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
                )
                last_commit.unlink()
                (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)

    def expect(self, sql: str):
        return to_multiset(run_sql(self.source, sql))


@pytest.fixture
def feed(spark, awkward_data, tmp_path):
    return UnreliableFeed(spark, awkward_data, tmp_path)


@cache
def clicks_in(data_dir: str, timestamp_expr: str):
    columns = f"{timestamp_expr} AS ts_ms, source_host, dest_host, first_visit, c AS country_code"
    rows = run_sql(
        data_dir, f"WITH {inputs.FEED_CLICKS_CTE} SELECT {columns} FROM clicks"
    )
    return [brute_force.Click(**row) for row in rows]


def test_host_counts(spark, feed):
    table = StatsTables(spark, feed.output).host_counts
    feed.drive(lambda: start_host_counts(feed.clicks(), table, feed.run))
    counts_df = table.read().select(*COUNTER_COLUMNS)
    assert to_multiset(counts_df) == feed.expect(counters.STREAM_HOST_COUNTS_SQL)


def test_stream_with_new_checkpoint_adds_to_existing_counts(spark, feed, tmp_path):
    table = StatsTables(spark, feed.output).host_counts
    feed.deliver(0)
    totals = []
    for name in ("old", "new"):
        start_host_counts(
            feed.clicks(), table, StreamRun(str(tmp_path / name))
        ).awaitTermination()
        totals.append(table.read().agg(F.sum("total")).first()[0])
    assert totals[1] == 2 * totals[0] > 0


def test_deduplicated_host_counts(spark, feed):
    table = StatsTables(spark, feed.output).host_counts
    feed.drive(lambda: start_deduplicated_host_counts(feed.clicks(), table, feed.run))
    counts_df = table.read().select(*COUNTER_COLUMNS[1:])
    assert to_multiset(counts_df) == feed.expect(counters.STREAM_DEDUP_HOST_COUNTS_SQL)


def test_feed_volume_monitor(spark, feed):
    def create_monitor():
        live_df = feed.stream("live_lines").toDF("line_id", "received_at", "value")
        return FeedVolumeMonitor(
            spark, feed.output, {"topic": feed.stream("feed_messages"), "live": live_df}
        )

    feed.drive(lambda: create_monitor().start(feed.run))
    assert to_multiset(create_monitor().read()) == feed.expect(
        monitors.STREAM_UNION_FEEDS_SQL
    )


def test_lateness_router(spark, feed):
    router = LatenessRouter(spark, feed.output)
    feed.drive(lambda: router.start(feed.clicks(), feed.run))
    assert to_multiset(router.tally()) == feed.expect(
        monitors.STREAM_LATE_CLICK_ROUTING_SQL
    )


def test_bursts(spark, feed):
    bursts = ReferralBursts(spark, feed.output)
    feed.drive(lambda: bursts.start(feed.clicks(), feed.run))
    assert to_multiset(bursts.read()) == feed.expect(
        monitors.STREAM_REFERRAL_BURSTS_SQL
    )


def test_new_hosts(spark, feed):
    registry = NewHostRegistry(spark, feed.output)
    known_hosts_df = read_dataset(spark, feed.source, "counter_writes")
    feed.drive(lambda: registry.start(feed.clicks(), known_hosts_df, feed.run))
    assert to_multiset(registry.read()) == feed.expect(monitors.STREAM_NEW_HOSTS_SQL)


def test_surge_alerts(spark, feed):
    alerts = SurgeAlerts(spark, feed.output)
    feed.drive(lambda: alerts.start(feed.clicks(), feed.run))
    assert to_multiset(alerts.read()) == feed.expect(monitors.STREAM_SURGE_ALERTS_SQL)


def test_delivery_audit(spark, feed):
    audit = DeliveryAudit(spark, feed.output)

    def start_query():
        messages_df = feed.stream("feed_messages").filter("topic = 'live'")
        return audit.start(feed.stream("live_lines"), messages_df, feed.run)

    feed.drive(start_query)
    assert to_multiset(audit.read()) == feed.expect(monitors.STREAM_DELIVERY_AUDIT_SQL)


def test_snapshot_upserts(spark, feed):
    table = StatsTables(spark, feed.output).top_hosts
    feed.drive(
        lambda: start_snapshot_upserts(feed.stream("topk_writes"), table, feed.run)
    )
    assert to_multiset(summarize_leaderboards(table.read())) == feed.expect(
        snapshots.TOP_HOSTS_UPSERT_SQL
    )


def test_live_publisher(spark, feed):
    topics = FolderTopics(feed.output)
    feed.drive(
        lambda: start_live_publisher(
            feed.stream("live_lines"), topics, "live", feed.run
        )
    )
    published_df = topics.read(spark, "live").groupBy("value").count()
    assert to_multiset(published_df) == feed.expect(cleaning.LIVE_FEED_PUBLISH_SQL)


def test_archive_ingest(spark, feed):
    ingest = ArchiveIngest(spark, feed.output)
    feed.drive(lambda: ingest.start(feed.stream("archive_files"), feed.run))
    expected_ledger, expected_clicks = [], []
    for file in brute_force.archive(feed.source):
        timestamps = [click.ts_ms for click in brute_force.decode(file["lines"])]
        ts_range = min(timestamps, default=None), max(timestamps, default=None)
        expected_ledger.append(
            (
                file["file_name"],
                file["status"],
                len(file["lines"]),
                len(timestamps),
                *ts_range,
            )
        )
        expected_clicks += [
            (file["file_name"], ms, brute_force.epoch_ms_to_date(ms))
            for ms in timestamps
        ]
    assert to_multiset(ingest.ledger.read().drop("archive_year")) == to_multiset(
        expected_ledger
    )
    assert to_multiset(
        ingest.clicks.read().select("file_name", "ts_ms", "day")
    ) == to_multiset(expected_clicks)


def build_realtime_settings(feed, **overrides):
    return RealtimeSettings(
        source=dataset_path(feed.inbox, "feed_messages"),
        source_kind="recorded",
        checkpoint=str(Path(feed.run.checkpoint).parent),
        output=feed.output,
        **{"topics": "", **overrides},
    )


def test_realtime_job_with_event_time(spark, feed):
    settings = build_realtime_settings(feed, clock="click")
    feed.drive(lambda: start_realtime_stats(spark, settings, drain=True))
    stats_df = read_unpivoted_stats(StatsTables(spark, feed.output))
    brute_force.assert_stats_match_clicks(stats_df, clicks_in(feed.source, "ts_ms"))


def test_realtime_job_recovers_from_partially_written_batch(spark, feed, monkeypatch):
    def fail_upsert(*_):
        raise OSError("storage failure, made up for the test")

    for part in range(feed.PARTS):
        feed.deliver(part)
    settings = build_realtime_settings(feed, max_rate=1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(UpsertTable, "upsert", fail_upsert)
        start_realtime_stats(spark, settings, drain=True).awaitTermination()

    query = start_realtime_stats(spark, settings, drain=True)
    query.awaitTermination()
    assert (
        len(query.recentProgress) == feed.PARTS
    ), "the rate cap admits one file per batch"
    stats_df = read_unpivoted_stats(StatsTables(spark, feed.output))
    brute_force.assert_stats_match_clicks(
        stats_df, clicks_in(feed.source, "epoch_ms(received_at)")
    )


def test_realtime_job_on_sample_feed(spark, sample_data):
    clicks = clicks_in(sample_data, "epoch_ms(received_at)")
    brute_force.assert_stats_match_clicks(
        live.realtime_stats_job(spark, sample_data), clicks
    )


def test_general_stats_on_sample_feed(spark, sample_data):
    expected = brute_force.compute_expected_snapshots(clicks_in(sample_data, "ts_ms"))
    rows = collect_records(windows.stream_general_stats(spark, sample_data))
    assert to_multiset(
        (row["ts_ms"], row["window_end_ms"]) for row in rows
    ) == to_multiset(
        (ts_ms, snapshot["window_end_ms"]) for ts_ms, snapshot in expected.items()
    )
    for name in ("dest_hosts", "countries"):
        assert_estimates_are_close(
            (row[name], expected[row["ts_ms"]][name]) for row in rows
        )
