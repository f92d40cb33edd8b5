"""End-to-end tests for live polling, compaction, consumer groups and shared topics."""

import json
import math
from bisect import bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from hoptally.jobs.publishing import answer_calls, build_dashboard_view
from hoptally.plans import live
from hoptally.sources.datasets import SCHEMAS, dataset_path
from hoptally.sources.stats_tables import StatsTables
from hoptally.sources.tables import Batch
from hoptally.sources.topics import FolderTopics
from hoptally.streaming.consumers import ConsumerGroups, Subscription
from hoptally.streaming.realtime import RealtimeSettings, build_window_stats
from hoptally.streaming.runner import stop_when_idle
from tests import brute_force
from tests.brute_force import CLICK_SCHEMA, Click
from tests.support import (
    MIDNIGHT,
    assert_estimates_are_close,
    to_multiset,
    create_df,
    collect_records,
)
from tests.test_streaming import clicks_in

ARRIVAL_TIME_SQL = "epoch_ms(received_at)"


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_dataset_rows(data_dir, name, *columns):
    return pq.read_table(
        dataset_path(data_dir, name), columns=list(columns)
    ).to_pylist()


def test_burst_stats_are_served_immediately_and_while_stream_is_idle(spark, tmp_path):
    settings = RealtimeSettings(
        "unused", str(tmp_path / "checkpoint"), str(tmp_path / "stats")
    )
    start_ms = MIDNIGHT * 1000
    tables = StatsTables(spark, settings.output)
    burst = [
        Click(start_ms + ms, "news", dest, 1, "US")
        for ms, dest in ((0, "zoo"), (5000, "park"))
    ]
    build_window_stats(spark, settings).apply(
        create_df(spark, CLICK_SCHEMA, burst), Batch("stream")
    )

    def poll_outbound_counts(second):
        rows = build_dashboard_view(
            tables, start_ms + second * 1000, ["unknown"], 30
        ).collect()
        return [json.loads(row.body).get("outbound") for row in rows]

    expected = {3: [], 4: [None, {"zoo": 1}], 15: [None, {"zoo": 1, "park": 1}]}
    expected[9000] = [None, {"park": 1}]
    for _ in range(2):
        assert {second: poll_outbound_counts(second) for second in expected} == expected
        tables.compact()

    calls = [(1, (MIDNIGHT + 15) * 10**6, "/stats/general", None, None)]
    answer_calls(
        create_df(spark, SCHEMAS["api_calls"], calls), tables, str(tmp_path / "answers")
    )
    (response,) = spark.read.json(str(tmp_path / "answers/general")).collect()
    assert json.loads(response.body) == {
        "ts": start_ms + 5000,
        "governmentHosts": 2,
        "countryCodes": 1,
    }


def test_each_poll_returns_latest_closed_window_of_its_day(spark, data_dir):
    clicks = clicks_in(data_dir, ARRIVAL_TIME_SQL)
    windows = brute_force.group_clicks_by_window(clicks)
    ends_by_day = defaultdict(list)
    for end_ms in sorted(windows):
        ends_by_day[brute_force.epoch_ms_to_date(max(windows[end_ms]).ts_ms)].append(
            end_ms
        )
    hours = {click.ts_ms // 3_600_000 * 3_600_000 for click in clicks}

    rows = collect_records(live.live_dashboard_polls(spark, data_dir))
    estimates = []
    assert to_multiset(row["poll_ms"] for row in rows) == to_multiset(
        poll_ms for hour in hours for poll_ms in range(hour, hour + 3_600_000, 3000)
    )
    for row in rows:
        poll_ms, *response = row.values()
        window_ends = ends_by_day[brute_force.epoch_ms_to_date(poll_ms)]
        if not (num_closed := bisect_right(window_ends, poll_ms)):
            assert response == [404, *[None] * 6]
            continue
        timestamps, sources, dests, _, countries = zip(
            *windows[window_ends[num_closed - 1]]
        )
        top_hosts = map(brute_force.leaders, (sources, dests))
        assert to_multiset([response[:5]]) == to_multiset(
            [(200, max(timestamps), window_ends[num_closed - 1], *top_hosts)]
        )
        estimates += zip(response[5:], (len(set(dests)), len(set(countries))))
    assert_estimates_are_close(estimates)


def test_compaction_between_stop_and_resume_preserves_stats(spark, data_dir):
    clicks = clicks_in(data_dir, ARRIVAL_TIME_SQL)
    stop_ms = sorted(clicks)[len(clicks) // 2].ts_ms
    stats = live.stats_table_compaction(spark, data_dir, stop_ms).checkpoint()
    stopped, compacted, resumed = (
        stats.filter(stats.stage == stage).drop("stage")
        for stage in ("stopped", "compacted", "resumed")
    )
    brute_force.assert_stats_match_clicks(
        stopped, [click for click in clicks if click.ts_ms < stop_ms]
    )
    assert to_multiset(compacted) == to_multiset(stopped)
    brute_force.assert_stats_match_clicks(resumed, clicks)


def test_consumer_groups_receive_messages_exactly_once_in_order_within_batch_limits(
    spark, data_dir
):
    backlog = read_dataset_rows(
        data_dir, "feed_messages", "message_id", "topic", "shard", "msg_offset"
    )
    delivered = collect_records(live.consumer_group_catchup(spark, data_dir))
    subscriptions = {
        "stats": (["rawdata"], 30_000),
        "audit": (["rawdata", "live", "replay"], math.ceil(len(backlog) / 4)),
    }
    for group, (topics, max_batch_size) in subscriptions.items():
        rows = [row for row in delivered if row["consumer_group"] == group]
        assert to_multiset(list(row.values())[1:-1] for row in rows) == to_multiset(
            message for message in backlog if message["topic"] in topics
        )
        batch_sizes = Counter(row["batch_no"] for row in rows)
        assert (
            sorted(batch_sizes) == list(range(1, len(batch_sizes) + 1))
            and max(batch_sizes.values()) <= max_batch_size
        )
        last_batch_by_shard = Counter()
        for row in sorted(rows, key=lambda row: (row["msg_offset"], row["batch_no"])):
            assert row["batch_no"] >= last_batch_by_shard[row["topic"], row["shard"]]
            last_batch_by_shard[row["topic"], row["shard"]] = row["batch_no"]


def test_stopped_consumer_group_resumes_from_its_own_offset(spark, tmp_path):
    topics = FolderTopics(str(tmp_path / "topics"), file_messages=1)
    backlog = [(n, "a", 0, 7 * (n // 2), 0, None) for n in reversed(range(5))]
    topics.restore(create_df(spark, SCHEMAS["feed_messages"], backlog))
    groups = ConsumerGroups(spark, topics, str(tmp_path))
    slow_subscription = Subscription("slow", ["a"], 2)

    def get_batch_numbers(group):
        deliveries = (
            groups.read().filter(f"consumer_group = '{group}'").orderBy("message_id")
        )
        return [row.batch_no for row in deliveries.collect()]

    stop_when_idle(groups.start(slow_subscription, interval_seconds=10**10))
    groups.start(Subscription("fast", ["a"])).awaitTermination()
    assert (get_batch_numbers("slow"), get_batch_numbers("fast")) == ([1, 1], [1] * 5)
    groups.start(slow_subscription).awaitTermination()
    assert get_batch_numbers("slow") == [1, 1, 2, 2, 3]


def test_shared_topic_replay_counts_all_clicks_from_both_publishers(spark, data_dir):
    lines = [line for file in brute_force.archive(data_dir) for line in file["lines"]]
    lines += [row["line"] for row in read_dataset_rows(data_dir, "live_lines", "line")]
    totals, first_visits = Counter(), Counter()
    for click in brute_force.decode(lines):
        for host in (click.source_host, click.dest_host):
            totals[host] += 1
            first_visits[host] += click.first_visit
    expected = [(host, total, first_visits[host]) for host, total in totals.items()]
    assert to_multiset(live.shared_topic_replay(spark, data_dir)) == to_multiset(
        expected
    )
