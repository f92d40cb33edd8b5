"""Tests for point-in-time dashboard queries and the API responses written for them."""

import json

import pytest

from hoptally.functions.epoch import DAY_MS, MINUTE_MS, utc_day
from hoptally.jobs.publishing import answer_count_calls
from hoptally.operators import serving
from hoptally.sources.datasets import SCHEMAS
from hoptally.sources.stats_tables import StatsTables
from tests.support import MIDNIGHT, executed_plan, create_df

NOW_MS = MIDNIGHT * 1000 + 10 * MINUTE_MS


def test_recent_counts_span_multiple_days_and_prune_partitions(spark, tmp_path):
    ages_ms = [-MINUTE_MS, 0, DAY_MS, 2 * DAY_MS - MINUTE_MS, 2 * DAY_MS, 9 * DAY_MS]
    rows = [(NOW_MS - age, host, 1, 0) for age in ages_ms for host in ("a", "A")]
    counters_df = create_df(
        spark, "minute_ms bigint, hostname string, total int, first_visits int", rows
    )
    table = StatsTables(spark, str(tmp_path)).host_counts
    table.replace(counters_df.withColumn("day", utc_day("minute_ms")))

    recent_df = serving.get_recent_counts(
        table.read(), NOW_MS, ["a", "unknown"], 2 * 1440
    )
    assert sorted(NOW_MS - row.minute_ms for row in recent_df.collect()) == ages_ms[1:4]
    plan = executed_plan(recent_df)
    assert ">= 2024-03-05" in plan.split("PartitionFilters")[1]
    assert "GreaterThanOrEqual(minute_ms" in plan.split("PushedFilters")[1]


def test_every_call_gets_one_complete_response(spark, tmp_path):
    ages_minutes = (2000, 2800)
    rows = [(NOW_MS - age * MINUTE_MS, "a", 1, 0) for age in ages_minutes]
    counters_df = create_df(
        spark, "minute_ms bigint, hostname string, total int, first_visits int", rows
    )
    many_hosts = ",".join(["a", *map(str, range(999))])
    call_params = {
        1: (many_hosts, "2880"),
        2: ("a,b", "999999999"),
        3: ("a", "4"),
        4: ("a", "0"),
    }
    calls_df = create_df(
        spark,
        SCHEMAS["api_calls"],
        [(n, NOW_MS * 1000, "/stats/counts", *call_params[n]) for n in call_params],
    )
    answer_count_calls(calls_df, counters_df, str(tmp_path / "out"))
    lines = [
        line
        for file in tmp_path.glob("out/part*")
        for line in file.read_text().splitlines()
    ]
    expected_body = [
        dict(ts=minute_ms, hostname="a", total=1, unique=0)
        for minute_ms, *_ in sorted(rows)
    ]
    assert sorted(map(json.loads, lines), key=lambda response: response["call_id"]) == [
        {"call_id": n, "body": expected_body if n < 3 else []} for n in call_params
    ]


@pytest.mark.parametrize(
    ("now", "top_hosts", "general"),
    [
        (MIDNIGHT * 1000, None, None),
        (NOW_MS - 1, NOW_MS - 5000, NOW_MS - 5000),
        (NOW_MS, NOW_MS - 5000, NOW_MS + 2),
        (NOW_MS + 2, NOW_MS - 5000, NOW_MS + 2),
        (NOW_MS + 3, NOW_MS + 2, NOW_MS + 2),
    ],
)
def test_latest_snapshot_requires_current_day_and_closed_window(
    spark, now, top_hosts, general
):
    rows = [
        (NOW_MS - DAY_MS, NOW_MS - DAY_MS, 1),
        (NOW_MS - 5000, NOW_MS - 4000, 2),
        (NOW_MS + 2, NOW_MS, 3),
    ]
    snapshots_df = create_df(
        spark, "ts_ms bigint, window_end_ms bigint, write_id bigint", rows
    )
    snapshots_df = snapshots_df.withColumns(
        {"day": utc_day("ts_ms"), "first_end_ms": snapshots_df.window_end_ms}
    )
    expected = {
        serving.latest_top_hosts: top_hosts,
        serving.latest_general_stats: general,
    }
    for get_latest, ts_ms in expected.items():
        assert [row.ts_ms for row in get_latest(snapshots_df, now).collect()] == [
            ts_ms
        ] * bool(ts_ms)
