"""Hand-computed boundary cases at and around the report thresholds."""

from hoptally.functions.epoch import DAY_MS, HOUR_MS, utc_day
from hoptally.operators import windows as sliding
from hoptally.operators.feed_health import (
    summarize_late_clicks,
    find_offset_gaps,
    peak_rates,
)
from hoptally.operators.links import compute_link_lifecycles
from hoptally.operators.traffic import detect_hourly_spikes
from hoptally.sources.datasets import SCHEMAS
from hoptally.streaming.delivery import DeliveryAudit
from hoptally.streaming.ingest import LatenessRouter
from hoptally.streaming.runner import StreamRun
from tests.brute_force import CLICK_SCHEMA, Click, epoch_ms_to_date
from tests.support import MIDNIGHT, to_multiset, executed_plan, create_df


def create_parquet_stream(spark, path, schema, rows):
    create_df(spark, schema, rows).write.parquet(str(path))
    return spark.readStream.schema(schema).parquet(str(path))


def test_spike_must_exceed_mean_plus_three_stddevs(spark):
    # Twelve hours with 6 clicks and twelve with none give a mean and standard deviation of 3.
    rows = [
        (host, hour * HOUR_MS) for host in ("on", "above") for hour in range(12)
    ] * 6
    rows += (
        [("on", DAY_MS)] * 12
        + [("above", DAY_MS)] * 13
        + [("few", 0)] * 9
        + [("ten", 0)] * 10
    )
    spikes = detect_hourly_spikes(
        create_df(spark, "dest_host string, ts_ms bigint", rows)
    )
    assert to_multiset(spikes) == to_multiset(
        [("above", DAY_MS, 13, 3.0, 3.0), ("ten", 0, 10, 0.0, 0.0)]
    )


def test_link_lifecycle_half_clicks_and_first_day_boundaries(spark):
    click_times = {
        "even": [999, 1000, DAY_MS + 999, DAY_MS + 1000],
        "odd": [1000, 2000, 3000],
    }
    rows = [
        (link, None, 1000, ts_ms) for link in click_times for ts_ms in click_times[link]
    ]
    clicks = create_df(
        spark, "link string, short_link string, created_ms bigint, ts_ms bigint", rows
    )
    lifecycles = compute_link_lifecycles(clicks).select(
        "link", "half_ms", "first_day_clicks"
    )
    assert to_multiset(lifecycles) == to_multiset([("even", 1000, 2), ("odd", 2000, 3)])


def test_host_at_exactly_one_percent_is_heavy_hitter_only_in_its_windows(spark):
    clicks = [Click(0, "news", "zoo", 0, "US")] + [
        Click(3999, "news", "park", 0, "US")
    ] * 99
    clicks.append(Click(8000, "news", "park", 0, "US"))
    windows = sliding.SlidingWindows()
    pane_counts = sliding.count_pane_facets(
        create_df(spark, CLICK_SCHEMA, clicks), windows
    )
    candidates = sliding.contenders(sliding.count_pane_hosts(pane_counts), windows)
    heavy_hitters = sliding.find_heavy_hitters(
        candidates, sliding.compute_window_totals(pane_counts, windows), windows
    )
    window_ends = {
        host: sorted(
            row.window_end_ms for row in heavy_hitters.collect() if row.hostname == host
        )
        for host in ("zoo", "park")
    }
    assert window_ends == {
        "zoo": [4000, 8000],
        "park": list(range(4000, 308_001, 4000)),
    }
    assert "Join [block" not in executed_plan(heavy_hitters)


def test_lateness_is_tracked_per_shard_across_large_offset_gaps(spark, executed_steps):
    # In shard 0, the clicks after the first are 4, 5 and 3600 seconds late.
    rows = [(0, 0, 5000), (0, 1, 4996), (0, 10**6, 4995), (0, 10**12, 1400), (1, 2, 0)]
    clicks = create_df(
        spark, "shard int, msg_offset bigint, t bigint", rows
    ).selectExpr("*", "'a' AS topic", "0 AS message_id", "t * 1000 AS ts_ms")
    late_counts = dict(
        summarize_late_clicks(clicks).select("allowance_s", "late_clicks").collect()
    )
    assert late_counts == {0: 3, 4: 2, 60: 1, 300: 1, 3600: 0}
    assert not any("rangepartitioning" in step for step in executed_steps())


def test_peak_window_excludes_click_300_seconds_earlier(spark):
    seconds = [MIDNIGHT - 300, MIDNIGHT - 299, MIDNIGHT, MIDNIGHT + 1]
    clicks = create_df(spark, "ts_ms bigint", [(second * 1000,) for second in seconds])
    peaks = peak_rates(clicks.withColumn("day", utc_day("ts_ms")))
    assert to_multiset(peaks.select("peak_window_clicks", "peak_ms")) == to_multiset(
        [(2, (MIDNIGHT - 299) * 1000), (2, MIDNIGHT * 1000)]
    )


def test_offset_gaps_detect_single_missing_offset_and_ignore_duplicates(spark):
    rows = [("a", 0, offset) for offset in (5, 6, 6, 8)] + [("a", 1, 7)]
    gaps = find_offset_gaps(
        create_df(spark, "topic string, shard int, msg_offset bigint", rows)
    )
    assert to_multiset(gaps) == to_multiset([("a", 0, 7, 7, 1)])


def test_audit_matches_deliveries_within_0_to_300_seconds_across_midnight(
    spark, tmp_path
):
    read_ms = MIDNIGHT * 1000 - 1000
    delays = {'{"n":1}': [-1, 300_001], '{"n":2}': [300_000], '{"n":3}': [0, 300_000]}
    lines = [(line_no, read_ms * 1000, line) for line_no, line in enumerate(delays, 1)]
    lines.append((4, MIDNIGHT * 10**6, "{}"))
    deliveries = [
        (line, (read_ms + delay) * 1000) for line in delays for delay in delays[line]
    ]
    messages = [
        (i, "live", 0, i, received_us, line)
        for i, (line, received_us) in enumerate(deliveries)
    ]
    audit = DeliveryAudit(spark, str(tmp_path))
    audit.start(
        create_parquet_stream(spark, tmp_path / "lines", SCHEMAS["live_lines"], lines),
        create_parquet_stream(
            spark, tmp_path / "messages", SCHEMAS["feed_messages"], messages
        ),
        StreamRun(str(tmp_path / "checkpoint")),
    ).awaitTermination()
    read_date = epoch_ms_to_date(read_ms)
    assert to_multiset(audit.read(read_date, read_date)) == to_multiset(
        [(1, 0, None), (2, 1, 300_000), (3, 2, 0)]
    )


def test_lag_from_0_to_300_seconds_is_on_time(spark, tmp_path):
    lags_us = [-1, 0, 300_000_000, 300_000_001]
    schema = f"received_at timestamp, message_id int, topic string, known_user int, {CLICK_SCHEMA}"
    rows = [
        (10**9 + lag, lag, "a", 0, *Click(10**6, "news", "zoo", 0, "US"))
        for lag in lags_us
    ]
    router = LatenessRouter(spark, str(tmp_path))
    clicks = create_parquet_stream(spark, tmp_path / "in", schema, rows)
    router.start(clicks, StreamRun(str(tmp_path / "checkpoint"))).awaitTermination()
    assert to_multiset(router.tally()) == to_multiset([("a", 960_000, 2, 1, 1)])
