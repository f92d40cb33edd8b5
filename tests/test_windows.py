"""Test pane-based sliding window aggregations against a brute-force reference."""

import random
from fractions import Fraction

import pytest

from hoptally.operators import windows as sliding
from hoptally.operators.windows import SlidingWindows
from hoptally.sources.stats_tables import StatsTables
from hoptally.sources.tables import Batch
from hoptally.streaming.snapshots import WindowStats
from tests import brute_force
from tests.brute_force import CLICK_SCHEMA, Click
from tests.support import MIDNIGHT, to_multiset, create_df, collect_records

WINDOW_SPECS = [(300_000, 4000), (300_000, 8000), (10_000, 7000), (5000, 5000)]

# With few clicks per window, a high share threshold and a small top-k limit exercise both cutoffs.
PERCENT, K = 25, 2


def generate_bursty_clicks(length_ms: int, count: int = 200) -> list[Click]:
    """Generate clicks around midnight, with bursts and gaps of roughly one window length."""
    rng = random.Random(length_ms)
    ts_ms = MIDNIGHT * 1000 - 10 * length_ms
    clicks = []
    for _ in range(count):
        ts_ms += rng.choice(
            [0, 1, 999, 1000, 1000, 4000, length_ms // 10, length_ms // 5]
        )
        ts_ms += rng.choice([0] * 20 + [length_ms - 1000, length_ms, 3 * length_ms])
        source = rng.choice("abcdefG")
        dest = rng.choice("aaabcd")
        country = rng.choice(["", "US", "us"])
        clicks.append(Click(ts_ms, source, dest, rng.randrange(2), country))
    return clicks


@pytest.mark.parametrize("shape", WINDOW_SPECS, ids=str)
def test_batch_windows_match_brute_force(spark, shape):
    windows = SlidingWindows(*shape)
    clicks = generate_bursty_clicks(shape[0])
    pane_counts_df = sliding.count_pane_facets(
        create_df(spark, CLICK_SCHEMA, clicks), windows
    )
    totals_df = sliding.compute_window_totals(pane_counts_df, windows)
    share = Fraction(PERCENT, 100)
    candidates_df = sliding.contenders(
        sliding.count_pane_hosts(pane_counts_df, share), windows
    )
    heavy_hitters_df = sliding.find_heavy_hitters(
        candidates_df, totals_df, windows, share
    )
    result_df = sliding.with_top_hosts(totals_df, heavy_hitters_df, K).join(
        sliding.exact_distinct_counts(pane_counts_df, windows), "window_end_ms", "full"
    )
    expected = [
        (
            end_ms,
            max(click.ts_ms for click in window_clicks),
            len(window_clicks),
            brute_force.leaders(
                [click.source_host for click in window_clicks], PERCENT, K
            ),
            brute_force.leaders(
                [click.dest_host for click in window_clicks], PERCENT, K
            ),
            len({click.dest_host for click in window_clicks}),
            len({click.country_code for click in window_clicks}),
        )
        for end_ms, window_clicks in brute_force.group_clicks_by_window(
            clicks, *shape
        ).items()
    ]
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("shape", WINDOW_SPECS[:3], ids=str)
def test_snapshots_match_brute_force_after_each_out_of_order_batch(
    spark, tmp_path, shape
):
    clicks = generate_bursty_clicks(shape[0])
    random.Random(1).shuffle(clicks)
    tables = StatsTables(spark, str(tmp_path))
    stats = WindowStats(
        spark,
        str(tmp_path / "panes"),
        top_hosts=tables.top_hosts,
        general_stats=tables.general_stats,
        windows=SlidingWindows(*shape),
        k=K,
        share=Fraction(PERCENT, 100),
    )
    # The second batch is retried, and the last is so small that most windows must remain unchanged.
    for start, end in [(0, 90), (90, 192), (90, 192), (192, 200)]:
        stats.apply(
            create_df(spark, CLICK_SCHEMA, clicks[start:end]), Batch("stream", start)
        )
        joined_df = tables.top_hosts.read().join(
            tables.general_stats.read(), ["day", "ts_ms", "window_end_ms"], "full"
        )
        snapshots = {
            row.pop("ts_ms"): row
            for row in collect_records(joined_df.drop("day", "write_id"))
        }
        assert snapshots == brute_force.compute_expected_snapshots(
            clicks[:end], *shape, percent=PERCENT, k=K
        )
        assert to_multiset(
            (end_ms, window_range["ts_ms"], window_range["inbound"])
            for window_range in collect_records(tables.top_hosts.windows())
            for end_ms in range(
                window_range["first_end_ms"],
                window_range["window_end_ms"] + 1,
                shape[1],
            )
        ) == to_multiset(
            (
                end_ms,
                max(window_clicks).ts_ms,
                brute_force.leaders([c.source_host for c in window_clicks], PERCENT, K),
            )
            for end_ms, window_clicks in brute_force.group_clicks_by_window(
                clicks[:end], *shape
            ).items()
        )


def test_retains_window_without_heavy_hitters(spark):
    clicks = [Click(0, f"site{i}", "park", 0, "US") for i in range(101)]
    windows = SlidingWindows(4000, 4000)
    pane_counts_df = sliding.count_pane_facets(
        create_df(spark, CLICK_SCHEMA, clicks), windows
    )
    totals_df = sliding.compute_window_totals(pane_counts_df, windows)
    candidates_df = sliding.contenders(
        sliding.count_pane_hosts(pane_counts_df), windows
    )
    assert to_multiset(candidates_df.select("hostname")) == to_multiset([("park",)])
    heavy_hitters_df = sliding.find_heavy_hitters(candidates_df, totals_df, windows)
    assert to_multiset(
        sliding.with_top_hosts(totals_df, heavy_hitters_df)
    ) == to_multiset([(4000, 0, 101, [], [("park", 101)])])


def test_rejects_slide_longer_than_window():
    with pytest.raises(ValueError):
        SlidingWindows(4000, 8000)
