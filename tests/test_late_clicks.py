"""Test that late-arriving clicks update the results of earlier micro-batches."""

from datetime import date

from hoptally.sources.stats_tables import StatsTables
from hoptally.sources.tables import Batch
from hoptally.streaming.bursts import ReferralBursts
from hoptally.streaming.runner import StreamRun
from hoptally.streaming.snapshots import WindowStats
from hoptally.streaming.surges import SurgeAlerts
from tests.brute_force import CLICK_SCHEMA, Click, compute_expected_snapshots
from tests.support import MIDNIGHT, to_multiset, create_df


def create_clicks_df(spark, *visits):
    """Create a clicks DataFrame from ``(seconds after midnight, destination)`` pairs."""
    rows = [
        ((MIDNIGHT + second) * 1000, "news", dest, 1, "US") for second, dest in visits
    ]
    return create_df(spark, CLICK_SCHEMA, rows)


def test_late_click_merges_two_bursts_across_midnight(spark, tmp_path):
    bursts = ReferralBursts(spark, str(tmp_path / "bursts"))
    input_dir = str(tmp_path / "inbox")

    def process_clicks(*seconds):
        create_clicks_df(
            spark, *[(second, "park") for second in seconds]
        ).write.parquet(input_dir, "append")
        clicks = spark.readStream.schema(CLICK_SCHEMA).parquet(input_dir)
        bursts.start(clicks, StreamRun(str(tmp_path / "checkpoint"))).awaitTermination()
        return to_multiset(bursts.read().select("clicks"))

    assert process_clicks(-310, 290, 591) == to_multiset([(1,), (1,), (1,)])
    assert process_clicks(-10) == to_multiset([(3,), (1,)])


def test_late_clicks_retract_and_reissue_alert(spark, tmp_path):
    alerts = SurgeAlerts(spark, str(tmp_path))
    batches = [
        ([(-1800, "zoo"), *[(5, "park")] * 3], [("park", 0, 1)]),
        ([(-1790, "park")], []),
        ([(-60, "zoo"), (-1801, "zoo")], []),
        ([(-1, "zoo")], [("park", 1, 4)]),
    ]
    for batch_id, (visits, expected) in enumerate(batches):
        alerts.apply(create_clicks_df(spark, *visits), Batch("stream", batch_id))
        active_alerts = alerts.read().select(
            "dest_host", "prior_clicks", "prior_all_clicks"
        )
        assert to_multiset(active_alerts) == to_multiset(expected)


def test_state_read_per_batch_grows_logarithmically(spark, tmp_path):
    tables, all_clicks, state_sizes = StatsTables(spark, str(tmp_path)), [], []
    stats = WindowStats(spark, str(tmp_path / "panes"), top_hosts=tables.top_hosts)
    for batch_id in range(16):
        # Each batch advances event time within one block and adds late clicks to the same old pane.
        clicks = create_clicks_df(
            spark, (4 * batch_id, "park"), (-3600, "park"), (-3600, "zoo")
        )
        stats.apply(clicks, Batch("stream", batch_id))
        all_clicks += [Click(*row) for row in clicks.collect()]
        prior_state = stats._hosts.before(
            Batch("stream", batch_id + 1), [(MIDNIGHT - 3600) * 1000]
        )
        state_sizes.append((len(prior_state.inputFiles()), prior_state.count()))
    assert state_sizes == [(n.bit_count(), 3 * n.bit_count()) for n in range(1, 17)]
    assert to_multiset(
        tables.top_hosts.read().select("ts_ms", "outbound")
    ) == to_multiset(
        (ts_ms, snapshot["outbound"])
        for ts_ms, snapshot in compute_expected_snapshots(all_clicks).items()
    )


def test_window_spanning_midnight_moves_to_day_of_latest_click(spark, tmp_path):
    table = StatsTables(spark, str(tmp_path)).general_stats
    stats = WindowStats(spark, str(tmp_path / "panes"), general_stats=table)
    stats.apply(
        create_clicks_df(spark, (-200, "zoo"), (-100, "park")), Batch("stream", 0)
    )
    stats.apply(create_clicks_df(spark, (50, "lab")), Batch("stream", 1))
    previous_day_windows = table.windows(last=date(2024, 3, 6)).collect()
    assert (
        max(row.window_end_ms for row in previous_day_windows) == (MIDNIGHT + 48) * 1000
    )
