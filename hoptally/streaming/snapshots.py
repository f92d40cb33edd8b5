"""Streaming queries that incrementally update the two snapshot tables.

Spark's windowed aggregations need a watermark, which drops late clicks and delays the latest
windows. Instead, state is kept in two tables of per-pane counts. Each micro-batch adds its counts,
reads only the neighboring time blocks, and rewrites the affected windows, including those that are
still open. Each window can therefore be served as soon as it ends, even if no more clicks arrive.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from hoptally.functions.columns import ONE_PERCENT
from hoptally.functions.epoch import floor_to, utc_day
from hoptally.operators import windows as sliding
from hoptally.operators.clicks import INBOUND, OUTBOUND
from hoptally.operators.snapshots import to_versioned_snapshots
from hoptally.operators.windows import COUNTRY, FACETS, DEFAULT_TOP_K, SlidingWindows
from hoptally.session import in_background, materialize
from hoptally.sources.tables import Batch, CounterTable, SnapshotTable
from hoptally.streaming.runner import StreamRun, cached
from hoptally.streaming.state import PeriodState

_SUMMARY_SCHEMA = "pane_ms bigint, pane_clicks bigint, ts_ms bigint, host_sketch binary, country_sketch binary"
_HOSTS_SCHEMA = (
    "pane_ms bigint, direction string, hostname string, clicks bigint, pane_clicks bigint, "
    "stands_out boolean"
)


def start_snapshot_upserts(
    writes: DataFrame, table: SnapshotTable, run: StreamRun
) -> StreamingQuery:
    """Upsert a stream of logged snapshot writes into ``table``."""
    table.create()
    return run.for_each_batch(
        to_versioned_snapshots(writes), lambda df, _: table.upsert(df)
    )


class WindowStats:
    """Maintains any of the three statistics tables from one stream of clicks.

    Like the checkpoint, ``state_path`` is tied to the stream. It must not change, and neither may
    ``windows`` or ``share``, for as long as the stream writes to the same output tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_path: str,
        *,
        host_counts: CounterTable | None = None,
        top_hosts: SnapshotTable | None = None,
        general_stats: SnapshotTable | None = None,
        windows: SlidingWindows = SlidingWindows(),
        k: int = DEFAULT_TOP_K,
        share: Fraction = ONE_PERCENT,
    ):
        self._spark = spark
        self._host_counts = host_counts
        self._top_hosts = top_hosts
        self._general_stats = general_stats
        self._windows = windows
        self._k = k
        self._share = share
        self._summaries = PeriodState(
            spark,
            f"{state_path}/summaries",
            _SUMMARY_SCHEMA,
            lambda partials: self._by_block(sliding.merge_pane_summaries(partials)),
        )
        self._hosts = PeriodState(
            spark,
            f"{state_path}/hosts",
            _HOSTS_SCHEMA,
            lambda partials: self._by_block(sliding.merge_pane_hosts(partials, share)),
        )

    def start(self, clicks: DataFrame, run: StreamRun) -> StreamingQuery:
        """Create any missing output tables and start the stream."""
        for table in filter(
            None, [self._host_counts, self._top_hosts, self._general_stats]
        ):
            table.create()
        columns = [FACETS[facet] for facet in self._facets()]
        return run.for_each_batch(
            clicks.select("ts_ms", "first_visit", *columns), self.apply
        )

    def apply(self, clicks: DataFrame, batch: Batch) -> None:
        """Merge one batch of clicks into the tables. This operation is idempotent.

        Scheduling overhead dominates the runtime of these small jobs, so independent steps run
        concurrently.
        """
        windows = self._windows
        with (
            cached(
                sliding.count_pane_facets(clicks, windows, self._facets())
            ) as counts,
            in_background(self._spark) as submit,
        ):
            per_block = self._by_block(counts).groupBy("period")
            spans_future = submit(
                per_block.agg(F.min("pane_ms"), F.max("pane_ms")).collect
            )

            def update_state(
                state: PeriodState, panes: DataFrame, margin_ms: int, *sort_cols: str
            ):
                """Store this batch's pane aggregates and union them with nearby prior state."""
                partials = self._by_block(panes)
                blocks = [span.period for span in spans_future.result()]
                prior_df = state.before(
                    batch, self._blocks_near(spans_future.result(), margin_ms)
                )
                submit(partial(state.add, partials, batch, blocks, *sort_cols))
                new_df = partials.withColumn("is_new", lit(True))
                return prior_df.withColumn("is_new", lit(False)).unionByName(new_df)

            def compute_changed_runs() -> DataFrame:
                # A run's panes are within reach_ms, and its boundary panes within 2 * reach_ms.
                summaries = sliding.summarize_panes(counts)
                summaries = update_state(
                    self._summaries, summaries, 2 * windows.reach_ms
                )
                return materialize(
                    sliding.compute_window_runs(summaries, windows, col("is_new"))
                )

            runs_future = submit(compute_changed_runs)
            if self._host_counts:
                submit(
                    lambda: self._host_counts.add(
                        sliding.compute_minute_counters(counts), batch
                    )
                )
            if self._general_stats:
                submit(lambda: self._upsert(self._general_stats, runs_future.result()))
            if self._top_hosts:
                hosts = sliding.count_pane_hosts(counts, self._share)
                hosts = update_state(self._hosts, hosts, windows.reach_ms, "stands_out")
                hosts = sliding.contenders(hosts, windows)
                heavy_hitters = sliding.find_heavy_hitters(
                    hosts, runs_future.result(), windows, self._share
                )
                top_host_runs = sliding.with_top_hosts(
                    runs_future.result(), heavy_hitters, self._k
                )
                self._upsert(self._top_hosts, top_host_runs)

    def _facets(self) -> list[str]:
        consumers = {
            INBOUND: self._top_hosts or self._host_counts,
            COUNTRY: self._general_stats,
        }
        return [OUTBOUND, *(facet for facet, table in consumers.items() if table)]

    def _by_block(self, panes: DataFrame) -> DataFrame:
        return panes.withColumn("period", floor_to("pane_ms", self._windows.length_ms))

    def _blocks_near(self, spans: list[Row], margin_ms: int) -> set[int]:
        length = self._windows.length_ms
        return {
            block * length
            for _, min_ms, max_ms in spans
            for block in range(
                (min_ms - margin_ms) // length, (max_ms + margin_ms) // length + 1
            )
        }

    def _upsert(self, table: SnapshotTable, runs: DataFrame) -> None:
        """Upsert snapshots. Windows spanning midnight go to both days, as either may store them."""
        days = array(utc_day(col("first_end_ms") - self._windows.length_ms), "day")
        table.upsert(
            sliding.to_snapshots(runs).withColumn("day", explode(array_distinct(days)))
        )
