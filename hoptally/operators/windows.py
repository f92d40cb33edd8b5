"""Sliding-window click statistics: top hosts and distinct counts.

With a five-minute window that slides by four seconds, each click falls in 75 windows. Two units of
time avoid replicating it 75 times:

* A *pane* is the longest interval never split by a window boundary. Clicks are aggregated once,
  per pane.
* A *block* is one window length, aligned to the epoch. A window is a suffix of one block plus a
  prefix of the next, so a pane only affects windows that end in two blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    hll_union_agg,
    inline,
    lead,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from hoptally.functions.columns import (
    ONE_PERCENT,
    as_column,
    explode_labelled_values,
    reaches_share,
    sum_where,
)
from hoptally.functions.distinct import distinct_sketch, estimate_merged_distinct
from hoptally.functions.epoch import (
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    explode_periods,
    utc_day,
)
from hoptally.operators.clicks import DIRECTIONS, INBOUND, OUTBOUND
from hoptally.operators.counters import sum_by_host_and_minute
from hoptally.operators.groups import materialize_for_join, with_total
from hoptally.session import get_shuffle_partitions

COUNTRY = "country"
DEFAULT_TOP_K = 10

# Facets aggregated per pane, each mapped to the click column it counts.
FACETS = {INBOUND: "source_host", OUTBOUND: "dest_host", COUNTRY: "country_code"}

# The aggregate function used to merge each pane summary column.
_MERGE_AGGS = {
    "pane_clicks": F.sum,
    "ts_ms": F.max,
    "host_sketch": hll_union_agg,
    "country_sketch": hll_union_agg,
}

_HOST_BLOCK_KEYS = ["direction", "hostname", "block"]

# Number of consecutive blocks (a "stretch") whose panes are processed by one task.
_STRETCH_BLOCKS = 6


@dataclass(frozen=True)
class SlidingWindows:
    """Windows ``[end - length, end)`` that end at every multiple of the slide."""

    length_ms: int = 5 * MINUTE_MS
    slide_ms: int = 4 * SECOND_MS

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.length_ms:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def pane_ms(self) -> int:
        """The pane width. It also divides a minute, so panes roll up to per-minute counters."""
        return gcd(self.length_ms, self.slide_ms, MINUTE_MS)

    @property
    def reach_ms(self) -> int:
        """The maximum distance from a pane to the window ends at which it enters and leaves."""
        return self.length_ms + self.slide_ms

    def first_end(self, ts_ms: Column | str) -> Column:
        """Return the end of the first window that contains the timestamp."""
        return floor_to(ts_ms, self.slide_ms) + self.slide_ms

    def last_end(self, ts_ms: Column | str) -> Column:
        """Return the end of the last window that contains the timestamp."""
        return floor_to(as_column(ts_ms) + self.length_ms, self.slide_ms)


def count_pane_facets(
    clicks: DataFrame, windows: SlidingWindows, facets: Sequence[str] = tuple(FACETS)
) -> DataFrame:
    """Aggregate clicks, first visits and the latest ``ts_ms`` per pane, ``facet`` and ``value``.

    This is the only step that reads clicks. All window statistics derive from its result, so it
    is worth persisting. They all require the outbound facet.
    """
    return (
        clicks.select(
            "ts_ms",
            "first_visit",
            explode_labelled_values(
                "facet", "value", {facet: FACETS[facet] for facet in facets}
            ),
        )
        .groupBy(floor_to("ts_ms", windows.pane_ms).alias("pane_ms"), "facet", "value")
        .agg(
            count("*").alias("clicks"),
            F.sum("first_visit").alias("first_visits"),
            F.max("ts_ms").alias("ts_ms"),
        )
    )


def _select_host_counts(pane_counts: DataFrame) -> DataFrame:
    hosts = pane_counts.filter(col("facet") != COUNTRY)
    return hosts.withColumnsRenamed({"facet": "direction", "value": "hostname"})


def compute_minute_counters(pane_counts: DataFrame) -> DataFrame:
    """Roll up pane counts to per-minute host counters."""
    return sum_by_host_and_minute(_select_host_counts(pane_counts))


def count_pane_hosts(
    pane_counts: DataFrame, min_share: Fraction = ONE_PERCENT
) -> DataFrame:
    """Return host clicks per pane and direction, with ``stands_out`` set at ``min_share`` or more."""
    return _flag_pane_heavy_hitters(
        _select_host_counts(pane_counts).select(
            "pane_ms", "direction", "hostname", "clicks"
        ),
        min_share,
    )


def merge_pane_hosts(partials: DataFrame, min_share: Fraction) -> DataFrame:
    """Merge the ``count_pane_hosts`` results of multiple batches."""
    hosts = partials.groupBy("pane_ms", "direction", "hostname").agg(
        F.sum("clicks").alias("clicks")
    )
    return _flag_pane_heavy_hitters(hosts, min_share)


def _flag_pane_heavy_hitters(hosts: DataFrame, min_share: Fraction) -> DataFrame:
    hosts = with_total(hosts, ["pane_ms", "direction"], "clicks", "pane_clicks")
    return hosts.withColumn(
        "stands_out", reaches_share("clicks", "pane_clicks", min_share)
    )


def merge_pane_summaries(partials: DataFrame) -> DataFrame:
    """Merge the ``summarize_panes`` results of multiple batches."""
    return partials.groupBy("pane_ms").agg(
        *[agg_fn(n).alias(n) for n, agg_fn in _MERGE_AGGS.items()]
    )


def summarize_panes(pane_counts: DataFrame) -> DataFrame:
    """Compute each pane's click count, latest click time, and destination and country sketches."""
    facet, value = col("facet"), col("value")
    return (
        pane_counts.filter(facet != INBOUND)
        .groupBy("pane_ms")
        .agg(
            sum_where(facet == OUTBOUND, "clicks").alias("pane_clicks"),
            F.max("ts_ms").alias("ts_ms"),
            distinct_sketch(when(facet == OUTBOUND, value)).alias("host_sketch"),
            distinct_sketch(when(facet == COUNTRY, value)).alias("country_sketch"),
        )
    )


def compute_window_totals(pane_counts: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Compute the click count and latest click time of every non-empty window."""
    first_end = windows.first_end("pane_ms")
    last_end = windows.last_end("pane_ms")
    return (
        pane_counts.filter(col("facet") == OUTBOUND)
        .groupBy("pane_ms")
        .agg(F.sum("clicks").alias("clicks"), F.max("ts_ms").alias("ts_ms"))
        # Co-locate adjacent panes so most exploded rows are aggregated before the shuffle.
        .repartition(floor_to("pane_ms", _STRETCH_BLOCKS * windows.length_ms))
        .withColumn(
            "window_end_ms", explode_periods(first_end, last_end, windows.slide_ms)
        )
        .groupBy("window_end_ms")
        .agg(F.max("ts_ms").alias("ts_ms"), F.sum("clicks").alias("window_clicks"))
    )


def compute_window_runs(
    summaries: DataFrame, windows: SlidingWindows, is_new: Column | None = None
) -> DataFrame:
    """Compute clicks, latest ``ts_ms`` and estimated host and country counts of non-empty windows.

    Results only change when a pane enters or leaves, so they are run-length encoded: one row covers
    all windows ending from ``first_end_ms`` to ``window_end_ms``, giving at most two rows per pane.

    A pane may have several partial summaries. If ``is_new`` flags some of them, only the runs that
    they contribute to, start or truncate are returned.
    """
    first_end = col("first_end_ms")
    stretch = col("stretch")
    stretch_window = Window.partitionBy("stretch").orderBy("first_end_ms")
    partials = summaries.withColumn("is_new", lit(True) if is_new is None else is_new)
    return (
        _compute_prefix_suffix_aggs(partials, windows)
        .groupBy("stretch", "first_end_ms")
        .agg(
            F.max("ts_ms").alias("ts_ms"),
            F.sum("pane_clicks").alias("window_clicks"),
            estimate_merged_distinct("host_sketch").alias("dest_hosts"),
            estimate_merged_distinct("country_sketch").alias("countries"),
            F.max("is_new").alias("holds_new"),
            F.max("new_edge").alias("new_edge"),
        )
        .withColumns(
            {
                "window_end_ms": lead(first_end).over(stretch_window)
                - windows.slide_ms,
                "cut_short": lead("new_edge").over(stretch_window),
            }
        )
        .filter(floor_to(first_end, _STRETCH_BLOCKS * windows.length_ms) == stretch)
        .filter("window_clicks > 0 AND (holds_new OR new_edge OR cut_short)")
        .drop("stretch", "holds_new", "new_edge", "cut_short")
    )


def _compute_prefix_suffix_aggs(
    partials: DataFrame, windows: SlidingWindows
) -> DataFrame:
    """Compute the prefix (head) and suffix (tail) aggregates wherever a pane enters or leaves.

    Each block is aggregated cumulatively, once forward and once backward. Two empty marker rows at
    a window's boundaries pick up these running aggregates, so the cost per window is independent
    of its number of panes.
    """
    length = windows.length_ms
    pane = col("pane_ms")
    role = col("role")
    agg_fns = {**_MERGE_AGGS, "is_new": F.max}

    def make_event(role_name: str, at_ms: Column, end: Column) -> Column:
        return struct(
            lit(role_name).alias("role"),
            at_ms.alias("at_ms"),
            end.alias("first_end_ms"),
        )

    events = [make_event("part", pane, pane)]
    for end in (windows.first_end(pane), windows.last_end(pane) + windows.slide_ms):
        events += [
            make_event("head", end - 1, end),
            make_event("tail", end - length, end),
        ]

    block_window = Window.partitionBy("stretch", "block")
    running_aggs = {}
    for name, agg_fn in agg_fns.items():
        agg_expr = agg_fn(when(role == "part", col(name)))
        running_aggs[name] = when(
            role == "head", agg_expr.over(block_window.orderBy("at_ms"))
        ).otherwise(agg_expr.over(block_window.orderBy(desc("at_ms"))))
    overlap_ms = windows.reach_ms
    stretch_ms = _STRETCH_BLOCKS * length
    return (
        partials.withColumn(
            "stretch", explode_periods(pane - overlap_ms, pane + overlap_ms, stretch_ms)
        )
        # The overlap makes each stretch self-contained, so this is the only shuffle.
        .repartition(get_shuffle_partitions(partials.sparkSession), "stretch")
        .select("*", inline(array(*events)))
        .filter((role != "tail") | (col("at_ms") % length != 0))
        .groupBy("stretch", "role", "at_ms", "first_end_ms")
        .agg(
            *[
                agg_fn(when(role == "part", col(n))).alias(n)
                for n, agg_fn in agg_fns.items()
            ],
            F.max("is_new").alias("new_edge"),
        )
        .withColumn("block", floor_to("at_ms", length))
        .withColumns(running_aggs)
        .filter(role != "part")
    )


def explode_window_end_blocks(panes: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Replicate each row for every ``block`` in which a window containing its pane ends."""
    first_end = windows.first_end("pane_ms")
    last_end = windows.last_end("pane_ms")
    return panes.withColumn(
        "block", explode_periods(first_end, last_end, windows.length_ms)
    )


def find_block_candidates(hosts: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Find candidate heavy hitters per direction for the windows ending in each ``block``.

    A host below the minimum share in every pane of a window is also below it for the window. At
    most ``1 / min_share`` hosts reach it in one pane, so the result size is bounded regardless of
    traffic volume or host cardinality, and no heavy hitter is missed.
    """
    candidates = explode_window_end_blocks(hosts.filter("stands_out"), windows)
    return candidates.select(_HOST_BLOCK_KEYS).distinct()


def contenders(hosts: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Return the ``count_pane_hosts`` rows of each block's candidate heavy hitters."""
    candidate_keys = materialize_for_join(find_block_candidates(hosts, windows))
    return explode_window_end_blocks(hosts, windows).join(
        candidate_keys, _HOST_BLOCK_KEYS, "left_semi"
    )


def find_heavy_hitters(
    hosts: DataFrame,
    selected_windows: DataFrame,
    windows: SlidingWindows,
    min_share: Fraction = ONE_PERCENT,
    count_cols: Sequence[str] = ("clicks",),
) -> DataFrame:
    """Return click counts for hosts with at least ``min_share`` of a selected window's clicks.

    ``hosts`` comes from ``contenders``; ``selected_windows`` has ``window_end_ms`` and
    ``window_clicks``. With multiple ``count_cols``, the minimum of their sums is used.

    A pane's clicks are added when it enters the window and subtracted when it leaves, so a running
    sum gives the host's clicks between consecutive changes. These intervals are exploded into
    windows only if the host reaches ``min_share`` across the panes it appears in.
    """
    slide = windows.slide_ms
    block = col("block")
    at_ms = col("at_ms")
    sum_cols = [*count_cols, "pane_clicks"]
    block_end = block + windows.length_ms
    entry_ms = greatest(windows.first_end("pane_ms"), windows.first_end(block - 1))
    changes = explode_labelled_values(
        "change", "at_ms", {"in": entry_ms, "out": windows.last_end("pane_ms") + slide}
    )
    sign = when(col("change") == "in", 1).otherwise(-1)
    cumulative_window = Window.partitionBy(_HOST_BLOCK_KEYS).orderBy("at_ms")
    return (
        hosts.select(*_HOST_BLOCK_KEYS, "pane_ms", *sum_cols)
        .repartition(get_shuffle_partitions(hosts.sparkSession), *_HOST_BLOCK_KEYS)
        .select("*", changes)
        .filter(at_ms < block_end)
        .withColumns(
            {
                **{
                    name: F.sum(sign * col(name)).over(cumulative_window)
                    for name in sum_cols
                },
                "until_ms": coalesce(lead(at_ms).over(cumulative_window), block_end),
            }
        )
        .withColumn("clicks", array_min(array(*count_cols)))
        .filter("until_ms > at_ms AND clicks > 0")
        .filter(reaches_share("clicks", "pane_clicks", min_share))
        .withColumn("window_end_ms", explode_periods(at_ms, col("until_ms") - 1, slide))
        .join(
            selected_windows.select("window_end_ms", "window_clicks"), "window_end_ms"
        )
        .filter(reaches_share("clicks", "window_clicks", min_share))
        .select("window_end_ms", "direction", "hostname", "clicks", "window_clicks")
    )


def with_top_hosts(
    selected_windows: DataFrame, heavy_hitters: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Add ``inbound`` and ``outbound`` arrays of each window's top ``k`` heavy hitters.

    Entries are ``(hostname, clicks)``, sorted by clicks descending and then by hostname. Windows
    without heavy hitters are kept, with empty arrays.
    """
    entry = struct(
        (-col("clicks")).alias("lead"), struct("hostname", "clicks").alias("host")
    )
    leaderboards = heavy_hitters.groupBy("window_end_ms").agg(
        *[collect_list(when(col("direction") == d, entry)).alias(d) for d in DIRECTIONS]
    )
    return selected_windows.join(leaderboards, "window_end_ms", "left").withColumns(
        {d: coalesce(F.slice(sort_array(d), 1, k)["host"], array()) for d in DIRECTIONS}
    )


def to_snapshots(window_runs: DataFrame) -> DataFrame:
    """Convert window runs to the snapshot schema: add a day and version, and turn arrays into maps.

    As clicks arrive, a run of windows can only end earlier or gain clicks. This orders its versions
    independently of processing time.
    """
    return window_runs.withColumns(
        {
            **{
                name: map_from_entries(name)
                for name in DIRECTIONS
                if name in window_runs.columns
            },
            "day": utc_day("ts_ms"),
            "write_id": lit(None).cast("long"),
            "version": array(-col("window_end_ms"), col("window_clicks")),
        }
    )


def exact_distinct_counts(pane_counts: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Compute exact distinct counts of ``dest_hosts`` and ``countries`` per non-empty window.

    Among the windows ending in a block, those containing a given pane form a prefix or a suffix.
    Two bounds therefore describe where a value is present in a block, and values with the same
    bounds are counted together before exploding into windows.
    """
    slide = windows.slide_ms
    block_width = windows.length_ms // slide * slide
    first_end = windows.first_end("pane_ms")
    last_end = windows.last_end("pane_ms")
    block = col("block")
    window_end = col("window_end_ms")
    facet = col("facet")
    counts_by_bounds = (
        pane_counts.filter(facet != INBOUND)
        .withColumn("block", explode_periods(first_end, last_end, block_width))
        .groupBy("block", "facet", "value")
        .agg(
            F.max(when(first_end <= block, last_end)).alias("head_until"),
            F.min(when(first_end > block, first_end)).alias("tail_from"),
        )
        .groupBy("block", "facet", "head_until", "tail_from")
        .agg(count("*").alias("values"))
    )
    return (
        counts_by_bounds.withColumn(
            "window_end_ms", explode_periods(block, block + block_width - 1, slide)
        )
        .filter((window_end <= col("head_until")) | (window_end >= col("tail_from")))
        .groupBy("window_end_ms")
        .agg(
            sum_where(facet == OUTBOUND, "values").alias("dest_hosts"),
            sum_where(facet == COUNTRY, "values").alias("countries"),
        )
    )
