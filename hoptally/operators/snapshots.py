"""Build snapshots from the write log and analyze their leaderboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_union,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_entries,
    map_values,
    max_by,
    nullifzero,
    posexplode,
    reduce,
    size,
    sort_array,
    struct,
    transform,
    unix_millis,
    when,
)

from hoptally.functions.columns import explode_labelled_values
from hoptally.functions.epoch import utc_day
from hoptally.operators.clicks import DIRECTIONS
from hoptally.operators.groups import (
    preceding_max,
    group_row_number,
    add_window_measures,
)


def to_versioned_snapshots(writes: DataFrame) -> DataFrame:
    """Convert logged writes to the snapshot table schema.

    Writes to the same key are versioned by window end, then write id. The highest version wins.
    """
    ts_ms = unix_millis("ts")
    window_end_ms = unix_millis("window_end")
    return writes.withColumns(
        {
            "day": utc_day(ts_ms),
            "ts_ms": ts_ms,
            "first_end_ms": window_end_ms,
            "window_end_ms": window_end_ms,
            "version": array(window_end_ms, col("write_id")),
        }
    ).drop("ts", "window_end")


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each snapshot key. Each write replaces the whole row."""
    versioned = to_versioned_snapshots(writes).drop("first_end_ms")
    value_cols = [
        name for name in versioned.columns if name not in ("day", "ts_ms", "version")
    ]
    return (
        versioned.groupBy("day", "ts_ms")
        .agg(max_by(struct(*value_cols), "version").alias("row"))
        .select("day", "ts_ms", "row.*")
    )


def summarize_leaderboards(snapshots: DataFrame) -> DataFrame:
    """Replace each snapshot's two leaderboard maps with their host counts and click totals."""
    summary_cols = {}
    for direction in DIRECTIONS:
        counts = coalesce(map_values(direction), array())
        summary_cols[f"{direction}_hosts"] = size(counts)
    for direction in DIRECTIONS:
        counts = array_compact(coalesce(map_values(direction), array()))
        summary_cols[f"{direction}_clicks"] = reduce(
            counts, lit(0).cast("long"), lambda acc, x: acc + x
        )
    return snapshots.withColumns(summary_cols).drop(*DIRECTIONS)


def _sort_map_entries(map_col: str) -> Column:
    """Sort entries by clicks descending (nulls last), then host. A null map gives an empty array."""

    def to_sort_key(entry: Column) -> Column:
        clicks = entry["value"].cast("long")
        return struct(
            clicks.isNull().alias("unknown"),
            (-clicks).alias("lead"),
            entry["key"].alias("hostname"),
            clicks.alias("clicks"),
        )

    return coalesce(sort_array(transform(map_entries(map_col), to_sort_key)), array())


def to_ranked_array(map_col: str) -> Column:
    """Convert a leaderboard map to an array of ``(hostname, clicks)``, by clicks descending."""
    return transform(
        _sort_map_entries(map_col), lambda entry: entry.dropFields("unknown", "lead")
    )


def explode_leaderboards(snapshots: DataFrame) -> DataFrame:
    """Return one row per map entry, with ``direction``, ``rank``, ``hostname`` and ``clicks``."""
    other_cols = [name for name in snapshots.columns if name not in DIRECTIONS]
    leaderboards = {direction: _sort_map_entries(direction) for direction in DIRECTIONS}
    return (
        snapshots.select(
            *other_cols, explode_labelled_values("direction", "board", leaderboards)
        )
        .select(*other_cols, "direction", posexplode("board").alias("index", "entry"))
        .withColumn("rank", col("index") + 1)
        .select(*other_cols, "direction", "rank", "entry.hostname", "entry.clicks")
    )


def compute_rank_changes(snapshots: DataFrame) -> DataFrame:
    """Return the hosts that entered, left or changed rank between consecutive snapshots.

    The previous leaderboards are attached as arrays, so individual entries are never shuffled.
    """
    leaderboards = struct(
        "ts_ms",
        *[_sort_map_entries(name)["hostname"].alias(name) for name in DIRECTIONS],
    )
    with_previous = add_window_measures(
        snapshots.select("ts_ms", leaderboards.alias("now")),
        [],
        ["ts_ms"],
        before=preceding_max("now"),
    )
    leaderboard_pairs = {
        direction: struct(
            coalesce(col("before")[direction], array()).alias("old"),
            col("now")[direction].alias("new"),
        )
        for direction in DIRECTIONS
    }

    def get_rank(leaderboard_col: str) -> Column:
        return nullifzero(array_position(leaderboard_col, col("hostname"))).cast("int")

    old_rank = col("old_rank")
    new_rank = col("new_rank")
    movement = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
    )
    return (
        with_previous.select(
            "ts_ms", explode_labelled_values("direction", "boards", leaderboard_pairs)
        )
        .withColumn("hostname", explode(array_union("boards.old", "boards.new")))
        .withColumns(
            {"old_rank": get_rank("boards.old"), "new_rank": get_rank("boards.new")}
        )
        .filter(~old_rank.eqNullSafe(new_rank))
        .withColumn("movement", movement.otherwise("down"))
        .drop("boards")
    )


def compute_leaderboard_streaks(snapshots: DataFrame) -> DataFrame:
    """Return each host's streaks of consecutive snapshots on a leaderboard, with the best rank.

    Uses gaps and islands: the global and per-host row numbers increase together within a streak,
    so their difference identifies it.
    """
    numbered = add_window_measures(
        snapshots.select("ts_ms", *DIRECTIONS), [], ["ts_ms"], place=group_row_number()
    )
    entries = add_window_measures(
        explode_leaderboards(numbered).drop("clicks"),
        ["direction", "hostname"],
        ["ts_ms"],
        own=group_row_number(),
    )
    return (
        entries.groupBy(
            "direction", "hostname", (col("place") - col("own")).alias("run")
        )
        .agg(
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
            count("*").alias("snapshots"),
            F.min("rank").alias("best_rank"),
        )
        .drop("run")
    )


def find_snapshot_mismatches(
    top_hosts: DataFrame, general_stats: DataFrame
) -> DataFrame:
    """Find keys that are missing from one snapshot table or whose windows differ between the two."""
    topk_end = col("topk_window_end_ms")
    general_end = col("general_window_end_ms")
    window_ends = top_hosts.select(
        "ts_ms", col("window_end_ms").alias("topk")
    ).unionByName(
        general_stats.select("ts_ms", col("window_end_ms").alias("general")),
        allowMissingColumns=True,
    )
    mismatch_type = when(general_end.isNull(), "topk_only").when(
        topk_end.isNull(), "general_only"
    )
    return (
        window_ends.groupBy("ts_ms")
        .agg(
            *[
                F.max(table).alias(f"{table}_window_end_ms")
                for table in ("topk", "general")
            ]
        )
        .filter(~topk_end.eqNullSafe(general_end))
        .withColumn("finding", mismatch_type.otherwise("different_window"))
    )
