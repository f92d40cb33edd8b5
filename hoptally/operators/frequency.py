"""Count-Min sketches as tables (Cormode and Muthukrishnan, 2005).

Spark's built-in ``count_min_sketch`` returns a blob that SQL can neither merge nor query. Here a
sketch is stored as one row per non-empty cell. Merging is then a sum and estimation is a join, and
even a single sketch is built in parallel across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from hoptally.functions.columns import (
    ONE_PERCENT,
    explode_labelled_values,
    reaches_share,
    sum_where,
)
from hoptally.operators.clicks import INBOUND, OUTBOUND
from hoptally.operators.groups import materialize_for_join, top_k_per_group
from hoptally.operators.windows import (
    SlidingWindows,
    explode_window_end_blocks,
    find_heavy_hitters,
    find_block_candidates,
)


@dataclass(frozen=True)
class CountMin:
    """Count-Min sketch dimensions and hashing. Only sketches with equal settings can be merged.

    The sketch never underestimates. It overestimates by more than ``error`` times the total count
    with a probability of at most ``risk``.
    """

    error: float = 0.0001
    risk: float = 0.01
    seed: int = 1

    @property
    def width(self) -> int:
        """The number of cells per hash function."""
        return math.ceil(math.e / self.error)

    @property
    def depth(self) -> int:
        """The number of hash functions."""
        return math.ceil(math.log(1 / self.risk))

    def cell(self, item_col: str, layer: int) -> Column:
        """Return the index of the cell that an item hashes to in the given layer."""
        hashed = xxhash64(xxhash64(item_col), lit(self.seed), lit(layer))
        return (pmod(hashed, lit(self.width)) + layer * self.width).cast("int")

    def with_cells(self, df: DataFrame, item_col: str) -> DataFrame:
        """Explode each row into one row per ``cell`` that its item hashes to."""
        cells = [self.cell(item_col, layer) for layer in range(self.depth)]
        return df.withColumn("cell", explode(array(*cells)))

    def build(
        self, df: DataFrame, keys: Sequence[str], item_col: str, count: Column
    ) -> DataFrame:
        """Build one sketch per group of ``keys``, as rows of the keys, ``cell`` and ``tally``."""
        return (
            self.with_cells(df, item_col)
            .groupBy(*keys, "cell")
            .agg(F.sum(count).alias("tally"))
        )

    def merge(self, cells: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge all sketches with the same ``keys``."""
        return cells.groupBy(*keys, "cell").agg(F.sum("tally").alias("tally"))

    def with_total(self, cells: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add each sketch's exact ``total`` count, which is the sum of any one layer's cells."""
        total = sum_where(col("cell") < self.width, "tally").over(
            Window.partitionBy(*keys)
        )
        return cells.withColumn("total", total)

    def estimate(
        self, items: DataFrame, cells: DataFrame, keys: Sequence[str], item_col: str
    ) -> DataFrame:
        """Add ``estimate`` and ``total`` to distinct items, from the result of ``with_total``.

        An item with any missing cell was never counted and is omitted from the result.
        """
        return (
            self.with_cells(items, item_col)
            .join(cells, [*keys, "cell"])
            .groupBy(*keys, item_col)
            .agg(
                F.min("tally").alias("estimate"),
                F.max("total").alias("total"),
                F.count("*").alias("cells"),
            )
            .filter(col("cells") == self.depth)
            .drop("cells")
        )


def estimate_top_urls(
    clicks: DataFrame,
    sketch: CountMin = CountMin(),
    k: int = 10,
    min_share: Fraction = ONE_PERCENT,
) -> DataFrame:
    """Estimate each day's top ``k`` referrer and destination URLs without exact per-URL counts.

    The first pass builds the sketches and keeps the few cells that reach ``min_share``. The second
    pass keeps only the URLs whose first two cells are among those. Neither pass shuffles the
    long tail of URLs.
    """
    keys = ["day", "direction"]
    urls = clicks.select(
        "day",
        explode_labelled_values(
            "direction", "url", {INBOUND: "source_url", OUTBOUND: "dest_url"}
        ),
    )
    cells = sketch.with_total(sketch.build(urls, keys, "url", lit(1)), keys)
    heavy_cells = materialize_for_join(
        cells.filter(reaches_share("tally", "total", min_share))
    )
    for layer in range(min(2, sketch.depth)):
        urls = urls.withColumn("cell", sketch.cell("url", layer))
        urls = urls.join(heavy_cells, [*keys, "cell"], "left_semi").drop("cell")
    estimates = sketch.estimate(urls.distinct(), heavy_cells, keys, "url")
    return top_k_per_group(estimates, keys, [desc("estimate"), "url"], k).select(
        *keys, "url", "rank", "estimate", col("total").alias("day_clicks")
    )


def estimate_heavy_hitters(
    host_counts: DataFrame,
    selected_windows: DataFrame,
    windows: SlidingWindows,
    sketch: CountMin = CountMin(),
    min_share: Fraction = ONE_PERCENT,
) -> DataFrame:
    """Run ``find_heavy_hitters`` on ``count_pane_hosts`` rows, using per-pane sketch estimates.

    The candidates are the hosts that are frequent in some pane, so no true heavy hitter is missed.
    Only the cells that they hash to are built. A candidate's cells are merged into windows as one
    column per layer, and their minimum is its estimate. A single row adds the candidate's own
    clicks to every layer, so only hash collisions add rows beyond those an exact count needs.
    """
    candidate_cells = sketch.with_cells(
        find_block_candidates(host_counts, windows), "hostname"
    )
    block_counts = explode_window_end_blocks(host_counts, windows).withColumnRenamed(
        "hostname", "counted"
    )
    is_same_host = col("counted") == col("hostname")
    layer = floor(col("cell") / sketch.width)
    layers = {
        f"layer_{n}": when(is_same_host | (layer == n), col("clicks")).otherwise(0)
        for n in range(sketch.depth)
    }
    increments = (
        sketch.with_cells(block_counts, "counted")
        .join(materialize_for_join(candidate_cells), ["direction", "block", "cell"])
        .filter(~is_same_host | (layer == 0))
        .withColumns(
            {
                **layers,
                "pane_clicks": when(is_same_host, col("pane_clicks")).otherwise(0),
            }
        )
    )
    return find_heavy_hitters(
        increments, selected_windows, windows, min_share, list(layers)
    )
