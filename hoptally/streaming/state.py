"""Streaming state partitioned by time period, for results that late data must update.

Spark's state store exposes only the keys that a batch updated, but a window's top hosts and a
minute's alerts also depend on unchanged keys. This state is therefore stored in a Parquet table,
from which each batch reads only the periods near its own.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hoptally.sources.files import build_alternation_glob, glob_paths
from hoptally.sources.tables import Batch, PartitionedTable

# Maximum number of periods to list individually. Beyond this, listing the whole table is faster.
_MAX_EXPLICIT_PERIODS = 64
_MAX_CACHED_PERIODS = 4096


def _get_covering_parts(count: int) -> list[int]:
    """Return the 1-based indexes of the parts that cover a period's first ``count`` writes."""
    return [count, *_get_covering_parts(count & (count - 1))] if count else []


class PeriodState(PartitionedTable):
    """Partial aggregates partitioned by ``period`` and compacted incrementally.

    As in a Fenwick tree, the ``n``-th batch to update a period writes part ``n`` and merges in one
    earlier part per trailing zero bit of ``n``. Reading a period updated by ``n`` batches
    therefore takes at most ``log2(n + 1)`` parts, each with one row per key. Retries are
    idempotent: a retried batch ignores its previous output and overwrites the same part.

    ``merge`` must reduce rows with the ``schema`` columns and ``period`` to one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, f"{schema}, period bigint", "period")
        self._merge = merge
        self._folders = ["period", "batch"]
        # Cache the batch IDs written to each period to avoid repeated directory listings.
        self._batches: dict[int, set[int]] = {}

    def merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df)

    def before(self, batch: Batch, periods: Collection[int]) -> DataFrame:
        """Read the partial aggregates that earlier batches wrote to ``periods``."""
        if len(self._batches) > _MAX_CACHED_PERIODS:
            self._batches = {}
        parts = self._parts(batch, periods)
        return self._open(
            *[dirs[n - 1] for dirs in parts for n in _get_covering_parts(len(dirs))]
        )

    def add(
        self, df: DataFrame, batch: Batch, periods: Collection[int], *sort_cols: str
    ) -> None:
        """Write a batch's state. ``df`` must have one row per key and cover exactly ``periods``."""
        dirs_to_compact = [
            dirs[n - 1]
            for dirs in self._parts(batch, periods)
            for n in set(_get_covering_parts(len(dirs)))
            - set(_get_covering_parts(len(dirs) + 1))
        ]
        df = self._conformed(df)
        if dirs_to_compact:
            df = self._merge(df.unionByName(self._open(*dirs_to_compact)))
        df = self._rebalanced(df).withColumn("batch", lit(batch.number))
        self._write(df.sortWithinPartitions(*self._folders, *sort_cols), "overwrite")
        for period in periods:
            self._batches[period].add(batch.number)

    def _parts(self, batch: Batch, periods: Collection[int]) -> list[list[str]]:
        """Return the partition directories of earlier batches for each period, in batch order."""
        if uncached := {
            period: set() for period in periods if period not in self._batches
        }:
            names = uncached if len(uncached) <= _MAX_EXPLICIT_PERIODS else ["*"]
            pattern = self.path + build_alternation_glob(
                f"/period={name}/batch=*" for name in names
            )
            for path in glob_paths(self.spark, pattern):
                period, batch_id = (
                    int(name.partition("=")[2]) for name in path.split("/")[-2:]
                )
                uncached.get(period, set()).add(batch_id)
            self._batches.update(uncached)
        prior_ids = {
            p: sorted(n for n in self._batches[p] if n < batch.number) for p in periods
        }
        return [
            [f"{self.path}/period={p}/batch={n}" for n in prior_ids[p]] for p in periods
        ]
