"""Time-partitioned Parquet tables that streams can write to safely.

The tables are merge-on-read: a micro-batch appends its own rows and never rewrites those of earlier
batches. The cost of a batch therefore doesn't grow with the table, and a crash during a write
cannot lose older data. Each table supports only one writer job at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from hoptally.functions.epoch import utc_day
from hoptally.session import preferring, get_shuffle_partitions
from hoptally.sources.files import build_alternation_glob, exists, make_dirs, glob_paths

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Maximum number of days to look up individually. Beyond this, listing the table once is faster.
_MAX_EXPLICIT_DAYS = 366


@dataclass(frozen=True)
class Batch:
    """The identifier of a write. A retry has the same identifier and the same rows."""

    writer: str
    number: int = 0

    SCHEMA = "writer string, batch bigint"

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"

    def columns(self) -> dict[str, Column]:
        """Return the metadata columns that tag rows as written by this batch."""
        return {"writer": lit(self.writer), "batch": lit(self.number).cast("long")}


@contextmanager
def replacing(
    empty_df: DataFrame,
    path: str,
    partition: str,
    values: Iterable,
    file_format: str = "parquet",
) -> Iterator[None]:
    """Truncate the partitions in ``values`` that the enclosed dynamic overwrite doesn't write to.

    Spark skips partitions that receive no rows. They are detected by their unchanged file names
    and overwritten individually.
    """

    def list_files(value) -> list[str]:
        return glob_paths(empty_df.sparkSession, f"{path}/{partition}={value}/part-*")

    files_by_partition = {value: list_files(value) for value in values}
    yield
    for value, previous_files in files_by_partition.items():
        if list_files(value) == previous_files:
            writer = (
                empty_df.drop(partition).write.format(file_format).mode("overwrite")
            )
            writer.save(f"{path}/{partition}={value}")


class PartitionedTable:
    """A Parquet table with an explicit schema, partitioned by day or another period."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: str = "day"
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partition = partition
        self._folders = [partition]

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        make_dirs(self.spark, self.path)

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read the days from ``first`` to ``last`` inclusive, or the whole table by default.

        Raises if the table is missing, so a failed read is never mistaken for an empty result.
        """
        return self.merged(self.stored(first, last))

    def stored(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read the raw, unmerged rows without listing files outside the date range."""
        if not exists(self.spark, self.path):
            return self._open(self.path)
        return self._open(*self._current_folders(first, last))

    def merged(self, raw_df: DataFrame) -> DataFrame:
        """Apply the table's merge-on-read logic to raw rows."""
        return raw_df

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._write(self._rebalanced(df), "append")

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[date | int] = (),
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched.

        Those listed in ``partitions`` are also overwritten, even if that leaves them empty. Set
        ``clustered`` to skip the shuffle when each task holds only a few partitions.
        """
        with replacing(self._empty(), self.path, self.partition, partitions):
            self._write(
                self._conformed(df) if clustered else self._rebalanced(df), "overwrite"
            )

    def _current_folders(self, first: date | None, last: date | None) -> list[str]:
        return self._in_days(first, last) if first or last else [self.path]

    def _in_days(
        self, first: date | None, last: date | None, subdir_glob: str = ""
    ) -> list[str]:
        """List partition directories in a date range, or their children matching ``subdir_glob``."""
        prefix = f"{self.partition}="
        if first and last and (last - first).days < _MAX_EXPLICIT_DAYS:
            days = [
                first + timedelta(offset) for offset in range((last - first).days + 1)
            ]
        elif first or last:
            all_days = (
                f.rpartition("=")[2]
                for f in glob_paths(self.spark, f"{self.path}/{prefix}*")
            )
            days = [
                day for day in all_days if str(first or day) <= day <= str(last or day)
            ]
        else:
            days = ["*"]
        patterns = [f"/{prefix}{day}{subdir_glob}" for day in days]
        return (
            glob_paths(self.spark, self.path + build_alternation_glob(patterns))
            if days
            else []
        )

    def _open(self, *paths: str) -> DataFrame:
        if not paths:
            return self._empty()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        # Cap listing parallelism, since Spark defaults to one task per directory.
        with preferring(
            self.spark,
            {_LISTING_PARALLELISM_KEY: self.spark.sparkContext.defaultParallelism},
        ):
            return reader.parquet(*paths).select(self.schema.names)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance to write few files per partition, while letting Spark split oversized ones."""
        return self._conformed(df).hint("rebalance", self.partition)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            [col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self._folders).mode(mode).parquet(self.path)

    def _empty(self) -> DataFrame:
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(null_cols)


class LogTable(PartitionedTable):
    """An append-only table. Each batch writes its own subpartitions, which a retry overwrites."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: str = "day"
    ):
        super().__init__(spark, path, f"{schema}, load string", partition)
        self._folders = [partition, "load"]

    def add(self, df: DataFrame, batch: Batch, clustered: bool = False) -> None:
        """Write a batch idempotently, so its rows are stored exactly once across retries.

        Set ``clustered`` to skip the shuffle when each task holds only a few partitions.
        """
        df = df.withColumn("load", lit(str(batch)))
        self._write(
            self._conformed(df) if clustered else self._rebalanced(df), "overwrite"
        )

    def merged(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.drop("load")


class _KeyedTable(PartitionedTable):
    """A table that exposes one row per key, partitioned by the first key column.

    A partition's files are stored in numbered ``layer`` directories. Batches append to an even
    layer. An overwrite or compaction writes the next odd layer, which supersedes all lower ones
    once committed by a ``done`` marker in ``_layers``. Both are therefore atomic and delete no files.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, value_schema: str):
        self.key = StructType.fromDDL(key).fieldNames()
        super().__init__(spark, path, f"{key}, {value_schema}", self.key[0])
        self._folders = [self.partition, "layer"]

    def append(self, df: DataFrame) -> None:
        layer = max(self._layers("begun"), default=-1) + 1
        self._write(self._rebalanced(df).withColumn("layer", lit(layer)), "append")

    def replace(self, df: DataFrame, partitions: Iterable[date | int] = ()) -> None:
        self._write_layer(df, partitions)

    def compact(self, first: date | None = None, last: date | None = None) -> None:
        """Compact the days from ``first`` to ``last`` (default: all) to one row per key."""
        self._write_layer(self._compacted(self.stored(first, last)))

    def compact_into(self, target: _KeyedTable) -> None:
        """Write the whole table to ``target``, compacted to one row per key."""
        target._write_layer(self._compacted(self.stored()))

    def superseded(
        self, first: date | None = None, last: date | None = None
    ) -> list[str]:
        """List directories that new reads skip and that can expire once in-flight reads finish."""
        active_paths = set(self._current_folders(first, last))
        return [
            f for f in self._in_days(first, last, "/layer=*") if f not in active_paths
        ]

    def _compacted(self, raw_df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _layers(self, state: str) -> set[int]:
        markers = glob_paths(self.spark, f"{self.path}/_layers/{state}-*")
        return {int(marker.rpartition("-")[2]) for marker in markers}

    def _current_folders(self, first: date | None, last: date | None) -> list[str]:
        committed_layers = self._layers("done")
        layers_by_partition = defaultdict(set)
        for layer_path in self._in_days(first, last, "/layer=*"):
            prefix, _, layer = layer_path.rpartition("=")
            layers_by_partition[prefix].add(int(layer))
        paths = []
        for prefix, layers in layers_by_partition.items():
            base = max(layers & committed_layers, default=0)
            paths += [
                f"{prefix}={n}"
                for n in layers
                if n == base or (n > base and n % 2 == 0)
            ]
        return paths

    def _write_layer(
        self, df: DataFrame, partitions: Iterable[date | int] = ()
    ) -> None:
        """Write whole partitions sorted by key, so that readers can skip files and pages."""
        layer = max(self._layers("begun"), default=-1) + 2
        make_dirs(self.spark, f"{self.path}/_layers/begun-{layer}")
        layer_df = self._conformed(df).repartitionByRange(
            get_shuffle_partitions(self.spark), *self.key
        )
        layer_df = layer_df.withColumn("layer", lit(layer))
        self._write(
            layer_df.sortWithinPartitions(*self._folders, *self.key[1:]), "append"
        )
        for value in partitions:
            make_dirs(self.spark, f"{self.path}/{self.partition}={value}/layer={layer}")
        make_dirs(self.spark, f"{self.path}/_layers/done-{layer}")


class CounterTable(_KeyedTable):
    """A table of counters incremented by batches. Retried increments are deduplicated on read.

    A compacted row records in ``absorbed`` the latest batch it includes from each writer, since
    the writer may still retry that batch.
    """

    _SETTLED = Batch("settled")

    def __init__(
        self, spark: SparkSession, path: str, key: str, counters: Sequence[str]
    ):
        self.counters = list(counters)
        counter_schema = ", ".join(f"{name} bigint" for name in counters)
        lineage_schema = f"{Batch.SCHEMA}, absorbed array<struct<{Batch.SCHEMA}>>"
        super().__init__(spark, path, key, f"{counter_schema}, {lineage_schema}")

    def add(self, increments: DataFrame, batch: Batch) -> None:
        """Append a batch's increments, which must have at most one row per key."""
        self.append(increments.withColumns({**batch.columns(), "absorbed": lit(None)}))

    def replace(self, df: DataFrame, partitions: Iterable[date | int] = ()) -> None:
        tagged_df = df.withColumns({**self._SETTLED.columns(), "absorbed": lit(None)})
        self._write_layer(tagged_df, partitions)

    def merged(self, raw_df: DataFrame) -> DataFrame:
        return self._increments(raw_df).groupBy(*self.key).agg(*self._sums())

    def _compacted(self, raw_df: DataFrame) -> DataFrame:
        retriable_batch = when(
            col("writer") != self._SETTLED.writer, struct("writer", "batch")
        )
        return (
            self._increments(raw_df)
            .groupBy(*self.key, "writer")
            .agg(*self._sums(), F.max("batch").alias("batch"))
            .groupBy(*self.key)
            .agg(*self._sums(), collect_list(retriable_batch).alias("absorbed"))
            .withColumns(self._SETTLED.columns())
        )

    def _sums(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in self.counters]

    def _increments(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate by key and batch, nulling counters already included in a compacted row."""
        lineage = array_prepend(
            coalesce("absorbed", array()), struct("writer", "batch")
        )
        aggs = [
            when(F.max("pos") == 0, F.max(name)).alias(name) for name in self.counters
        ]
        # All later aggregations reuse this shuffle: a key has only one row per batch and attempt.
        return (
            raw_df.repartition(*self.key)
            .select(
                *self.key, *self.counters, posexplode(lineage).alias("pos", "origin")
            )
            .groupBy(*self.key, "origin.writer", "origin.batch")
            .agg(*aggs)
        )


class UpsertTable(_KeyedTable):
    """A table that keeps the row with the highest ``version`` (an array of numbers) for each key.

    Versions are derived from the data, so writes are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, values: str):
        self.values = StructType.fromDDL(values).fieldNames()
        super().__init__(spark, path, key, f"{values}, version array<bigint>")

    def upsert(self, df: DataFrame) -> None:
        """Append versioned rows, which are merged by key on read."""
        self.append(df)

    def merged(self, raw_df: DataFrame) -> DataFrame:
        return self._compacted(raw_df).drop("version")

    def _compacted(self, raw_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.values, "version"), "version")
        return (
            raw_df.groupBy(*self.key)
            .agg(latest_row.alias("row"))
            .select(*self.key, "row.*")
        )


class SnapshotTable(UpsertTable):
    """Window snapshots, keyed on read by ``day`` and ``ts_ms``, the window's latest click time.

    ``read`` returns the latest window for each key. Earlier windows are retained to serve queries
    made before the latest one has ended. Each row represents consecutive windows with identical
    content, whose end times range from ``first_end_ms`` to ``window_end_ms``. Only rows loaded
    from a write log have a ``write_id``.
    """

    def __init__(self, spark: SparkSession, path: str, metric_schema: str):
        key = "day date, first_end_ms bigint, write_id bigint"
        super().__init__(
            spark, path, key, f"ts_ms bigint, window_end_ms bigint, {metric_schema}"
        )

    def windows(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read all window ranges for the given days, including those superseded by a later window."""
        return super().merged(self.stored(first, last))

    def merged(self, raw_df: DataFrame) -> DataFrame:
        sort_cols = ["window_end_ms", "write_id"]
        latest_row = max_by(
            struct(*sort_cols, *self.values[2:]), struct(*sort_cols)
        ).alias("row")
        window_ranges = super().merged(raw_df)
        return (
            window_ranges.groupBy("day", "ts_ms")
            .agg(latest_row)
            .select("day", "ts_ms", "row.*")
        )

    def _compacted(self, raw_df: DataFrame) -> DataFrame:
        # A row whose timestamp is outside its day partition is a tombstone for older versions there.
        return super()._compacted(raw_df).filter(utc_day("ts_ms") == col("day"))
