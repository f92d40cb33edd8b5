"""Readers for the input datasets, each a Parquet file or directory under one data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hoptally.sources.files import is_file

_RECORDS = (
    "line_id bigint, click_id string, t bigint, r string, u string, nk int, c string, "
    "h string, g string, l string, hh string, hc bigint, a string, al string, tz string, "
    "gr string, cy string, mc int, ll array<double>"
)

SCHEMAS = {
    "redirect_log": _RECORDS,
    "visitor_log": _RECORDS,
    "click_reviews": "review_id bigint, line_id bigint, reviewed_at timestamp, automated boolean",
    "feed_messages": (
        "message_id bigint, topic string, shard int, msg_offset bigint, "
        "received_at timestamp, value string"
    ),
    "live_lines": "line_id bigint, read_at timestamp, line string",
    "archive_files": "file_name string, archive_year int, body binary",
    "counter_writes": (
        "batch_id bigint, day date, minute timestamp, hostname string, "
        "total bigint, first_visits bigint"
    ),
    "topk_writes": (
        "write_id bigint, day date, ts timestamp, window_end timestamp, "
        "inbound map<string,int>, outbound map<string,int>"
    ),
    "gen_stats_writes": (
        "write_id bigint, day date, ts timestamp, window_end timestamp, "
        "dest_hosts int, countries int"
    ),
    "api_calls": "call_id bigint, asked_at timestamp, route string, hostnames string, n string",
}

# Default input limit per core for each micro-batch when a stream processes a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a stream that ingests new files as they arrive."""
    return stream_parquet(spark, dataset_path(data_dir, name), SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    batch_bytes: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, about ``batch_bytes`` of whole files per micro-batch."""
    path = path.rstrip("/")
    static_df = spark.read.schema(schema).parquet(path)
    if is_file(spark, path):
        # The file stream source accepts a directory or a glob, but not a plain file path.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    max_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    return repartition_small_input(
        reader.options(**(options or {})).parquet(path), like=static_df
    )


def repartition_small_input(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive parsing.

    Input that Spark already reads in parallel is returned unchanged, so a large input is never
    shuffled. If ``like`` is given, its partition and file counts are checked instead of ``df``'s.
    """
    scan = df if like is None else like
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        scan.rdd.getNumPartitions() <= num_cores
        and 0 < len(scan.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores)
    return df
