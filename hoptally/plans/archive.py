"""Queries over the downloaded archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from hoptally.jobs.archive import (
    backfill_archive,
    check_archive,
    consolidate_archive,
    load_history,
    publish_archive,
)
from hoptally.jobs.publishing import read_unpivoted_stats
from hoptally.operators.clicks import decode_clicks
from hoptally.operators.feed_health import find_hours_without_clicks
from hoptally.session import new_work_dir
from hoptally.sources.archive import extract_archive_lines
from hoptally.sources.datasets import read_dataset, stream_dataset
from hoptally.sources.topics import FolderTopics
from hoptally.streaming.ingest import ArchiveIngest
from hoptally.streaming.runner import StreamRun


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of valid archive files and write a report of corrupt files."""
    files = read_dataset(spark, data_dir, "archive_files")
    check_archive(files, new_work_dir(spark, "archive-report"))
    return extract_archive_lines(files)


def archive_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one compact JSON Lines dataset per archive year and return a per-year summary."""
    files = read_dataset(spark, data_dir, "archive_files")
    return consolidate_archive(files, new_work_dir(spark, "consolidated"))


def archive_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archive records with all their fields into a typed history table."""
    files = read_dataset(spark, data_dir, "archive_files")
    return load_history(files, new_work_dir(spark, "history")).read().drop("line_id")


def bulk_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every archived line to a topic and count messages per distinct payload."""
    topics = FolderTopics(new_work_dir(spark, "topics"))
    publish_archive(read_dataset(spark, data_dir, "archive_files"), topics, "rawdata")
    return (
        topics.read(spark, "rawdata").groupBy("value").agg(count("*").alias("messages"))
    )


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three stats tables from the archive and return their unpivoted metrics."""
    files = read_dataset(spark, data_dir, "archive_files")
    return read_unpivoted_stats(
        backfill_archive(files, new_work_dir(spark, "backfill"))
    )


def archive_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive hours with no valid clicks in the archive."""
    lines = extract_archive_lines(read_dataset(spark, data_dir, "archive_files"))
    return find_hours_without_clicks(decode_clicks(lines, "line"))


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archive files into a click table and return the file ingestion ledger."""
    root = new_work_dir(spark, "ingest")
    ingest = ArchiveIngest(spark, root)
    files = stream_dataset(spark, data_dir, "archive_files")
    ingest.start(files, StreamRun(f"{root}/checkpoint")).awaitTermination()
    return ingest.ledger.read().drop("archive_year")
