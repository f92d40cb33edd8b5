"""Jobs that validate, consolidate, publish and backfill from the downloaded archive."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
)

from hoptally.functions.epoch import utc_day
from hoptally.functions.json_text import compact_json, filter_json_objects
from hoptally.operators import windows as sliding
from hoptally.operators.clicks import decode_clicks, parse_typed_records
from hoptally.operators.windows import SlidingWindows
from hoptally.session import in_background, materialize, run_concurrently
from hoptally.sources.archive import (
    FILE_NAME_PATTERN,
    build_archive_ledger,
    extract_archive_lines,
    list_selected_years,
)
from hoptally.sources.datasets import SCHEMAS
from hoptally.sources.files import exists
from hoptally.sources.lines import overwrite_text_partitions
from hoptally.sources.stats_tables import StatsTables
from hoptally.sources.tables import PartitionedTable
from hoptally.sources.topics import DEFAULT_SEND_BATCH, Topics

log = logging.getLogger(__name__)

HISTORY_SCHEMA = f"file_name string, line_no bigint, archive_year int, {SCHEMAS['redirect_log']}, misfits int"
# The low bits of a line ID encode its year, so IDs from separately loaded years cannot collide.
_YEAR_CODES = 4096


def check_archive(
    files: DataFrame, report_path: str, name_pattern: str = FILE_NAME_PATTERN
) -> DataFrame:
    """Write and return a report of each file's status: skipped, damaged or loaded.

    The report is partitioned by year, and a run overwrites only the years in its input.
    """
    table = PartitionedTable(
        files.sparkSession,
        report_path,
        "file_name string, status string, lines_read bigint, archive_year int",
        partition="archive_year",
    )
    ledger = materialize(build_archive_ledger(files, name_pattern))
    table.replace(ledger)
    if damaged_count := ledger.filter(col("status") == "damaged").count():
        log.warning(
            "%d archive files are damaged; %s names them", damaged_count, report_path
        )
    return ledger


def consolidate_archive(
    files: DataFrame, output: str, name_pattern: str = FILE_NAME_PATTERN
) -> DataFrame:
    """Write the archive's JSON objects as one compact JSON Lines dataset per archive year.

    The datasets go to ``<output>/records/archive_year=<year>`` and the file status report to
    ``<output>/files``. Only the years of the selected files are overwritten, so filter ``files``
    to reprocess one year. A year that no longer yields any records is emptied.

    Returns per-year counts of files, damaged files, lines read, and records and bytes written.
    """
    records = filter_json_objects(
        extract_archive_lines(files, name_pattern), "line"
    ).select(compact_json("line").alias("value"), "archive_year")
    dataset, report = run_concurrently(
        files.sparkSession,
        lambda: overwrite_text_partitions(
            records, f"{output}/records", list_selected_years(files, name_pattern)
        ),
        partial(check_archive, files, f"{output}/files", name_pattern),
    )
    output_stats = dataset.groupBy("archive_year").agg(
        count("*").alias("records"),
        F.sum(octet_length("value") + 1).alias("size_bytes"),
    )
    return (
        report.filter(col("status") != "skipped")
        .groupBy("archive_year")
        .agg(
            count("*").alias("files"),
            count_if(col("status") == "damaged").alias("damaged_files"),
            F.sum("lines_read").alias("lines_read"),
        )
        .join(output_stats, "archive_year", "left")
        .fillna(0, ["records", "size_bytes"])
    )


def load_history(
    files: DataFrame, output: str, name_pattern: str = FILE_NAME_PATTERN
) -> PartitionedTable:
    """Write the archive's JSON objects as typed rows compatible with the click history schema.

    The table goes to ``<output>/redirect_log.parquet``, where the built-in reports expect it, and
    the file status report to ``<output>/files``. The year partitions of the selected files are
    overwritten even if they yield no rows. Other partitions are unchanged.
    """
    spark = files.sparkSession
    table = PartitionedTable(
        spark, f"{output}/redirect_log.parquet", HISTORY_SCHEMA, "archive_year"
    )
    year_code = pmod("archive_year", lit(_YEAR_CODES))
    records = parse_typed_records(
        extract_archive_lines(files, name_pattern), "line"
    ).withColumn("line_id", monotonically_increasing_id() * _YEAR_CODES + year_code)
    run_concurrently(
        spark,
        lambda: table.replace(
            records, list_selected_years(files, name_pattern), clustered=True
        ),
        partial(check_archive, files, f"{output}/files", name_pattern),
    )
    return table


def publish_archive(
    files: DataFrame,
    topics: Topics,
    topic: str,
    batch_size: int = DEFAULT_SEND_BATCH,
    name_pattern: str = FILE_NAME_PATTERN,
) -> None:
    """Publish each archived line, unfiltered, as a keyless message. Blocks until delivered."""
    lines = extract_archive_lines(files, name_pattern)
    topics.publish(lines.withColumnRenamed("line", "value"), topic, batch_size)


def backfill_stats(
    clicks: DataFrame, tables: StatsTables, windows: SlidingWindows = SlidingWindows()
) -> None:
    """Compute the three statistics from clicks in one pass, and overwrite their day partitions.

    Partitions from the previous backfill are also overwritten, or emptied if they no longer have
    clicks. Partitions written only by the streaming job are preserved. Each run records its days
    in a manifest before writing, so the next run also cleans up after an interrupted one.
    """
    pane_counts = materialize(sliding.count_pane_facets(clicks, windows))
    manifest = PartitionedTable(
        tables.spark, f"{tables.root}/backfilled", "day date, list int", "list"
    )
    days = pane_counts.select(
        utc_day("pane_ms").alias("day"), lit(0).alias("list")
    ).distinct()

    def update_manifest() -> list[date]:
        """Record this run's days and return the stale ones (at most 50,000, given click times)."""
        stale_days = []
        if exists(tables.spark, manifest.path):
            stale_days = [row.day for row in manifest.read().subtract(days).collect()]
        manifest.append(days)
        return stale_days

    with in_background(tables.spark) as submit:
        stale_days_future = submit(update_manifest)

        def overwrite_partitions(table: PartitionedTable, df: DataFrame) -> None:
            table.replace(df, stale_days_future.result())

        submit(
            partial(
                overwrite_partitions,
                tables.host_counts,
                sliding.compute_minute_counters(pane_counts),
            )
        )
        candidates_future = submit(
            partial(sliding.contenders, sliding.count_pane_hosts(pane_counts), windows)
        )
        runs = materialize(
            sliding.compute_window_runs(sliding.summarize_panes(pane_counts), windows)
        )
        submit(
            partial(
                overwrite_partitions, tables.general_stats, sliding.to_snapshots(runs)
            )
        )
        top_hosts = sliding.with_top_hosts(
            runs, sliding.find_heavy_hitters(candidates_future.result(), runs, windows)
        )
        overwrite_partitions(tables.top_hosts, sliding.to_snapshots(top_hosts))
    if stale_days_future.result():
        manifest.replace(days, [0])


def backfill_archive(
    files: DataFrame, output: str, name_pattern: str = FILE_NAME_PATTERN
) -> StatsTables:
    """Backfill the statistics tables under ``output`` from the archive, using event time."""
    tables = StatsTables(files.sparkSession, output)
    backfill_stats(
        decode_clicks(extract_archive_lines(files, name_pattern), "line"), tables
    )
    return tables
