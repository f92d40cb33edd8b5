"""Readers for the click archive: gzip-compressed JSON lines files, organized by year.

An archive is a DataFrame of ``file_name``, ``archive_year`` and ``body``. It is read from a
Parquet table with that schema, or from a download directory via ``read_archive_folder``.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    element_at,
    posexplode,
    posexplode_outer,
    split,
    when,
    zeroifnull,
)

from hoptally.sources import gzip_lines
from hoptally.sources.datasets import BATCH_BYTES_PER_CORE, repartition_small_input

# Matches the names of click data files. All other files in the archive are skipped.
FILE_NAME_PATTERN = r"redirect_data[0-9-]+\.gz"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BLOCK_SCHEMA = "file_name string, archive_year int, first_line_no bigint, text string"

# Pickle the helper module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(gzip_lines)


def read_archive_folder(
    spark: SparkSession, archive_dir: str, streaming: bool = False
) -> DataFrame:
    """Read downloaded archive files laid out as ``<archive_dir>/<year>/<file>``."""
    reader = spark.read
    if streaming:
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    year_glob = f"{archive_dir.rstrip('/')}/[0-9][0-9][0-9][0-9]"
    path_parts = split("path", "/")
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(year_glob)
        .select(
            element_at(path_parts, -1).alias("file_name"),
            element_at(path_parts, -2).cast("int").alias("archive_year"),
            col("content").alias("body"),
        )
    )


def _is_selected(name_pattern: str) -> Column:
    return col("file_name").rlike(rf"^(?:{name_pattern})\z")


def list_selected_years(
    files: DataFrame, name_pattern: str = FILE_NAME_PATTERN
) -> list[int]:
    """Return the years with a file matching ``name_pattern``, without reading file contents."""
    years = files.filter(_is_selected(name_pattern)).select("archive_year").distinct()
    return [year for (year,) in years.collect()]


def extract_archive_lines(
    files: DataFrame, name_pattern: str = FILE_NAME_PATTERN, keep_empty: bool = False
) -> DataFrame:
    """Return one row per line of each valid, matching file: name, year, ``line_no`` and ``line``.

    Python only decompresses the files into text blocks; Spark splits them into lines. With
    ``keep_empty``, a valid but empty file produces one row with null ``line_no`` and ``line``.
    """
    blocks = (
        files.filter(_is_selected(name_pattern))
        .select("file_name", "archive_year", "body")
        .mapInArrow(gzip_lines.unpack, _BLOCK_SCHEMA)
    )
    explode_fn = posexplode_outer if keep_empty else posexplode
    lines = repartition_small_input(blocks, like=files).select(
        "*", explode_fn(split("text", "\n")).alias("offset", "line")
    )
    line_no = col("first_line_no") + col("offset")
    return lines.select("file_name", "archive_year", line_no.alias("line_no"), "line")


def build_archive_ledger(
    files: DataFrame, name_pattern: str = FILE_NAME_PATTERN
) -> DataFrame:
    """Return each file's ``status`` (skipped, damaged or loaded) and ``lines_read``."""
    body = when(_is_selected(name_pattern), col("body"))
    lines_read = arrow_udf(gzip_lines.line_counts, "bigint")(body).alias("lines_read")
    return _with_status(
        files.select("file_name", "archive_year", lines_read), name_pattern
    )


def build_ledger_from_counts(
    files: DataFrame, line_counts: DataFrame, name_pattern: str = FILE_NAME_PATTERN
) -> DataFrame:
    """Build the archive ledger from each valid file's ``lines_read``, skipping decompression."""
    file_metadata = files.select("file_name", "archive_year")
    return _with_status(
        file_metadata.join(line_counts, "file_name", "left"), name_pattern
    )


def _with_status(files: DataFrame, name_pattern: str) -> DataFrame:
    status = (
        when(~_is_selected(name_pattern), "skipped")
        .when(col("lines_read").isNull(), "damaged")
        .otherwise("loaded")
    )
    return files.withColumns({"status": status, "lines_read": zeroifnull("lines_read")})
