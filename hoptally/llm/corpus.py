"""Corpus table schemas and the column expressions shared by all operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from hoptally.sources.datasets import dataset_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
KEY_TYPE = "struct<doc_id:bigint,text_hash:bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name), lit(""))).alias(name)


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Return a non-null composite key that identifies documents despite null or duplicate ids."""
    # Cast to the stored key type so that a join to stored keys preserves the partitioning.
    return struct(document_id(), xxhash64(sanitize_text())).cast(KEY_TYPE)


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id``, as a string, maps to ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, row_hash: Column, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows, taking those with the lowest 64-bit ``row_hash``.

    The rows are counted and prefiltered, so that only a few times ``size`` of them are shuffled.
    """
    fraction = min(4 * size / max(df.count(), 1), 1)
    return (
        df.filter(row_hash <= (2 * fraction - 1) * 2.0**63)
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )
