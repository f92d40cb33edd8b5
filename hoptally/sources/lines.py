"""Partitioned datasets of text lines, for consumers outside Spark."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from hoptally.sources.files import glob_paths
from hoptally.sources.tables import replacing


def overwrite_text_partitions(
    df: DataFrame, path: str, partitions: Iterable[int] = ()
) -> DataFrame:
    """Write the first column as text lines, partitioned by the remaining columns.

    Partitions that receive no rows are left unchanged unless listed in ``partitions``, which holds
    values of the second column. Returns the full dataset, read back from ``path``.
    """
    spark = df.sparkSession
    partition_cols = df.columns[1:]
    with replacing(df.limit(0), path, partition_cols[0], partitions, "text"):
        writer = df.write.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").text(path)
    if not glob_paths(spark, f"{path}/{partition_cols[0]}=*"):
        return df.limit(0)
    return spark.read.schema(df.schema).text(path, lineSep="\n")
