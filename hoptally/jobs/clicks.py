"""Jobs that write the validated click table, the deduplicated history and the quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_millis

from hoptally.functions.epoch import time_grains, utc_day
from hoptally.operators.clicks import (
    deduplicate_history,
    extract_clicks,
    get_rejected_messages,
)
from hoptally.sources.datasets import SCHEMAS
from hoptally.sources.tables import PartitionedTable

CLICK_TABLE_SCHEMA = (
    "line_id bigint, day date, hour_ms bigint, minute_ms bigint, second_ms bigint, "
    "source_host string, dest_host string, first_visit int, country_code string"
)
QUARANTINE_SCHEMA = f"{SCHEMAS['feed_messages']}, reason string, field string, day date"


def load_click_table(history: DataFrame, output: str) -> PartitionedTable:
    """Validate the click history and write it, overwriting the affected day partitions."""
    table = PartitionedTable(history.sparkSession, output, CLICK_TABLE_SCHEMA)
    table.replace(extract_clicks(history).withColumns(time_grains("ts_ms")))
    return table


def write_deduplicated_history(history: DataFrame, output: str) -> DataFrame:
    """Drop redelivered records from the history, then write and return it with all columns.

    ``output`` must not exist yet, so the only copy of the raw history cannot be overwritten.
    """
    deduplicated = deduplicate_history(history)
    deduplicated.write.parquet(output)
    return history.sparkSession.read.schema(deduplicated.schema).parquet(output)


def quarantine_messages(messages: DataFrame, output: str) -> PartitionedTable:
    """Write undecodable messages with their raw text and rejection reason.

    The table is partitioned by arrival day, and a run overwrites the partitions it writes to.
    """
    table = PartitionedTable(messages.sparkSession, output, QUARANTINE_SCHEMA)
    arrival_day = utc_day(unix_millis("received_at"))
    table.replace(get_rejected_messages(messages).withColumn("day", arrival_day))
    return table
