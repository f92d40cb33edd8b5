"""Public JSON formats for the three statistics. Timestamps are epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    zeroifnull,
)


def counter_record() -> Column:
    """Build a host counter struct with the public field names."""
    return struct(
        col("minute_ms").alias("ts"),
        "hostname",
        "total",
        col("first_visits").alias("unique"),
    )


def counter_json() -> Column:
    """Serialize a host counter as ``{"ts":..,"hostname":..,"total":..,"unique":..}``."""
    return to_json(counter_record())


def top_hosts_json() -> Column:
    """Serialize a snapshot as ``{"ts":..,"inbound":{..},"outbound":{..}}``, hosts in byte order."""
    rankings = [
        map_from_entries(sort_array(map_entries(direction))).alias(direction)
        for direction in ("inbound", "outbound")
    ]
    return to_json(
        struct(col("ts_ms").alias("ts"), *rankings), {"ignoreNullFields": "false"}
    )


def general_stats_json() -> Column:
    """Serialize a snapshot as ``{"ts":..,"governmentHosts":..,"countryCodes":..}``.

    Null counts default to 0.
    """
    return to_json(
        struct(
            col("ts_ms").alias("ts"),
            zeroifnull("dest_hosts").alias("governmentHosts"),
            zeroifnull("countries").alias("countryCodes"),
        )
    )
