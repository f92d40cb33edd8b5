"""Parse, validate and deduplicate raw click records.

Regardless of its source, a click has ``ts_ms``, ``source_host``, ``dest_host``, ``known_user``,
``first_visit`` and ``country_code``, plus the source and destination URLs. A record missing any of
the five keys these are derived from is excluded from all statistics.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    nullif,
    sha2,
    struct,
    to_json,
    try_multiply,
    unhex,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from hoptally.functions.columns import explode_labelled_values
from hoptally.functions.epoch import (
    MAX_EPOCH_SECONDS,
    SECOND_MS,
    is_epoch_seconds,
    date_to_epoch_ms,
    utc_day,
)
from hoptally.functions.json_text import JsonRecord
from hoptally.functions.urls import host_of
from hoptally.sources.datasets import SCHEMAS

INBOUND = "inbound"
OUTBOUND = "outbound"
DIRECTIONS = (INBOUND, OUTBOUND)

# Required JSON keys, in the order in which validation errors are reported.
REQUIRED_KEYS = ("t", "r", "u", "nk", "c")
_INTEGER_RANGES = {"t": (0, MAX_EPOCH_SECONDS), "nk": (-(2**31), 2**31 - 1)}

# Click history columns are named after the JSON keys; these are the names used downstream.
_COLUMN_ALIASES = {
    "r": "source_url",
    "u": "dest_url",
    "nk": "known_user",
    "c": "country_code",
    "g": "link",
    "h": "short_link",
    "l": "creator",
    "hh": "short_host",
    "a": "user_agent",
    "al": "accept_language",
    "tz": "time_zone",
    "gr": "region",
    "cy": "city",
    "mc": "metro_code",
    "ll": "position",
}


def _with_hosts_and_first_visit(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "source_host": host_of("source_url"),
            "dest_host": host_of("dest_url"),
            "first_visit": when(col("known_user") == 1, 0).otherwise(1),
        }
    )


def extract_visits(history: DataFrame) -> DataFrame:
    """Return the click history rows with all required fields, allowing a missing country.

    Besides the click columns, the result has ``day``, ``created_ms`` (the link creation time,
    if in range) and the remaining history columns under readable names.
    """
    visits = (
        history.filter(is_epoch_seconds("t"))
        .filter("r IS NOT NULL AND u IS NOT NULL AND nk IS NOT NULL")
        .withColumnsRenamed(_COLUMN_ALIASES)
        .withColumns(
            {
                "ts_ms": col("t") * SECOND_MS,
                "day": utc_day(col("t") * SECOND_MS),
                "created_ms": when(is_epoch_seconds("hc"), col("hc") * SECOND_MS),
            }
        )
        .drop("hc")
    )
    return _with_hosts_and_first_visit(visits)


def extract_clicks(history: DataFrame) -> DataFrame:
    """Return the valid clicks in the click history. Duplicates are not removed."""
    return extract_visits(history).filter(col("country_code").isNotNull())


def is_logged_before(day: date) -> Column:
    """Return a predicate matching click history rows before a UTC day.

    It uses the stored ``t``, so unlike a filter on ``ts_ms`` or ``day`` it is pushed down to the
    scan.
    """
    return col("t") < date_to_epoch_ms(day) // SECOND_MS


def _is_valid_field(record: JsonRecord, key: str) -> Column:
    if key in _INTEGER_RANGES:
        return record.integer(key).between(*_INTEGER_RANGES[key]).eqNullSafe(True)
    return record.is_string(key).eqNullSafe(True)


def _is_click(record: JsonRecord) -> Column:
    return reduce(and_, [_is_valid_field(record, key) for key in REQUIRED_KEYS])


def decode_messages(messages: DataFrame, json_col: str = "value") -> DataFrame:
    """Add ``is_click`` and the click columns to JSON messages, parsing each message once.

    The click columns are undefined where ``is_click`` is false. ``click_id`` is the record's
    event id, or null if the id is missing or empty.
    """
    record = JsonRecord(json_col, [*REQUIRED_KEYS, "_id"])
    decoded = record.parse(messages).withColumns(
        {
            "is_click": _is_click(record),
            "click_id": nullif(record.string("_id"), lit("")),
            "ts_ms": try_multiply(record.integer("t"), lit(SECOND_MS)),
            "source_url": record.string("r"),
            "dest_url": record.string("u"),
            "known_user": record.integer("nk").try_cast("int"),
            "country_code": record.string("c"),
        }
    )
    return _with_hosts_and_first_visit(decoded.drop(record.COLUMN))


def decode_clicks(messages: DataFrame, json_col: str = "value") -> DataFrame:
    """Decode JSON messages into clicks with event timestamps, silently dropping invalid ones."""
    return (
        decode_messages(messages, json_col)
        .filter("is_click")
        .drop("is_click", json_col)
    )


def get_rejected_messages(messages: DataFrame, json_col: str = "value") -> DataFrame:
    """Return the rows that ``decode_clicks`` drops, with the ``reason`` and the invalid ``field``.

    Reasons are ``no_value`` and ``not_object`` for the whole message, and ``missing``,
    ``wrong_type`` and ``out_of_range`` for the first invalid key.
    """
    record = JsonRecord(json_col, REQUIRED_KEYS)

    def build_error(reason: Column, key: str | None = None) -> Column:
        return struct(reason.alias("reason"), lit(key).cast("string").alias("field"))

    error = when(col(json_col).isNull(), build_error(lit("no_value")))
    error = error.when(~record.is_object(), build_error(lit("not_object")))
    for key in REQUIRED_KEYS:
        reason = when(record.is_missing(key), "missing")
        if key in _INTEGER_RANGES:
            reason = reason.when(record.is_integer(key), "out_of_range")
        error = error.when(
            ~_is_valid_field(record, key),
            build_error(reason.otherwise("wrong_type"), key),
        )
    rejected = (
        record.parse(messages).filter(~_is_click(record)).withColumn("fault", error)
    )
    return rejected.select(*messages.columns, "fault.*")


def parse_typed_records(lines: DataFrame, json_col: str) -> DataFrame:
    """Parse lines holding one JSON object into the click history schema, excluding ``line_id``.

    All keys are optional and no cleaning is applied. A value that doesn't fit its column's type
    becomes null and is counted in ``misfits``.
    """
    fields = [
        f for f in StructType.fromDDL(SCHEMAS["redirect_log"]) if f.name != "line_id"
    ]
    keys = ["_id" if field.name == "click_id" else field.name for field in fields]
    record = JsonRecord(json_col, keys)
    readers = {"string": record.string, "array": record.numbers}
    columns = {}
    for field, key in zip(fields, keys):
        read = readers.get(field.dataType.typeName(), record.integer)
        columns[field.name] = read(key).try_cast(field.dataType)
    type_errors = [
        col(name).isNull() & ~record.is_missing(key) for name, key in zip(columns, keys)
    ]
    return (
        record.parse(lines)
        .filter(record.is_object())
        .withColumns(columns)
        .withColumn("misfits", sum(error.cast("int") for error in type_errors))
        .drop(record.COLUMN, json_col)
    )


def with_arrival_time(
    clicks: DataFrame, timestamp_col: Column | str = "received_at"
) -> DataFrame:
    """Replace each click's event time with ``timestamp_col``, so replayed data counts as new.

    Pass ``F.current_timestamp()`` to use processing time.
    """
    return clicks.withColumn("ts_ms", unix_millis(timestamp_col))


def click_fingerprint() -> Column:
    """Return a deduplication hash shared by all decoded messages that deliver the same click.

    Duplicates have the same event id and values for all five required keys. A click without an
    id falls back to its ``message_id``, so it never matches another message.
    """
    fallback_id = when(col("click_id").isNull(), col("message_id")).alias("message_id")
    dedup_key = struct(
        fallback_id,
        "click_id",
        "ts_ms",
        "source_url",
        "dest_url",
        "known_user",
        "country_code",
    )
    return unhex(sha2(to_json(dedup_key), 224)).alias("fingerprint")


def explode_by_direction(clicks: DataFrame) -> DataFrame:
    """Explode each click into inbound (referrer) and outbound (destination) ``hostname`` rows."""
    hosts = {INBOUND: "source_host", OUTBOUND: "dest_host"}
    return clicks.select("*", explode_labelled_values("direction", "hostname", hosts))


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Deduplicate the history by click id, keeping the first row loaded and counting ``copies``.

    Rows without an id are never treated as duplicates. Partial aggregation emits one row per id
    from each task, so a heavily replayed record does not cause skew.
    """
    has_id = col("click_id") != ""
    columns = [name for name in history.columns if name != "copies"]
    return (
        history.groupBy(
            "click_id", when(has_id, None).otherwise(col("line_id")).alias("alone")
        )
        .agg(
            min_by(struct(*columns), "line_id").alias("row"), count("*").alias("copies")
        )
        .select("row.*", "copies")
    )
