"""Strict JSON-lines parsing on top of Spark's lenient built-in parser.

``from_json`` ignores text after the first value and parses ``5`` and ``"5"`` identically into a
string field. Two preprocessing steps let a single parse distinguish these cases:

* A space is inserted after every quote. This does not affect validity, but makes every key and
  string start with a space, which no other value does. A value parsed this way is called a
  *token* in this module.
* The text is wrapped as ``{"items":[<text>,{"end":""}]}``. It is exactly one object if parsing
  yields two items and the second has the sentinel key ``end``. The input cannot spoof the
  sentinel, because all of its own keys start with a space.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    exists,
    from_json,
    get,
    json_object_keys,
    lit,
    map_keys,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from hoptally.functions.columns import as_column, evaluated_once

_STANDARD_SYNTAX = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(["maxNumLen", "maxNestingDepth", "maxStringLen"], str(2**31 - 1)),
}

# Spark's parser rejects keys longer than 50,000 bytes, and the limit is not configurable.
_LONG_KEY = 12_000
_STRING_CHARACTER = r'[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4}'
_LONG_KEY_OR_STRING = rf'"(?:(?:{_STRING_CHARACTER}){{{_LONG_KEY},}}+(?="[ \t\r\n]*+:)|((?:[^"\\]++|\\.)*+))("|\\?\z)'


def _blank_long_keys(text: Column) -> Column:
    """Replace oversized keys with empty strings, without affecting JSON validity."""
    shortened = regexp_replace(text, f"(?s){_LONG_KEY_OR_STRING}", '"$1$2')
    return when(octet_length(text) > _LONG_KEY, shortened).otherwise(text)


def _parse_single_object(
    df: DataFrame, text: str, object_type: DataType, output_col: str
) -> DataFrame:
    """Parse column ``text`` into ``output_col``; null unless it is exactly one JSON object."""
    padded = replace(_blank_long_keys(col(text)), lit('"'), lit('" '))
    wrapped = concat(lit('{"items":['), padded, lit(',{"end":""}]}'))
    schema = (
        StructType().add("items", ArrayType(object_type)).add("corrupt", StringType())
    )
    parsed = df.withColumn(
        output_col, evaluated_once(from_json(wrapped, schema, _STANDARD_SYNTAX))
    )
    items = col(output_col)["items"]
    is_single_object = (
        col(output_col)["corrupt"].isNull()
        & (size(items) == 2)
        & get(items, 1)["end"].isNotNull()
    )
    return parsed.withColumn(output_col, when(is_single_object, get(items, 0)))


def _infer_json_type(token: Column) -> Column:
    first_char = substring(token, 1, 1)
    return (
        when(token.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


class JsonRecord:
    """Typed accessors for selected top-level keys of the JSON object in a string column.

    ``parse`` adds a temporary column that the other methods read. Keys are case-sensitive, and
    duplicate keys resolve to the last value.
    """

    COLUMN = "_record"

    def __init__(self, text: str, keys: Sequence[str] = ()):
        self._text = text
        self._keys = keys

    def parse(self, df: DataFrame) -> DataFrame:
        """Parse each row's text once."""
        field_names = [*(f" {key}" for key in self._keys), "end"]
        schema = StructType([StructField(name, StringType()) for name in field_names])
        return _parse_single_object(df, self._text, schema, self.COLUMN)

    def is_object(self) -> Column:
        """Check whether the text is exactly one JSON object in standard syntax."""
        return col(self.COLUMN).isNotNull()

    def is_missing(self, key: str) -> Column:
        """Check whether the key is absent or null."""
        return self._token(key).isNull()

    def is_string(self, key: str) -> Column:
        """Check whether the value is a string; null if it is missing."""
        return self._token(key).startswith(" ")

    def is_integer(self, key: str) -> Column:
        """Check whether the value is an integer literal of any size (no fraction or exponent)."""
        return self._token(key).rlike(r"^-?[0-9]+\z")

    def integer(self, key: str) -> Column:
        """Return the value if it is an integer that fits in 64 bits, otherwise null."""
        return when(~self.is_string(key), self._token(key).try_cast("long"))

    def string(self, key: str) -> Column:
        """Return the value if it is a string, otherwise null."""
        token = self._token(key)
        # Embedded quotes were padded too, so reparse those strings from the unpadded text.
        text = _blank_long_keys(col(self._text))
        reparsed = from_json(
            text, StructType().add(key, StringType()), _STANDARD_SYNTAX
        )
        value = when(token.contains('"'), reparsed[key]).otherwise(
            substr(token, lit(2))
        )
        return when(self.is_string(key), value)

    def numbers(self, key: str) -> Column:
        """Return the value if it is an array of nulls and finite doubles, otherwise null."""
        token = self._token(key)
        items = regexp_extract_all(token, lit(r"[^\[\],\s]++"), 0)
        numbers = transform(items, lambda item: item.try_cast("double"))
        has_overflow = exists(
            numbers, lambda number: F.abs(number).eqNullSafe(math.inf)
        )
        return when(
            token.rlike(r"^\[(?:[-+.0-9eE,\s]++|null)*+\]\z") & ~has_overflow, numbers
        )

    def _token(self, key: str) -> Column:
        return col(self.COLUMN)[f" {key}"]


def filter_json_objects(df: DataFrame, text: str) -> DataFrame:
    """Keep rows whose text is exactly one JSON object, regardless of its keys."""
    record = JsonRecord(text)
    return record.parse(df).filter(record.is_object()).drop(record.COLUMN)


def explode_json_members(df: DataFrame, text: str) -> DataFrame:
    """Explode each JSON object into one row per distinct top-level key.

    Adds ``json_key``, ``json_type`` and ``is_last``, which is true for one row per object. An empty
    object yields a row with a null key. Keys of 12,000 characters or more become empty strings.
    """
    index = col("index")
    keys = map_keys("members")
    key = col("padded_key")
    last_occurrence = size(keys) - array_position(reverse(keys), key)
    reparsed_key = when(key.contains('"'), get(json_object_keys(text), index))
    return (
        _parse_single_object(df, text, MapType(StringType(), StringType()), "members")
        .filter(col("members").isNotNull())
        .withColumn("repeats_keys", size(array_distinct(keys)) < size(keys))
        .select("*", posexplode_outer("members").alias("index", "padded_key", "token"))
        .filter(~col("repeats_keys") | (index == last_occurrence))
        .select(
            *df.columns,
            reparsed_key.otherwise(substr(key, lit(2))).alias("json_key"),
            _infer_json_type(col("token")).alias("json_type"),
            (index.isNull() | (index == size(keys) - 1)).alias("is_last"),
        )
    )


def compact_json(text: Column | str) -> Column:
    """Minify valid JSON by removing only the whitespace outside strings."""
    return regexp_replace(as_column(text), r'("(?:[^"\\]++|\\.)*+")|[ \t\r\n]++', "$1")
