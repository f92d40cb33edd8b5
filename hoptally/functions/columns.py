"""General-purpose helpers for column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

ONE_PERCENT = Fraction(1, 100)


def as_column(column: Column | str) -> Column:
    """Return a Column given either a Column or a column name, like Spark's built-in functions."""
    return col(column) if isinstance(column, str) else column


def evaluated_once(column: Column | str) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Predicate pushdown inlines a projected expression into the filter, which would parse the same
    text once per condition. Spark cannot push a filter below the generator that produces the
    filtered column.
    """
    return explode(array(column))


def explode_labelled_values(
    label_col: str, value_col: str, values: Mapping[str, Column | str]
) -> Column:
    """Unpivot ``values`` into one row per entry, with columns ``label_col`` and ``value_col``."""
    structs = [
        struct(lit(key).alias(label_col), as_column(value).alias(value_col))
        for key, value in values.items()
    ]
    return inline(array(*structs))


def reaches_share(part: Column | str, total: Column | str, share: Fraction) -> Column:
    """Check whether ``part`` is at least ``share`` of ``total``, using integer arithmetic."""
    return as_column(part) * share.denominator >= as_column(total) * share.numerator


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, as_column(amount)).otherwise(0))


def most_frequent(value: Column | str, count: Column | str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    value = as_column(value)
    sort_key = struct((-as_column(count)).alias("lead"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
