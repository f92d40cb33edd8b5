"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sqrt,
    when,
    xxhash64,
)

from hoptally.functions.columns import as_column

# 4,096 registers: about 2 KB per sketch and a standard error of 1.6%.
INDEX_BITS = 12


def distinct_sketch(value: Column | str, index_bits: int = INDEX_BITS) -> Column:
    """Aggregate non-null values into a bounded-size HyperLogLog sketch.

    Values are hashed first so that empty strings are counted; the sketch would otherwise skip them.
    """
    value = as_column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), index_bits)


def estimate_merged_distinct(sketch: Column | str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def standard_error(index_bits: Column | str) -> Column:
    """Return the relative standard error of a sketch with ``2 ** index_bits`` registers."""
    return 1.04 / sqrt(F.pow(lit(2), as_column(index_bits)))
