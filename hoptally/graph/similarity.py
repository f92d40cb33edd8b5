"""Jaccard similarity join of destinations on their referrer sets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hoptally.functions.columns import reaches_share
from hoptally.operators.groups import (
    group_sum,
    skew_safe_join,
    group_row_number,
    add_window_measures,
)
from hoptally.session import materialize, get_shuffle_partitions

# The candidate join is salted: a referrer gets one bucket per this many destinations.
_DESTINATIONS_PER_TASK = 2000


def find_similar_destinations(
    edges: DataFrame, threshold: Fraction = Fraction(2, 5), min_referrers: int = 10
) -> DataFrame:
    """Find all destination pairs whose referrer sets have a Jaccard similarity >= ``threshold``.

    Uses prefix filtering (Xiao et al., 2008), so the result is exact. Each destination's referrers
    are sorted by ascending frequency. Two similar lists must share a referrer in their prefixes,
    so only the prefixes are joined. High-frequency referrers, which would cause a join explosion,
    sort last and are only used to verify the candidates.
    """
    referrer_counts = (
        edges.groupBy("dest").count().filter(col("count") >= min_referrers)
    )
    eligible_edges = skew_safe_join(
        edges.select("source", "dest"), referrer_counts.select("dest"), ["dest"]
    )
    popularity = eligible_edges.groupBy("source").agg(count("*").alias("popularity"))
    ranked_referrers = materialize(
        add_window_measures(
            skew_safe_join(eligible_edges, popularity, ["source"]),
            ["dest"],
            ["popularity", "source"],
            place=group_row_number(),
            size=group_sum(lit(1)),
        )
        # A referrer with only one destination counts towards the set size, but is never shared.
        .filter(col("popularity") > 1).withColumn(
            "rest", col("size") - col("place") + 1
        )
    )

    overlap = col("shared")
    size_sum = col("small_size") + col("large_size")
    return (
        _candidates(ranked_referrers, threshold)
        .join(ranked_referrers.select(col("dest").alias("small"), "source"), "small")
        .join(
            ranked_referrers.select(col("dest").alias("large"), "source"),
            ["large", "source"],
        )
        .groupBy("small", "large", "small_size", "large_size")
        .agg(count("*").alias("shared"))
        .filter(_meets_jaccard_threshold(overlap, size_sum, threshold))
        .select(
            least("small", "large").alias("host_a"),
            greatest("small", "large").alias("host_b"),
            "shared",
            (overlap / (size_sum - overlap)).alias("similarity"),
        )
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    return reaches_share(overlap, size_sum - overlap, threshold)


def _candidates(ranked_referrers: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that share a referrer and have enough remaining to meet the threshold."""
    remaining, size = col("rest"), col("size")
    num_salts = ceil(col("popularity") / _DESTINATIONS_PER_TASK)

    def build_join_side(name: str, in_prefix: Column, salt: Column) -> DataFrame:
        return ranked_referrers.filter(in_prefix).select(
            "source",
            salt.alias("task"),
            col("dest").alias(name),
            size.alias(f"{name}_size"),
            remaining.alias(f"{name}_rest"),
        )

    all_salts = explode(sequence(lit(0), num_salts - 1))
    small = build_join_side(
        "small", _meets_jaccard_threshold(remaining, 2 * size, threshold), all_salts
    )
    large = build_join_side(
        "large",
        reaches_share(remaining, size, threshold),
        pmod(xxhash64("dest"), num_salts),
    )
    size_sum = col("small_size") + col("large_size")
    return (
        large.repartition(
            get_shuffle_partitions(ranked_referrers.sparkSession), "source", "task"
        )
        .join(small, ["source", "task"])
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            _meets_jaccard_threshold(
                least("small_rest", "large_rest"), size_sum, threshold
            )
        )
        .select("small", "large", "small_size", "large_size")
        .distinct()
    )
