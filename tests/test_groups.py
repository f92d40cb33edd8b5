"""Test operators that handle skew by distributing a large group across tasks."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from hoptally.operators import groups
from hoptally.operators.feed_health import find_gaps
from tests.support import to_multiset, executed_plan, create_df


def test_chunked_window_measures_match_native_window_functions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "13"})
    rng = random.Random(0)
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    values = [None, *range(-5, 50)]
    df = create_df(
        spark,
        "key string, id int, n bigint",
        [
            (rng.choice(keys), i, rng.choice(values) if i > 300 else None)
            for i in range(900)
        ],
    )
    result = groups.add_window_measures(
        df,
        ["key"],
        [desc("id")],
        place=groups.group_row_number(),
        before=groups.preceding_sum("n"),
        peak=groups.preceding_max("n"),
        total=groups.group_sum("n"),
        least=groups.group_min("n"),
    )
    group_window = Window.partitionBy("key")
    preceding_window = group_window.orderBy(desc("id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = df.select(
        "*",
        row_number().over(group_window.orderBy(desc("id"))).alias("place"),
        zeroifnull(F.sum("n").over(preceding_window)).alias("before"),
        F.max("n").over(preceding_window).alias("peak"),
        F.sum("n").over(group_window).alias("total"),
        F.min("n").over(group_window).alias("least"),
    )
    assert to_multiset(result) == to_multiset(expected)


def test_single_group_is_distributed_across_partitions(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    result = groups.add_window_measures(
        spark.range(8000), [], ["id"], place=groups.group_row_number()
    )
    partition_counts = result.groupBy(spark_partition_id()).agg(
        count_distinct("place").alias("rows")
    )
    assert max(row.rows for row in partition_counts.collect()) < 8000 / 3


def test_hot_key_lookup_uses_skew_join(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, -1) AS key", "id AS n"
    )
    assert "skew=true" in executed_plan(groups.with_total(df, ["key"], "n", "total"))


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    top_k = groups.top_k_per_group(df, ["key"], [desc("id")], 2)
    assert to_multiset(top_k) == to_multiset(
        [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)]
    )
    assert "row_number(), 2, Partial" in executed_plan(top_k)


def test_finds_gaps_within_and_between_bitmap_words(spark, as_if_large):
    values = [*range(-130, 64), *range(128, 256), *range(257, 319), 2**63 - 1]
    df = create_df(spark, "n bigint", [(n,) for n in values * 2])
    assert to_multiset(find_gaps(df, [], col("n"))) == to_multiset(
        [(64, 127, 64), (256, 256, 1), (319, 2**63 - 2, 2**63 - 320)]
    )
