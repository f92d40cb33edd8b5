"""Test that every catalog query handles empty input and has a scalable execution plan."""

import re

import pyarrow.parquet as pq
import pytest

from hoptally.plans import cleaning, counters, models, sketches
from hoptally.plans.catalog import all_queries, sql_definition
from hoptally.session import materialize
from hoptally.sources.datasets import SCHEMAS, dataset_path, repartition_small_input
from tests.support import assert_scalable, executed_plan


@pytest.fixture(scope="module")
def no_data(tiny_data, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        empty_table = pq.read_schema(dataset_path(tiny_data, name)).empty_table()
        pq.write_table(empty_table, dataset_path(data_dir, name))
    return data_dir


@pytest.mark.parametrize("name", all_queries())
def test_empty_input_returns_no_rows(spark, no_data, as_if_large, name):
    assert all_queries()[name](spark, no_data).collect() == []


# Queries with a SQL definition have their plans checked in the SQL comparison tests.
@pytest.mark.parametrize(
    "name", [n for n, q in all_queries().items() if not sql_definition(q)]
)
def test_all_executed_plans_are_scalable(
    spark, tiny_data, as_if_large, executed_steps, name
):
    all_queries()[name](spark, tiny_data).collect()
    assert_scalable(executed_steps())


def test_scalability_check_detects_cross_join_upstream_of_checkpoint(
    spark, executed_steps
):
    materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()
    with pytest.raises(AssertionError):
        assert_scalable(executed_steps())


@pytest.mark.parametrize(
    "query, pushed",
    [
        (models.first_visit_model, "LessThan(t,1708905600)"),
        (models.referrer_recommendations, "LessThan(t,1708905600)"),
        (models.host_traffic_forecast, "GreaterThanOrEqual(t,1706486400)"),
    ],
)
def test_cutoff_filters_are_pushed_down(
    spark, no_data, configure, executed_steps, query, pushed
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    query(spark, no_data)
    scans = [step for step in executed_steps() if "redirect_log" in step]
    assert scans and all(pushed in scan for scan in scans)


def test_merged_sketch_uses_broadcast_join(spark, tiny_data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "BroadcastHashJoin" in executed_plan(
        sketches.sketch_host_frequencies(spark, tiny_data)
    )


def test_host_minute_counts_prunes_columns_and_pushes_down_filters(
    spark, tiny_data, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(counters.host_minute_counts(spark, tiny_data))
    assert "ReadSchema: struct<t:bigint,r:string,u:string,nk:int,c:string>" in plan
    assert "LessThanOrEqual(t,4294967295)" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_decoding_parses_each_message_once(spark, tiny_data):
    plan = executed_plan(cleaning.decode_clicks(spark, tiny_data))
    assert len(re.findall(r"from_json\(StructField\(items", plan)) == 1


def test_repartition_is_skipped_when_input_has_enough_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for num_files, expected_shuffles in ((1, 1), (parallelism, 0)):
        path = str(tmp_path / str(num_files))
        spark.range(100, numPartitions=num_files).write.parquet(path)
        assert (
            executed_plan(repartition_small_input(spark.read.parquet(path))).count(
                "Exchange"
            )
            == expected_shuffles
        )
