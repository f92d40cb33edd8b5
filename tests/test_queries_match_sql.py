"""Test that every query with a SQL definition returns exactly the same result as that SQL."""

import pytest

from hoptally.plans.catalog import all_queries, sql_definition
from tests.support import assert_scalable, to_multiset, run_sql

QUERIES_WITH_SQL = [
    pytest.param(q, id=name) for name, q in all_queries().items() if sql_definition(q)
]


def assert_matches_sql(spark, query, data_dir):
    expected = run_sql(data_dir, sql_definition(query))
    result = query(spark, data_dir)
    assert expected, "the data gives this query nothing to do"
    assert result.columns == list(expected[0])
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_data, query):
    assert_matches_sql(spark, query, sample_data)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_scalable_plan(
    spark, awkward_data, as_if_large, executed_steps, query
):
    assert_matches_sql(spark, query, awkward_data)
    assert_scalable(executed_steps())
