"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoptally.sources.datasets import SCHEMAS

# 2024-03-07 00:00:00 UTC, in epoch seconds.
MIDNIGHT = 1_709_769_600


def create_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Timestamps may be given as epoch microseconds."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def click_json(**overrides) -> str:
    """Return a synthetic click record as a JSON string, with optional field overrides."""
    record = dict(
        t=MIDNIGHT, r="http://news.test/a", u="http://park.example/", nk=0, c="US"
    )
    return json.dumps({**record, **overrides})


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return value


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples, rounding floating-point values."""
    return Counter(
        map(
            _normalize_value,
            collect_records(rows) if isinstance(rows, DataFrame) else rows,
        )
    )


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB against the Parquet datasets in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(name)
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable(plan_nodes: list[str]) -> None:
    """Assert the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    unscalable_operators = (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    )
    assert (
        plan_nodes
        and [node for node in plan_nodes if node.startswith(unscalable_operators)] == []
    )


def assert_estimates_are_close(pairs) -> None:
    """Assert that ``(estimate, exact)`` pairs agree within tolerance.

    All estimates must be within 10% plus 2 of the exact value, and at least 95% of them
    within 5% plus 2.
    """
    pairs = list(pairs)
    assert pairs
    assert all(abs(estimate - exact) <= 0.10 * exact + 2 for estimate, exact in pairs)
    num_close = sum(
        abs(estimate - exact) <= 0.05 * exact + 2 for estimate, exact in pairs
    )
    assert num_close >= 0.95 * len(pairs)
