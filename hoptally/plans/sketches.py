"""Approximate queries over the click history, built on mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.jobs.summaries import DistinctCountStore, HostFrequencyStore
from hoptally.operators import cardinality, frequency
from hoptally.plans.inputs import read_history_clicks
from hoptally.session import new_work_dir


def sketch_host_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily host frequency sketches, merge them, and estimate clicks per host."""
    store = HostFrequencyStore(spark, new_work_dir(spark, "host-frequencies"))
    store.summarize(read_history_clicks(spark, data_dir))
    return store.estimates()


def sketch_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top referrer and destination URLs by estimated click count."""
    return frequency.estimate_top_urls(read_history_clicks(spark, data_dir))


def sketch_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly distinct-count sketches, and roll them up by day, by week and overall."""
    store = DistinctCountStore(spark, new_work_dir(spark, "distinct-counts"))
    store.summarize(read_history_clicks(spark, data_dir))
    return store.rollup()


def sketch_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct referrers and countries per destination over a rolling week."""
    return cardinality.rolling_reach(read_history_clicks(spark, data_dir))


def sketch_referrer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of referrers shared by each pair of major destinations."""
    return cardinality.referrer_overlap(read_history_clicks(spark, data_dir))


def sketch_accuracy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily distinct-count estimates at four sketch sizes with the exact counts."""
    return cardinality.audit_sketch_accuracy(read_history_clicks(spark, data_dir))
