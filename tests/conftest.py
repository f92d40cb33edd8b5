"""Fixtures shared by all tests. ``TEST_DATA_DIR`` points to the sample dataset directory."""

from __future__ import annotations

import json
import os

import pytest

from hoptally.session import build_session
from tests.awkward_data import write_edge_case_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "hoptally-tests",
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data():
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_datasets(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Disable broadcast joins and partition coalescing to exercise the large-data code paths."""
    monkeypatch.setattr("hoptally.operators.groups.BROADCAST_ROWS", -1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def executed_steps(spark, tmp_path_factory):
    """Yield a function that reads the nodes of all plans run during the test from an event log.

    This includes the plans that feed checkpoints and writes, and those of streaming micro-batches.
    """
    log_dir = tmp_path_factory.mktemp("events")
    context = spark._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )

    def flatten_plan(plan):
        return [
            plan["simpleString"],
            *(node for child in plan["children"] for node in flatten_plan(child)),
        ]

    def read_plan_nodes():
        context.listenerBus().waitUntilEmpty()
        with (log_dir / "log.inprogress").open() as log:
            events = [json.loads(line) for line in log if '"sparkPlanInfo"' in line]
        return [
            node for event in events for node in flatten_plan(event["sparkPlanInfo"])
        ]

    listener.start()
    context.addSparkListener(listener)
    yield read_plan_nodes
    context.removeSparkListener(listener)
    listener.stop()
