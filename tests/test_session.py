"""Tests for the shared directory, temporary config defaults and concurrent actions."""

from types import SimpleNamespace

import pytest

from hoptally.session import in_background, preferring, get_shared_dir, new_work_dir


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = new_work_dir(spark, "job")
    second_dir = new_work_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(get_shared_dir(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in first_dir


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_config_default_is_temporary_and_does_not_override_session(spark, configure):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {conf_key: 7}):
        assert spark.conf.get(conf_key) == "7"
    assert spark.conf.get(conf_key, None) is None
    configure({conf_key: "9"})
    with preferring(spark, {conf_key: 7}):
        assert spark.conf.get(conf_key) == "9"


def test_background_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), in_background(spark) as submit:
        submit(lambda: submit(lambda: 1 / 0))
