"""Spark session configuration and the shared directory for intermediate job results."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hoptally.sources.files import write_file

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column adds noticeable overhead to each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch reuses the same generated classes, exceeding the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets a stream share generated code and Python workers with the session that starts it.
    "spark.sql.artifact.isolation.enabled": "false",
}

_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def build_session(
    app_name: str = "hoptally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's default settings, which do not affect results."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hoptally-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, even on executors where it isn't installed.

    If the package isn't a directory, it was already distributed via ``--py-files``.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    if package_dir.is_dir() and sc not in _CONTEXTS_WITH_PACKAGE:
        buffer = io.BytesIO()
        zip_path = new_work_dir(spark, package_dir.name) + ".zip"
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in package_dir.rglob("*.py"):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        write_file(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _CONTEXTS_WITH_PACKAGE.add(sc)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so downstream joins are planned using its actual size.

    A checkpoint, as used by ``materialize``, retains its plan's size estimate. In iterative
    self-joins those estimates multiply until query planning stalls.
    """
    path = new_work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count if explicitly set, otherwise the default parallelism.

    Passing this to ``repartition`` prevents Spark from coalescing partitions that are small in
    bytes but expensive to process.
    """
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(configured_partitions)
        if configured_partitions
        else spark.sparkContext.defaultParallelism
    )


@contextmanager
def preferring(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply tuning settings, without overriding any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def in_background(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Any]], Future]]:
    """Yield a function that submits a Spark action to a background thread.

    Exiting the context waits for all submitted actions and raises if any failed.
    """
    futures = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable[[], Any]) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
            return futures[-1]

        yield submit
        # Actions may submit further actions, so the list can grow during iteration.
        for future in futures:
            future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with in_background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
