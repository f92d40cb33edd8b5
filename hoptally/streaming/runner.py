"""Helpers for running streaming queries and identifying their micro-batches."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hoptally.session import preferring
from hoptally.sources.tables import Batch

_STREAM_SETTINGS = {
    # Use RocksDB: without a watermark, state outgrows Spark's default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let AQE coalesce small cached batches, regardless of the session's shuffle partition count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an interval, the query processes the available input and then stops. When restarted
    with the same checkpoint, it resumes where it left off.
    """

    checkpoint: str
    interval_seconds: float | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a configured writer."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.interval_seconds is None:
            return writer.trigger(availableNow=True).start()
        interval_ms = int(self.interval_seconds * 1000)
        return writer.trigger(processingTime=f"{interval_ms} milliseconds").start()

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, Batch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ``Batch`` identifier to ``handler``.

        The identifier includes the query ID that Spark stores in the checkpoint. Batch IDs restart
        at 0 with a new checkpoint, and those batches must not be mistaken for retries.
        """

        def run_batch(df: DataFrame, batch_id: int) -> None:
            query_id = df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if query_id is None:
                raise RuntimeError("streams need PySpark's default, pinned thread mode")
            handler(df, Batch(query_id, batch_id))

        with preferring(stream.sparkSession, _STREAM_SETTINGS):
            return self.start(
                stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
            )


def stop_when_idle(query: StreamingQuery) -> None:
    """Gracefully stop a query with a processing-time trigger once its current batch finishes."""
    while query.isActive and not query.status["message"].startswith("Waiting"):
        time.sleep(0.05)
    query.stop()
    query.awaitTermination()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a micro-batch for reuse across actions. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def collect_batch_periods(df: DataFrame, period: Column | str) -> list[int]:
    """Collect a micro-batch's distinct time periods, which determine the stored state to read."""
    return df.agg(collect_set(period)).collect()[0][0]
