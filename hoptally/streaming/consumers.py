"""Consumer groups that read the same topics independently."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number
from pyspark.sql.streaming import StreamingQuery

from hoptally.operators.groups import skew_safe_join
from hoptally.sources.datasets import SCHEMAS
from hoptally.sources.tables import Batch, LogTable
from hoptally.sources.topics import Topics, folder_name
from hoptally.streaming.runner import StreamRun


@dataclass(frozen=True)
class Subscription:
    """A consumer group's topics, per-batch message limit and additional source options."""

    group: str
    topics: Sequence[str]
    batch_messages: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)


class ConsumerGroups:
    """Stores the messages delivered to each group, tracking offsets in a checkpoint per group."""

    def __init__(self, spark: SparkSession, source: Topics, root: str):
        self._spark = spark
        self._source = source
        self._root = root
        schema = f"{SCHEMAS['feed_messages']}, consumer_group string, batch bigint, folder string"
        self._deliveries = LogTable(spark, f"{root}/deliveries", schema, "folder")

    def start(
        self, subscription: Subscription, interval_seconds: float | None = None
    ) -> StreamingQuery:
        """Resume a group from its checkpoint, or start at the earliest offsets if it is new."""
        group_dir = folder_name(subscription.group)

        def write_batch(messages: DataFrame, batch: Batch) -> None:
            metadata = {
                "consumer_group": subscription.group,
                "batch": batch.number,
                "folder": group_dir,
            }
            tagged_df = messages.withColumns(
                {name: lit(value) for name, value in metadata.items()}
            )
            self._deliveries.add(tagged_df, batch, clustered=True)

        self._deliveries.create()
        messages = self._source.subscribe(
            self._spark,
            subscription.topics,
            subscription.batch_messages,
            subscription.group,
            subscription.options,
        )
        run = StreamRun(f"{self._root}/positions/{group_dir}", interval_seconds)
        return run.for_each_batch(messages, write_batch)

    def read(self) -> DataFrame:
        """Return all delivered messages; ``batch_no`` numbers a group's non-empty batches from 1."""
        deliveries = self._deliveries.read()
        join_keys = ["consumer_group", "batch"]
        batch_no = row_number().over(
            Window.partitionBy("consumer_group").orderBy("batch")
        )
        batches = (
            deliveries.select(join_keys)
            .distinct()
            .withColumn("batch_no", batch_no.cast("bigint"))
        )
        return skew_safe_join(deliveries, batches, join_keys).drop("batch", "folder")
