"""Message topics backed by Kafka or by landing directories.

Subscribers get one row per message, with ``message_id``, ``topic``, ``shard``, ``msg_offset``,
``received_at`` and the text in ``value``. Publishers send the ``value`` column, without a key.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    make_valid_utf8,
    sha2,
    when,
    xxhash64,
)

from hoptally.sources.datasets import SCHEMAS, stream_parquet
from hoptally.sources.files import (
    build_alternation_glob,
    exists,
    glob_paths,
    rename,
    set_modification_time,
)
from hoptally.sources.tables import Batch

DEFAULT_SEND_BATCH = 5000

# Typical size of a click message as text and inside a Parquet file. Used to convert message-count
# limits where Kafka or Spark expects bytes.
MESSAGE_BYTES = 450
STORED_MESSAGE_BYTES = 75

_SAFE_NAME_PATTERN = "[a-z0-9][a-z0-9._-]{0,99}"


def folder_name(name: str) -> str:
    """Return a topic or group name as is if safe on all file systems, else its SHA-256 digest."""
    return (
        name
        if re.fullmatch(_SAFE_NAME_PATTERN, name)
        else hashlib.sha256(name.encode()).hexdigest()
    )


def _folder_names(name_col: Column) -> Column:
    return when(name_col.rlike(rf"^{_SAFE_NAME_PATTERN}\z"), name_col).otherwise(
        sha2(name_col, 256)
    )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    brokers: str

    def source_options(
        self,
        topics: Sequence[str],
        batch_messages: int | None,
        group: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> dict[str, str]:
        """Build source options, starting at the earliest offsets unless ``options`` overrides it."""
        defaults = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": batch_messages,
            "kafka.group.id": group,
        }
        return {name: str(value) for name, value in defaults.items() if value} | dict(
            options or {}
        )

    def bulk_options(self, topic: str, batch_size: int) -> dict[str, str]:
        """Build producer options for throughput: large compressed batches and leader-only acks."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": topic,
            "kafka.acks": "1",
            "kafka.compression.type": "snappy",
            "kafka.batch.size": str(batch_size * MESSAGE_BYTES),
        }

    def live_options(self, topic: str) -> dict[str, str]:
        """Build producer options for durability: acks from all in-sync replicas, with retries."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": topic,
            "kafka.acks": "all",
            "kafka.retries": "10",
            "kafka.enable.idempotence": "true",
        }

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        batch_messages: int | None = None,
        group: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Stream the topics' messages, at most ``batch_messages`` per micro-batch."""
        options = self.source_options(topics, batch_messages, group, options)
        return to_topic_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(
        self, df: DataFrame, topic: str, batch_size: int = DEFAULT_SEND_BATCH
    ) -> None:
        """Publish all rows, blocking until they are delivered and raising if any delivery fails."""
        options = self.bulk_options(topic, batch_size)
        df.select("value").write.format("kafka").options(**options).save()

    def send(self, df: DataFrame, topic: str, batch: Batch) -> None:
        """Publish a micro-batch at least once: a batch interrupted by a crash is resent."""
        df.select("value").write.format("kafka").options(
            **self.live_options(topic)
        ).save()


def to_topic_messages(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the common message schema."""
    return records.select(
        xxhash64("topic", "partition", "offset").alias("message_id"),
        "topic",
        col("partition").alias("shard"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("received_at"),
        make_valid_utf8(col("value").cast("string")).alias("value"),
    )


@dataclass(frozen=True)
class FolderTopics:
    """Topics backed by landing directories, shared by any number of publishers and subscribers.

    Each bulk run or micro-batch produces one directory, ``<root>/load-<id>``. It is written to a
    staging path and renamed when complete, so subscribers never see a partial load. This requires
    a file system with atomic renames. Files hold at most ``file_messages`` messages, so subscribers
    can rate-limit by file count. All clients of a root must use the same value.
    """

    root: str
    file_messages: int = DEFAULT_SEND_BATCH

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        batch_messages: int | None = None,
        group: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Stream the topics' messages, oldest file first, at most ``batch_messages`` per batch.

        A ``group`` needs no registration here, since its stream's checkpoint tracks its progress.
        """
        reader = spark.readStream.schema(SCHEMAS["feed_messages"]).options(
            **(options or {})
        )
        if batch_messages:
            if batch_messages < self.file_messages:
                raise ValueError(
                    f"a batch must be allowed one file of {self.file_messages}"
                )
            reader = reader.option(
                "maxFilesPerTrigger", batch_messages // self.file_messages
            )
        # Derive a published message's identifiers from its file and row index; each file is a shard.
        id_cols = {
            "message_id": xxhash64("_metadata.file_path", "_metadata.row_index"),
            "shard": F.hash("_metadata.file_name"),
            "msg_offset": col("_metadata.row_index"),
        }
        messages = reader.parquet(self._folders(topics))
        return messages.withColumns(
            {name: coalesce(name, expr) for name, expr in id_cols.items()}
        )

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read ``received_at`` and ``value`` for all messages currently in a topic."""
        if not exists(spark, self.root):
            raise FileNotFoundError(self.root)
        paths = glob_paths(spark, self._folders([topic]))
        return spark.read.schema("received_at timestamp, value string").parquet(*paths)

    def publish(
        self, df: DataFrame, topic: str, batch_size: int = DEFAULT_SEND_BATCH
    ) -> None:
        """Publish all rows to the topic, in files of at most ``batch_size`` messages."""
        staging_path = self._stage(self._stamped(df, topic), batch_size)
        rename(df.sparkSession, staging_path, self._load(uuid.uuid4().hex))

    def send(self, df: DataFrame, topic: str, batch: Batch) -> None:
        """Publish a micro-batch to the topic exactly once, even if the call is retried."""
        if not exists(df.sparkSession, self._load(batch)):
            staging_path = self._stage(
                self._stamped(df, topic).hint("rebalance"), self.file_messages
            )
            rename(df.sparkSession, staging_path, self._load(batch))

    def restore(self, messages: DataFrame) -> None:
        """Load recorded messages into their topics unchanged, to be read in offset order."""
        spark = messages.sparkSession
        sort_cols = ["folder", "msg_offset", "message_id"]
        tagged_df = messages.withColumn("folder", _folder_names(col("topic")))
        sorted_df = tagged_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        staging_path = self._stage(sorted_df, self.file_messages)

        def parse_part_numbers(file: str) -> list[int]:
            return [
                int(n)
                for n in re.search(r"/part-(\d+)-[^/]*\.c(\d+)\.[^/]*$", file).groups()
            ]

        files = sorted(
            glob_paths(spark, f"{staging_path}/folder=*/part-*"), key=parse_part_numbers
        )
        for epoch_ms, file in enumerate(
            files, time.time_ns() // 1_000_000 - len(files)
        ):
            set_modification_time(spark, file, epoch_ms)
        rename(spark, staging_path, self._load(uuid.uuid4().hex))

    def _load(self, name: Batch | str) -> str:
        return f"{self.root.rstrip('/')}/load-{name}"

    def _folders(self, topics: Sequence[str]) -> str:
        return f"{self._load('*')}/folder={build_alternation_glob(map(folder_name, topics))}"

    def _stage(self, messages: DataFrame, batch_size: int) -> str:
        staging_path = f"{self.root.rstrip('/')}/staged-{uuid.uuid4().hex}"
        writer = messages.write.option(
            "maxRecordsPerFile", min(batch_size, self.file_messages)
        )
        writer.partitionBy("folder").parquet(staging_path)
        return staging_path

    @staticmethod
    def _stamped(df: DataFrame, topic: str) -> DataFrame:
        topic_cols = {"topic": lit(topic), "folder": lit(folder_name(topic))}
        return df.select(current_timestamp().alias("received_at"), "value").withColumns(
            topic_cols
        )


@dataclass(frozen=True)
class RecordedTopics:
    """A Parquet table of received messages, replayed with their original arrival times."""

    path: str

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        batch_messages: int | None = None,
        group: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Stream messages from the given topics, or from all topics if none are given.

        Files are read whole, so ``batch_messages`` is a soft limit. For a hard limit,
        ``restore`` the table into landing directories.
        """
        max_bytes = batch_messages and batch_messages * STORED_MESSAGE_BYTES
        messages = stream_parquet(
            spark, self.path, SCHEMAS["feed_messages"], max_bytes, options
        )
        return messages.filter(col("topic").isin(*topics)) if topics else messages


Topics = KafkaTopics | FolderTopics

# Message source types, keyed by the names used in settings and on the command line.
TOPIC_KINDS = {"kafka": KafkaTopics, "folder": FolderTopics, "recorded": RecordedTopics}
