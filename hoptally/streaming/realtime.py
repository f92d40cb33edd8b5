"""The main application: updates the counters and both snapshot tables from one click feed."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from hoptally.functions.epoch import SECOND_MS
from hoptally.operators.clicks import decode_clicks, with_arrival_time
from hoptally.operators.windows import SlidingWindows
from hoptally.sources.stats_tables import StatsTables
from hoptally.sources.topics import TOPIC_KINDS, folder_name
from hoptally.streaming.runner import StreamRun
from hoptally.streaming.snapshots import WindowStats

CLOCKS = ("arrival", "click", "processing")

_REQUIRED_SETTINGS = ("source", "checkpoint", "output")
_NUMERIC_SETTINGS = ("batch_interval", "max_rate")


@dataclass(frozen=True)
class RealtimeSettings:
    """Job settings. Each can be set through a ``HOPTALLY_<NAME>`` environment variable.

    Attributes:
        source: Kafka brokers, or the path to the landing directories or the recorded table.
        checkpoint: Directory for the stream's offsets and state.
        output: Root directory of the three statistics tables.
        source_kind: ``kafka``, ``folder`` or ``recorded``.
        topics: Comma-separated topics. Empty means all, which only a recorded source allows.
        batch_interval: Seconds between micro-batches. Windows slide by twice this interval.
        max_rate: Maximum number of messages consumed per second; 0 disables the limit.
        clock: The timestamp assigned to a click: its message's ``arrival`` time, the ``click``
            event time in the record, or the ``processing`` time of its batch.
        group: The consumer group. Each has its own offsets, in a checkpoint subdirectory.
        options: Additional source options, as a JSON object.
    """

    source: str
    checkpoint: str
    output: str
    source_kind: str = "kafka"
    topics: str = "rawdata"
    batch_interval: int = 2
    max_rate: int = 15_000
    clock: str = "arrival"
    group: str = ""
    options: str = "{}"

    def __post_init__(self) -> None:
        if self.source_kind not in TOPIC_KINDS:
            raise ValueError(f"the source kind must be one of {', '.join(TOPIC_KINDS)}")
        if self.clock not in CLOCKS:
            raise ValueError(f"the clock must be one of {', '.join(CLOCKS)}")
        if self.batch_interval < 1 or self.max_rate < 0:
            raise ValueError(
                "the batch interval must be positive and the rate cap not negative"
            )
        if not self.topic_names and self.source_kind != "recorded":
            raise ValueError("name at least one topic")
        if not isinstance(json.loads(self.options), dict):
            raise ValueError("the options must be a JSON object")

    @property
    def state_folder(self) -> str:
        """The directory for this consumer group's offsets and window state."""
        return self.checkpoint + (
            f"/groups/{folder_name(self.group)}" if self.group else ""
        )

    @property
    def windows(self) -> SlidingWindows:
        """Five-minute windows that slide by two batch intervals."""
        return SlidingWindows(slide_ms=2 * self.batch_interval * SECOND_MS)

    @property
    def topic_names(self) -> list[str]:
        """The deduplicated list of topics to subscribe to."""
        names = (name.strip() for name in self.topics.split(","))
        return list(dict.fromkeys(name for name in names if name))

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> RealtimeSettings:
        """Load settings from environment variables; those without a default are required."""
        env_vars = {
            name: f"HOPTALLY_{name.upper()}" for name in cls.__dataclass_fields__
        }
        values = {
            name: environment[var]
            for name, var in env_vars.items()
            if var in environment
        }
        if missing := [
            env_vars[name] for name in _REQUIRED_SETTINGS if name not in values
        ]:
            raise ValueError(f"set {', '.join(missing)}")
        numeric_values = {
            name: int(values[name]) for name in _NUMERIC_SETTINGS if name in values
        }
        return cls(**{**values, **numeric_values})


def build_window_stats(spark: SparkSession, settings: RealtimeSettings) -> WindowStats:
    """Configure the job's state and output tables without attaching an input stream."""
    tables = StatsTables(spark, settings.output)
    return WindowStats(
        spark,
        f"{settings.state_folder}/panes",
        host_counts=tables.host_counts,
        top_hosts=tables.top_hosts,
        general_stats=tables.general_stats,
        windows=settings.windows,
    )


def start_realtime_stats(
    spark: SparkSession, settings: RealtimeSettings, drain: bool = False
) -> StreamingQuery:
    """Start the job. With ``drain``, it stops after processing the currently available messages."""
    source = TOPIC_KINDS[settings.source_kind](settings.source)
    max_batch_size = settings.max_rate * settings.batch_interval or None
    options = json.loads(settings.options)
    messages = source.subscribe(
        spark, settings.topic_names, max_batch_size, settings.group, options
    )
    clicks = decode_clicks(messages)
    if settings.clock == "arrival":
        clicks = with_arrival_time(clicks)
    elif settings.clock == "processing":
        clicks = with_arrival_time(clicks, current_timestamp())
    run = StreamRun(
        f"{settings.state_folder}/stream", None if drain else settings.batch_interval
    )
    return build_window_stats(spark, settings).start(clicks, run)
