"""Tests for topics and real-time job settings. Broker-side Kafka behavior is not tested."""

import pytest

from hoptally.sources.topics import FolderTopics, KafkaTopics, to_topic_messages
from hoptally.streaming.ingest import start_live_publisher
from hoptally.streaming.realtime import RealtimeSettings
from hoptally.streaming.runner import StreamRun
from tests.support import to_multiset, create_df

REQUIRED_ENV_VARS = {
    "HOPTALLY_SOURCE": "broker.test",
    "HOPTALLY_CHECKPOINT": "/c",
    "HOPTALLY_OUTPUT": "/o",
}


def test_kafka_options():
    kafka = KafkaTopics("broker.test:9092")
    rate_limited_options = kafka.source_options(["a", "b"], 30_000)
    assert rate_limited_options.items() >= {
        ("subscribe", "a,b"),
        ("maxOffsetsPerTrigger", "30000"),
    }
    assert "maxOffsetsPerTrigger" not in kafka.source_options(["a"], None)
    custom_options = kafka.source_options(
        ["a"], None, "stats", {"startingOffsets": "latest"}
    )
    assert custom_options.items() >= {
        ("kafka.group.id", "stats"),
        ("startingOffsets", "latest"),
    }
    assert kafka.bulk_options("a", 10).items() >= {("topic", "a"), ("kafka.acks", "1")}
    assert kafka.live_options("a").items() >= {
        ("kafka.acks", "all"),
        ("kafka.retries", "10"),
    }


def test_converts_kafka_records_to_messages(spark):
    schema = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = create_df(
        spark, schema, [(b"a\xff", "t", 0, 7, 0), (None, "t", 1, 7, 0)]
    )
    messages_df = to_topic_messages(kafka_df)
    expected = [(0, 7, "a\N{REPLACEMENT CHARACTER}"), (1, 7, None)]
    assert to_multiset(
        messages_df.select("shard", "msg_offset", "value")
    ) == to_multiset(expected)
    assert messages_df.select("message_id").distinct().count() == 2


def collect_stream_batches(stream_df, checkpoint):
    batches = []
    run = StreamRun(str(checkpoint))
    run.for_each_batch(
        stream_df, lambda batch_df, _: batches.append(batch_df.collect())
    ).awaitTermination()
    return batches


def test_subscribed_messages_are_delivered_once_within_batch_limit(spark, tmp_path):
    topics = FolderTopics(str(tmp_path / "topics"), file_messages=2)
    for topic, text in (("a", ""), ("B/*", "long" * 10_000), ("c", "unwanted")):
        topics.publish(
            create_df(spark, "value string", [(text,)] * 4).coalesce(1), topic
        )
    batches = collect_stream_batches(
        topics.subscribe(spark, ["a", "B/*"], 5), tmp_path / "checkpoint"
    )
    assert [[row.topic for row in rows] for rows in batches] == [["a"] * 4, ["B/*"] * 4]
    assert len({row.message_id for rows in batches for row in rows}) == 8
    with pytest.raises(ValueError):
        topics.subscribe(spark, ["a"], 1)


def test_bulk_and_live_publishers_share_a_topic(spark, tmp_path):
    topics, input_dir, received = (
        FolderTopics(str(tmp_path / "topics")),
        tmp_path / "inbox",
        [],
    )
    input_dir.mkdir()
    (input_dir / "0.txt").write_text("{}\n")
    bulk_df = create_df(spark, "value string", [("bulk",)] * 5)
    lines_df = spark.readStream.text(str(input_dir))
    for _ in range(2):
        topics.publish(bulk_df, "shared")
        publisher_run = StreamRun(str(tmp_path / "publisher"))
        start_live_publisher(
            lines_df.toDF("line"), topics, "shared", publisher_run
        ).awaitTermination()
        received += collect_stream_batches(
            topics.subscribe(spark, ["shared"]), tmp_path / "subscriber"
        )
    expected = {("bulk",): 10, ("{}",): 1}
    assert to_multiset(topics.read(spark, "shared").select("value")) == expected
    assert to_multiset((row.value,) for rows in received for row in rows) == expected


def test_failed_bulk_run_publishes_nothing(spark, tmp_path):
    topics = FolderTopics(str(tmp_path))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, 'fine', raise_error('made up')) AS value"
    )
    with pytest.raises(Exception, match="made up"):
        topics.publish(failing_df, "a")
    assert topics.read(spark, "a").count() == 0


def test_settings_have_defaults_and_read_the_environment():
    assert RealtimeSettings.from_environment(REQUIRED_ENV_VARS) == RealtimeSettings(
        "broker.test", "/c", "/o"
    )
    overrides = {"HOPTALLY_TOPICS": "a, b,a", "HOPTALLY_BATCH_INTERVAL": "4"}
    settings = RealtimeSettings.from_environment(
        {**REQUIRED_ENV_VARS, **overrides, "HOPTALLY_CLOCK": "click"}
    )
    assert settings.topic_names == ["a", "b"]
    assert (settings.batch_interval, settings.clock) == (4, "click")


@pytest.mark.parametrize(
    "environment",
    [
        {},
        {**REQUIRED_ENV_VARS, "HOPTALLY_CLOCK": "sundial"},
        {**REQUIRED_ENV_VARS, "HOPTALLY_SOURCE_KIND": "pigeon"},
        {**REQUIRED_ENV_VARS, "HOPTALLY_BATCH_INTERVAL": "0"},
        {**REQUIRED_ENV_VARS, "HOPTALLY_MAX_RATE": "fast"},
        {**REQUIRED_ENV_VARS, "HOPTALLY_TOPICS": ","},
        {**REQUIRED_ENV_VARS, "HOPTALLY_OPTIONS": "[]"},
    ],
)
def test_rejects_invalid_settings(environment):
    with pytest.raises(ValueError):
        RealtimeSettings.from_environment(environment)
