"""The command line: ``python -m hoptally <command>``, or the same through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoptally.jobs import archive, clicks, publishing
from hoptally.operators.clicks import is_logged_before, extract_clicks
from hoptally.operators.counters import count_hosts_by_minute
from hoptally.operators.serving import DEFAULT_HOSTS, DEFAULT_SPAN_MINUTES
from hoptally.plans.catalog import all_queries
from hoptally.session import build_session
from hoptally.sources.archive import FILE_NAME_PATTERN, read_archive_folder
from hoptally.sources.datasets import SCHEMAS, stream_parquet
from hoptally.sources.stats_tables import StatsTables
from hoptally.sources.topics import (
    DEFAULT_SEND_BATCH,
    FolderTopics,
    KafkaTopics,
    Topics,
)
from hoptally.streaming.consumers import ConsumerGroups, Subscription
from hoptally.streaming.ingest import ArchiveIngest, start_live_publisher
from hoptally.streaming.realtime import RealtimeSettings, start_realtime_stats
from hoptally.streaming.runner import StreamRun

Arguments = argparse.Namespace


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _read_archive(
    spark: SparkSession, args: Arguments, streaming: bool = False
) -> DataFrame:
    if not args.parquet:
        return read_archive_folder(spark, args.archive, streaming)
    if streaming:
        return stream_parquet(spark, args.archive, SCHEMAS["archive_files"])
    return _table(spark, args.archive, "archive_files")


def _read_archive_years(spark: SparkSession, args: Arguments) -> DataFrame:
    files = _read_archive(spark, args)
    return files.filter(col("archive_year").isin(args.year)) if args.year else files


def _create_topics(args: Arguments) -> Topics:
    return KafkaTopics(args.brokers) if args.brokers else FolderTopics(args.landing)


def realtime(spark: SparkSession, args: Arguments) -> None:
    """Keep the three statistics tables current. Settings come from HOPTALLY_* variables."""
    start_realtime_stats(
        spark, RealtimeSettings.from_environment(), args.drain
    ).awaitTermination()


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Run the whole archive into the three statistics tables."""
    archive.backfill_archive(_read_archive(spark, args), args.output, args.names)


def consolidate(spark: SparkSession, args: Arguments) -> None:
    """Write the archive's valid records as one JSON-lines dataset per year."""
    report = archive.consolidate_archive(
        _read_archive_years(spark, args), args.output, args.names
    )
    report.orderBy("archive_year").show(100)


def load_history(spark: SparkSession, args: Arguments) -> None:
    """Load the archive's records into a typed table that can stand in for the click history."""
    archive.load_history(_read_archive_years(spark, args), args.output, args.names)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load archive files into a click table as they arrive."""
    job = ArchiveIngest(spark, args.output, args.names)
    files = _read_archive(spark, args, streaming=True)
    job.start(files, StreamRun(args.checkpoint, args.interval)).awaitTermination()


def publish_bulk(spark: SparkSession, args: Arguments) -> None:
    """Publish every archived line to a topic."""
    files = _read_archive(spark, args)
    archive.publish_archive(
        files, _create_topics(args), args.topic, args.batch_size, args.names
    )


def publish_lines(spark: SparkSession, args: Arguments) -> None:
    """Publish every line of text files, such as a consolidated year, to a topic."""
    _create_topics(args).publish(
        spark.read.text(args.source), args.topic, args.batch_size
    )


def publish_live(spark: SparkSession, args: Arguments) -> None:
    """Publish the JSON objects of the live feed to a topic as they arrive."""
    if args.parquet:
        lines = stream_parquet(spark, args.source, SCHEMAS["live_lines"])
    else:
        lines = spark.readStream.text(args.source).toDF("line")
    run = StreamRun(args.checkpoint, args.interval)
    start_live_publisher(
        lines, _create_topics(args), args.topic, run
    ).awaitTermination()


def restore(spark: SparkSession, args: Arguments) -> None:
    """Put a table of recorded messages into landing folders, to be consumed under a strict cap."""
    FolderTopics(args.landing).restore(_table(spark, args.messages, "feed_messages"))


def consume(spark: SparkSession, args: Arguments) -> None:
    """Store the messages of comma-separated topics for a consumer group, from its position on."""
    wanted = Subscription(
        args.group, args.topic.split(","), args.batch_messages, dict(args.option)
    )
    groups = ConsumerGroups(spark, _create_topics(args), args.output)
    groups.start(wanted, args.interval).awaitTermination()


def load_clicks(spark: SparkSession, args: Arguments) -> None:
    """Load the click history into a validated table, partitioned by day."""
    clicks.load_click_table(_table(spark, args.history, "redirect_log"), args.output)


def rebuild_days(spark: SparkSession, args: Arguments) -> None:
    """Recount the days of the click history and replace them in the stored counters."""
    history = extract_clicks(_table(spark, args.history, "redirect_log"))
    if args.day:
        days = [
            ~is_logged_before(day) & is_logged_before(day + timedelta(1))
            for day in args.day
        ]
        history = history.filter(reduce(or_, days))
    StatsTables(spark, args.stats).host_counts.replace(count_hosts_by_minute(history))


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact days of the statistics tables in place, and list the folders that may now expire."""
    tables = StatsTables(spark, args.stats)
    tables.compact(args.first, args.last)
    for table in tables:
        for folder in table.superseded(args.first, args.last):
            print(folder)


def copy(spark: SparkSession, args: Arguments) -> None:
    """Copy the statistics tables to a new folder in compact form."""
    StatsTables(spark, args.stats).compact_into(StatsTables(spark, args.output))


def answer(spark: SparkSession, args: Arguments) -> None:
    """Answer a table of calls from the statistics tables, with one JSON line per call."""
    calls = _table(spark, args.calls, "api_calls")
    publishing.answer_calls(calls, StatsTables(spark, args.stats), args.output)


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Print, as JSON lines, what the dashboard shows at one moment: by default now."""
    now_ms = time.time_ns() // 1_000_000 if args.at_ms is None else args.at_ms
    tables = StatsTables(spark, args.stats)
    view = publishing.build_dashboard_view(
        tables, now_ms, args.hosts.split(","), args.minutes
    )
    for (line,) in view.toLocalIterator():
        print(line)


def export(spark: SparkSession, args: Arguments) -> None:
    """Export the statistics tables as JSON lines, per kind and day."""
    publishing.export_stats(
        StatsTables(spark, args.stats), args.output, args.first, args.last
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of datasets."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each is named and described after its function."""
    from_archive = argparse.ArgumentParser(add_help=False)
    from_archive.add_argument(
        "archive", help="folder of downloads, laid out as YEAR/FILE"
    )
    from_archive.add_argument(
        "--parquet", action="store_true", help="it is a table of files"
    )
    from_archive.add_argument(
        "--names", default=FILE_NAME_PATTERN, help="pattern of file names"
    )

    to_topic = argparse.ArgumentParser(add_help=False)
    to_topic.add_argument("--topic", default="rawdata")
    place = to_topic.add_mutually_exclusive_group(required=True)
    place.add_argument("--brokers", help="comma-separated Kafka brokers")
    place.add_argument(
        "--landing", help="root of the landing folders that stand in for Kafka"
    )

    in_bulk = argparse.ArgumentParser(add_help=False, parents=[to_topic])
    in_bulk.add_argument("--batch-size", type=int, default=DEFAULT_SEND_BATCH)

    as_stream = argparse.ArgumentParser(add_help=False)
    as_stream.add_argument("--checkpoint", required=True)
    as_stream.add_argument(
        "--interval", type=float, help="seconds between batches; else drain"
    )

    by_day = argparse.ArgumentParser(add_help=False)
    by_day.add_argument("--first", type=date.fromisoformat)
    by_day.add_argument("--last", type=date.fromisoformat)

    parser = argparse.ArgumentParser(
        prog="hoptally", description="Click-stream analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Arguments], None],
        *paths: str,
        parents: Sequence[argparse.ArgumentParser] = (),
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path)
        return added

    command(realtime).add_argument(
        "--drain", action="store_true", help="stop when caught up"
    )
    command(backfill, "output", parents=[from_archive])
    for job in (consolidate, load_history):
        years = command(job, "output", parents=[from_archive])
        years.add_argument("--year", type=int, nargs="+", help="redo only these years")
    command(ingest, "output", parents=[from_archive, as_stream])
    command(publish_bulk, parents=[from_archive, in_bulk])
    command(publish_lines, "source", parents=[in_bulk])
    live = command(publish_live, "source", parents=[to_topic, as_stream])
    live.add_argument(
        "--parquet", action="store_true", help="the source is a table, not text"
    )
    command(restore, "messages", "landing")
    group = command(consume, "group", "output", parents=[to_topic])
    group.add_argument("--batch-messages", type=int, help="the most messages per batch")
    group.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    group.add_argument(
        "--interval", type=float, help="seconds between batches; else drain"
    )
    command(load_clicks, "history", "output")
    rebuild = command(rebuild_days, "history", "stats")
    rebuild.add_argument("--day", type=date.fromisoformat, nargs="+")
    command(compact, "stats", parents=[by_day])
    command(copy, "stats", "output")
    command(answer, "calls", "stats", "output")
    view = command(dashboard, "stats")
    view.add_argument("--at-ms", type=int, help="the moment, in epoch milliseconds")
    view.add_argument(
        "--hosts", default=",".join(DEFAULT_HOSTS), help="comma-separated hosts"
    )
    view.add_argument("--minutes", type=int, default=DEFAULT_SPAN_MINUTES)
    command(export, "stats", "output", parents=[by_day])
    named = command(query)
    named.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    named.add_argument("data", help="folder of the input datasets")
    named.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Any read or write error ends it with an exception."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args.run(spark or build_session(f"hoptally {args.run.__name__}"), args)
