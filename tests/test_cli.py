"""End-to-end tests that chain CLI commands in typical user workflows."""

import gzip
import json
import time

import pytest
from pyspark.errors import AnalysisException

from hoptally.cli import main
from hoptally.sources.datasets import SCHEMAS
from hoptally.sources.stats_tables import StatsTables
from tests.support import MIDNIGHT, to_multiset, click_json, create_df


@pytest.fixture
def run(spark, tmp_path):
    """Create an archive in ``tmp_path`` and return a CLI runner that expands ``@`` to that path."""
    year_dir = tmp_path / "archive" / "2024"
    year_dir.mkdir(parents=True)
    lines = [click_json(t=MIDNIGHT - 1), click_json(t=MIDNIGHT + 1), "not JSON"]
    (year_dir / "redirect_data1.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    (year_dir / "notes.txt").write_text("not part of the archive")
    return lambda command: main(command.replace("@", str(tmp_path)).split(), spark)


def read_json_lines(directory):
    texts = [file.read_text() for file in directory.rglob("part*")]
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_backfill_to_exports_api_responses_and_dashboard(spark, run, tmp_path, capsys):
    run("backfill @/archive @/stats")
    run("compact @/stats --first 2024-03-07")
    expirable_paths = capsys.readouterr().out.split()
    assert [path[-22:] for path in expirable_paths] == ["day=2024-03-07/layer=1"] * 3
    run("copy @/stats @/compact")
    run("export @/compact @/export --first 2024-03-07")
    ts = MIDNIGHT * 1000 + 1000
    top_hosts = {"ts": ts, "inbound": {"news.test": 1}, "outbound": {"park.example": 1}}
    general_stats = {"ts": ts, "governmentHosts": 1, "countryCodes": 1}
    assert read_json_lines(tmp_path / "export/kind=topk") == [top_hosts]
    assert read_json_lines(tmp_path / "export/kind=general") == [general_stats]

    requests = [
        ("counts", "news.test"),
        ("counts", "unknown"),
        ("topk", None),
        ("general", None),
    ]
    now_us = (MIDNIGHT + 600) * 10**6
    calls = [
        (i, now_us, f"/stats/{route}", hosts, None)
        for i, (route, hosts) in enumerate(requests)
    ]
    create_df(spark, SCHEMAS["api_calls"], calls).write.parquet(str(tmp_path / "calls"))
    run("answer @/calls @/compact @/answers")
    counters = [
        {
            "ts": (MIDNIGHT + offset) * 1000,
            "hostname": "news.test",
            "total": 1,
            "unique": 1,
        }
        for offset in (-60, 0)
    ]
    bodies = {
        response["call_id"]: response["body"]
        for response in read_json_lines(tmp_path / "answers")
    }
    assert [bodies[0], bodies[1]] == [counters, []]
    assert [json.loads(bodies[2]), json.loads(bodies[3])] == [top_hosts, general_stats]

    run(
        f"dashboard @/compact --at-ms {(MIDNIGHT + 600) * 1000} --hosts news.test --minutes 11"
    )
    dashboard_output = [
        json.loads(line) for line in capsys.readouterr().out.splitlines()
    ]
    assert dashboard_output == [general_stats, top_hosts, counters[1]]


@pytest.mark.parametrize("clock", ["arrival", "processing"])
def test_realtime_stats_include_bulk_and_live_publishers(
    spark, run, tmp_path, monkeypatch, clock
):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "0.txt").write_text(click_json(r="direct") + "\n<html>\n")
    started_ms = time.time() * 1000
    run("publish-bulk @/archive --landing @/topics")
    run("publish-lines @/feed --landing @/topics --topic ignored")
    run("publish-live @/feed --landing @/topics --topic live --checkpoint @/publisher")
    settings = {
        "SOURCE_KIND": "folder",
        "SOURCE": tmp_path / "topics",
        "TOPICS": "rawdata,live",
        "CLOCK": clock,
        "CHECKPOINT": tmp_path / "checkpoint",
        "OUTPUT": tmp_path / "stats",
    }
    for name, value in settings.items():
        monkeypatch.setenv(f"HOPTALLY_{name}", str(value))
    run("realtime --drain")

    tables = StatsTables(spark, str(tmp_path / "stats"))
    totals = tables.host_counts.read().groupBy("hostname").sum("total")
    assert to_multiset(totals) == to_multiset(
        [("DIRECT", 1), ("news.test", 2), ("park.example", 3)]
    )
    for table in (tables.top_hosts, tables.general_stats):
        assert started_ms < min(row.ts_ms for row in table.read().collect())


def test_consolidate_and_ingest_download_directory(spark, run, tmp_path):
    run("consolidate @/archive @/years --year 2024")
    assert len(read_json_lines(tmp_path / "years/records/archive_year=2024")) == 2
    run("load-history @/archive @/history")
    assert (
        spark.read.parquet(str(tmp_path / "history/redirect_log.parquet")).count() == 2
    )
    for _ in range(2):
        run("ingest @/archive @/loaded --checkpoint @/checkpoint")
    ledger = spark.read.parquet(str(tmp_path / "loaded/ledger"))
    assert to_multiset(ledger.select("file_name", "status", "clicks")) == to_multiset(
        [("notes.txt", "skipped", 0), ("redirect_data1.gz", "loaded", 2)]
    )


def test_restore_and_consume_backlog(spark, run, tmp_path, tiny_data):
    messages_path = f"{tiny_data}/feed_messages.parquet"
    run(f"restore {messages_path} @/topics")
    run(
        "consume audit @/groups --landing @/topics --topic live,replay --option maxFileAge 30d"
    )
    expected = spark.read.parquet(messages_path).filter("topic IN ('live', 'replay')")
    actual = spark.read.parquet(str(tmp_path / "groups/deliveries"))
    assert to_multiset(actual.select("message_id", "value")) == to_multiset(
        expected.select("message_id", "value")
    )


def test_history_commands_produce_consistent_counts(spark, run, tmp_path, awkward_data):
    history_path = f"{awkward_data}/redirect_log.parquet"
    StatsTables(spark, str(tmp_path / "stats")).create()
    run(f"load-clicks {history_path} @/clicks")
    run(f"rebuild-days {history_path} @/stats --day 2024-03-07")
    run(f"query host_minute_counts {awkward_data} --output @/counts")

    def read_target_day(name):
        return spark.read.parquet(str(tmp_path / name)).filter("day = '2024-03-07'")

    rebuilt = StatsTables(spark, str(tmp_path / "stats")).host_counts.read()
    assert to_multiset(rebuilt) == to_multiset(
        read_target_day("counts").select(rebuilt.columns)
    )
    assert (
        sum(row.total for row in rebuilt.collect())
        == 2 * read_target_day("clicks").count()
        > 0
    )


def test_answer_fails_without_output_when_stats_tables_are_missing(
    run, tmp_path, tiny_data
):
    with pytest.raises(AnalysisException):
        run(f"answer {tiny_data}/api_calls.parquet @/absent @/answers")
    assert not (tmp_path / "answers").exists()
