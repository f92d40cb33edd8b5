"""Tests for the archive reader and archive jobs."""

import gzip
import json
import math
import random
from collections import Counter

import pytest

from hoptally.jobs.archive import (
    backfill_archive,
    check_archive,
    consolidate_archive,
    load_history,
)
from hoptally.jobs.publishing import read_unpivoted_stats
from hoptally.operators.counters import count_hosts_by_minute
from hoptally.plans import archive, counters
from hoptally.sources import gzip_lines
from hoptally.sources.datasets import SCHEMAS, read_dataset
from hoptally.sources.tables import Batch
from tests import brute_force
from tests.support import MIDNIGHT, to_multiset, click_json, create_df, collect_records


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_all_lines(data_dir):
    return [line for file in brute_force.archive(data_dir) for line in file["lines"]]


def test_large_files_are_split_into_bounded_blocks_on_line_boundaries():
    rng = random.Random(0)
    lines = [rng.choice(["é" * 999, "", rng.randbytes(300).hex()]) for _ in range(4000)]
    lines.insert(100, "x" * 700_000)
    content = "\r\n".join(lines).encode()
    body = gzip.compress(content[:1_000_001]) + gzip.compress(content[1_000_001:])

    blocks = list(gzip_lines.iter_text_blocks(body))
    numbered_lines = [
        pair
        for start_line, text in blocks
        for pair in enumerate(text.split("\n"), start_line)
    ]
    assert numbered_lines == list(enumerate(lines, 1))
    assert max(len(text) for _, text in blocks) < 1_000_000
    assert gzip_lines.count_lines(body) == len(lines)


def test_detects_gzip_truncation_at_any_offset():
    body = gzip.compress(b"one\ntwo\n")
    assert [gzip_lines.count_lines(body[:size]) for size in range(len(body))] == [
        None
    ] * len(body)


@pytest.mark.parametrize("held, passes", [(10**7, 1), (10, 2)])
def test_decompresses_twice_only_when_content_exceeds_buffer(monkeypatch, held, passes):
    body = gzip.compress(b"line\n" * 200_000)
    original_inflate = gzip_lines.inflate
    calls = []
    monkeypatch.setattr(gzip_lines, "_HELD_CHARACTERS", held)
    monkeypatch.setattr(
        gzip_lines, "inflate", lambda body: calls.append(1) or original_inflate(body)
    )
    assert (
        sum(text.count("line") for _, text in gzip_lines.read_validated_blocks(body))
        == 200_000
    )
    assert len(calls) == passes
    assert list(gzip_lines.read_validated_blocks(body[:-1])) == []


def test_scan_matches_reference(spark, data_dir):
    expected = [
        (file["file_name"], file["archive_year"], line_number, line)
        for file in brute_force.archive(data_dir)
        for line_number, line in enumerate(file["lines"], 1)
    ]
    assert to_multiset(archive.archive_scan(spark, data_dir)) == to_multiset(expected)


def test_corrupt_files_are_reported_by_name(spark, awkward_data, tmp_path, caplog):
    check_archive(read_dataset(spark, awkward_data, "archive_files"), str(tmp_path))
    expected = [
        (file["file_name"], file["status"])
        for file in brute_force.archive(awkward_data)
    ]
    assert to_multiset(
        spark.read.parquet(str(tmp_path)).select("file_name", "status")
    ) == to_multiset(expected)
    assert "5 archive files are damaged" in caplog.text


def test_bulk_publish_sends_every_line_unchanged(spark, data_dir):
    assert to_multiset(archive.bulk_publish(spark, data_dir)) == to_multiset(
        Counter(read_all_lines(data_dir)).items()
    )


def test_consolidation_writes_every_record_as_compact_json(spark, data_dir, tmp_path):
    report_df = consolidate_archive(
        read_dataset(spark, data_dir, "archive_files"), str(tmp_path)
    )
    selected_files = [
        file for file in brute_force.archive(data_dir) if file["status"] != "skipped"
    ]
    report_by_year = {
        row.pop("archive_year"): row for row in collect_records(report_df)
    }
    assert set(report_by_year) == {file["archive_year"] for file in selected_files}

    for year, row in report_by_year.items():
        files = [file for file in selected_files if file["archive_year"] == year]
        lines = [line for file in files for line in file["lines"]]
        records = [
            record
            for record in map(brute_force.json_object, lines)
            if record is not None
        ]
        part_files = tmp_path.glob(f"records/archive_year={year}/part*")
        output_bytes = b"".join(path.read_bytes() for path in part_files)
        assert to_multiset(
            map(repr, map(json.loads, output_bytes.splitlines()))
        ) == to_multiset(map(repr, records))
        assert row == {
            "files": len(files),
            "damaged_files": sum(file["status"] == "damaged" for file in files),
            "lines_read": len(lines),
            "records": len(records),
            "size_bytes": len(output_bytes),
        }


def test_consolidation_rerun_overwrites_only_input_years_even_when_empty(
    spark, tmp_path
):
    def consolidate(contents):
        rows = [
            (f"redirect_data{year}.gz", year, gzip.compress(text))
            for year, text in contents
        ]
        return consolidate_archive(
            create_df(spark, SCHEMAS["archive_files"], rows), str(tmp_path)
        )

    consolidate([(2021, b'{"a": 1}'), (2022, b'{"a": 2}'), (2023, b'{"a": 3}')])
    report_df = consolidate([(2022, b'{"a": 4}'), (2023, b"nothing usable")])
    assert to_multiset(report_df.select("archive_year", "records")) == to_multiset(
        [(2022, 1), (2023, 0)]
    )
    output_df = spark.read.text(str(tmp_path / "records"))
    assert to_multiset(output_df) == to_multiset([('{"a":1}', 2021), ('{"a":4}', 2022)])


def test_coverage_gaps_match_reference(spark, data_dir):
    hours = sorted(
        {
            click.ts_ms // 3_600_000
            for click in brute_force.decode(read_all_lines(data_dir))
        }
    )
    expected = [
        ((prev_hour + 1) * 3_600_000, next_hour * 3_600_000, next_hour - prev_hour - 1)
        for prev_hour, next_hour in zip(hours, hours[1:])
        if next_hour > prev_hour + 1
    ]
    assert to_multiset(archive.archive_coverage_gaps(spark, data_dir)) == to_multiset(
        expected
    )


def test_backfill_matches_reference(spark, sample_data):
    clicks = brute_force.decode(read_all_lines(sample_data))
    brute_force.assert_stats_match_clicks(
        archive.archive_backfill(spark, sample_data), clicks
    )


def test_backfill_is_idempotent(spark, awkward_data, tmp_path):
    files_df = read_dataset(spark, awkward_data, "archive_files")
    backfill_archive(files_df, str(tmp_path))
    tables = backfill_archive(files_df, str(tmp_path))
    clicks = brute_force.decode(read_all_lines(awkward_data))
    brute_force.assert_stats_match_clicks(read_unpivoted_stats(tables), clicks)


def create_archive_df(spark, lines_by_year):
    rows = [
        (f"redirect_data{year}.gz", year, gzip.compress("\n".join(lines).encode()))
        for year, lines in lines_by_year.items()
    ]
    return create_df(spark, SCHEMAS["archive_files"], rows)


def test_backfill_of_corrected_archive_matches_fresh_backfill(spark, tmp_path):
    original_line = click_json(t=MIDNIGHT)
    corrected_line = click_json(t=MIDNIGHT - 86_400)
    backfill_archive(create_archive_df(spark, {2024: [original_line]}), str(tmp_path))
    tables = backfill_archive(
        create_archive_df(spark, {2024: [corrected_line]}), str(tmp_path)
    )
    brute_force.assert_stats_match_clicks(
        read_unpivoted_stats(tables), brute_force.decode([corrected_line])
    )

    live_clicks_df = create_df(
        spark, brute_force.CLICK_SCHEMA, brute_force.decode([original_line])
    )
    tables.host_counts.add(count_hosts_by_minute(live_clicks_df), Batch("stream"))
    backfill_archive(create_archive_df(spark, {2024: []}), str(tmp_path))
    assert set(to_multiset(read_unpivoted_stats(tables).select("ts_ms"))) == {
        (MIDNIGHT * 1000,)
    }


def reference_typed_record(record):
    def matches_type(value, data_type):
        if data_type == "array<double>":
            numbers = (
                [item for item in value if item is not None]
                if type(value) is list
                else [""]
            )
            return all(
                type(item) in (int, float) and abs(item) < math.inf for item in numbers
            )
        if data_type == "string":
            return type(value) is str
        limit = 2**31 if data_type == "int" else 2**63
        return type(value) is int and -limit <= value < limit

    columns = [column.split() for column in SCHEMAS["redirect_log"].split(", ")[1:]]
    fields = [
        (record.get(name.replace("click_id", "_id")), data_type)
        for name, data_type in columns
    ]
    num_mismatches = sum(
        value is not None and not matches_type(value, data_type)
        for value, data_type in fields
    )
    return (
        *(
            value if matches_type(value, data_type) else None
            for value, data_type in fields
        ),
        num_mismatches,
    )


def test_history_load_matches_reference(spark, data_dir):
    assert to_multiset(archive.archive_history_load(spark, data_dir)) == to_multiset(
        (
            file["file_name"],
            line_number,
            file["archive_year"],
            *reference_typed_record(record),
        )
        for file in brute_force.archive(data_dir)
        for line_number, record in enumerate(
            map(brute_force.json_object, file["lines"]), 1
        )
        if record is not None
    )


def test_type_mismatch_does_not_affect_other_columns(spark, tmp_path):
    values = [
        "null",
        '"7"',
        "7",
        "-0",
        "7.0",
        "7e0",
        "true",
        "{}",
        '"[1]"',
        str(2**31),
        str(2**63),
    ]
    values += [
        "[]",
        "[ 1 , null, -2.5E+3 ]",
        "[1e999]",
        '["1"]',
        "[[1]]",
        "[true]",
        "[{}]",
    ]
    lines = [
        f'{{"{key}": {value}, "g": "x"}}'
        for key in ("t", "nk", "r", "ll")
        for value in values
    ]
    history_df = load_history(
        create_archive_df(spark, {2024: lines}), str(tmp_path)
    ).read()
    assert to_multiset(
        history_df.drop("file_name", "archive_year", "line_id")
    ) == to_multiset(
        (line_number, *reference_typed_record(json.loads(line)))
        for line_number, line in enumerate(lines, 1)
    )


def test_history_load_overwrites_by_year_and_feeds_downstream_queries(spark, tmp_path):
    load_history(
        create_archive_df(spark, {year: [click_json()] for year in (2021, 2022, 2023)}),
        str(tmp_path),
    )
    table = load_history(
        create_archive_df(spark, {2022: [click_json()] * 2, 2023: ["junk"]}),
        str(tmp_path),
    )
    assert to_multiset(table.read().select("archive_year")) == to_multiset(
        [(2021,), (2022,), (2022,)]
    )
    assert table.read().select("line_id").distinct().count() == 3
    assert to_multiset(
        counters.host_minute_counts(spark, str(tmp_path)).select("total")
    ) == {(3,): 2}
