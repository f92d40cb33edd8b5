"""Brute-force reference implementations for Spark job logic that SQL cannot express."""

from __future__ import annotations

import gzip
import json
import re
import zlib
from collections import Counter, defaultdict
from datetime import date, timedelta
from typing import NamedTuple

import duckdb
import pyarrow.parquet as pq

from hoptally.plans.inputs import host_sql
from tests.support import assert_estimates_are_close, collect_records


class Click(NamedTuple):
    ts_ms: int
    source_host: str
    dest_host: str
    first_visit: int
    country_code: str


CLICK_SCHEMA = "ts_ms bigint, source_host string, dest_host string, first_visit int, country_code string"


def epoch_ms_to_date(ms: int) -> date:
    return date(1970, 1, 1) + timedelta(milliseconds=ms)


def json_object(text: str | None) -> dict | None:
    """Parse the text as strict JSON, returning None unless it is a valid object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        # Python rejects very long integers. Truncated, they still overflow every column type.
        value = json.loads(
            text,
            parse_constant=reject_constant,
            parse_int=lambda digits: int(digits[:400]),
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def click_record(text: str | None) -> dict | None:
    """Parse a click record, returning None if a required field is missing or invalid."""
    record = json_object(text) or {}
    if [type(record.get(key)) for key in ("t", "nk", "r", "u", "c")] != [
        int,
        int,
        str,
        str,
        str,
    ]:
        return None
    return (
        record
        if 0 <= record["t"] < 2**32 and -(2**31) <= record["nk"] < 2**31
        else None
    )


def decode(texts) -> list[Click]:
    records = [record for record in map(click_record, texts) if record]
    urls = [record[key] for record in records for key in "ru"]
    query = f"SELECT url, {host_sql('url')} FROM (SELECT DISTINCT unnest($1::VARCHAR[]) AS url)"
    host_by_url = dict(duckdb.execute(query, [urls]).fetchall())
    return [
        Click(
            r["t"] * 1000,
            host_by_url[r["r"]],
            host_by_url[r["u"]],
            int(r["nk"] != 1),
            r["c"],
        )
        for r in records
    ]


def archive(data_dir: str) -> list[dict]:
    """Read the archive files, adding the load ``status`` and decompressed ``lines`` to each."""
    files = pq.read_table(f"{data_dir}/archive_files.parquet").to_pylist()
    for file in files:
        file.update(status="skipped", lines=[])
        if re.fullmatch(r"redirect_data[0-9-]+\.gz", file["file_name"]):
            try:
                text = gzip.decompress(file["body"] or b"none").decode(
                    "utf-8", "replace"
                )
            except (OSError, EOFError, zlib.error):
                file["status"] = "damaged"
                continue
            *terminated_lines, remainder = re.split("\r?\n", text)
            file.update(
                status="loaded", lines=terminated_lines + [remainder] * bool(remainder)
            )
    return files


def group_clicks_by_window(
    clicks: list[Click], length_ms=300_000, slide_ms=4000
) -> dict[int, list[Click]]:
    """Return the clicks in each non-empty sliding window, keyed by window end time."""
    windows = defaultdict(list)
    for click in clicks:
        first_end = click.ts_ms // slide_ms * slide_ms + slide_ms
        for end in range(first_end, click.ts_ms + length_ms + 1, slide_ms):
            windows[end].append(click)
    return windows


def leaders(hosts: list[str], percent: int = 1, k: int = 10) -> list[tuple[str, int]]:
    heavy_hitters = [
        entry
        for entry in Counter(hosts).items()
        if entry[1] * 100 >= percent * len(hosts)
    ]
    return sorted(heavy_hitters, key=lambda entry: (-entry[1], entry[0].encode()))[:k]


def compute_expected_snapshots(
    clicks: list[Click], length_ms=300_000, slide_ms=4000, **ranking_options
) -> dict[int, dict]:
    """Return window snapshots keyed by latest click time, keeping the last window per key."""
    windows = group_clicks_by_window(clicks, length_ms, slide_ms)
    latest_window_ends = {
        max(click.ts_ms for click in windows[end]): end for end in sorted(windows)
    }
    return {
        ts_ms: {
            "window_end_ms": end,
            "inbound": leaders(
                [click.source_host for click in windows[end]], **ranking_options
            ),
            "outbound": leaders(
                [click.dest_host for click in windows[end]], **ranking_options
            ),
            "dest_hosts": len({click.dest_host for click in windows[end]}),
            "countries": len({click.country_code for click in windows[end]}),
        }
        for ts_ms, end in latest_window_ends.items()
    }


def assert_stats_match_clicks(stats_df, clicks: list[Click]) -> None:
    """Check the three statistics tables, in long format, against their source clicks."""
    expected_counts = Counter()
    expected_cardinalities = {}
    for click in clicks:
        for host in (click.source_host, click.dest_host):
            expected_counts["total", click.ts_ms // 60_000 * 60_000, host] += 1
            expected_counts[
                "first_visits", click.ts_ms // 60_000 * 60_000, host
            ] += click.first_visit
    for ts_ms, snapshot in compute_expected_snapshots(clicks).items():
        for stat in ("inbound", "outbound"):
            expected_counts.update(
                {(stat, ts_ms, host): count for host, count in snapshot[stat]}
            )
        for stat in ("dest_hosts", "countries"):
            expected_cardinalities[stat, ts_ms, ""] = snapshot[stat]

    rows = collect_records(stats_df)
    actual = {
        (row["stat"], row["ts_ms"], row["hostname"]): row["value"] for row in rows
    }
    assert len(actual) == len(rows)
    assert all(row["day"] == epoch_ms_to_date(row["ts_ms"]) for row in rows)
    assert_estimates_are_close(
        (actual.pop(key), expected) for key, expected in expected_cardinalities.items()
    )
    assert actual == dict(expected_counts)
