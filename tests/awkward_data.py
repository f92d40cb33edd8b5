"""Small edge-case datasets with many ties and skewed values in most columns.

All records are synthetic, and the malformed ones are intentional.
"""

from __future__ import annotations

import gzip
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hoptally.operators.serving import DEFAULT_HOSTS
from tests.support import MIDNIGHT, click_json

TIMESTAMP = pa.timestamp("us", "UTC")
LEADERBOARD_TYPE = pa.map_(pa.string(), pa.int32())
INT_COLUMNS = ("nk", "mc", "shard", "archive_year", "dest_hosts", "countries")
TIME_COLUMNS = (
    "reviewed_at",
    "received_at",
    "read_at",
    "minute",
    "ts",
    "window_end",
    "asked_at",
)
COLUMN_TYPES = {
    **dict.fromkeys(INT_COLUMNS, pa.int32()),
    **dict.fromkeys(TIME_COLUMNS, TIMESTAMP),
    "day": pa.date32(),
    "inbound": LEADERBOARD_TYPE,
    "outbound": LEADERBOARD_TYPE,
}

EDGE_CASE_URLS = [
    "direct",
    "DIRECT",
    "",
    "no-scheme/path",
    "http://DIRECT/",
    "http://WWW.Site1.Example./",
    "http://10.0.0.1:80/",
    "http://[::1]/x",
    "http://site2.example/é x",
    "http://site2.example/%zz?utm_campaign=100%+sure",
    "http://site1.example/?a=1&utm_campaign=caf%C3%A9+sale&utm_source=%FF&utm_campaign=later",
    "http://site1.example/?utm_campaign=café%20sale&utm_source=%FF#x",
    "http://site1.example/?xutm_campaign=no&utm_campaign=%EF%BF%BD%2B?",
    "http://site1.example/?utm_campaign=&utm_campaign=second",
    "http://site1.example/#?utm_campaign=hidden",
]
EDGE_CASE_LINES = [
    "",
    " ",
    "null",
    "5",
    "[]",
    "{}",
    ' \t{ "_keepalive" : 1 }\r',
    '{"t":1,}',
    "{'t':1}",
    '{"t":NaN}',
    '{"a\\"b":[1],"\\u0074":true,"x":{"y":1,"y":2},"x":null}',
    click_json()[:-9],
    click_json() + " trailing",
    click_json() + click_json(),
    f"[{click_json()}]",
    click_json()[:-1] + ', "t": "late repeat"}',
    '{"t": "early repeat", ' + click_json()[1:],
    click_json(t=str(MIDNIGHT)),
    click_json(t=float(MIDNIGHT)),
    click_json(t=-1),
    click_json(t=10**30),
    click_json(t=0),
    click_json(t=2**32 - 1),
    click_json(r=5),
    click_json(u={"url": "x"}),
    click_json(nk=True),
    click_json(nk=2**31),
    click_json(c=None),
    click_json(c='say "hi" \\'),
    click_json(_id=7),
]
# The last two sort differently by UTF-8 bytes and by UTF-16 code units.
NON_ASCII = ["É", "\uff21", "\U0001f30d"]
SKIPPED_NAMES = [
    "redirect_data.gz",
    "REDIRECT_DATA1.gz",
    "redirect_data1.gz\n",
    "redirect_data1.gz.tmp",
    "xredirect_data1.gz",
]
EDGE_CASE_LANGUAGE_HEADERS = [
    None,
    "",
    "*",
    "en_US",
    "de;q=0",
    "fr;q=0.5, IT-ch;q=0.50",
    "es;q=1.,pt-BR",
    "x\n",
]
EDGE_CASE_USER_AGENTS = [
    None,
    "",
    "plain",
    "/1",
    "A/1 Mobile TABLET",
    "RoBOT/2 Mobile",
    "B/3 mobile",
]
EDGE_CASE_TIME_ZONES = [
    None,
    "",
    "UTC",
    "+01:00",
    "europe/paris",
    "No/Where",
    "Asia/Kathmandu",
    "Etc/GMT+5",
]
EDGE_CASE_COORDINATES = [
    None,
    [],
    [1.0],
    [0.0, 0.0],
    [None, 5.0],
    [91.0, 0.0],
    [-0.5, 180.0],
    [0.0, -10.0],
]


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.2
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_url(rng: random.Random, num_sites: int) -> str:
    site = 0 if rng.random() < 0.35 else rng.randrange(num_sites)
    return _maybe_edge_case(
        rng, f"http://www.site{site}.example/p{rng.randrange(14)}", EDGE_CASE_URLS
    )


def _generate_history(rng: random.Random) -> list[dict]:
    rows = []
    for line_id in rng.sample(range(-(2**40), 2**40), 1200):
        t = (
            MIDNIGHT
            + rng.choice([0, 0, 0, -86400, -8 * 86400])
            + rng.randrange(-400, 400)
        )
        click_id = f"id{rng.randrange(900)}"
        created_at = t - rng.choice([0, 86399, 86400, -5])
        rows.append(
            {
                "line_id": line_id,
                "click_id": _maybe_edge_case(rng, click_id, [None, "", "same"], 0.4),
                "t": _maybe_edge_case(
                    rng, t, [None, -1, 0, 2**32 - 1, 2**32, 2**63 - 1], 0.05
                ),
                "r": _maybe_edge_case(rng, _generate_url(rng, 25), [None], 0.02),
                "u": _maybe_edge_case(rng, _generate_url(rng, 12), [None], 0.02),
                "nk": _maybe_edge_case(rng, 1, [0, 0, 2, -1, None], 0.4),
                "c": _maybe_edge_case(
                    rng, "US", [None, "", "us", " US", *NON_ASCII], 0.4
                ),
                "h": rng.choice([None, "a", "A", "b"]),
                "g": rng.choice([None, "", "x", "x", "X", f"g{rng.randrange(90)}"]),
                "l": rng.choice([None, "", "desk", f"l{rng.randrange(90)}"]),
                "hh": "go.example",
                "hc": _maybe_edge_case(rng, created_at, [None, -1, 2**62], 0.5),
                "a": _maybe_edge_case(rng, "A/1", EDGE_CASE_USER_AGENTS, 0.6),
                "al": _maybe_edge_case(
                    rng, "en-US,en;q=0.9", EDGE_CASE_LANGUAGE_HEADERS, 0.6
                ),
                "tz": _maybe_edge_case(
                    rng, "America/Denver", EDGE_CASE_TIME_ZONES, 0.6
                ),
                "gr": "01",
                "cy": rng.choice([None, "Town"]),
                "mc": None,
                "ll": _maybe_edge_case(rng, [40.5, -75.5], EDGE_CASE_COORDINATES, 0.6),
            }
        )
    return rows


def _feeds(rng: random.Random) -> tuple[list[dict], list[dict]]:
    messages, lines = [], []
    ids = iter(rng.sample(range(2**40), 3000))
    for _ in range(450):
        t = MIDNIGHT + rng.choice([-1860, -601, -300, 0, 1, 60, 299])
        t += rng.choice([0, 0, 3, 4, 9])
        text = click_json(
            t=t,
            r=_generate_url(rng, 25),
            u=_generate_url(rng, 4) if t < MIDNIGHT + 60 else "http://surge.example/",
            nk=rng.choice([0, 1, 2]),
            c=rng.choice(["US", "us", "", "DE"]),
            _id=rng.choice(["", None, f"id{rng.randrange(50)}"]),
        )
        text = _maybe_edge_case(rng, text, EDGE_CASE_LINES, 0.3)
        lines.append({"line_id": next(ids), "read_at": t * 10**6, "line": text})
        for _ in range(rng.choice([0, 1, 1, 3])):
            messages.append(
                {
                    "message_id": next(ids),
                    "topic": rng.choice(["live", "live", "Live", "rawdata"]),
                    "shard": rng.randrange(2),
                    "msg_offset": rng.choice([0, 2**50]) + rng.randrange(-70, 70),
                    "received_at": t * 10**6
                    + 1000 * rng.choice([-1, 0, 7, 300_000, 300_001]),
                    "value": _maybe_edge_case(rng, text, [None], 0.02),
                }
            )
    return messages, lines


def _generate_archive() -> list[dict]:
    text = "\n".join(EDGE_CASE_LINES).encode()
    clicks = "\r\n".join(
        click_json(t=MIDNIGHT + 5000 * n, c="É") for n in range(6)
    ).encode()
    midpoint = len(clicks) // 2
    bodies = [
        gzip.compress(text),
        gzip.compress(text),
        gzip.compress(clicks[:midpoint])
        + gzip.compress(b"")
        + gzip.compress(clicks[midpoint:] + b"\r\n"),
        gzip.compress(b'{"a" : "\xff b"}\n\n\r\r\nlone\rreturn\nlast\r'),
        gzip.compress(b""),
        gzip.compress(b"\n"),
        gzip.compress(clicks)[:-3],
        gzip.compress(clicks) + b"junk",
        clicks,
        b"",
        None,
    ]
    names = [f"redirect_data2022-01-{index}.gz" for index in range(len(bodies))]
    for skipped_name in SKIPPED_NAMES:
        names.append(skipped_name)
        bodies.append(gzip.compress(clicks))
    return [
        {"file_name": name, "archive_year": 2020 + index // 3, "body": body}
        for index, (name, body) in enumerate(zip(names, bodies))
    ]


def _with_retries(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _generate_counter_writes(rng: random.Random) -> list[dict]:
    rows = []
    for batch_id in range(300):
        minute = (
            MIDNIGHT // 60 + rng.choice([0, 0, -1440, -2880]) + rng.randrange(-35, 5)
        )
        rows.append(
            {
                "batch_id": batch_id,
                "day": minute // 1440,
                "minute": minute * 60 * 10**6,
                "hostname": rng.choice([*DEFAULT_HOSTS, "site0.example", "", ' é"/']),
                "total": rng.choice([0, 1, 2**40]),
                "first_visits": rng.randrange(2),
            }
        )
    return _with_retries(rng, rows)


def _generate_snapshot_writes(rng: random.Random, generate_values) -> list[dict]:
    rows = []
    for write_id in rng.sample(range(2**40), 70):
        ts_ms = MIDNIGHT * 1000 + 4000 * rng.randrange(-12, 12) + rng.choice([-1, 0])
        window_end = ts_ms // 4000 * 4000 + 4000 * rng.randrange(3)
        key = {
            "day": ts_ms // 86_400_000,
            "ts": ts_ms * 1000,
            "window_end": window_end * 1000,
        }
        rows.append({"write_id": write_id, **key, **generate_values()})
    return _with_retries(rng, rows)


def _generate_api_calls(rng: random.Random) -> list[dict]:
    host_lists = [
        None,
        "",
        "site0.example,site0.example,",
        f" {DEFAULT_HOSTS[0]},{DEFAULT_HOSTS[1]}",
    ]
    spans = [
        None,
        "",
        "0",
        "-5",
        "+8",
        "064",
        "1",
        "7.5",
        "9\n",
        "3000",
        "999999999",
        "1234567890",
    ]
    routes = ["/stats/counts", "/stats/topk", "/stats/general", "/stats/TOPK"]
    timestamps = [(MIDNIGHT + 4 * step) * 10**6 for step in range(-15, 16)]
    return [
        {
            "call_id": call_id,
            "asked_at": rng.choice(timestamps) + rng.choice([0, 1000]),
            "route": rng.choice(routes),
            "hostnames": rng.choice(host_lists),
            "n": rng.choice(spans),
        }
        for call_id in rng.sample(range(-1000, 1000), 300)
    ]


def write_edge_case_datasets(output_dir: Path, seed: int = 0) -> None:
    """Write each edge-case dataset to ``output_dir`` as a Parquet file."""
    rng = random.Random(seed)

    def generate_leaderboard():
        hosts = rng.sample(["a", "B", 'q"/\\', *NON_ASCII], rng.randrange(7))
        entries = [(host, rng.choice([None, 1, 1, 2**31 - 1])) for host in hosts]
        return _maybe_edge_case(rng, entries, [None])

    def generate_counts():
        return {
            name: rng.choice([None, 0, 5, 9]) for name in ("dest_hosts", "countries")
        }

    messages, lines = _feeds(rng)
    datasets = {
        "redirect_log": _generate_history(rng),
        "feed_messages": messages,
        "live_lines": lines,
        "archive_files": _generate_archive(),
        "counter_writes": _generate_counter_writes(rng),
        "topk_writes": _generate_snapshot_writes(
            rng,
            lambda: {
                "inbound": generate_leaderboard(),
                "outbound": generate_leaderboard(),
            },
        ),
        "gen_stats_writes": _generate_snapshot_writes(rng, generate_counts),
        "api_calls": _generate_api_calls(rng),
    }
    datasets["visitor_log"] = datasets["redirect_log"]
    datasets["click_reviews"] = [
        {
            "review_id": review_id,
            "line_id": record["line_id"],
            "reviewed_at": 0,
            "automated": rng.choice([None, False, True]),
        }
        for review_id, record in enumerate(rng.choices(datasets["visitor_log"], k=300))
    ]
    for name, rows in datasets.items():
        columns = {
            k: pa.array([row[k] for row in rows], COLUMN_TYPES.get(k)) for k in rows[0]
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
