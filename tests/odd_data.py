"""Generate a small edge-case dataset. All IDs, addresses and corrupted values are synthetic.

Timestamps are coarse-grained so that ties and exact boundaries (a window end, a five-minute gap,
an age of one week) are common. The data is skewed: one account has about a third of the rows.
"""

import json
import random
from pathlib import Path

from gatetally.functions.times import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from gatetally.operators.stats_feed import COUNT_COLUMNS
from gatetally.sources import datasets
from gatetally.sources.topics import ENVELOPE_SCHEMA
from tests.support import (
    START,
    TOPICS,
    archived_login,
    to_iso_timestamp,
    message,
    to_epoch_micros,
    write_rows,
)

STATES = {"CA": "west", "NV": "west", "NY": "east", "TX": "south", "WY": "west"}

EDGE_CASE_USERS = ["", "é", "\U0001f600", "\uff21", "d1", None]
USERS = ["guest"] * 20 + [f"u{n}" for n in range(30)] + EDGE_CASE_USERS
DEVICES = ["000"] * 5 + [f"d{n}" for n in range(25)] + ["", "u1", None, None]
LOCALES = ["CA"] * 8 + [
    "NY",
    "NY",
    "TX",
    "NV",
    "DC",
    "ca",
    "",
    " TX",
    "UNK",
    "Québec",
    None,
    None,
]
VERSIONS = ["1.0.0"] * 6 + ["1.1.0"] * 3 + ["1.0.0\n", "1.1", "١.٢.٣", "", None]
EDGE_CASE_DEVICE_TYPES = ["\tiOS\n", 'a"\\\x01', "  ", "É", None]
DEVICE_TYPES = ["android"] * 4 + [" iOS ", "WEB", "Smart TV"] + EDGE_CASE_DEVICE_TYPES
IP_ADDRESSES = ["192.0.2.1"] * 5 + ["198.51.100.7", "2001:DB8::1", "", "unknown", None]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"42",
    b"[{}]",
    b"\xff\x01",
    b"ping",
    b'{"user_id":"u1","lo',
]

# Seconds from ``START`` to 2025-11-03, the date at which the plans split the archive.
_SPLIT_OFFSET_SECONDS = 672 * 86_400


def write_edge_case_folder(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {
        datasets.RAW_TOPIC: _generate_raw_messages(rng),
        datasets.CLEAN_TOPIC: _generate_clean_messages(rng),
        datasets.STATS_TOPIC: _generate_stats_messages(rng),
        datasets.ARCHIVE: _generate_archive_rows(rng),
        datasets.ERASURE_REQUESTS: _generate_erasure_requests(),
        **_generate_traced_topics(rng),
    }
    return write_folder(folder, **tables)


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables and the states lookup to ``folder``; other tables are written empty."""
    states = [{"state_code": code, "area": area} for code, area in STATES.items()]
    write_rows(folder / f"{datasets.STATES}.parquet", states, datasets.STATES_SCHEMA)
    for name in TOPICS:
        write_rows(folder / f"{name}.parquet", tables.get(name, []), ENVELOPE_SCHEMA)
    for name, schema in (
        (datasets.ARCHIVE, datasets.ARCHIVE_SCHEMA),
        (datasets.ERASURE_REQUESTS, datasets.REQUESTS_SCHEMA),
    ):
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def _generate_login_fields(rng: random.Random) -> dict:
    return {
        "user_id": rng.choice(USERS),
        "app_version": rng.choice(VERSIONS),
        "device_type": rng.choice(DEVICE_TYPES),
        "ip": rng.choice(IP_ADDRESSES),
        "locale": rng.choice(LOCALES),
        "device_id": rng.choice(DEVICES),
    }


def _generate_arrival_times(rng: random.Random, count: int) -> list[int]:
    """Generate arrival times around midnight, excluding one ten-minute interval from sampling."""
    candidate_times = [
        second for second in range(-900, 1500, 5) if not 0 <= second < 600
    ]
    return [rng.choice(candidate_times) for _ in range(count)] + [-900, 300, 1500]


def _generate_delay(rng: random.Random) -> int:
    return rng.choice([0, 0, 0, 5, 10, 60, 70, 80, 90, 300, 700, 86_400, -5])


def _with_dirty_messages(rng: random.Random, messages: list[dict]) -> list[dict]:
    retries = [
        message(original["msg_value"], rng.choice([-600, 900]), partition=3)
        for original in rng.sample(messages, 20)
    ]
    malformed = [
        message(value, rng.choice([-890, 5, 1490]))
        for value in [*MALFORMED_PAYLOADS, b"{}"]
    ]
    all_messages = messages + retries + malformed
    rng.shuffle(all_messages)
    return all_messages


def _generate_raw_messages(rng: random.Random) -> list[dict]:
    edge_case_times = [
        *(None, "1704067200", 1704067200.5, 1.7e9, True, [1], 10**25, -(2**63)),
        *(
            0,
            -1,
            START * 1000,
            START * 1_000_000,
            MIN_EPOCH_SECONDS - 1,
            MAX_EPOCH_SECONDS + 1,
        ),
    ]
    clients = [
        None,
        {},
        {"os_major": 14, "screen": {"width": 1}, "features": [], "experiments": {}},
        {
            "screen": None,
            "features": ["a", None, "a"],
            "experiments": {"x": "on", "y": None},
        },
    ]
    extra_fields = [
        {"user_id": 7},
        {"locale": True},
        {"USER_ID": "x"},
        {"key": "k"},
        {"é.": 1.0},
    ]
    extra_fields += [
        {"attempt": 2, "remember_me": False},
        {"attempt": "2", "remember_me": 1},
    ]
    overrides = (
        [{"timestamp": t} for t in edge_case_times]
        + [{"client": c} for c in clients]
        + extra_fields
    )
    messages = []
    for i, arrival in enumerate(_generate_arrival_times(rng, 400)):
        event_time = arrival - rng.choice(
            [_generate_delay(rng)] * 9 + [-60, -65, -1000]
        )
        value = _generate_login_fields(rng) | {"timestamp": START + event_time}
        value |= overrides[i] if i < len(overrides) else {}
        messages.append(message(value, arrival, rng.choice(USERS), rng.randrange(3)))
    return _with_dirty_messages(rng, messages)


def _generate_clean_messages(rng: random.Random) -> list[dict]:
    edge_case_times = [
        *(
            None,
            START,
            "2024",
            "10:00:00",
            "2024-02-30T00:00:00Z",
            "+55969-01-01T00:00:00.000Z",
        ),
        *(
            "1969-12-31T23:59:59.000Z",
            "1970-01-01T00:00:00.000Z",
            "1500-03-01T00:00:00.000Z",
        ),
        *("2023-12-31T18:55:00.000-05:00", "2023-12-31T23:55:00", "2023-12-31T23:55Z"),
    ]
    messages = []
    for i, arrival in enumerate(_generate_arrival_times(rng, 600)):
        event_time = (
            arrival - _generate_delay(rng) + rng.choice([0, 0, 0, 0, 0.001, -0.001])
        )
        value = _generate_login_fields(rng) | {
            "timestamp": to_iso_timestamp(event_time)
        }
        value |= {"timestamp": edge_case_times[i]} if i < len(edge_case_times) else {}
        messages.append(message(value, arrival, partition=rng.randrange(3)))
    for i in range(12):
        value = {
            "user_id": f"tried{i}",
            "ip": "203.0.113.9",
            "timestamp": to_iso_timestamp(i - 500),
        }
        messages.append(message(value, -480))
    pre_epoch_login = {
        "user_id": "u1",
        "locale": "CA",
        "timestamp": "1969-12-31T23:59:00.000Z",
    }
    return _with_dirty_messages(rng, [*messages, message(pre_epoch_login, -900)])


def _generate_stats_messages(rng: random.Random) -> list[dict]:
    counts = [0, 1, 2, 2, 3, 3, 4, 9, 10, 40, -1, None, "5", 2.0]
    messages = []
    for _ in range(500):
        start = rng.choice([-3600, 0, 40 * 86_400]) + 10 * rng.randrange(-25, 25)
        start += rng.choice([0] * 15 + [3])
        window = {
            "start": to_iso_timestamp(start),
            "end": to_iso_timestamp(start + rng.choice([30] * 15 + [60])),
        }
        invalid_windows = [
            None,
            "soon",
            {"start": to_iso_timestamp(start)},
            window | {"end": "later"},
        ]
        key = rng.choice([5, 5, -7, 2**31, "5", None])
        value = {
            "window": rng.choice([window] * 60 + invalid_windows),
            "locale": rng.choice(LOCALES),
            "unique_users": rng.choice(counts),
            "distinct_devices": rng.choice(counts),
            "key": key,
        }
        arrival = start + rng.choice([90, 90, 90.0005, 89.999, 5000])
        envelope_key = rng.choice([json.dumps(key)] * 3 + ["05", None])
        messages.append(message(value, arrival, envelope_key, rng.randrange(3)))
    return _with_dirty_messages(rng, messages)


def _generate_traced_topics(rng: random.Random) -> dict[str, list[dict]]:
    """Generate a raw topic and downstream clean and stats topics with injected faults."""
    raw, clean, stats = [], [], []
    for _ in range(500):
        arrival = 5 * rng.randrange(-60, 60)
        event_time = arrival - rng.choice([0, 0, 5, 90])
        fields = _generate_login_fields(rng) | {"device_type": "web"}
        for retry_delay in rng.choice([[0]] * 8 + [[0, 0], [0, 5, 65]]):
            raw.append(
                message(
                    fields | {"timestamp": START + event_time}, arrival + retry_delay
                )
            )
        cleaned = fields | {
            "locale": fields["locale"] or "UNK",
            "timestamp": to_iso_timestamp(event_time),
        }
        for _ in range(rng.choice([1] * 8 + [0, 2])):
            latency = rng.choice([0, 0.0015, 1, 5, 60, 60.001, -1])
            clean.append(message(cleaned, arrival + latency))
    for _ in range(150):
        start = 10 * rng.randrange(-32, 25) + rng.choice([0] * 15 + [3])
        counts = {name: rng.choice([0, 6, 9, 14, "9", None]) for name in COUNT_COLUMNS}
        value = {
            "window": {"start": to_iso_timestamp(start)},
            "locale": rng.choice(LOCALES),
        } | counts
        stats.append(message(value, start + rng.choice([20, 90, 90, 500])))
    topics = {
        datasets.TRACED_RAW: raw,
        datasets.TRACED_CLEAN: clean,
        datasets.TRACED_STATS: stats,
    }
    return {
        name: messages + [message(value, 0) for value in MALFORMED_PAYLOADS]
        for name, messages in topics.items()
    }


def _generate_erasure_requests() -> list[dict]:
    user_ids = ["u1", "u1", "u2", "U3", " u4", "", "é", "7", "x", "never seen", None]
    return [
        {"request_id": i, "user_id": user_id, "requested_at": to_epoch_micros(-i // 3)}
        for i, user_id in enumerate(user_ids)
    ]


def _generate_archive_rows(rng: random.Random) -> list[dict]:
    edge_case_epochs = [
        None,
        0,
        -1,
        -(2**63),
        START * 1000,
        MIN_EPOCH_SECONDS,
        MAX_EPOCH_SECONDS,
    ]
    rows = []
    for i in range(1200):
        day = rng.choice(
            [-60, -35, -28, -27, -22, -21, -14, -13, -8, -7, -6, -2, -1, 0, 1, 6]
        )
        arrival = (
            _SPLIT_OFFSET_SECONDS
            + day * 86_400
            + rng.choice([0, 0, 5, 25, 59, 60, 3600, 86_395])
        )
        delay = rng.choice([0] * 6 + [60, 61, 86_400, 86_401, 20 * 86_400, -60, -61])
        row = archived_login(
            None, arrival - delay, arrival + rng.choice([0, 0, 0.0005])
        )
        row |= _generate_login_fields(rng) | {"partition_no": rng.choice([0, 0, 0, 1])}
        row |= {"login_epoch": edge_case_epochs[i % 7]} if i < 21 else {}
        rows.append(row)
    burst_logins = [
        archived_login(
            f"c{n}", _SPLIT_OFFSET_SECONDS, device_id="burst", ip="203.0.113.9"
        )
        for n in range(-9, 1)
    ]
    chained_logins = [
        archived_login(
            f"c{n // 2 + n % 2}", _SPLIT_OFFSET_SECONDS, device_id=f"link{n // 2}"
        )
        for n in range(8)
    ]
    isolated_logins = [
        archived_login(f"alone{n}", _SPLIT_OFFSET_SECONDS, device_id=f"own{n}")
        for n in range(3)
    ]
    rows += (
        burst_logins
        + chained_logins
        + isolated_logins
        + rng.sample(rows, 40)
        + [rows[50]] * 100
    )
    rng.shuffle(rows)
    return rows
