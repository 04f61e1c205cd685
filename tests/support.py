"""Helpers to build test inputs and collect results. All accounts, devices and IPs are synthetic."""

import json
import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gatetally import schemas
from gatetally.sources import datasets
from gatetally.sources.tables import create_local_df
from gatetally.sources.topics import ENVELOPE_SCHEMA

# 2024-01-01T00:00:00Z, a Monday. Tests express times as offsets in seconds from this timestamp.
START = 1_704_067_200

TOPICS = (
    datasets.RAW_TOPIC,
    datasets.CLEAN_TOPIC,
    datasets.STATS_TOPIC,
    datasets.TRACED_RAW,
    datasets.TRACED_CLEAN,
    datasets.TRACED_STATS,
)
TABLES = (*TOPICS, datasets.ARCHIVE, datasets.STATES, datasets.ERASURE_REQUESTS)

WINDOW_SETTINGS = {
    "schema_location": schemas.CLEAN_LOGIN,
    "window_duration": "30 seconds",
    "slide_duration": "10 seconds",
    "watermark_duration": "1 minute",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_offsets = count()


def get_sample_folder(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def to_epoch_micros(seconds: float) -> int:
    return START * 1_000_000 + round(seconds * 1_000_000)


def to_relative_seconds(epoch_micros: int) -> float:
    return (epoch_micros - to_epoch_micros(0)) / 1_000_000


def to_iso_timestamp(seconds: float) -> str:
    timestamp = datetime.fromtimestamp(START, UTC) + timedelta(seconds=seconds)
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def message(
    value, arrival: float = 0, key: str | None = None, partition: int = 0
) -> dict:
    """Build a message envelope with the next offset. ``value`` is a dict, str, bytes or None."""
    value = json.dumps(value) if isinstance(value, dict) else value
    return {
        "topic": "test",
        "partition_no": partition,
        "msg_offset": next(_offsets),
        "broker_time": to_epoch_micros(arrival),
        "msg_key": None if key is None else key.encode(),
        "msg_value": value.encode() if isinstance(value, str) else value,
    }


def raw_login(user, event_time: int, arrival: float | None = None, **fields) -> dict:
    value = {
        "user_id": user,
        "locale": "CA",
        "device_id": "d",
        "timestamp": START + event_time,
    }
    return message(value | fields, event_time if arrival is None else arrival, key=user)


def clean_login(
    user, event_time: float, arrival: float | None = None, **fields
) -> dict:
    value = {
        "user_id": user,
        "locale": "CA",
        "device_id": "d",
        "timestamp": to_iso_timestamp(event_time),
    }
    return message(value | fields, event_time if arrival is None else arrival, key=user)


def stats_record(
    start: float, unique_users, locale="CA", arrival: float | None = None
) -> dict:
    window = {"start": to_iso_timestamp(start), "end": to_iso_timestamp(start + 30)}
    value = {
        "window": window,
        "locale": locale,
        "unique_users": unique_users,
        "distinct_devices": 1,
    }
    return message(value, start + 90 if arrival is None else arrival)


def archived_login(
    user, event_time: int, arrival: float | None = None, **fields
) -> dict:
    return {
        "msg_offset": next(_offsets),
        "partition_no": 0,
        "broker_time": to_epoch_micros(event_time if arrival is None else arrival),
        "user_id": user,
        "locale": "CA",
        "device_id": "d",
        "login_epoch": START + event_time,
    } | fields


def write_rows(path: Path, rows: list[dict], schema: str) -> str:
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), temp_path)
    temp_path.rename(path)
    return str(path)


def make_envelopes_df(spark, *messages: dict):
    return create_local_df(spark, list(messages), ENVELOPE_SCHEMA)


def make_archive_df(spark, rows: list[dict]):
    return create_local_df(spark, rows, datasets.ARCHIVE_SCHEMA)


def records(result) -> list[dict]:
    """Collect a DataFrame or Arrow table as a list of dicts.

    Timestamps are converted to epoch microseconds and dates to epoch days.
    """
    table = result if isinstance(result, pa.Table) else result.toArrow()

    def cast_temporal_to_int(column):
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64())
        return column.cast(pa.int32()) if pa.types.is_date(column.type) else column

    return pa.table(
        {name: cast_temporal_to_int(table[name]) for name in table.column_names}
    ).to_pylist()


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted tuples, with timestamps as seconds since ``START``."""
    timestamp_columns = {name for name, dtype in df.dtypes if dtype == "timestamp"}

    def get_value(row, name):
        return (
            to_relative_seconds(row[name])
            if name in timestamp_columns and row[name] is not None
            else row[name]
        )

    rows = [
        tuple(get_value(row, name) for name in columns)
        for row in records(df.select(*columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_multiset(rows: list[dict]) -> Counter:
    """Convert rows to a multiset, rounding floats to nine significant digits."""

    def normalise(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return repr(value) if isinstance(value, list | dict) else value

    return Counter(
        tuple((name, normalise(v)) for name, v in row.items()) for row in rows
    )


def query_duckdb(folder: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(datasets.table_path(folder, name)).create_view(name)
        return records(pa.table(connection.sql(query)))


class Workspace:
    """A test directory for topics, an archive and outputs, with helpers to run jobs against it."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.broker = self.path("topics")
        self._files = count()

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def send(self, *messages: dict, topic: str = "in") -> None:
        file = Path(self.broker, topic, f"{next(self._files):04d}.parquet")
        write_rows(file, list(messages), ENVELOPE_SCHEMA)

    def archive(self, *rows: dict) -> str:
        file = self.folder / "archive" / f"{next(self._files):04d}.parquet"
        write_rows(file, list(rows), datasets.ARCHIVE_SCHEMA)
        return self.path("archive")

    def job(self, job_class, **settings):
        defaults = {
            "bootstrap_server": self.broker,
            "topic_in": "in",
            "checkpoint_location": self.path(f"checkpoints/{job_class.__name__}"),
            "state_partitions": 2,
        }
        return job_class(**defaults | settings)

    def feed(self, job, *messages: dict):
        """Send ``messages``, then run ``job`` from its checkpoint until they are processed."""
        self.send(*messages)
        return job.run_once(self.spark)

    def crash_and_resume(self, job):
        """Simulate a crash between the last batch's write and its commit, then restart ``job``."""
        commits_dir = Path(job.checkpoint_location, "commits")
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        return job.run_once(self.spark)
