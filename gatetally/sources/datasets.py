"""Input datasets: topics stored as tables, the login archive and the map's state lookup table.

Each is stored in the data directory as a ``NAME.parquet`` file or folder. Explicit schemas avoid
triggering a Spark job for schema inference when a table is opened.
"""

from pyspark.sql import DataFrame, SparkSession

from gatetally.sources.tables import create_local_df
from gatetally.sources.topics import FolderTopic

RAW_TOPIC = "login_messages"
CLEAN_TOPIC = "clean_messages"
STATS_TOPIC = "stats_messages"
ARCHIVE = "login_archive"
STATES = "map_states"
ERASURE_REQUESTS = "erasure_requests"
# The raw, clean and stats topics, captured over the same period.
TRACED_RAW = "traced_raw"
TRACED_CLEAN = "traced_clean"
TRACED_STATS = "traced_stats"

ARCHIVE_SCHEMA = (
    "msg_offset bigint, partition_no bigint, broker_time timestamp, user_id string, "
    "app_version string, device_type string, ip string, locale string, device_id string, "
    "login_epoch bigint"
)
STATES_SCHEMA = "state_code string, area string"
REQUESTS_SCHEMA = "request_id bigint, user_id string, requested_at timestamp"

# Postal codes of the 50 US states, in alphabetical order.
US_STATES = """
    AK AL AR AZ CA CO CT DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS
    MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY
""".split()


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the message envelopes of a stored topic."""
    return FolderTopic(table_path(data_dir, name)).read(spark)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw logins with the archive schema. Archiver restarts may have left duplicate rows."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(table_path(data_dir, ARCHIVE))


def read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the map's state lookup table from ``data_dir``."""
    return load_states(spark, table_path(data_dir, STATES))


def load_states(spark: SparkSession, location: str | None) -> DataFrame:
    """Load one row per ``state_code`` with its reporting ``area``; default to the 50 US states."""
    if location is None:
        rows = [{"state_code": code, "area": "all"} for code in US_STATES]
        return create_local_df(spark, rows, STATES_SCHEMA)
    return spark.read.schema(STATES_SCHEMA).parquet(location)
