"""Clean logins and normalise them to a common schema across sources.

A *login* is a cleaned row with a valid ``login_time``. It keeps its message's position and
``broker_time``, which break ties and distinguish duplicate rows from retries.
"""

from collections.abc import Callable, Sequence
from operator import ge, le

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally import schemas
from gatetally.functions.fields import locale_or_unknown, normal_device_type
from gatetally.functions.times import (
    SECOND,
    duration_micros,
    from_epoch_seconds,
    timestamp_literal,
    is_valid_epoch_seconds,
    micros_between,
    utc_date,
)
from gatetally.operators.codec import with_payload
from gatetally.operators.joins import broadcast_if_small
from gatetally.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS

TEXT_FIELDS = ("user_id", "app_version", "device_type", "ip", "locale", "device_id")
LOGIN_ORDER = ("login_time", *POSITION_COLUMNS)

_CLEANING_RULES = {
    "timestamp": from_epoch_seconds,
    "locale": locale_or_unknown,
    "device_type": normal_device_type,
}


def apply_cleaning_rules(raw: DataFrame) -> DataFrame:
    """Apply the cleaning rules to the raw fields that are present. No rows are dropped."""
    present_columns = [name for name in _CLEANING_RULES if name in raw.columns]
    return raw.withColumns(
        {name: _CLEANING_RULES[name](F.col(name)) for name in present_columns}
    )


def clean_archive(archive: DataFrame) -> DataFrame:
    """Apply the stream's cleaning rules to all archive rows; invalid timestamps become null."""
    return apply_cleaning_rules(archive.withColumnRenamed("login_epoch", "timestamp"))


def logins_from_archive(archive: DataFrame) -> DataFrame:
    """Return the archive's logins, including duplicates; see :func:`deduplicate_messages`."""
    valid_rows = archive.filter(is_valid_epoch_seconds(F.col("login_epoch")))
    return clean_archive(valid_rows).withColumnRenamed("timestamp", "login_time")


def logins_from_raw(
    messages: DataFrame,
    fields: Sequence[str] = TEXT_FIELDS,
    keep: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Parse and clean logins from raw topic messages, selecting the given text fields."""
    return _filter_timestamped(
        apply_cleaning_rules(
            _select_payload_fields(messages, schemas.RAW_LOGIN, fields, keep)
        )
    )


def logins_from_clean(
    messages: DataFrame,
    fields: Sequence[str] = TEXT_FIELDS,
    schema_location: str = schemas.CLEAN_LOGIN,
    keep: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Parse logins from clean topic messages, selecting the given text fields unchanged."""
    return _filter_timestamped(
        _select_payload_fields(messages, schema_location, fields, keep)
    )


def read_login_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read the login archive, stored either as typed rows or as a copy of the raw topic."""
    archive = spark.read.parquet(location)
    return (
        to_archive_rows(archive)
        if "msg_value" in archive.columns
        else archive.drop("arrival_date")
    )


def filter_by_login_time(
    archive: DataFrame, start_micros: int | None, end_micros: int | None = None
) -> DataFrame:
    """Filter the archive by login time, using optional inclusive bounds in epoch microseconds.

    The predicates are pushed down for a typed archive, and prune partitions if it is partitioned
    by login date.
    """
    for compare, bound in ((ge, start_micros), (le, end_micros)):
        if bound is not None:
            archive = archive.filter(compare(F.col("login_epoch"), bound // SECOND))
            if "login_date" in archive.columns:
                archive = archive.filter(
                    compare(F.col("login_date"), utc_date(timestamp_literal(bound)))
                )
    return archive.drop("login_date")


def to_archive_rows(raw_messages: DataFrame) -> DataFrame:
    """Parse raw messages into typed rows using the declared schema, without cleaning them."""
    raw = _select_payload_fields(
        raw_messages, schemas.RAW_LOGIN, TEXT_FIELDS, ARRIVAL_ORDER
    )
    return raw.withColumnRenamed("timestamp", "login_epoch")


def deduplicate_messages(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the message position and ``columns``, then deduplicate.

    Retries at other offsets are kept. Projecting first keeps the shuffle narrow, and duplicates
    are combined map-side. Distinct counts, minima and maxima are unaffected by duplicates and can
    skip this step.
    """
    return df.select(*POSITION_COLUMNS, *columns).distinct()


def filter_has_user(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``user_id``."""
    return df.filter(F.col("user_id").isNotNull())


def filter_by_states(df: DataFrame, states: DataFrame) -> DataFrame:
    """Keep rows whose ``locale`` exactly matches a state code in ``states``."""
    state_codes = broadcast_if_small(states.select("state_code"))
    return df.join(state_codes, F.col("locale") == F.col("state_code"), "left_semi")


def with_on_map(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``on_map``: whether ``locale`` exactly matches a state code in ``states``."""
    return make_on_map_transform(states)(df)


def make_on_map_transform(states: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a :func:`with_on_map` transform to reuse across batches, counting ``states`` once."""
    state_codes = broadcast_if_small(states.select("state_code"))

    def add_on_map(df: DataFrame) -> DataFrame:
        joined = df.join(state_codes, F.col("locale") == F.col("state_code"), "left")
        return joined.withColumn("on_map", F.col("state_code").isNotNull()).drop(
            "state_code"
        )

    return add_on_map


def is_future_dated(event_time: Column, allowed_lead: str) -> Column:
    """Check whether ``event_time`` is more than ``allowed_lead`` after arrival; never null."""
    lead_micros = micros_between(F.col("broker_time"), event_time)
    return F.coalesce(lead_micros > duration_micros(allowed_lead), F.lit(False))


def _select_payload_fields(
    messages: DataFrame,
    schema_location: str,
    fields: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    schema = schemas.load_schema(schema_location, [*fields, "timestamp"])
    return with_payload(messages, schema).select(*keep, "payload.*")


def _filter_timestamped(df: DataFrame) -> DataFrame:
    return df.filter(F.col("timestamp").isNotNull()).withColumnRenamed(
        "timestamp", "login_time"
    )
