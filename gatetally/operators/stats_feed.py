"""Prepare window statistics for the stats topic and parse its messages back into records.

A *record* is a message whose value is a JSON object. Delivery is at least once and a window may
be republished with different counts, so consumers choose between all records and the latest one
for each window and locale.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally import schemas
from gatetally.functions.fields import locale_or_unknown, stats_key
from gatetally.functions.measures import zero_if_null
from gatetally.functions.times import micros_between, utc_date
from gatetally.operators.codec import with_payload
from gatetally.operators.windows import DEVICES, USERS, WindowConfig
from gatetally.sources.topics import ARRIVAL_ORDER

GROUP_KEYS = ("window_start", "window_end", "locale")
COUNT_COLUMNS = (USERS, DEVICES)


def with_message_key(stats: DataFrame) -> DataFrame:
    """Add the message ``key``, derived from the window and locale."""
    return stats.withColumn("key", stats_key(F.col("window"), F.col("locale")))


def parse_stats_records(
    messages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``messages`` into flattened records, optionally limited to ``fields``.

    A missing locale is ``UNK``, a missing or mistyped count is 0, and an unparseable bound is null.
    """
    parsed = with_record_fields(messages.select(*ARRIVAL_ORDER, "msg_value"), fields)
    return parsed.filter("is_record").drop("msg_value", "is_record")


def with_record_fields(
    messages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Add ``is_record`` and the columns of :func:`parse_stats_records`, keeping all messages."""
    columns_by_field = {
        "window": [
            F.col(f"payload.window.{b}").alias(f"window_{b}") for b in ("start", "end")
        ],
        "locale": [locale_or_unknown(F.col("payload.locale")).alias("locale")],
        USERS: [zero_if_null(f"payload.{USERS}").alias(USERS)],
        DEVICES: [zero_if_null(f"payload.{DEVICES}").alias(DEVICES)],
        "key": [F.col("payload.key").alias("stats_key")],
    }
    schema = schemas.load_schema(schemas.STATS_RECORD, fields)
    return with_payload(messages, schema).select(
        *messages.columns,
        F.col("payload").isNotNull().alias("is_record"),
        *(column for name in schema.names for column in columns_by_field[name]),
    )


def has_window_bounds() -> Column:
    """Check whether both of a record's window bounds are non-null."""
    return F.col("window_start").isNotNull() & F.col("window_end").isNotNull()


def matches_window_duration(windowing: WindowConfig) -> Column:
    """Check whether a record's window has the configured duration."""
    return (
        micros_between(F.col("window_start"), F.col("window_end"))
        == windowing.duration_micros
    )


def matches_windowing(windowing: WindowConfig) -> Column:
    """Check whether a record's window has the configured duration and slide alignment."""
    is_aligned = F.unix_micros("window_start") % windowing.slide_micros == 0
    return matches_window_duration(windowing) & is_aligned


def latest_by_arrival(*columns: str) -> Column:
    """Aggregate to a struct of the arrival order and ``columns`` of the last row to arrive."""
    return F.max(F.struct(*ARRIVAL_ORDER, *columns))


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each window and locale, with its ``window_date``.

    ``deliveries`` counts the group's records and ``delivered_users`` sums their user counts.
    """
    delivery_metrics = {"deliveries": F.lit(1), "delivered_users": F.col(USERS)}
    return _keep_latest(
        records.filter(has_window_bounds()).withColumns(delivery_metrics)
    )


def merge_current_records(some: DataFrame, others: DataFrame) -> DataFrame:
    """Merge two outputs of :func:`get_latest_records`; argument order does not matter."""
    return _keep_latest(some.unionByName(others))


def _keep_latest(records: DataFrame) -> DataFrame:
    aggregated = records.groupBy(*GROUP_KEYS).agg(
        latest_by_arrival(*COUNT_COLUMNS).alias("last"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("delivered_users").alias("delivered_users"),
    )
    window_date = utc_date(F.col("window_start")).alias("window_date")
    return aggregated.select(
        window_date, *GROUP_KEYS, "last.*", "deliveries", "delivered_users"
    )
