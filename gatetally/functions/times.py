"""Timestamp conversion, UTC calendar arithmetic and duration parsing.

Spark's calendar functions depend on the session time zone. These helpers use epoch arithmetic
instead, so a job produces the same rows on every cluster.
"""

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Epoch seconds for 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# Day 0, 1970-01-01, was a Thursday.
_DAYS_SINCE_MONDAY_AT_EPOCH = 3

_MICROS_PER_UNIT = {
    "millisecond": MILLISECOND,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": WEEK,
}
_DURATION_TERM_PATTERN = rf"\s*(\d+)\s*({'|'.join(_MICROS_PER_UNIT)})s?\s*"

_ISO_MINUTE = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_ISO_SECONDS = r":\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def duration_micros(text: str) -> int:
    """Parse a duration such as ``30 seconds`` or ``1 hour 30 minutes`` into microseconds."""
    if not re.fullmatch(f"(?:{_DURATION_TERM_PATTERN})+", text.lower()):
        raise ValueError(
            f"{text!r} is not a duration such as '30 seconds' or '1 minute'"
        )
    return sum(
        int(amount) * _MICROS_PER_UNIT[unit]
        for amount, unit in re.findall(_DURATION_TERM_PATTERN, text.lower())
    )


def parse_epoch_micros(text: str) -> int:
    """Parse an ISO-8601 date or timestamp into epoch microseconds. The zone defaults to UTC."""
    parsed = datetime.fromisoformat(text)
    parsed = parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
    return (parsed - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def timestamp_literal(micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(micros))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide integers, including negative values, without casting to double."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def period_index(time: Column, period_micros: int) -> Column:
    """Return the index of the epoch-aligned period of ``period_micros`` containing ``time``."""
    return floor_div(F.unix_micros(time), period_micros)


def period_start(time: Column, period_micros: int) -> Column:
    """Return the start of the epoch-aligned period of ``period_micros`` containing ``time``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def add_micros(time: Column, micros: int) -> Column:
    """Add elapsed microseconds to ``time``, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + micros)


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_epoch_day(time: Column) -> Column:
    """Return the number of UTC days since the epoch."""
    return period_index(time, DAY)


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert a :func:`to_epoch_day` value to a date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_day_to_date(to_epoch_day(time))


def to_epoch_week(epoch_day: Column) -> Column:
    """Return the index of the Monday-to-Sunday week containing a :func:`to_epoch_day` value."""
    return floor_div(epoch_day + _DAYS_SINCE_MONDAY_AT_EPOCH, 7)


def week_start_date(epoch_week: Column) -> Column:
    """Return the start date of a :func:`to_epoch_week` value."""
    return epoch_day_to_date(epoch_week * 7 - _DAYS_SINCE_MONDAY_AT_EPOCH)


def hour_of_day(time: Column) -> Column:
    """Return the UTC hour, 0 to 23."""
    return F.pmod(period_index(time, HOUR), F.lit(24)).cast("int")


def hour_of_week(time: Column) -> Column:
    """Return the hours since Monday 00:00 UTC, 0 to 167."""
    hours = period_index(time, HOUR) + 24 * _DAYS_SINCE_MONDAY_AT_EPOCH
    return F.pmod(hours, F.lit(168)).cast("int")


def is_valid_epoch_seconds(seconds: Column) -> Column:
    """Return whether epoch seconds fall within years 1 to 9999."""
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside years 1 to 9999.

    A device that sends milliseconds or microseconds would otherwise advance the watermark by
    thousands of years, or cause an overflow that fails the stream.
    """
    return F.timestamp_seconds(F.when(is_valid_epoch_seconds(seconds), seconds))


def from_iso_text(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, returning null if it is invalid or outside years 1 to 9999.

    Seconds and zone are optional, and the zone defaults to UTC. A plain cast is too lenient:
    it parses ``2024`` as a year and ``10:00:00`` as a time on the current date.
    """
    with_seconds = F.regexp_replace(text, rf"^({_ISO_MINUTE})(?!:)", "$1:00")
    with_zone = F.regexp_replace(
        with_seconds, rf"^({_ISO_MINUTE}{_ISO_SECONDS})\z", "$1Z"
    )
    parsed = with_zone.try_cast("timestamp")
    # A zone offset can push a timestamp out of range only in the first or last supported year.
    can_cast_directly = text.rlike(
        rf"^(?!000[01]|9999){_ISO_MINUTE}{_ISO_SECONDS}{_ISO_ZONE}\z"
    )
    is_iso_format = text.rlike(rf"^{_ISO_MINUTE}(?:{_ISO_SECONDS})?{_ISO_ZONE}?\z")
    return F.when(can_cast_directly, text.try_cast("timestamp")).when(
        is_iso_format & is_valid_epoch_seconds(F.unix_seconds(parsed)), parsed
    )
