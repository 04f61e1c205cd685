"""Sliding-window counts of logins, users and devices for batch and streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.measures import (
    DEFAULT_RELATIVE_ERROR,
    estimate_distinct_count,
    sum_or_zero,
)
from gatetally.functions.times import DAY, duration_micros, add_micros

LOGINS = "logins"
USERS = "unique_users"
DEVICES = "distinct_devices"

# Maps each distinct-count measure to its source field.
COUNTED_FIELDS = {USERS: "user_id", DEVICES: "device_id"}

# Spark's watermark starts at 1970, so even the first batch drops older events. Streams therefore
# shift event time forward by exactly 2,000 Gregorian years, which puts every login after 1970.
# A watermark of 4025-03-01 in a progress report means 2025-03-01.
EVENT_CLOCK_LEAD = 730_485 * DAY


@dataclass(frozen=True)
class WindowConfig:
    """Duration, slide and watermark delay for epoch-aligned, end-exclusive windows."""

    duration: str = "30 seconds"
    slide: str = "10 seconds"
    delay: str = "1 minute"

    def __post_init__(self):
        duration_micros(self.delay)
        if not 0 < self.slide_micros <= self.duration_micros:
            raise ValueError(
                f"the slide ({self.slide}) must be positive and no longer than the window "
                f"({self.duration})"
            )

    @property
    def duration_micros(self) -> int:
        return duration_micros(self.duration)

    @property
    def slide_micros(self) -> int:
        return duration_micros(self.slide)

    @property
    def delay_micros(self) -> int:
        return duration_micros(self.delay)

    def of(self, time_col: str, offset_micros: int = 0) -> Column:
        """Build the window expression for a ``time_col`` shifted forward by ``offset_micros``."""
        intervals = (
            self.duration_micros,
            self.slide_micros,
            offset_micros % self.slide_micros,
        )
        return F.window(time_col, *(f"{micros} microseconds" for micros in intervals))


@dataclass(frozen=True)
class CountConfig:
    """Measures to compute per window, using exact distinct counts or bounded-size sketches."""

    measures: Sequence[str] = (USERS, DEVICES)
    exact: bool = False
    relative_error: float = DEFAULT_RELATIVE_ERROR

    def __post_init__(self):
        supported = (LOGINS, *COUNTED_FIELDS)
        if not self.fields or any(
            measure not in supported for measure in self.measures
        ):
            raise ValueError(
                f"measures must be among {supported} and include a distinct count"
            )
        if not 0.001 <= self.relative_error <= 0.3:
            raise ValueError("relative_error must lie between 0.001 and 0.3")

    @property
    def fields(self) -> list[str]:
        """The login fields required by the configured measures."""
        return [
            field
            for measure, field in COUNTED_FIELDS.items()
            if measure in self.measures
        ]


def with_event_clock(logins: DataFrame, delay: str) -> DataFrame:
    """Add the shifted event time ``event_clock`` to a stream and watermark it with ``delay``."""
    shifted = logins.withColumn(
        "event_clock", add_micros(F.col("login_time"), EVENT_CLOCK_LEAD)
    )
    return shifted.withWatermark(
        "event_clock", f"{duration_micros(delay)} microseconds"
    )


def assign_windows(
    logins: DataFrame, windowing: WindowConfig = WindowConfig()
) -> DataFrame:
    """Expand each login into one row per ``window`` that contains it."""
    return logins.withColumn("window", windowing.of("login_time"))


def count_groups(
    df: DataFrame, keys: Sequence[str], counting: CountConfig
) -> DataFrame:
    """Group by ``keys`` and compute the measures in ``counting``. Distinct counts ignore null ids.

    Exact counts first deduplicate to one row per id and then count those rows. This avoids
    collecting sets of ids and distributes a skewed group across all tasks and state partitions.
    """
    if counting.exact:
        ids = df.select(
            *keys, F.posexplode(F.array(*counting.fields)).alias("field_no", "id")
        )
        return aggregate_id_counts(ids.groupBy(*ids.columns).count(), keys, counting)
    agg_exprs = {
        measure: estimate_distinct_count(F.col(field), counting.relative_error)
        for measure, field in COUNTED_FIELDS.items()
    }
    agg_exprs[LOGINS] = F.count("*")
    return df.groupBy(*keys).agg(
        *(agg_exprs[name].alias(name) for name in counting.measures)
    )


def compute_window_stats(
    logins: DataFrame,
    windowing: WindowConfig = WindowConfig(),
    counting: CountConfig = CountConfig(),
    by: str = "locale",
) -> DataFrame:
    """Compute the configured measures, grouped by ``window`` and the ``by`` column.

    Batch queries count every login. A stream in ``append`` mode emits each window once, after the
    watermark passes its end. Approximate counts also support ``update`` mode (groups changed by a
    batch) and ``complete`` mode (all groups, no late data dropped). Exact counts need two
    aggregations, which Spark chains in append mode only; see :func:`get_updated_id_counts`.
    """
    if not logins.isStreaming:
        return count_groups(assign_windows(logins, windowing), ["window", by], counting)
    counts = count_groups(
        _assign_event_clock_windows(logins, windowing), ["window", by], counting
    )
    return _restore_window_bounds(counts)


def get_updated_id_counts(
    logins: DataFrame, windowing: WindowConfig, counting: CountConfig
) -> DataFrame:
    """The first half of exact counts per window and locale, for a stream in update mode.

    Applied to one batch of it, :func:`count_ids` gives each changed group with all its logins so
    far, and with the users and devices that it has *gained*.
    """
    # In addition to its id rows, each login contributes to a null-id row holding the group total.
    stack_rows = [
        (field_no, F.col(field), False)
        for field_no, field in enumerate(counting.fields)
    ]
    stack_rows.append((0, None, True))
    stacked = F.stack(
        F.lit(len(stack_rows)), *(F.lit(value) for row in stack_rows for value in row)
    )
    ids = _assign_event_clock_windows(logins, windowing).select(
        "window", "locale", stacked.alias("field_no", "id", "is_total")
    )
    updates = count_row_occurrences(ids).filter(F.col("is_total") | F.col("is_new"))
    return _restore_window_bounds(
        updates.withColumn("count", F.when(F.col("is_total"), F.col("count")))
    )


def count_row_occurrences(stream: DataFrame) -> DataFrame:
    """Emit each batch's distinct rows with a cumulative ``count`` and ``is_new``, in update mode.

    ``dropDuplicates`` would also find new rows, but shuffles all copies of a row to one task. An
    aggregation combines them before the shuffle. A row is new if it has appeared in only one batch.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(
            F.count("*").alias("count"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )


def aggregate_id_counts(
    id_counts: DataFrame, keys: Sequence[str], counting: CountConfig
) -> DataFrame:
    """Compute the measures from one login ``count`` row per group, ``field_no`` and ``id``."""

    def build_measure(name: str) -> Column:
        if name == LOGINS:
            return sum_or_zero("count", where=F.col("field_no") == 0)
        field_no = counting.fields.index(COUNTED_FIELDS[name])
        return F.count(F.when(F.col("field_no") == field_no, F.col("id")))

    return id_counts.groupBy(*keys).agg(
        *(build_measure(name).alias(name) for name in counting.measures)
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *(name for name in df.columns if name != "window"),
    )


def _assign_event_clock_windows(
    logins: DataFrame, windowing: WindowConfig
) -> DataFrame:
    window = windowing.of("event_clock", EVENT_CLOCK_LEAD)
    return with_event_clock(logins, windowing.delay).select(window, *logins.columns)


def _restore_window_bounds(df: DataFrame) -> DataFrame:
    bounds = [
        add_micros(F.col(f"window.{b}"), -EVENT_CLOCK_LEAD).alias(b)
        for b in ("start", "end")
    ]
    return df.withColumn("window", F.struct(*bounds))
