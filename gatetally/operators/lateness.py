"""Simulate the effect of a watermark on stored messages without running the stream.

Each arrival-time interval is treated as one micro-batch. A batch's watermark is the maximum event
time of all earlier batches minus the delay. A login is dropped from any window that ends by then.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally import schemas
from gatetally.functions.measures import zero_if_null, sum_or_zero
from gatetally.functions.times import (
    SECOND,
    duration_micros,
    from_epoch_seconds,
    period_index,
    add_micros,
)
from gatetally.operators.codec import with_payload
from gatetally.operators.joins import broadcast_if_small
from gatetally.operators.logins import is_future_dated, with_on_map
from gatetally.operators.ordered import RANGE_BUCKET, Ordering, with_preceding_max
from gatetally.operators.reshape import aggregate_and_unpivot
from gatetally.operators.window_ranges import last_window_ended_by, with_window_range
from gatetally.operators.windows import WindowConfig
from gatetally.sources.scratch import materialize

OUTCOMES = (
    "not_object",
    "no_time",
    "future",
    "too_late",
    "still_open",
    "no_user",
    "off_map",
    "shown",
)

_BATCHES_PER_BUCKET_BITS = 12


def find_late_logins(
    logins: DataFrame, batch_interval: str, windowing: WindowConfig = WindowConfig()
) -> DataFrame:
    """Return logins that miss a window, with their ``watermark_time`` and ``windows_missed``."""
    batched = with_prior_max_event_time(
        _assign_batch_and_windows(logins, batch_interval, windowing)
    )
    watermark = add_micros(F.col("newest_before"), -windowing.delay_micros)
    return batched.select(
        *logins.columns,
        watermark.alias("watermark_time"),
        _count_closed_windows(watermark, windowing).cast("int").alias("windows_missed"),
    ).filter(F.col("windows_missed") > 0)


def max_times_per_batch(logins: DataFrame, batch_interval: str) -> DataFrame:
    """Return the max ``broker_time`` and ``login_time`` per batch, enough to derive watermarks."""
    batch = period_index(F.col("broker_time"), duration_micros(batch_interval))
    max_times = (F.max(name).alias(name) for name in ("broker_time", "login_time"))
    return logins.groupBy(batch.alias("batch")).agg(*max_times).drop("batch")


def count_dropped_by_delay(
    logins: DataFrame,
    delay_seconds: Sequence[int],
    batch_interval: str,
    windowing: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Count logins that would miss some or all of their windows at each watermark delay."""
    grouped = with_prior_max_event_time(
        _group_by_batch_and_windows(
            _assign_batch_and_windows(logins, batch_interval, windowing)
        )
    )
    login_count = F.col("count")
    window_count = _window_count()

    def loss_metrics(seconds: int) -> dict[str, Column]:
        missed = _count_closed_windows(
            add_micros(F.col("newest_before"), -seconds * SECOND), windowing
        )
        return {
            "delay_seconds": F.lit(seconds),
            "logins": sum_or_zero(login_count),
            "partly_lost": sum_or_zero(
                login_count, where=(missed > 0) & (missed < window_count)
            ),
            "fully_lost": sum_or_zero(login_count, where=missed == window_count),
            "lost_share": F.sum(login_count * missed)
            / F.sum(login_count * window_count),
        }

    return aggregate_and_unpivot(
        grouped.groupBy(), [loss_metrics(seconds) for seconds in delay_seconds]
    )


def count_message_outcomes(
    raw_messages: DataFrame,
    states: DataFrame,
    batch_interval: str,
    allowed_lead: str,
    windowing: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Count raw messages by their outcome in the pipeline that feeds the map; see ``OUTCOMES``."""
    schema = schemas.load_schema(schemas.RAW_LOGIN, ["user_id", "locale", "timestamp"])
    event_time = from_epoch_seconds(F.col("payload.timestamp"))
    pre_window_outcome = (
        F.when(F.col("payload").isNull(), "not_object")
        .when(event_time.isNull(), "no_time")
        .when(is_future_dated(event_time, allowed_lead), "future")
    )
    post_window_outcome = (
        F.when(F.col("payload.user_id").isNull(), "no_user")
        .when(~F.col("on_map"), "off_map")
        .otherwise("shown")
    )
    parsed = with_payload(raw_messages, schema).withColumn(
        "locale", F.col("payload.locale")
    )
    classified = with_on_map(parsed, states).select(
        "broker_time",
        F.when(pre_window_outcome.isNull(), event_time).alias("login_time"),
        F.coalesce(pre_window_outcome, post_window_outcome).alias("outcome"),
    )
    grouped = _group_by_batch_and_windows(
        _assign_batch_and_windows(classified, batch_interval, windowing), "outcome"
    )

    def count_closed_at(max_event_time: Column) -> Column:
        return _count_closed_windows(
            add_micros(max_event_time, -windowing.delay_micros), windowing
        )

    outcome = (
        F.when(F.col("login_time").isNull(), F.col("outcome"))
        .when(count_closed_at(F.col("newest_before")) == _window_count(), "too_late")
        .when(count_closed_at(F.col("newest_of_all")) == 0, "still_open")
        .otherwise(F.col("outcome"))
    )
    final_outcomes = (
        with_prior_max_event_time(grouped)
        .withColumn("newest_of_all", grouped.agg(F.max("login_time")).scalar())
        .withColumn("outcome", outcome)
    )
    return aggregate_and_unpivot(
        final_outcomes.groupBy(),
        [
            {
                "outcome": F.lit(name),
                "messages": sum_or_zero("count", where=F.col("outcome") == name),
            }
            for name in OUTCOMES
        ],
    )


def _assign_batch_and_windows(
    logins: DataFrame, batch_interval: str, windowing: WindowConfig
) -> DataFrame:
    batch = period_index(F.col("broker_time"), duration_micros(batch_interval))
    return with_window_range(logins, windowing).withColumn("batch", batch)


def _group_by_batch_and_windows(batched: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate logins by batch and window range, since they miss the same windows."""
    grouped = batched.groupBy("batch", "first_window", "last_window", *extra_keys)
    return materialize(
        grouped.agg(
            F.count("*").alias("count"), F.max("login_time").alias("login_time")
        )
    )


def with_prior_max_event_time(batched: DataFrame) -> DataFrame:
    """Add ``newest_before``: the maximum ``login_time`` of all rows with a lower ``batch``."""
    batches = batched.groupBy("batch").agg(F.max("login_time").alias("newest"))
    prior_max_times = with_preceding_max(
        batches.withColumn(
            RANGE_BUCKET, F.shiftright("batch", _BATCHES_PER_BUCKET_BITS)
        ),
        Ordering([], ["batch"], in_stretches=True),
        newest_before=F.col("newest"),
    )
    return batched.join(
        broadcast_if_small(materialize(prior_max_times.drop("newest", RANGE_BUCKET))),
        "batch",
    )


def _window_count() -> Column:
    return F.col("last_window") - F.col("first_window") + 1


def _count_closed_windows(watermark: Column, windowing: WindowConfig) -> Column:
    """Count a login's windows that have ended by ``watermark``; 0 if the watermark is null."""
    closed_count = zero_if_null(
        last_window_ended_by(watermark, windowing) - F.col("first_window") + 1
    )
    return F.greatest(F.least(closed_count, _window_count()), F.lit(0))
