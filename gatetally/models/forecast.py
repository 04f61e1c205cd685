"""Week-ahead forecast of hourly logins per state.

Hourly counts for a single state are mostly noise, so a seasonal naive forecast performs poorly. The
model starts from the national seasonality scaled to the state's mean, then applies successive
corrections for the area, the state and the hour of the week. Each correction is weighted by its
login volume (a gamma-Poisson update), so small states are shrunk towards the pooled estimate.
The national total has little noise, so it is extrapolated from last week and the recent trend.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.measures import zero_if_null, sum_or_zero
from gatetally.functions.times import (
    HOUR,
    WEEK,
    floor_div,
    hour_of_week,
    timestamp_literal,
    parse_epoch_micros,
)
from gatetally.operators.logins import filter_by_states, deduplicate_messages
from gatetally.sources.scratch import materialize

# Each correction's grouping keys and prior strength (expected logins at which it gets half weight).
_CORRECTION_LEVELS = (
    (("weekend", "hour_of_day"), 1),
    (("area", "weekend", "hour_of_day"), 20),
    (("state_code", "weekend", "hour_of_day"), 10),
    (("state_code", "slot"), 100),
)

_TREND_WEEKS = 3
_MAX_WEEKLY_CHANGE = 0.1


def forecast_week(
    logins: DataFrame, states: DataFrame, start: str, history_weeks: int = 7
) -> DataFrame:
    """Return forecast and actual logins per state for each of the 168 hours from ``start``.

    The forecast only uses the ``history_weeks`` before ``start`` and weights recent weeks higher.
    """
    start_micros = parse_epoch_micros(start)
    login_time = F.col("login_time")
    week = F.col("week")
    in_range = (
        login_time >= timestamp_literal(start_micros - history_weeks * WEEK)
    ) & (login_time < timestamp_literal(start_micros + WEEK))
    hour_offset = floor_div(F.unix_micros(login_time) - start_micros, HOUR)
    state_logins = deduplicate_messages(
        filter_by_states(logins.filter(in_range), states),
        F.col("locale").alias("state_code"),
        F.pmod(hour_offset, F.lit(168)).alias("slot"),
        floor_div(hour_offset, 168).alias("week"),
    )
    # Weights increase linearly from the oldest week to the newest and have a mean of 1.
    weighted_count = (
        sum_or_zero(week + history_weeks + 1, where=week < 0) * 2 / (history_weeks + 1)
    )
    counts = materialize(
        state_logins.groupBy("state_code", "slot").agg(
            weighted_count.alias("observed"),
            F.count_if(week == 0).alias("actual_logins"),
            F.count_if(week == -1).alias("last_week"),
            F.count_if(week == -1 - _TREND_WEEKS).alias("before_trend"),
        )
    )

    hour_start = F.timestamp_micros(F.col("slot").cast("bigint") * HOUR + start_micros)
    state_hours = (
        states.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(167))))
        .join(counts, ["state_code", "slot"], "left")
        .fillna(0, ["observed", "actual_logins"])
        .withColumns(
            {
                "weekend": hour_of_week(hour_start) >= 5 * 24,
                "hour_of_day": hour_of_week(hour_start) % 24,
                "expected": F.avg("observed").over(Window.partitionBy("state_code")),
            }
        )
    )
    for keys, prior in _CORRECTION_LEVELS:
        window = Window.partitionBy(*keys)
        factor = (F.sum("observed").over(window) + prior) / (
            F.sum("expected").over(window) + prior
        )
        state_hours = state_hours.withColumn("expected", F.col("expected") * factor)
    return state_hours.select(
        "state_code",
        hour_start.alias("hour_start"),
        "actual_logins",
        F.round(F.col("expected") * _next_week_scale_factor(counts), 6).alias(
            "forecast_logins"
        ),
    )


def _next_week_scale_factor(counts: DataFrame) -> Column:
    """Return next week's projected national total divided by the weighted historical total."""
    last_week = F.sum("last_week")
    trend = (last_week - F.sum("before_trend")) / _TREND_WEEKS
    clamped = F.least(
        F.greatest(trend, -_MAX_WEEKLY_CHANGE * last_week),
        _MAX_WEEKLY_CHANGE * last_week,
    )
    return counts.agg(
        zero_if_null(F.try_divide(last_week + clamped, F.sum("observed")))
    ).scalar()
