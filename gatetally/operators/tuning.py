"""Simulate streaming job settings against historical traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.measures import sum_or_zero
from gatetally.functions.times import (
    SECOND,
    duration_micros,
    micros_between,
    period_index,
)
from gatetally.operators.lateness import with_prior_max_event_time
from gatetally.operators.logins import TEXT_FIELDS, is_future_dated
from gatetally.operators.ordered import (
    RANGE_BUCKET,
    Ordering,
    with_preceding_max,
    with_preceding_sums,
)
from gatetally.operators.reshape import aggregate_and_unpivot
from gatetally.sources.scratch import materialize

_BATCHES_PER_CHUNK_BITS = 12


def simulate_backlog_by_batch_limit(
    messages: DataFrame, trigger_interval: str, percents_of_mean: Sequence[int]
) -> DataFrame:
    """Simulate the backlog that historical traffic would cause for each candidate ``max_per_batch``.

    A batch runs at the end of every ``trigger_interval``. Candidates are percentages of the mean
    message count per interval, and ``peak_wait_seconds`` is the time to drain the peak backlog.
    """
    interval_micros = duration_micros(trigger_interval)
    batch = F.col("batch")
    arrival_count = F.col("count")
    limit = F.col("max_per_batch")
    batch_counts = materialize(
        messages.groupBy(
            period_index(F.col("broker_time"), interval_micros).alias("batch")
        ).count()
    )
    traffic_stats = F.struct(
        F.min(batch).alias("first"),
        (F.max(batch) - F.min(batch) + 1).alias("batches"),
        F.sum(arrival_count).alias("messages"),
    )
    scaled_messages = F.col("span.messages") * F.col("percent_of_mean")
    candidates = (
        batch_counts.withColumn(
            RANGE_BUCKET, F.shiftright(batch, _BATCHES_PER_CHUNK_BITS)
        )
        .withColumn("span", batch_counts.agg(traffic_stats).scalar())
        .withColumn("percent_of_mean", F.explode(F.lit(list(percents_of_mean))))
        .withColumn(
            "max_per_batch", _ceil_div(scaled_messages, 100 * F.col("span.batches"))
        )
    )

    # The backlog is the largest excess of arrivals over capacity since any earlier batch, so it
    # can be computed with a running sum and a running maximum instead of a loop over the batches.
    batch_order = Ordering(["percent_of_mean"], ["batch"], in_stretches=True)
    slack = (batch - F.col("span.first")) * limit - F.col("arrived_before")
    cumulative_df = with_preceding_sums(
        candidates, batch_order, arrived_before=arrival_count
    )
    max_slack_df = with_preceding_max(cumulative_df, batch_order, most_slack=slack)
    backlog = F.greatest(
        F.greatest("most_slack", slack) - slack + arrival_count - limit, F.lit(0)
    )
    peaks = max_slack_df.groupBy("percent_of_mean", "max_per_batch").agg(
        F.max(backlog).alias("peak_backlog"),
        F.max_by(backlog, batch).alias("final_backlog"),
    )
    wait_seconds = _ceil_div(F.col("peak_backlog"), limit) * interval_micros / SECOND
    return peaks.withColumn("peak_wait_seconds", wait_seconds)


def simulate_dedup_by_horizon(
    logins: DataFrame,
    horizon_seconds: Sequence[int],
    batch_interval: str,
    allowed_lead: str,
) -> DataFrame:
    """Count the records that deduplication would quarantine as late for each candidate horizon.

    Applies the same rule as the job, treating each ``batch_interval`` of arrival time as one batch.
    A delivery is late if it lags the maximum event time of earlier batches by at least the horizon.
    Deliveries dated more than ``allowed_lead`` in the future are excluded. ``logins_beyond`` counts
    logins that would never be written, and ``repeats_beyond`` counts undetected duplicates.
    """
    valid_logins = logins.filter(~is_future_dated(F.col("login_time"), allowed_lead))
    batch = period_index(F.col("broker_time"), duration_micros(batch_interval)).alias(
        "batch"
    )
    batched = with_prior_max_event_time(
        materialize(valid_logins.select(*TEXT_FIELDS, "login_time", batch))
    )
    lateness = micros_between(F.col("login_time"), F.col("newest_before"))
    delivery_counts = batched.groupBy(*TEXT_FIELDS, "login_time").agg(
        F.count("*").alias("deliveries"),
        *(
            F.count_if(lateness >= s * SECOND).alias(f"beyond_{s}")
            for s in horizon_seconds
        ),
    )

    def build_horizon_metrics(seconds: int) -> dict[str, Column]:
        logins_beyond = F.count_if(F.col(f"beyond_{seconds}") == F.col("deliveries"))
        return {
            "horizon_seconds": F.lit(seconds),
            "logins": F.count("*"),
            "logins_beyond": logins_beyond,
            "repeats": sum_or_zero(F.col("deliveries") - 1),
            "repeats_beyond": sum_or_zero(f"beyond_{seconds}") - logins_beyond,
        }

    return aggregate_and_unpivot(
        delivery_counts.groupBy(),
        [build_horizon_metrics(seconds) for seconds in horizon_seconds],
    )


def _ceil_div(value: Column, divisor: Column) -> Column:
    return F.call_function("div", value + divisor - 1, divisor)
