"""Aggregations based on bounded-size sketches, and measurements of their accuracy."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.fields import DEVICE_TYPES
from gatetally.functions.measures import (
    estimate_distinct_count,
    distinct_sketch,
    sketch_merge_salt,
    estimate_sketch_union,
)
from gatetally.functions.times import (
    MILLISECOND,
    MINUTE,
    floor_div,
    micros_between,
    week_start_date,
    utc_date,
    to_epoch_week,
)
from gatetally.operators.logins import deduplicate_messages
from gatetally.operators.reshape import aggregate_and_unpivot
from gatetally.operators.windows import WindowConfig, assign_windows
from gatetally.sources.scratch import materialize
from gatetally.sources.topics import POSITION_COLUMNS

# Hash buckets per possible heavy hitter; enough that rare values alone seldom reach the threshold.
_HASHES_PER_PLACE = 16
# Standard errors of 0.8% in 16 KB, and of 0.4% in 64 KB where estimates are subtracted.
_DAILY_PRECISION_BITS = 14
_OVERLAP_PRECISION_BITS = 16


def compare_precisions(
    logins: DataFrame,
    coarse_rsd: float = 0.05,
    fine_rsd: float = 0.01,
    windowing: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Compare exact users per window and locale with the window job's estimate at two precisions."""
    user_id = F.col("user_id")
    exact_users = F.col("exact_users")
    window_users = assign_windows(logins, windowing).select(
        F.col("window.start").alias("window_start"), "locale", user_id
    )
    counts = (
        window_users.distinct()
        .groupBy("window_start", "locale")
        .agg(
            F.count(user_id).alias("exact_users"),
            estimate_distinct_count(user_id, coarse_rsd).alias("coarse_users"),
            estimate_distinct_count(user_id, fine_rsd).alias("fine_users"),
        )
    )
    return counts.withColumns(
        {
            "coarse_error": F.col("coarse_users") - exact_users,
            "fine_error": F.col("fine_users") - exact_users,
        }
    )


def daily_summaries(logins: DataFrame) -> DataFrame:
    """Compute login counts and mergeable user and device sketches per date and locale."""
    group_keys = ["login_date", "locale"]
    dated = logins.withColumn("login_date", utc_date(F.col("login_time")))
    counts = (
        deduplicate_messages(dated, *group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("logins"))
    )
    # Sketches need no deduplication, so the ids themselves are never shuffled.
    sketches = dated.groupBy(*group_keys).agg(
        distinct_sketch(F.col("user_id"), _DAILY_PRECISION_BITS).alias("user_sketch"),
        distinct_sketch(F.col("device_id"), _DAILY_PRECISION_BITS).alias(
            "device_sketch"
        ),
    )
    return counts.join(sketches, group_keys)


def roll_up_weekly_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up logins, users and devices by week and locale; a null locale marks the weekly total."""
    weekly = summaries.withColumn(
        "week_start", week_start_date(to_epoch_week(F.unix_date("login_date")))
    )
    grouping_sets = [["week_start", "locale"], ["week_start"]]
    return weekly.groupingSets(grouping_sets, "week_start", "locale").agg(
        F.sum("logins").alias("logins"),
        estimate_sketch_union(F.col("user_sketch")).alias("users"),
        estimate_sketch_union(F.col("device_sketch")).alias("devices"),
    )


def estimate_audience_overlap(
    rows: DataFrame, device_types: Sequence[str] = DEVICE_TYPES
) -> DataFrame:
    """Estimate the size of the user union and intersection for each pair of device types."""
    sketches = (
        rows.filter(F.col("device_type").isin(*device_types))
        .groupBy("device_type", sketch_merge_salt())
        .agg(distinct_sketch(F.col("user_id"), _OVERLAP_PRECISION_BITS).alias("sketch"))
    )

    def estimate_users(*selected_types: str) -> Column:
        return estimate_sketch_union(
            F.when(F.col("device_type").isin(*selected_types), F.col("sketch"))
        )

    def overlap_metrics(a: str, b: str) -> dict[str, Column]:
        union_size = estimate_users(a, b)
        intersection_size = F.least(
            F.greatest(estimate_users(a) + estimate_users(b) - union_size, F.lit(0)),
            union_size,
        )
        return {
            "type_a": F.lit(a),
            "type_b": F.lit(b),
            "either_users": union_size,
            "both_users": intersection_size,
        }

    return aggregate_and_unpivot(
        sketches.groupBy(),
        [overlap_metrics(a, b) for a, b in combinations(sorted(device_types), 2)],
    )


def find_heavy_hitters(
    archive: DataFrame,
    fields: Sequence[str] = ("user_id", "device_id", "ip"),
    one_in: int = 200,
) -> DataFrame:
    """Return exact counts of values that occur in at least 1/``one_in`` of a field's non-null rows.

    The first pass counts rows per hash bucket, without shuffling the string values. A heavy
    hitter's bucket also reaches the threshold, and at most ``one_in`` buckets per field can. The
    second pass counts only values in those buckets, so most rare values are never shuffled.
    """

    def hash_bucket(name: str) -> Column:
        return F.when(
            F.col(name).isNotNull(), F.pmod(F.hash(name), _HASHES_PER_PLACE * one_in)
        )

    login_count = F.count("*").alias("logins")
    meets_threshold = F.col("logins") * one_in >= F.col("field_rows")
    heavy_buckets = (
        deduplicate_messages(
            archive, *(hash_bucket(field).alias(field) for field in fields)
        )
        .unpivot([], list(fields), "field_name", "hash")
        .dropna()
        .groupBy("field_name", "hash")
        .agg(login_count)
        .withColumn(
            "field_rows", F.sum("logins").over(Window.partitionBy("field_name"))
        )
        .filter(meets_threshold)
        .drop("logins")
    )
    candidates = (
        archive.unpivot(
            list(POSITION_COLUMNS), list(fields), "field_name", "field_value"
        )
        .withColumn("hash", hash_bucket("field_value"))
        .join(F.broadcast(materialize(heavy_buckets)), ["field_name", "hash"])
    )
    group_keys = ["field_name", "field_value"]
    grouped = deduplicate_messages(candidates, *group_keys, "field_rows").groupBy(
        *group_keys
    )
    return grouped.agg(login_count, F.max("field_rows").alias("field_rows")).filter(
        meets_threshold
    )


def delay_percentiles(
    logins: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate login-to-arrival delay percentiles per arrival date, within 0.05% rank error."""
    delay = floor_div(
        micros_between(F.col("login_time"), F.col("broker_time")), MILLISECOND
    )
    delays = deduplicate_messages(
        logins,
        utc_date(F.col("broker_time")).alias("arrival_date"),
        delay.alias("delay_ms"),
    )
    percentiles = F.percentile_approx(
        "delay_ms", [percent / 100 for percent in percents], 2_000
    )
    return delays.groupBy("arrival_date").agg(
        F.count("*").alias("logins"),
        F.count_if(F.col("delay_ms") > MINUTE // MILLISECOND).alias("over_minute"),
        *(
            percentiles[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(percents)
        ),
    )
