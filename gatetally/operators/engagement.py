"""Engagement metrics: active users, login frequency and retention.

Logins are pre-aggregated to one row per user and day or week. This bounds each user's window
partition by the number of calendar days, even for a shared account with many logins.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.measures import zero_if_null, sum_or_zero
from gatetally.functions.times import (
    epoch_day_to_date,
    to_epoch_day,
    floor_div,
    hour_of_week,
    week_start_date,
    to_epoch_week,
)
from gatetally.operators.logins import (
    filter_by_states,
    filter_has_user,
    deduplicate_messages,
)
from gatetally.operators.windows import LOGINS, USERS, CountConfig, count_groups

_WEEK_DAYS = 7
_MONTH_DAYS = 28
# Number of (id, cube cell) pairs deduplicated per task, at roughly 250 bytes each.
_MEMBERS_PER_TASK = 2_000_000


def count_daily_user_logins(logins: DataFrame) -> DataFrame:
    """Count ``logins`` per ``user_id`` and epoch ``day``."""
    day = to_epoch_day(F.col("login_time")).alias("day")
    deduplicated = deduplicate_messages(filter_has_user(logins), "user_id", day)
    return deduplicated.groupBy("user_id", "day").agg(F.count("*").alias("logins"))


def rolling_active_users(logins: DataFrame) -> DataFrame:
    """Count distinct users over the trailing 1, 7 and 28 days for each date with a login."""
    # Forward-fill each active day only until the user's next one, to avoid double counting.
    days_until_next = F.lead("day").over(
        Window.partitionBy("user_id").orderBy("day")
    ) - F.col("day")
    spans = (
        count_daily_user_logins(logins)
        .withColumn("span", F.least(days_until_next, F.lit(_MONTH_DAYS)))
        .groupBy("day", "span")
        .agg(F.count("*").alias("users"), F.sum("logins").alias("logins"))
    )
    age = F.col("age")
    daily_metrics = (
        spans.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .groupBy(epoch_day_to_date(F.col("day") + age).alias("login_date"))
        .agg(
            sum_or_zero("logins", where=age == 0).alias("logins"),
            sum_or_zero("users", where=age == 0).alias("daily_users"),
            sum_or_zero("users", where=age < _WEEK_DAYS).alias("weekly_users"),
            sum_or_zero("users").alias("monthly_users"),
        )
    )
    stickiness = F.col("daily_users") / F.col("monthly_users")
    return daily_metrics.filter(F.col("logins") > 0).withColumn(
        "stickiness", stickiness
    )


def weekly_growth(logins: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and churned users for each week with a login."""
    week = F.col("week")
    user_window = Window.partitionBy("user_id").orderBy("week")
    weekly_counts = (
        _distinct_user_weeks(logins)
        .withColumn("weeks_away", week - F.lag("week").over(user_window))
        .groupBy("week")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("weeks_away").isNull()).alias("new_users"),
            F.count_if(F.col("weeks_away") == 1).alias("retained_users"),
            F.count_if(F.col("weeks_away") > 1).alias("revived_users"),
        )
    )
    # Also emit each week's counts for the following week, to compute its churn.
    is_current = F.col("lag") == 0
    growth = (
        weekly_counts.withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy(week_start_date(week + F.col("lag")).alias("week_start"))
        .agg(
            *(
                sum_or_zero(name, where=is_current).alias(name)
                for name in weekly_counts.columns
                if name != "week"
            ),
            (
                sum_or_zero("active_users", ~is_current)
                - sum_or_zero("retained_users", is_current)
            ).alias("lost_users"),
        )
    )
    return growth.filter(F.col("active_users") > 0)


def cohort_retention(logins: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first login week."""
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    cohort_counts = (
        _distinct_user_weeks(logins)
        .withColumn("cohort", cohort)
        .groupBy("cohort", "week")
        .count()
    )
    cohort_size = F.min_by("count", "week").over(Window.partitionBy("cohort"))
    return cohort_counts.withColumn("cohort_size", cohort_size).select(
        week_start_date(F.col("cohort")).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).cast("int").alias("weeks_later"),
        F.col("count").alias("users"),
        "cohort_size",
        (F.col("count") / F.col("cohort_size")).alias("retention"),
    )


def compute_login_streaks(logins: DataFrame) -> DataFrame:
    """Compute each user's number of daily login streaks, longest streak and longest break."""
    day = F.col("day")
    user_days = (
        filter_has_user(logins)
        .select("user_id", to_epoch_day(F.col("login_time")).alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    streak_days = user_days.withColumns(
        {
            "streak": day - F.row_number().over(user_window),
            "days_off": day - F.lag("day").over(user_window) - 1,
        }
    )
    streaks = streak_days.groupBy("user_id", "streak").agg(
        F.count("*").alias("length"),
        F.min("day").alias("day"),
        F.max("days_off").alias("days_off"),
    )
    longest_then_earliest = F.struct("length", (-day).alias("earliness"))
    return streaks.groupBy("user_id").agg(
        F.sum("length").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("length").alias("longest_streak"),
        epoch_day_to_date(F.max_by("day", longest_then_earliest)).alias("longest_from"),
        zero_if_null(F.max("days_off")).alias("longest_break"),
    )


def count_by_hour_of_week(logins: DataFrame, states: DataFrame) -> DataFrame:
    """Count logins and users per state for all 168 hours of the week, filling gaps with zero."""
    slot = hour_of_week(F.col("login_time")).alias("slot")
    state_code = F.col("locale").alias("state_code")
    deduplicated = deduplicate_messages(
        filter_by_states(logins, states), state_code, slot, "user_id"
    )
    counts = count_groups(
        deduplicated, ["state_code", "slot"], CountConfig((LOGINS, USERS), exact=True)
    )
    grid = states.select(
        "state_code", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot")
    )
    filled = grid.join(counts, ["state_code", "slot"], "left").fillna(
        0, [LOGINS, USERS]
    )
    return filled.select(
        "state_code",
        (floor_div(F.col("slot"), 24) + 1).cast("int").alias("weekday_no"),
        (F.col("slot") % 24).alias("hour_no"),
        LOGINS,
        F.col(USERS).alias("users"),
        F.try_divide(
            LOGINS, F.sum(LOGINS).over(Window.partitionBy("state_code"))
        ).alias("share"),
    )


def build_login_cube(
    logins: DataFrame,
    dimensions: Sequence[str] = ("locale", "device_type", "app_version"),
) -> DataFrame:
    """Compute exact login, user and device counts for every grouping set of ``dimensions``.

    Each ``by_NAME`` flag distinguishes a rolled-up dimension from a null value.
    Triggers a count of ``logins`` to bound the number of ids per task.
    """
    grouping_flags = [f"by_{name}" for name in dimensions]
    group_keys = [*grouping_flags, *dimensions]

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        masks = product([True, False], repeat=len(dimensions))
        grouping_sets = F.array(*(F.struct(*map(F.lit, mask)) for mask in masks))
        masked_dimensions = {
            name: F.when(F.col(flag), F.col(name))
            for name, flag in zip(dimensions, grouping_flags)
        }
        return df.select(
            "*", F.inline(grouping_sets).alias(*grouping_flags)
        ).withColumns(masked_dimensions)

    base_counts = deduplicate_messages(logins, *dimensions).groupBy(*dimensions).count()
    # Each id has at most one row per cell at the finest grain. Partitioning by id lets all its
    # grouping sets be deduplicated locally, so the cube's fan-out is never shuffled.
    id_columns = ("user_id", "device_id")
    exploded_ids = F.posexplode(F.array(*id_columns)).alias("kind", "id")
    distinct_ids = (
        logins.select(*dimensions, exploded_ids)
        .filter(F.col("id").isNotNull())
        .distinct()
    )
    # Spark would size these partitions by compressed input bytes, ignoring the fan-out.
    max_members = logins.count() * len(id_columns) * 2 ** len(dimensions)
    parallelism = logins.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(max_members / _MEMBERS_PER_TASK), parallelism)
    members = expand_grouping_sets(
        distinct_ids.repartition(num_partitions, "kind", "id")
    ).distinct()
    combined = members.unionByName(
        expand_grouping_sets(base_counts), allowMissingColumns=True
    )
    return combined.groupBy(*group_keys).agg(
        F.sum("count").alias("logins"),
        F.count_if(F.col("kind") == 0).alias("users"),
        F.count_if(F.col("kind") == 1).alias("devices"),
    )


def _distinct_user_weeks(logins: DataFrame) -> DataFrame:
    week = to_epoch_week(to_epoch_day(F.col("login_time"))).alias("week")
    return filter_has_user(logins).select("user_id", week).distinct()
