"""Group each user's logins into sessions separated by an inactivity gap.

Sessions are built from *activity intervals*: rows of ``user_id``, ``device_id``, ``first_login``,
``last_login`` and ``logins`` that lie within one session. A shared account's session may never end
and may span any number of devices. Intervals keep it distributed across the cluster, unlike a set
of devices in a single state row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.times import duration_micros, micros_between, period_index
from gatetally.operators.joins import lookup_join

INTERVAL_COLUMNS = ("user_id", "device_id", "first_login", "last_login", "logins")


def to_activity_intervals(logins: DataFrame) -> DataFrame:
    """Convert each login to its own activity interval."""
    return logins.select(
        "user_id",
        "device_id",
        F.col("login_time").alias("first_login"),
        F.col("login_time").alias("last_login"),
        F.lit(1).cast("bigint").alias("logins"),
    )


def merge_activity_intervals(intervals: DataFrame, gap: str) -> DataFrame:
    """Merge intervals into one per session and device, with ``session_start`` and ``session_end``.

    Inactivity longer than ``gap`` ends a session.
    """
    gap_micros = duration_micros(gap)
    # Intervals starting in the same gap-sized slice share a session, so only slices are sorted.
    sliced = intervals.withColumn(
        "slice", period_index(F.col("first_login"), gap_micros)
    )
    slices = sliced.groupBy("user_id", "slice").agg(
        F.min("first_login").alias("start"), F.max("last_login").alias("end")
    )
    user_window = Window.partitionBy("user_id").orderBy("slice")
    active_until = F.max("end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = slices.withColumn(
        "after_pause", micros_between(active_until, F.col("start")) > gap_micros
    ).withColumn("session_no", F.count_if("after_pause").over(user_window))
    session_window = Window.partitionBy("user_id", "session_no")
    session_bounds = numbered.select(
        "user_id",
        "slice",
        F.min("start").over(session_window).alias("session_start"),
        F.max("end").over(session_window).alias("session_end"),
    )
    return (
        lookup_join(sliced, session_bounds, ["user_id", "slice"])
        .groupBy("user_id", "session_start", "session_end", "device_id")
        .agg(
            F.min("first_login").alias("first_login"),
            F.max("last_login").alias("last_login"),
            F.sum("logins").alias("logins"),
        )
    )


def aggregate_sessions(merged_intervals: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`merge_activity_intervals` to one row per session."""
    sessions = merged_intervals.groupBy("user_id", "session_start", "session_end").agg(
        F.sum("logins").alias("logins"), F.count("device_id").alias("devices")
    )
    column_renames = {"session_start": "first_login", "session_end": "last_login"}
    return sessions.withColumnsRenamed(column_renames)
