"""Pseudonymised logins and k-anonymous counts for sharing outside the team."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.fields import pseudonymise
from gatetally.functions.times import utc_date
from gatetally.operators.logins import filter_has_user, deduplicate_messages


def with_ip_pseudonym(logins: DataFrame, salt: str) -> DataFrame:
    """Replace ``ip`` with ``ip_hash``. Keep the salt secret: addresses are easy to enumerate."""
    return logins.withColumn("ip", pseudonymise(F.col("ip"), salt)).withColumnRenamed(
        "ip", "ip_hash"
    )


def k_anonymous_counts(logins: DataFrame, min_users: int = 5) -> DataFrame:
    """Return daily counts by locale and device type, with at least ``min_users`` users per row.

    Smaller groups are pooled into one row per day, which is suppressed if it is still too small.
    """
    group_keys = ["login_date", "locale", "device_type"]
    login_date = utc_date(F.col("login_time")).alias("login_date")
    deduplicated = deduplicate_messages(
        filter_has_user(logins), login_date, "locale", "device_type", "user_id"
    )
    user_logins = deduplicated.groupBy(*group_keys, "user_id").count()
    group_counts = user_logins.groupBy(*group_keys).agg(
        F.sum("count").alias("logins"), F.count("*").alias("users")
    )

    # The first ``min_users`` users are enough to detect a small group and include all its users.
    # Spark applies that limit before the shuffle, so no task receives a large group in full.
    group_window = Window.partitionBy(*group_keys)
    ranked_users = user_logins.withColumn(
        "place", F.row_number().over(group_window.orderBy("user_id"))
    )
    small_group_users = (
        ranked_users.filter(F.col("place") <= min_users)
        .withColumn("size", F.count("*").over(group_window))
        .filter(F.col("size") < min_users)
    )
    pooled_counts = small_group_users.groupBy("login_date").agg(
        F.sum("count").alias("logins"), F.count_distinct("user_id").alias("users")
    )
    combined = group_counts.withColumn("pooled", F.lit(False)).unionByName(
        pooled_counts.withColumn("pooled", F.lit(True)), allowMissingColumns=True
    )
    return combined.filter(F.col("users") >= min_users).select(
        "login_date", "pooled", "locale", "device_type", "logins", "users"
    )
