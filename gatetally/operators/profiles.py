"""Build user profiles that can be merged in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.operators.logins import (
    logins_from_archive,
    filter_has_user,
    deduplicate_messages,
)


def build_profiles(logins: DataFrame, origin: str) -> DataFrame:
    """Build one profile per user in ``logins``, tagged with the given ``origin``."""
    return combine_profiles(
        filter_has_user(logins).select(
            "user_id",
            F.col("login_time").alias("first_login"),
            F.col("login_time").alias("last_login"),
            F.lit(1).alias("logins"),
            F.col("locale").alias("last_locale"),
            F.lit(origin).alias("origin"),
        )
    )


def build_archive_profiles(archive: DataFrame) -> DataFrame:
    """Build one profile per user from the archive's deduplicated logins."""
    logins = deduplicate_messages(
        logins_from_archive(archive), "user_id", "locale", "login_time"
    )
    return build_profiles(logins, origin="archive")


def combine_profiles(partial_profiles: DataFrame) -> DataFrame:
    """Merge partial profiles into one per user, taking the locale from the latest login."""
    has_single_origin = F.min("origin") == F.max("origin")
    return partial_profiles.groupBy("user_id").agg(
        F.min("first_login").alias("first_login"),
        F.max("last_login").alias("last_login"),
        F.sum("logins").alias("logins"),
        F.max(F.struct("last_login", "last_locale"))["last_locale"].alias(
            "last_locale"
        ),
        F.when(has_single_origin, F.min("origin")).otherwise("both").alias("origin"),
    )
