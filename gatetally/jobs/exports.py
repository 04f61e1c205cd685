"""Jobs that publish login data to external consumers.

Each release is a plain Parquet folder. Publishing replaces the previous release, which is moved to
a location consumers cannot access; see ``FolderTable``.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gatetally.jobs.job import BatchJob
from gatetally.operators import privacy
from gatetally.operators.logins import (
    TEXT_FIELDS,
    read_login_archive,
    clean_archive,
    logins_from_archive,
    deduplicate_messages,
)
from gatetally.settings import require_positive
from gatetally.sources.folders import FolderTable


@dataclass(frozen=True, kw_only=True)
class ExportPseudonymised(BatchJob):
    """Overwrite the export of cleaned logins, replacing each IP address with a salted hash."""

    archive_location: str
    table_location: str
    salt: str = field(repr=False)

    def __post_init__(self):
        if not self.salt:
            raise ValueError("salt must not be empty")

    def run(self, spark: SparkSession) -> DataFrame:
        cleaned = clean_archive(read_login_archive(spark, self.archive_location))
        logins = deduplicate_messages(
            cleaned, *TEXT_FIELDS, cleaned["timestamp"].alias("login_time")
        )
        return _publish_release(
            privacy.with_ip_pseudonym(logins, self.salt), self.table_location
        )


@dataclass(frozen=True, kw_only=True)
class PublishAnonymisedCounts(BatchJob):
    """Overwrite the release of k-anonymous daily counts, each covering at least ``min_users``."""

    archive_location: str
    table_location: str
    min_users: int = 5

    def __post_init__(self):
        require_positive("min_users", self.min_users)

    def run(self, spark: SparkSession) -> DataFrame:
        logins = logins_from_archive(read_login_archive(spark, self.archive_location))
        return _publish_release(
            privacy.k_anonymous_counts(logins, self.min_users), self.table_location
        )


def _publish_release(rows: DataFrame, location: str) -> DataFrame:
    table = FolderTable(rows.sparkSession, location, "release", rows.schema)
    table.replace_whole(rows, "current")
    return table.read().drop("release")
