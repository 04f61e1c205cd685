"""Jobs that ingest the login topics into data lake tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatetally import schemas
from gatetally.functions.times import from_epoch_seconds, hour_of_day, utc_date
from gatetally.operators.codec import with_payload
from gatetally.operators.logins import (
    read_login_archive,
    to_archive_rows,
    logins_from_raw,
)
from gatetally.operators.profiles import (
    build_archive_profiles,
    combine_profiles,
    build_profiles,
)
from gatetally.settings import require_positive
from gatetally.sources.tables import Batch, VersionedTable, read_folder
from gatetally.sources.topics import (
    ENVELOPE,
    ENVELOPE_SCHEMA,
    POSITION_COLUMNS,
    for_each_batch,
    empty_messages_df,
)
from gatetally.streaming.job import StreamJob


@dataclass(frozen=True, kw_only=True)
class ArchiveTopic(StreamJob):
    """Archive a topic byte for byte, exactly once, partitioned by arrival date and hour."""

    archive_location: str

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        arrival = F.col("broker_time")
        partition_cols = {
            "arrival_date": utc_date(arrival),
            "arrival_hour": hour_of_day(arrival),
        }
        writer = messages.withColumns(partition_cols).writeStream.format("parquet")
        return writer.partitionBy(*partition_cols).option("path", self.archive_location)

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read the archived messages."""
        return read_folder(spark, self.archive_location, ENVELOPE_SCHEMA).select(
            *ENVELOPE
        )


@dataclass(frozen=True, kw_only=True)
class ArchiveLogins(StreamJob):
    """Archive the raw topic as typed rows, exactly once, partitioned by login date.

    Late-arriving logins are still written to their login date's partition, so date-range queries
    can prune partitions and do not need to parse messages.
    """

    archive_location: str

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        login_date = utc_date(from_epoch_seconds(F.col("login_epoch")))
        archive_df = to_archive_rows(messages).withColumn("login_date", login_date)
        writer = archive_df.writeStream.format("parquet").partitionBy("login_date")
        return writer.option("path", self.archive_location)


@dataclass(frozen=True, kw_only=True)
class LoadCleanTable(StreamJob):
    """Load the clean topic into a typed table partitioned by login date, for non-Kafka consumers.

    Logins go to the ``status=loaded`` partition. Messages without a valid timestamp go to
    ``status=rejected`` with their raw bytes. A single write commits both partitions, so each
    message appears in exactly one.
    """

    table_location: str
    schema_location: str = schemas.CLEAN_LOGIN

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        writer = self._sorted_out(messages).writeStream.format("parquet")
        return writer.partitionBy("status", "login_date").option(
            "path", self.table_location
        )

    def loaded(self, spark: SparkSession) -> DataFrame:
        """Read the successfully loaded logins."""
        fields = [
            f
            for f in schemas.load_schema(self.schema_location).names
            if f != "timestamp"
        ]
        return self._stored(spark, "loaded").select(
            *POSITION_COLUMNS, "login_date", "login_time", *fields
        )

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Read the messages rejected for lacking a valid login timestamp."""
        return self._stored(spark, "rejected").select(*ENVELOPE)

    def _sorted_out(self, messages: DataFrame) -> DataFrame:
        parsed = with_payload(messages, schemas.load_schema(self.schema_location))
        flattened = parsed.select(*ENVELOPE, "payload.*").withColumnRenamed(
            "timestamp", "login_time"
        )
        is_rejected = F.col("login_time").isNull()
        return flattened.withColumns(
            {
                "msg_value": F.when(is_rejected, F.col("msg_value")),
                "msg_key": F.when(is_rejected, F.col("msg_key")),
                "status": F.when(is_rejected, "rejected").otherwise("loaded"),
                "login_date": utc_date(F.col("login_time")),
            }
        )

    def _stored(self, spark: SparkSession, status: str) -> DataFrame:
        schema = self._sorted_out(empty_messages_df(spark)).schema
        return read_folder(spark, self.table_location, schema).filter(
            F.col("status") == status
        )


@dataclass(frozen=True, kw_only=True)
class MergeUserProfiles(StreamJob):
    """Bootstrap user profiles from the archive, then update them incrementally from the raw topic.

    A batch's users are spread across all files, so copy-on-write would rewrite the whole table.
    Instead, each batch appends partial profiles that are merged on read, and the table is
    compacted after ``max_parts`` batches.
    """

    archive_location: str
    table_location: str
    max_parts: int = 32

    def __post_init__(self):
        super().__post_init__()
        require_positive("max_parts", self.max_parts)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        spark = messages.sparkSession
        table = VersionedTable(spark, self.table_location)
        if not table.exists():
            table.replace(
                build_archive_profiles(read_login_archive(spark, self.archive_location))
            )

        def upsert_batch(logins: DataFrame, batch: Batch) -> None:
            updates = build_profiles(logins, origin="topic")
            if len(table.folders()) < self.max_parts:
                table.append(updates, batch)
            else:
                table.replace(
                    combine_profiles(table.read().unionByName(updates)), batch
                )

        return for_each_batch(
            logins_from_raw(messages, ["user_id", "locale"]), upsert_batch
        )

    def profiles(self, spark: SparkSession) -> DataFrame:
        """Return the current profile for each user."""
        return combine_profiles(VersionedTable(spark, self.table_location).read())
