"""Load the raw topic into a table that supports additive schema evolution.

The table keeps its schema history, with versions numbered from 1. A row's ``loaded_under`` version
never changes, and its ``filled_to`` partition gives the version its columns are populated up to.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gatetally import schemas
from gatetally.jobs.job import BatchJob, CheckFailed
from gatetally.operators.codec import with_payload
from gatetally.operators.logins import apply_cleaning_rules
from gatetally.settings import SettingsError
from gatetally.sources.scratch import materialize
from gatetally.sources.tables import Batch, VersionedTable, read_folder
from gatetally.sources.topics import (
    ENVELOPE_SCHEMA,
    POSITION_COLUMNS,
    for_each_batch,
    empty_messages_df,
)
from gatetally.streaming.job import StreamJob


@dataclass(frozen=True, kw_only=True)
class LoadRawTable(StreamJob):
    """Store every JSON object in the raw topic as a cleaned row with the declared schema.

    The job can restart with a schema that adds fields, which are null in existing rows until
    backfilled. A schema that drops a field or changes its type is rejected.
    """

    table_location: str
    schema_location: str = schemas.RAW_LOGIN

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read the table with its latest schema."""
        return _table(spark, self.table_location).read().drop("filled_to")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        table = _table(messages.sparkSession, self.table_location)
        schema, schema_history = schemas.load_schema(
            self.schema_location
        ), table.notes().get("schemas", [])
        previous_schema = (
            StructType.fromJson(schema_history[-1]) if schema_history else StructType()
        )
        if breaking_changes := schemas.find_breaking_changes(previous_schema, schema):
            raise SettingsError(
                f"{self.schema_location} drops or retypes: {', '.join(breaking_changes)}"
            )
        has_new_fields = bool(schemas.find_breaking_changes(schema, previous_schema))
        schema_history = schema_history + [schema.jsonValue()] * has_new_fields

        def load_batch(batch_df: DataFrame, batch: Batch | None) -> None:
            schema_version = F.lit(len(schema_history))
            rows = _parse_raw_rows(
                batch_df.withColumn("loaded_under", schema_version),
                schema,
                "loaded_under",
            )
            table.append(
                rows.withColumn("filled_to", schema_version),
                batch,
                schemas=schema_history,
            )

        if has_new_fields:
            load_batch(empty_messages_df(messages.sparkSession), None)
        return for_each_batch(messages, load_batch)


@dataclass(frozen=True, kw_only=True)
class BackfillRawTable(BatchJob):
    """Backfill added fields in a raw table's older rows from an archive of the raw topic.

    Up-to-date rows are neither read nor written. The load job must be stopped during the backfill.
    Rows whose message is missing from the archive are left unchanged and cause a ``CheckFailed``.
    """

    archive_location: str
    table_location: str

    def run(self, spark: SparkSession) -> DataFrame:
        table = _table(spark, self.table_location)
        columns = table.read().columns
        schema_history = table.notes()["schemas"]
        if stale_partitions := table.partitions() - {str(len(schema_history))}:
            stale_rows = table.read(stale_partitions)
            join_keys = list(POSITION_COLUMNS)
            archive = read_folder(spark, self.archive_location, ENVELOPE_SCHEMA)
            messages = archive.join(
                stale_rows.select(*POSITION_COLUMNS, "loaded_under"), join_keys
            )
            backfilled = _parse_raw_rows(
                messages, StructType.fromJson(schema_history[-1]), "loaded_under"
            )
            backfilled = materialize(backfilled.dropDuplicates(join_keys))
            merged = backfilled.withColumn(
                "filled_to", F.lit(len(schema_history))
            ).unionByName(stale_rows.join(backfilled, join_keys, "left_anti"))
            table.replace_partitions(
                merged.select(*columns),
                lambda p: p in stale_partitions,
                schemas=schema_history,
            )
            if missing_count := table.read(stale_partitions).count():
                raise CheckFailed(
                    f"{self.archive_location} lacks the messages of {missing_count} row(s)"
                )
        return table.read().drop("filled_to")


def _table(spark: SparkSession, location: str) -> VersionedTable:
    return VersionedTable(spark, location, partition_by="filled_to")


def _parse_raw_rows(
    messages: DataFrame, schema: StructType, *extra_columns: str
) -> DataFrame:
    parsed = with_payload(messages, schema).filter(F.col("payload").isNotNull())
    rows = apply_cleaning_rules(
        parsed.select(*POSITION_COLUMNS, *extra_columns, "payload.*")
    )
    return rows.withColumnRenamed("timestamp", "login_time")
