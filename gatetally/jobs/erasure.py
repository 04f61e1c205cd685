"""Process account erasure requests and record an audit receipt."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally import schemas
from gatetally.jobs.job import BatchJob, CheckFailed
from gatetally.operators.codec import with_payload
from gatetally.operators.joins import broadcast_if_small, join_null_safe
from gatetally.sources.datasets import ARCHIVE_SCHEMA, REQUESTS_SCHEMA
from gatetally.sources.folders import FolderTable
from gatetally.sources.scratch import materialize, scratch_scope
from gatetally.sources.tables import (
    AppendTable,
    VersionedTable,
    get_partition_names,
    create_local_df,
)
from gatetally.sources.topics import ENVELOPE_SCHEMA, POSITION_COLUMNS

RECEIPT_SCHEMA = "store string, user_id string, requested_at timestamp, rows_before bigint, rows_after bigint"
# Matches a user id in a raw message value, even if the rest of the payload is malformed.
_USER_ID_PATTERN = '(?i)"user_id": *(?="([^"]*)")'


def with_named_owner(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``owner``: the row's ``user_id`` if it is in ``accounts``, otherwise null."""
    return rows.join(accounts, F.col("user_id") == F.col("owner"), "left")


def with_message_owner(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``owner``: the first id in a raw message that is in ``accounts``, otherwise null.

    The message key takes precedence, then the parsed ``user_id``, then any quoted value following
    a case-insensitive ``user_id`` key anywhere in the raw payload bytes.
    """
    # Latin-1 maps bytes to characters one to one, so the regex also works on invalid UTF-8.
    raw_text = F.coalesce(F.decode("msg_value", "ISO-8859-1"), F.lit(""))
    extracted_ids = F.regexp_extract_all(raw_text, F.lit(_USER_ID_PATTERN))
    candidate_ids = F.concat(
        F.array(F.col("msg_key").cast("string"), "payload.user_id"),
        F.transform(
            extracted_ids,
            lambda user_id: F.encode(user_id, "ISO-8859-1").cast("string"),
        ),
    )
    owners = (
        with_payload(messages, schemas.load_schema(schemas.RAW_LOGIN, ["user_id"]))
        .select(*POSITION_COLUMNS, F.posexplode(candidate_ids).alias("place", "owner"))
        .join(accounts, "owner")
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min_by("owner", "place").alias("owner"))
    )
    joined = messages.join(
        broadcast_if_small(materialize(owners)), list(POSITION_COLUMNS), "left"
    )
    return joined.select(*messages.columns, "owner")


@dataclass(frozen=True)
class PersonalDataStore:
    """A table containing personal data, with a function that resolves each row's owner."""

    name: str
    table: FolderTable | VersionedTable
    with_owner: Callable[[DataFrame, DataFrame], DataFrame] = with_named_owner

    def erase(self, accounts: DataFrame) -> DataFrame:
        """Rewrite affected partitions without ``accounts``; return prior row counts per owner."""
        table, owner = self.table, F.col("owner")
        partition = F.col(table.partition_by) if table.partition_by else F.lit("")
        rows_with_owner = self.with_owner(table.read(), accounts)
        counts_before = materialize(
            rows_with_owner.groupBy("owner", partition.alias("partition")).count()
        )
        if affected_partitions := get_partition_names(
            counts_before.filter(owner.isNotNull()), "partition"
        ):
            is_retained = (
                partition.cast("string").isin(*affected_partitions) & owner.isNull()
            )
            retained = rows_with_owner.filter(is_retained).drop("owner")
            table.replace_partitions(
                retained,
                lambda name: name in affected_partitions or not table.partition_by,
            )
        table.discard_own_leftovers()
        return counts_before.groupBy("owner").agg(F.sum("count").alias("count"))

    def tally(self, accounts: DataFrame) -> DataFrame:
        """Count stored rows per ``owner``, grouping all other accounts under null."""
        return self.with_owner(self.table.read(), accounts).groupBy("owner").count()


@dataclass(frozen=True, kw_only=True)
class EraseAccounts(BatchJob):
    """Delete the requested accounts from both archives and the profiles, and append a receipt.

    Both the typed and the raw archive must be compacted. No other job may write to the stores
    concurrently. The library never deletes superseded files from earlier runs, but they may
    contain erased rows, so the job raises ``CheckFailed`` listing them until they are removed.
    """

    requests_location: str
    archive_location: str
    raw_archive_location: str
    profiles_location: str
    receipts_location: str

    def stores(self, spark: SparkSession) -> list[PersonalDataStore]:
        """Return the ``archive``, ``raw`` and ``profiles`` stores."""

        def open_archive(location: str, schema: str) -> FolderTable:
            return FolderTable(
                spark, location, "arrival_date", f"{schema}, arrival_date date"
            )

        return [
            PersonalDataStore(
                "archive", open_archive(self.archive_location, ARCHIVE_SCHEMA)
            ),
            PersonalDataStore(
                "raw",
                open_archive(self.raw_archive_location, ENVELOPE_SCHEMA),
                with_message_owner,
            ),
            PersonalDataStore(
                "profiles", VersionedTable(spark, self.profiles_location)
            ),
        ]

    def run(self, spark: SparkSession) -> DataFrame:
        for location in (self.archive_location, self.raw_archive_location):
            input_files = (
                spark.read.schema("msg_offset bigint").parquet(location).inputFiles()
            )
            if not all("/arrival_date=" in file for file in input_files):
                raise CheckFailed(f"{location} is not a compacted archive")
        return self.erase_from(spark, self.stores(spark))

    def erase_from(
        self, spark: SparkSession, stores: Sequence[PersonalDataStore]
    ) -> DataFrame:
        """Erase the requested accounts from ``stores`` and return the receipt.

        Each store deletes only the superseded files that it wrote itself. For each store, the
        receipt has one row per requested account and one row for all other accounts.
        """
        requests = spark.read.schema(REQUESTS_SCHEMA).parquet(self.requests_location)
        receipts = AppendTable(spark, self.receipts_location)
        prior_writes = receipts.writes()
        with scratch_scope():
            account_requests = requests.dropna(subset="user_id").groupBy(
                F.col("user_id").alias("owner")
            )
            account_requests = materialize(
                account_requests.agg(F.min("requested_at").alias("requested_at"))
            )
            receipts.append(
                reduce(
                    DataFrame.union,
                    (_erase_from_store(store, account_requests) for store in stores),
                )
            )

        receipt = receipts.read(RECEIPT_SCHEMA, first_write=prior_writes)
        if mismatch := receipt.filter(
            "rows_after != if(user_id is null, rows_before, 0)"
        ).first():
            raise CheckFailed(
                f"store {mismatch['store']} kept an erased account or lost another"
            )
        if stale_folders := [
            folder for store in stores for folder in store.table.unused_folders()
        ]:
            raise CheckFailed(
                f"erased rows may remain until you remove: {' '.join(stale_folders)}"
            )
        return receipt


def _erase_from_store(store: PersonalDataStore, requests: DataFrame) -> DataFrame:
    accounts = broadcast_if_small(requests.select("owner"))
    receipt_rows = requests.union(
        create_local_df(requests.sparkSession, [{}], requests.schema)
    )
    counts_before = store.erase(accounts)
    for name, counts in (
        ("rows_before", counts_before),
        ("rows_after", store.tally(accounts)),
    ):
        receipt_rows = join_null_safe(
            receipt_rows, counts.withColumnRenamed("count", name), ["owner"], "left"
        )
    receipt = receipt_rows.fillna(0, ["rows_before", "rows_after"]).withColumnRenamed(
        "owner", "user_id"
    )
    return receipt.select(F.lit(store.name).alias("store"), "*")
