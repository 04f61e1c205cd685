"""A star schema of logins for reporting tools: a fact table and three dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally.functions.times import timestamp_literal, parse_epoch_micros, utc_date
from gatetally.jobs.job import BatchJob, CheckFailed
from gatetally.operators.joins import HotKeys, lookup_join
from gatetally.operators.logins import (
    read_login_archive,
    clean_archive,
    deduplicate_messages,
)
from gatetally.operators.ordered import (
    Ordering,
    assign_range_buckets,
    with_preceding_sums,
)
from gatetally.sources.scratch import materialize
from gatetally.sources.tables import VersionedTable, create_local_df
from gatetally.sources.topics import POSITION_COLUMNS

# Natural key columns for each dimension.
DIMENSIONS = {
    "user": ("user_id",),
    "device": ("device_id",),
    "client": ("app_version", "device_type"),
}
_FACT_SCHEMA = (
    "partition_no bigint, msg_offset bigint, load_no int, login_time timestamp, locale string, "
    "user_key bigint, device_key bigint, client_key bigint, arrival_date date"
)


@dataclass(frozen=True, kw_only=True)
class LoadWarehouse(BatchJob):
    """Incrementally load the archive into the warehouse at ``warehouse_location``.

    Facts and dimensions are append-only, so surrogate keys are stable. The all-null member has
    key 0, and new members get sequential keys in natural key order. Facts are written after the
    dimensions, and only if each matches exactly one member per dimension, so a failed load is
    safe to retry. A load with no new rows writes nothing.

    Attributes:
        arrived_from: Inclusive lower bound on arrival time. Overlapping an earlier load is safe.
        arrived_before: Exclusive upper bound on arrival time.
    """

    archive_location: str
    warehouse_location: str
    arrived_from: str | None = None
    arrived_before: str | None = None

    def __post_init__(self):
        for bound in filter(None, (self.arrived_from, self.arrived_before)):
            parse_epoch_micros(bound)

    def facts(self, spark: SparkSession) -> VersionedTable:
        """Return the fact table, partitioned by arrival date."""
        return VersionedTable(
            spark, f"{self.warehouse_location}/logins", "arrival_date"
        )

    def dimension(self, spark: SparkSession, name: str) -> VersionedTable:
        """Return the dimension table for ``name``, one of ``DIMENSIONS``."""
        return VersionedTable(spark, f"{self.warehouse_location}/{name}")

    def logins(self, spark: SparkSession) -> DataFrame:
        """Return the facts joined to their dimension attributes."""
        joined = facts = self.facts(spark).read()
        hot_keys = HotKeys.of_each(facts, [[f"{name}_key"] for name in DIMENSIONS])
        columns = [*POSITION_COLUMNS, "load_no", "login_time", "locale"]
        for name in DIMENSIONS:
            members = self.dimension(spark, name).read()
            joined = lookup_join(joined, members, [f"{name}_key"], hot=hot_keys)
            columns += members.columns
        return joined.select(*columns)

    def run(self, spark: SparkSession) -> DataFrame:
        fact_table = self.facts(spark)
        fact_table.create(_FACT_SCHEMA)
        keyed_facts = new_facts = materialize(self._unloaded(spark, fact_table.read()))
        hot_keys = HotKeys.of_each(new_facts, [[name] for name in DIMENSIONS])
        for name, fields in DIMENSIONS.items():
            members = _append_dimension_members(
                self.dimension(spark, name), name, fields, new_facts
            )
            keyed_facts = lookup_join(keyed_facts, members, [name], hot=hot_keys)

        if expected_count := new_facts.count():
            load_no = fact_table.notes().get("loads", 0) + 1
            keyed_facts = keyed_facts.withColumn("load_no", F.lit(load_no))
            keyed_facts = materialize(keyed_facts.select(*fact_table.read().columns))
            if set(
                keyed_facts.agg(
                    F.count("*"), F.count_distinct(*POSITION_COLUMNS)
                ).first()
            ) != {expected_count}:
                raise CheckFailed(
                    "not every fact finds exactly one member in each dimension"
                )
            fact_table.append(keyed_facts, loads=load_no)
        return fact_table.read()

    def _unloaded(self, spark: SparkSession, existing_facts: DataFrame) -> DataFrame:
        """Return facts not yet loaded, with each natural key as a struct for null-safe joins."""
        archive = read_login_archive(spark, self.archive_location)
        arrival_time = F.col("broker_time")
        if self.arrived_from:
            start = timestamp_literal(parse_epoch_micros(self.arrived_from))
            archive = archive.filter(arrival_time >= start)
            existing_facts = existing_facts.filter(
                F.col("arrival_date") >= utc_date(start)
            )
        if self.arrived_before:
            archive = archive.filter(
                arrival_time
                < timestamp_literal(parse_epoch_micros(self.arrived_before))
            )
        rows = deduplicate_messages(
            clean_archive(archive),
            F.col("timestamp").alias("login_time"),
            "locale",
            utc_date(arrival_time).alias("arrival_date"),
            *(F.struct(*fields).alias(name) for name, fields in DIMENSIONS.items()),
        )
        return rows.join(existing_facts, list(POSITION_COLUMNS), "left_anti")


def _append_dimension_members(
    table: VersionedTable, name: str, fields: Sequence[str], facts: DataFrame
) -> DataFrame:
    """Append new members from ``facts`` with surrogate keys and return the full key mapping."""
    surrogate_key = f"{name}_key"
    natural_key = F.struct(*fields).alias(name)
    if not table.exists():
        schema = ", ".join(
            [f"{surrogate_key} bigint", *(f"{field} string" for field in fields)]
        )
        table.replace(
            create_local_df(table.spark, [{surrogate_key: 0}], schema), last_key=0
        )
    new_members = (
        facts.select(name)
        .distinct()
        .join(table.read().select(natural_key), name, "left_anti")
    )
    new_members = materialize(new_members)
    last_key = table.notes()["last_key"]
    if new_count := new_members.count():
        ordering = Ordering([], [name], in_stretches=True)
        ranked = with_preceding_sums(
            assign_range_buckets(new_members, [name]), ordering, rank=F.lit(1)
        )
        keyed_members = ranked.select(
            (F.col("rank") + last_key + 1).alias(surrogate_key), f"{name}.*"
        )
        table.append(keyed_members, last_key=last_key + new_count)
    return table.read().select(surrogate_key, natural_key)
