"""Stage 3: consumers of the stats topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatetally.operators import visits
from gatetally.operators.logins import make_on_map_transform
from gatetally.operators.stats_feed import (
    get_latest_records,
    has_window_bounds,
    merge_current_records,
    parse_stats_records,
    with_record_fields,
)
from gatetally.sources.datasets import load_states
from gatetally.sources.quarantine import Quarantine, rejection_struct
from gatetally.sources.scratch import cached
from gatetally.sources.tables import Batch, VersionedTable, read_folder
from gatetally.sources.topics import for_each_batch, empty_messages_df
from gatetally.streaming.job import StreamJob


@dataclass(frozen=True, kw_only=True)
class DashboardTotals(StreamJob):
    """Aggregate the stats topic and refresh the dashboard tables under ``output_location``.

    The tables are ``counters`` (per locale), ``headline`` (the totals and the latest record),
    ``map`` (every state) and ``off_map`` (the locales that the map cannot show). The counters are
    checkpointed, so a restart neither resets them nor double-counts a batch.

    Attributes:
        states_location: Lookup table of the states on the map. Defaults to the 50 US states.
    """

    output_location: str
    states_location: str | None = None

    def table(self, spark: SparkSession, name: str) -> VersionedTable:
        """Return the dashboard table with the given name."""
        return VersionedTable(spark, f"{self.output_location}/{name}")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        spark = messages.sparkSession
        states = load_states(spark, self.states_location)
        with_on_map = make_on_map_transform(states)
        view_builders = {
            "headline": visits.headline,
            "map": lambda counters: visits.build_state_map(counters, states),
            "off_map": lambda counters: counters.filter(~F.col("on_map")).drop(
                "on_map", "latest"
            ),
        }
        tables = {
            name: self.table(spark, name) for name in ("counters", *view_builders)
        }

        def refresh_tables(counters: DataFrame, batch: Batch) -> None:
            tables["counters"].replace(with_on_map(counters), batch)
            stored_counters = tables["counters"].read()
            for name, build_view in view_builders.items():
                tables[name].replace(build_view(stored_counters), batch)

        counters = visits.aggregate_locale_counters(
            parse_stats_records(messages), with_latest=True
        )
        tables["counters"].create(counters.withColumn("on_map", F.lit(True)).schema)
        return for_each_batch(counters, refresh_tables).outputMode("complete")


@dataclass(frozen=True, kw_only=True)
class DecodeStatsFeed(StreamJob):
    """Append stats topic records to a typed table, starting from the latest offsets by default."""

    table_location: str
    starting_offsets: str | None = "latest"

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        records = parse_stats_records(messages)
        return records.writeStream.format("parquet").option("path", self.table_location)

    def records(self, spark: SparkSession) -> DataFrame:
        """Read the records ingested so far."""
        return read_folder(
            spark,
            self.table_location,
            parse_stats_records(empty_messages_df(spark)).schema,
        )


@dataclass(frozen=True, kw_only=True)
class UpsertStats(StreamJob):
    """Upsert the latest record for each window and locale into a date-partitioned table.

    Attributes:
        quarantine_location: Output path for messages without a parseable window.
        totals_location: Optional output path for visit totals with resent windows deduplicated.
    """

    table_location: str
    quarantine_location: str
    totals_location: str | None = None

    def table(self, spark: SparkSession) -> VersionedTable:
        """Return the table of current records."""
        return VersionedTable(spark, self.table_location, partition_by="window_date")

    def totals(self, spark: SparkSession) -> DataFrame:
        """Return visit totals per locale, both with and without deduplication."""
        daily_totals = VersionedTable(spark, self.totals_location).read()
        sum_columns = [
            name
            for name in daily_totals.columns
            if name not in ("window_date", "locale")
        ]
        return daily_totals.groupBy("locale").agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        spark = messages.sparkSession
        reason = F.when(~F.col("is_record"), "not_object").when(
            ~has_window_bounds(), "no_window"
        )
        records = with_record_fields(messages).withColumn(
            "rejected", rejection_struct(reason)
        )
        stats_table = self.table(spark)
        stats_table.create(get_latest_records(records).schema)
        quarantine = Quarantine(spark, self.quarantine_location)
        totals_table = (
            VersionedTable(spark, self.totals_location)
            if self.totals_location
            else None
        )
        if totals_table:
            totals_table.create(
                visits.compute_deduplicated_totals(stats_table.read()).schema
            )

        def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
            with cached(batch_df):
                stats_table.upsert(
                    get_latest_records(batch_df), merge_current_records, batch
                )
                quarantine.add(batch_df.select("rejected.*"), batch)
            if totals_table and not totals_table.has_taken(batch):
                totals_table.replace(
                    _recompute_totals(totals_table, stats_table), batch
                )

        return for_each_batch(
            records.drop("topic", "msg_key", "msg_value"), upsert_batch
        )


def _recompute_totals(
    totals_table: VersionedTable, stats_table: VersionedTable
) -> DataFrame:
    """Return daily totals, recomputing only the date partitions written by the last upsert."""
    if not totals_table.folders():
        return visits.compute_deduplicated_totals(stats_table.read())
    dates = stats_table.last_written_partitions()
    unchanged = totals_table.read().filter(
        ~F.col("window_date").cast("string").isin(*dates)
    )
    return unchanged.unionByName(
        visits.compute_deduplicated_totals(stats_table.read(dates))
    )
