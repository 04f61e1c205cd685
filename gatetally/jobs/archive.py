"""Jobs that maintain the raw archive and the tables derived from it."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally.functions.times import timestamp_literal, parse_epoch_micros, utc_date
from gatetally.jobs.job import BatchJob, CheckFailed, DatedArchiveJob
from gatetally.operators import devices, sketches
from gatetally.operators.logins import (
    read_login_archive,
    filter_by_login_time,
    logins_from_archive,
)
from gatetally.operators.window_ranges import (
    count_distinct_per_window,
    with_window_range,
)
from gatetally.operators.windows import WindowConfig
from gatetally.sources.scratch import materialize
from gatetally.sources.tables import (
    VersionedTable,
    get_partition_names,
    read_folder,
    write_partitioned,
)
from gatetally.sources.topics import POSITION_COLUMNS


@dataclass(frozen=True, kw_only=True)
class RebuildWindowStats(DatedArchiveJob):
    """Recompute exact window statistics from the archive and overwrite their date partitions.

    No records are dropped as late and no windows remain open. Windows are partitioned by their
    start date.
    """

    window_duration: str = WindowConfig.duration
    slide_duration: str = WindowConfig.slide

    def __post_init__(self):
        super().__post_init__()
        WindowConfig(self.window_duration, self.slide_duration)

    def run(self, spark: SparkSession) -> DataFrame:
        window_config = WindowConfig(self.window_duration, self.slide_duration)
        logins = logins_from_archive(self.archive(spark, window_config.duration_micros))
        stats = count_distinct_per_window(
            with_window_range(logins, window_config), window_config
        )
        dated_stats = stats.select(
            utc_date(F.col("window_start")).alias("window_date"), "*"
        )
        table = VersionedTable(spark, self.table_location, partition_by="window_date")
        table.replace_partitions(
            dated_stats.filter(self.in_range(F.col("window_date"))), self.covers
        )
        return table.read()


@dataclass(frozen=True, kw_only=True)
class SummariseDays(DatedArchiveJob):
    """Store a mergeable summary of logins, users and devices per date and locale."""

    def run(self, spark: SparkSession) -> DataFrame:
        summaries = sketches.daily_summaries(logins_from_archive(self.archive(spark)))
        table = VersionedTable(spark, self.table_location, partition_by="login_date")
        table.replace_partitions(summaries, self.covers)
        return table.read()


@dataclass(frozen=True, kw_only=True)
class CompactArchive(BatchJob):
    """Deduplicate and compact the archive into arrival date partitions, then verify the output.

    The input may hold raw topic messages or typed rows. Its columns are preserved and it is never
    modified. Later runs append only the messages missing from the output, so a daily run produces
    a few large files per date, after which older input dates can be expired.

    Attributes:
        arrived_from: Only process messages that arrived on or after this date.
    """

    archive_location: str
    output_location: str
    arrived_from: str | None = None

    def __post_init__(self):
        if f"{self.output_location}/".startswith(
            f"{self.archive_location.rstrip('/')}/"
        ):
            raise ValueError("output_location must lie outside archive_location")
        if self.arrived_from:
            date.fromisoformat(self.arrived_from)

    def run(self, spark: SparkSession) -> DataFrame:
        source, arrival_date = spark.read.parquet(self.archive_location), F.col(
            "arrival_date"
        )
        if "arrival_date" not in source.columns:
            source = source.withColumn("arrival_date", utc_date(F.col("broker_time")))
        if self.arrived_from:
            source = source.filter(
                arrival_date >= date.fromisoformat(self.arrived_from)
            )
        partition_filter = arrival_date.cast("string").isin(
            *get_partition_names(source, arrival_date)
        )

        def read_target() -> DataFrame:
            target = read_folder(spark, self.output_location, source.schema)
            return target.filter(partition_filter).select(*source.columns)

        missing = (
            source.distinct()
            .join(read_target(), list(POSITION_COLUMNS), "left_anti")
            .select(*source.columns)
        )
        write_partitioned(
            missing, self.output_location, "arrival_date", POSITION_COLUMNS, append=True
        )
        report = materialize(reconcile(source, read_target()))
        if not report.filter(F.col("not_once") > 0).isEmpty():
            raise CheckFailed(
                f"{self.output_location} does not hold every message exactly once"
            )
        return report.drop("not_once")


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare source and target row counts and contents per arrival date.

    ``not_once`` counts messages that are missing, duplicated or unexpected in the target, or that
    differ in any column.
    """
    is_written = F.col("is_written")
    combined = source.withColumn("is_written", F.lit(False)).unionByName(
        target.withColumn("is_written", F.lit(True))
    )
    row_hash = F.xxhash64(*source.columns, *(F.isnull(name) for name in source.columns))
    messages = combined.groupBy(*POSITION_COLUMNS).agg(
        (F.min(row_hash) != F.max(row_hash)).alias("changed"),
        F.count_if(~is_written).alias("read"),
        F.count_if(is_written).alias("written"),
        F.min("broker_time").alias("arrival"),
    )
    return messages.groupBy(utc_date(F.col("arrival")).alias("arrival_date")).agg(
        F.sum("read").alias("rows_read"),
        F.sum("written").alias("rows_written"),
        (F.sum("read") - F.sum("written")).alias("rows_removed"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
        F.count_if(F.expr("written != 1 or read = 0 or changed")).alias("not_once"),
    )


@dataclass(frozen=True, kw_only=True)
class TrackDeviceVersions(BatchJob):
    """Maintain each device's app version history with validity intervals (SCD Type 2).

    The first run does a full load. Later runs incrementally merge logins that arrived since the
    last run, or since ``arrived_from`` if that is earlier. ``arrived_before`` excludes the latest
    arrivals, for an archive that is still being written. The table is partitioned by the start
    date of each version run, and a merge rewrites only the affected partitions.
    """

    archive_location: str
    table_location: str
    arrived_from: str | None = None
    arrived_before: str | None = None

    def __post_init__(self):
        for bound in filter(None, (self.arrived_from, self.arrived_before)):
            parse_epoch_micros(bound)

    def run(self, spark: SparkSession) -> DataFrame:
        table = VersionedTable(spark, self.table_location, partition_by="opened_on")
        watermark = table.notes()
        arrival_time = F.col("broker_time")
        archive = read_login_archive(spark, self.archive_location)
        if self.arrived_before:
            archive = archive.filter(
                arrival_time
                < timestamp_literal(parse_epoch_micros(self.arrived_before))
            )
        logins = new_logins = logins_from_archive(archive)
        if watermark:
            new_logins = logins.filter(
                arrival_time >= timestamp_literal(self._first_unread(logins, watermark))
            )
        arrival_counts = new_logins.groupBy(
            F.unix_micros(arrival_time).alias("at")
        ).count()
        new_watermark = next(
            (row.asDict() for row in arrival_counts.orderBy(F.desc("at")).take(1)), {}
        )

        if not watermark:
            table.replace(
                _with_opened_date(devices.build_version_runs(logins)), **new_watermark
            )
        elif new_watermark and new_watermark["at"] >= watermark["at"]:
            stale_runs, rebuilt_runs = devices.merge_version_runs(
                table.read(),
                new_logins,
                lambda start: logins_from_archive(filter_by_login_time(archive, start)),
            )
            affected_dates = get_partition_names(
                stale_runs.unionByName(_with_opened_date(rebuilt_runs)), "opened_on"
            )
            unchanged_runs = table.read(affected_dates).join(
                stale_runs, ["device_id", "run_no"], "left_anti"
            )
            merged = unchanged_runs.unionByName(_with_opened_date(rebuilt_runs))
            table.replace_partitions(
                merged, lambda day: day in affected_dates, **new_watermark
            )
        return table.read().drop("opened_by", "closed_by", "opened_on")

    def _first_unread(self, logins: DataFrame, watermark: dict) -> int:
        """Return the arrival time to resume from, in epoch microseconds.

        Logins at the high watermark are reprocessed only if their count has changed, unless
        ``arrived_from`` forces an earlier start.
        """
        count_at_watermark = logins.filter(
            F.col("broker_time") == timestamp_literal(watermark["at"])
        ).count()
        start = watermark["at"] + (count_at_watermark == watermark["count"])
        return (
            min(start, parse_epoch_micros(self.arrived_from))
            if self.arrived_from
            else start
        )


def _with_opened_date(runs: DataFrame) -> DataFrame:
    return runs.withColumn("opened_on", utc_date(F.col("valid_from")))
