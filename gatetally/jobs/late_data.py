"""Jobs for logins that arrive after their windows have closed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatetally.functions.times import (
    duration_micros,
    period_index,
    add_micros,
    utc_date,
)
from gatetally.jobs.job import CatchUpJob
from gatetally.operators.joins import broadcast_if_small, join_null_safe
from gatetally.operators.lateness import max_times_per_batch, find_late_logins
from gatetally.operators.logins import logins_from_clean
from gatetally.operators.window_ranges import (
    count_distinct_per_window,
    last_window_ended_by,
    with_window_range,
)
from gatetally.operators.windows import DEVICES, USERS, WindowConfig
from gatetally.settings import require_positive
from gatetally.sources.scratch import materialize
from gatetally.sources.tables import (
    AppendTable,
    Batch,
    VersionedTable,
    get_partition_names,
)
from gatetally.sources.topics import ARRIVAL_ORDER, ENVELOPE_SCHEMA, for_each_batch

_GROUP_KEYS = ["window_start", "locale"]
_LATE_SCHEMA = (
    f"{ENVELOPE_SCHEMA}, locale string, login_time timestamp, watermark_time timestamp, "
    "windows_missed int"
)
_CHANGES_SCHEMA = (
    "window_start timestamp, locale string, change_type string, old_users bigint, "
    "new_users bigint, old_devices bigint, new_devices bigint"
)


@dataclass(frozen=True, kw_only=True)
class LateDataJob(CatchUpJob):
    """Base class for clean-topic jobs that share the window job's window and watermark settings."""

    window_duration: str = WindowConfig.duration
    slide_duration: str = WindowConfig.slide
    watermark_duration: str = WindowConfig.delay

    def __post_init__(self):
        self.windowing()

    def windowing(self) -> WindowConfig:
        """Return the window job's window duration, slide and watermark delay."""
        return WindowConfig(
            self.window_duration, self.slide_duration, self.watermark_duration
        )


@dataclass(frozen=True, kw_only=True)
class ReportLateLogins(LateDataJob):
    """Append messages that the watermark drops from any window to a table, with their raw bytes.

    Attributes:
        batch_interval: The arrival-time interval covered by one micro-batch of the window job.
    """

    batch_interval: str

    def __post_init__(self):
        super().__post_init__()
        require_positive("batch_interval", duration_micros(self.batch_interval))

    def run(self, spark: SparkSession) -> DataFrame:
        self.catch_up(spark)
        return VersionedTable(spark, self.table_location).read()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        table = VersionedTable(messages.sparkSession, self.table_location)
        max_times_table = VersionedTable(
            messages.sparkSession, f"{self.table_location}/batch_leaders"
        )
        table.create(_LATE_SCHEMA)
        max_times_table.create("broker_time timestamp, login_time timestamp")

        def report_batch(batch_df: DataFrame, batch: Batch) -> None:
            # Each earlier batch is represented by its max login time, in a row that joins to no message.
            logins = materialize(logins_from_clean(batch_df, ["locale"]))
            logins = logins.unionByName(
                max_times_table.read(), allowMissingColumns=True
            )
            late_logins = materialize(
                find_late_logins(logins, self.batch_interval, self.windowing())
            )
            late_messages = batch_df.join(
                broadcast_if_small(late_logins), list(ARRIVAL_ORDER)
            )
            table.append(late_messages.select(*table.read().columns), batch)
            max_times_table.replace(
                max_times_per_batch(logins, self.batch_interval), batch
            )

        return for_each_batch(messages, report_batch)


@dataclass(frozen=True, kw_only=True)
class RepairLateWindows(LateDataJob):
    """Apply late logins to a table of window counts and return the changes made by this run.

    Windows affected by new logins are first upserted with their on-time counts. Distinct counts
    are not additive, so the job stores user and device ids partitioned by date and recomputes
    only the affected groups from them.
    """

    def run(self, spark: SparkSession) -> DataFrame:
        previous_writes = self._changes(spark).writes()
        self.catch_up(spark)
        return self._changes(spark).read(_CHANGES_SCHEMA, first_write=previous_writes)

    def table(self, spark: SparkSession) -> VersionedTable:
        """Return the window counts table."""
        return VersionedTable(spark, self.table_location, partition_by="window_date")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        spark = messages.sparkSession
        window_config = self.windowing()
        table = self.table(spark)
        change_log = self._changes(spark)
        logins_table = VersionedTable(
            spark, f"{self.table_location}/logins", partition_by="login_date"
        )

        def repair_batch(logins: DataFrame, batch: Batch) -> None:
            logins = materialize(
                logins.withColumn("login_date", utc_date(F.col("login_time")))
            )
            logins_table.append(logins, batch)
            groups = materialize(_get_window_groups(logins, window_config))
            ranges = materialize(
                _get_logins_for_groups(groups, logins_table, window_config)
            )

            def compute_group_counts(ranges: DataFrame) -> DataFrame:
                return join_null_safe(
                    _compute_window_counts(ranges, window_config),
                    groups,
                    _GROUP_KEYS,
                    "left_semi",
                )

            table.upsert(
                compute_group_counts(_clip_to_open_windows(ranges, window_config)),
                _merge_max_counts,
            )
            stored = table.read(
                get_partition_names(_with_window_date(groups), "window_date")
            )
            changes = materialize(_changes(stored, compute_group_counts(ranges)))
            change_log.append(changes, batch)
            corrected = changes.withColumnsRenamed(
                {"new_users": USERS, "new_devices": DEVICES}
            )
            table.upsert(
                _with_window_date(corrected.select(*_GROUP_KEYS, USERS, DEVICES)),
                _merge_max_counts,
            )

        fields = ["locale", "user_id", "device_id"]
        return for_each_batch(
            logins_from_clean(messages, fields, keep=["broker_time"]), repair_batch
        )

    def _changes(self, spark: SparkSession) -> AppendTable:
        return AppendTable(spark, f"{self.table_location}/changes")


def _get_window_groups(logins: DataFrame, window_config: WindowConfig) -> DataFrame:
    ranges = with_window_range(logins, window_config).select(
        "locale", "first_window", "last_window"
    )
    window_no = F.explode(F.sequence("first_window", "last_window"))
    windows = ranges.distinct().withColumn("window_no", window_no)
    start = F.timestamp_micros(F.col("window_no") * window_config.slide_micros)
    return windows.select(start.alias("window_start"), "locale").distinct()


def _get_logins_for_groups(
    groups: DataFrame, logins_table: VersionedTable, window_config: WindowConfig
) -> DataFrame:
    """Return stored logins in the slide intervals overlapping ``groups``, with their window ranges."""
    bounds = [
        F.col("window_start"),
        add_micros(F.col("window_start"), window_config.duration_micros - 1),
    ]
    days = groups.select(F.explode(F.sequence(*map(utc_date, bounds))).alias("day"))
    slides = F.explode(
        F.sequence(
            *(period_index(bound, window_config.slide_micros) for bound in bounds)
        )
    )
    slide_keys = materialize(
        groups.select("locale", slides.alias("last_window")).distinct()
    )
    ranges = with_window_range(
        logins_table.read(get_partition_names(days, "day")), window_config
    )
    return join_null_safe(
        ranges, broadcast_if_small(slide_keys), slide_keys.columns, "left_semi"
    )


def _clip_to_open_windows(ranges: DataFrame, window_config: WindowConfig) -> DataFrame:
    """Clip each login's range to the windows that were still open when it arrived."""
    watermark = add_micros(F.col("broker_time"), -window_config.delay_micros)
    first_open = last_window_ended_by(watermark, window_config) + 1
    return ranges.withColumn("first_window", F.greatest("first_window", first_open))


def _compute_window_counts(ranges: DataFrame, window_config: WindowConfig) -> DataFrame:
    return _with_window_date(
        count_distinct_per_window(ranges, window_config).drop("window_end")
    )


def _with_window_date(counts: DataFrame) -> DataFrame:
    return counts.withColumn("window_date", utc_date(F.col("window_start")))


def _changes(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return inserts for new groups and updates for groups whose counts increased.

    Decreases are ignored: late logins can only raise a count, so a lower recomputed count means
    that messages have expired from the topic.
    """
    old_counts = stored.withColumnsRenamed({USERS: "old_users", DEVICES: "old_devices"})
    is_new = F.col("old_users").isNull()
    has_increased = (F.col(USERS) > F.col("old_users")) | (
        F.col(DEVICES) > F.col("old_devices")
    )
    return (
        join_null_safe(recomputed, old_counts, _GROUP_KEYS, "left")
        .filter(is_new | has_increased)
        .select(
            *_GROUP_KEYS,
            F.when(is_new, "insert").otherwise("update").alias("change_type"),
            "old_users",
            F.greatest(USERS, "old_users").alias("new_users"),
            "old_devices",
            F.greatest(DEVICES, "old_devices").alias("new_devices"),
        )
    )


def _merge_max_counts(stored: DataFrame, corrected: DataFrame) -> DataFrame:
    groups = stored.unionByName(corrected).groupBy(*_GROUP_KEYS, "window_date")
    return groups.agg(F.max(USERS).alias(USERS), F.max(DEVICES).alias(DEVICES))
