"""Stage 2: jobs that aggregate the clean topic into counts per window and locale."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from gatetally import schemas
from gatetally.functions.measures import DEFAULT_RELATIVE_ERROR
from gatetally.functions.times import utc_date
from gatetally.operators.codec import decode, encode
from gatetally.operators.logins import logins_from_clean
from gatetally.operators.stats_feed import GROUP_KEYS, with_message_key
from gatetally.operators.windows import (
    DEVICES,
    LOGINS,
    USERS,
    CountConfig,
    WindowConfig,
    get_updated_id_counts,
    aggregate_id_counts,
    flatten_window,
    compute_window_stats,
)
from gatetally.settings import require_one_of
from gatetally.sources.tables import Batch, VersionedTable
from gatetally.sources.topics import for_each_batch
from gatetally.streaming.job import StreamJob


@dataclass(frozen=True, kw_only=True)
class WindowJob(StreamJob):
    """Base class for jobs that aggregate the clean topic over sliding windows with a watermark.

    The checkpointed state depends on the window and count settings, so changing either
    requires a new ``checkpoint_location``.

    Attributes:
        measures: Any of ``logins``, ``unique_users`` and ``distinct_devices``.
        exact: Compute exact counts using one state row per ID instead of one sketch per group.
        relative_error: Standard error of the sketches.
    """

    schema_location: str
    window_duration: str
    slide_duration: str
    watermark_duration: str
    measures: Sequence[str] = (USERS, DEVICES)
    exact: bool = False
    relative_error: float = DEFAULT_RELATIVE_ERROR

    def __post_init__(self):
        super().__post_init__()
        self.windowing()
        self.counting()

    def windowing(self) -> WindowConfig:
        """Return the window and watermark configuration."""
        return WindowConfig(
            self.window_duration, self.slide_duration, self.watermark_duration
        )

    def counting(self) -> CountConfig:
        """Return the configured measures and their accuracy settings."""
        return CountConfig(self.measures, self.exact, self.relative_error)

    def logins(self, messages: DataFrame) -> DataFrame:
        """Parse messages into logins with the fields needed for aggregation."""
        fields = ["locale", *self.counting().fields]
        return logins_from_clean(messages, fields, self.schema_location)

    def counts(self, messages: DataFrame) -> DataFrame:
        """Return streaming counts per ``window`` and ``locale``."""
        return compute_window_stats(
            self.logins(messages), self.windowing(), self.counting()
        )


@dataclass(frozen=True, kw_only=True)
class PublishWindowCounts(WindowJob):
    """Publish counts per window and locale to ``topic_out``.

    By default, each window is emitted once, when it is finalized. Approximate counts also support
    the ``update`` and ``complete`` output modes.
    """

    topic_out: str
    output_mode: str = "append"

    def __post_init__(self):
        super().__post_init__()
        require_one_of("output_mode", self.output_mode, "append", "update", "complete")
        if self.exact:
            require_one_of("output_mode of exact counts", self.output_mode, "append")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        records = encode(with_message_key(self.counts(messages)))
        return (
            self.topic(self.topic_out)
            .stream_writer(records)
            .outputMode(self.output_mode)
        )

    def published(self, spark: SparkSession, keep: Sequence[str] = ()) -> DataFrame:
        """Read and decode the published records, retaining the envelope columns in ``keep``."""
        stats_schema = schemas.load_schema(schemas.STATS_RECORD)
        count_fields = [StructField(name, LongType()) for name in self.measures]
        schema = StructType(
            [
                stats_schema["window"],
                stats_schema["locale"],
                *count_fields,
                stats_schema["key"],
            ]
        )
        return flatten_window(
            decode(self.topic(self.topic_out).read(spark), schema, keep)
        )


@dataclass(frozen=True, kw_only=True)
class StoreWindowCounts(WindowJob):
    """Maintain a table of window counts, including partial results for open windows.

    In ``update`` mode, each batch upserts the groups it changed, and ``times_sent`` counts the
    upserts per group. In ``complete`` mode, each batch overwrites the table and no login is
    dropped as late, at the cost of unbounded state growth.
    """

    table_location: str
    output_mode: str = "update"

    def __post_init__(self):
        super().__post_init__()
        require_one_of("output_mode", self.output_mode, "update", "complete")
        if self.exact:
            require_one_of("output_mode of exact counts", self.output_mode, "update")

    def table(self, spark: SparkSession) -> VersionedTable:
        """Return the window counts table."""
        partition_by = "window_date" if self.output_mode == "update" else None
        return VersionedTable(spark, self.table_location, partition_by)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        table = self.table(messages.sparkSession)
        if self.output_mode == "complete":
            snapshots = flatten_window(self.counts(messages))
            table.create(snapshots.schema)
            return for_each_batch(snapshots, table.replace).outputMode("complete")

        def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
            table.upsert(self._changed_groups(batch_df), self._merge, batch)

        if self.exact:
            updates = get_updated_id_counts(
                self.logins(messages), self.windowing(), self.counting()
            )
        else:
            updates = self.counts(messages)
        table.create(self._changed_groups(updates).schema)
        return for_each_batch(updates, upsert_batch).outputMode("update")

    def _changed_groups(self, updates: DataFrame) -> DataFrame:
        if self.exact:
            updates = aggregate_id_counts(
                updates, ["window", "locale"], self.counting()
            )
        return flatten_window(updates).withColumns(
            {
                "times_sent": F.lit(1).cast("bigint"),
                "window_date": utc_date(F.col("window_start")),
            }
        )

    def _merge(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        def merge_measure(measure: str) -> Column:
            is_delta = self.exact and measure != LOGINS
            return F.sum(measure) if is_delta else F.min_by(measure, "age")

        combined = existing.withColumn("age", F.lit(1)).unionByName(
            updates.withColumn("age", F.lit(0))
        )
        return combined.groupBy("window_date", *GROUP_KEYS).agg(
            *(merge_measure(measure).alias(measure) for measure in self.measures),
            F.sum("times_sent").alias("times_sent"),
        )
