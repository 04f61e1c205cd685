"""Message topics backed by a Kafka broker or a folder of Parquet files.

Both backends expose the same envelope columns, so jobs can read either interchangeably.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha1

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import SourceProgress

from gatetally.sources import files
from gatetally.sources.scratch import scratch_scope
from gatetally.sources.tables import AppendTable, Batch, create_local_df

ENVELOPE_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, broker_time timestamp, "
    "msg_key binary, msg_value binary"
)
ENVELOPE = (
    "topic",
    "partition_no",
    "msg_offset",
    "broker_time",
    "msg_key",
    "msg_value",
)
POSITION_COLUMNS = ("partition_no", "msg_offset")
ARRIVAL_ORDER = ("broker_time", *POSITION_COLUMNS)

KAFKA_FORMAT = "kafka"

# ``monotonically_increasing_id`` stores the row number within a task in its lower 33 bits.
_ROW_BITS = 33

# Matches the URI scheme and its slashes, which Spark does not format consistently.
_URI_SCHEME_PATTERN = "^[^/]*/+"

Publisher = Callable[[DataFrame, Batch | None], None]


def empty_messages_df(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the envelope schema."""
    return create_local_df(spark, [], ENVELOPE_SCHEMA)


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, Batch], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its restart-stable ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, Batch(stream_id, batch_id))

    return stream.writeStream.foreachBatch(process_batch)


@dataclass(frozen=True)
class Subscription:
    """Consumer settings for streaming from a topic.

    ``starting_offsets`` is ``earliest`` or ``latest`` and applies only to a new checkpoint. It
    defaults to ``latest`` for Kafka and ``earliest`` for a folder. ``max_per_batch`` counts
    messages for Kafka and files for a folder. ``source_no`` is the index of the source in the
    query plan, for consumers that read several topics.
    """

    checkpoint_location: str
    starting_offsets: str | None = None
    max_per_batch: int | None = None
    source_no: int = 0


class Topic(ABC):
    """A message log. Reads return ``ENVELOPE``; writes require ``msg_key`` and ``msg_value``."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read the topic from the earliest offsets, without committing any offsets."""

    @abstractmethod
    def follow(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        """Read the topic as a stream."""

    @abstractmethod
    def publisher(self, spark: SparkSession) -> Publisher:
        """Return a function that appends a bounded set of messages, such as a micro-batch."""

    @abstractmethod
    def backlogs(
        self,
        spark: SparkSession,
        subscription: Subscription,
        reports: Sequence[SourceProgress],
    ) -> list[int]:
        """Return the consumer lag, in messages, at each progress report, oldest first."""

    def publish(self, messages: DataFrame) -> None:
        """Append a bounded set of messages."""
        self.publisher(messages.sparkSession)(messages, None)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages, in any output mode."""
        return for_each_batch(messages, self.publisher(messages.sparkSession))


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Delivery is at-least-once, so consumers must handle duplicates."""

    bootstrap_server: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        options = self._options(subscribe=self.name, startingOffsets="earliest")
        return self._as_envelopes(
            spark.read.format(KAFKA_FORMAT).options(**options).load()
        )

    def follow(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        options = self._options(
            subscribe=self.name,
            startingOffsets=subscription.starting_offsets,
            maxOffsetsPerTrigger=subscription.max_per_batch,
        )
        return self._as_envelopes(
            spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )

    def publisher(self, spark: SparkSession) -> Publisher:
        def publish(messages: DataFrame, batch: Batch | None) -> None:
            writer = (
                self._as_records(messages).write.format(KAFKA_FORMAT).mode("append")
            )
            writer.options(**self._options(topic=self.name)).save()

        return publish

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        writer = self._as_records(messages).writeStream.format(KAFKA_FORMAT)
        return writer.options(**self._options(topic=self.name))

    def backlogs(
        self,
        spark: SparkSession,
        subscription: Subscription,
        reports: Sequence[SourceProgress],
    ) -> list[int]:
        def sum_offsets(offsets_json: str) -> int:
            return sum(json.loads(offsets_json)[self.name].values())

        return [
            sum_offsets(report.latestOffset) - sum_offsets(report.endOffset)
            for report in reports
        ]

    def _options(self, **kwargs) -> dict[str, str]:
        overrides = {
            name: str(value) for name, value in kwargs.items() if value is not None
        }
        return {
            **self.options,
            "kafka.bootstrap.servers": self.bootstrap_server,
            **overrides,
        }

    @staticmethod
    def _as_envelopes(records: DataFrame) -> DataFrame:
        return records.select(
            "topic",
            F.col("partition").cast("bigint").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )

    @staticmethod
    def _as_records(messages: DataFrame) -> DataFrame:
        return messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic stored as Parquet files of envelopes. Each micro-batch is appended exactly once.

    Restored messages keep their original offsets and timestamps, which may be out of order.
    Consumer progress is therefore tracked as a set of files, as in Spark's file source.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def follow(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if subscription.max_per_batch:
            reader = reader.option("maxFilesPerTrigger", subscription.max_per_batch)
        return _exclude_files(
            reader.parquet(self.path), self._files_at_joining(spark, subscription)
        )

    def publisher(self, spark: SparkSession) -> Publisher:
        """Return a publisher with one partition per task. Offsets increase, with gaps per write."""
        files.make_folder(spark, self.path)
        table = AppendTable(spark, self.path)
        row_in_task = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)

        def publish(messages: DataFrame, batch: Batch | None) -> None:
            metadata_columns = {
                "partition_no": F.spark_partition_id().cast("bigint"),
                "msg_offset": row_in_task + (table.writes() << _ROW_BITS),
                "broker_time": F.current_timestamp(),
            }
            table.append(self._envelopes(messages.withColumns(metadata_columns)), batch)

        return publish

    def restore(self, messages: DataFrame) -> None:
        """Append messages, preserving their partition, offset and broker timestamp."""
        AppendTable(messages.sparkSession, self.path).append(self._envelopes(messages))

    def writes(self, spark: SparkSession) -> int:
        """Return the number of writes to the topic."""
        return AppendTable(spark, self.path).writes()

    def backlogs(
        self,
        spark: SparkSession,
        subscription: Subscription,
        reports: Sequence[SourceProgress],
    ) -> list[int]:
        # ``endOffset`` holds the number of the latest source log entry; use -1 if there is none.
        end_offsets = [
            int([-1, *re.findall(r"\d+", report.endOffset or "")][-1])
            for report in reports
        ]
        file_offsets = _get_consumed_files(spark, subscription, end_offsets[-1])
        consumed = [
            file for file, offset in file_offsets.items() if offset <= end_offsets[0]
        ]
        pending = _exclude_files(
            self.read(spark), consumed + self._files_at_joining(spark, subscription)
        )
        counts = pending.groupBy(_file_id()).count().collect()
        return [
            sum(n for file, n in counts if file_offsets.get(file, end + 1) > end)
            for end in end_offsets
        ]

    @staticmethod
    def write_no(msg_offset: Column) -> Column:
        """Extract the zero-based write number from a published message's offset."""
        return F.shiftright(msg_offset, _ROW_BITS).cast("int")

    def _envelopes(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn("topic", F.lit(self.path.rpartition("/")[2])).select(
            *ENVELOPE
        )

    def _files_at_joining(
        self, spark: SparkSession, subscription: Subscription
    ) -> list[str]:
        """Return the file IDs to skip when starting at ``latest``, saved once for all restarts."""
        checkpoint = subscription.checkpoint_location
        skip_list_path = f"{checkpoint}/joined_after_{subscription.source_no}.json"
        if files.exists(spark, skip_list_path):
            return json.loads(files.read_text(spark, skip_list_path))
        has_run = files.exists(spark, f"{checkpoint}/offsets")
        if has_run or subscription.starting_offsets != "latest":
            return []
        file_ids = [
            row[0] for row in self.read(spark).select(_file_id()).distinct().collect()
        ]
        files.create_text(spark, skip_list_path, json.dumps(file_ids))
        return file_ids


def _file_id() -> Column:
    return F.sha1(F.regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, ""))


def _exclude_files(messages: DataFrame, file_ids: Iterable[str]) -> DataFrame:
    """Filter out messages from the given files. Spark prunes these files without opening them."""
    quoted_ids = ", ".join(f"'{file_id}'" for file_id in file_ids)
    if not quoted_ids:
        return messages
    return (
        messages.withColumn("file", _file_id())
        .filter(f"file not in ({quoted_ids})")
        .drop("file")
    )


def _get_consumed_files(
    spark: SparkSession, subscription: Subscription, end_offset: int
) -> dict[str, int]:
    """Map the ID of each consumed file to its offset in the source log."""
    log_dir = f"{subscription.checkpoint_location}/sources/{subscription.source_no}"
    file_offsets = {}
    for offset in range(end_offset, -1, -1):
        is_compacted = files.exists(
            spark, compact_path := f"{log_dir}/{offset}.compact"
        )
        lines = files.read_text(
            spark, compact_path if is_compacted else f"{log_dir}/{offset}"
        ).split("\n")
        for entry in map(json.loads, lines[1:]):
            file_offsets[
                sha1(
                    re.sub(_URI_SCHEME_PATTERN, "", entry["path"]).encode()
                ).hexdigest()
            ] = entry["batchId"]
        if is_compacted:
            break
    return file_offsets


def open_topic(
    bootstrap_server: str, name: str, kafka_options: Mapping[str, str] | None = None
) -> Topic:
    """Open the topic ``name`` on a broker (``host:port``) or under a folder (a path or URI).

    If ``name`` is itself a path or URI, that folder is used and ``bootstrap_server`` is ignored.
    """
    if "/" in name:
        return FolderTopic(name)
    is_listener = bootstrap_server.upper().startswith(
        ("PLAINTEXT://", "SSL://", "SASL_")
    )
    if "/" in bootstrap_server and not is_listener:
        return FolderTopic(f"{bootstrap_server.rstrip('/')}/{name}")
    return KafkaTopic(bootstrap_server, name, kafka_options or {})
