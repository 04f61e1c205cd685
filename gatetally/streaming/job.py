"""Base class for streaming jobs, with shared source settings and query lifecycle helpers."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from gatetally.functions.times import duration_micros
from gatetally.operators.joins import CachedLookupTable
from gatetally.settings import require_one_of, require_positive
from gatetally.sources.tables import Batch, VersionedTable
from gatetally.sources.topics import Subscription, Topic, open_topic

_START_LOCK = threading.Lock()
_resident_tables: ContextVar[list[CachedLookupTable]] = ContextVar("resident_tables")


@dataclass(frozen=True, kw_only=True)
class StreamJob(ABC):
    """A job that consumes ``topic_in`` and resumes from ``checkpoint_location`` on restart.

    Attributes:
        bootstrap_server: A Kafka address, or a directory with one subdirectory per topic.
        starting_offsets: ``earliest`` or ``latest``; see ``Subscription``.
        max_per_batch: Maximum batch size, in messages for Kafka or files for a file source.
        trigger_interval: Minimum interval between batches; by default they run back to back.
        state_partitions: Number of shuffle and state partitions. Cannot change after the first run.
        kafka_options: Additional options for Spark's Kafka connector, such as ``minPartitions``.
        spark_settings: Spark SQL settings for this job only, such as its state store provider.
    """

    bootstrap_server: str
    topic_in: str
    checkpoint_location: str
    starting_offsets: str | None = None
    max_per_batch: int | None = None
    trigger_interval: str | None = None
    state_partitions: int | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    spark_settings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        require_one_of(
            "starting_offsets", self.starting_offsets, None, "earliest", "latest"
        )
        require_positive("max_per_batch", self.max_per_batch)
        require_positive("state_partitions", self.state_partitions)
        if self.trigger_interval:
            duration_micros(self.trigger_interval)

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Transform the stream of message envelopes and return a writer that is ready to start."""

    def stored_state(self, spark: SparkSession) -> VersionedTable | None:
        """Return the job's state table, or ``None`` if it does not manage its own state."""
        return None

    def set_aside(self, spark: SparkSession, batch: Batch) -> int:
        """Return the number of logins in ``batch`` quarantined because of their timestamp."""
        return 0

    def topics_in(self) -> list[str]:
        """Return the input topic names. ``writer`` receives one stream per topic."""
        return [self.topic_in]

    def inputs(self) -> list[tuple[Topic, Subscription]]:
        """Return each input topic paired with its subscription."""
        subscription_args = (
            self.checkpoint_location,
            self.starting_offsets,
            self.max_per_batch,
        )
        topics = map(self.topic, self.topics_in())
        return [
            (topic, Subscription(*subscription_args, i))
            for i, topic in enumerate(topics)
        ]

    def resident(self, df: DataFrame, join_keys: Sequence[str]) -> CachedLookupTable:
        """Cache a static lookup table until the job terminates. Call this from ``writer``."""
        table = CachedLookupTable(df, join_keys, self.state_partitions)
        _resident_tables.get([]).append(table)
        return table

    def topic(self, name: str) -> Topic:
        """Open the named topic on the job's Kafka broker or topic directory."""
        return open_topic(self.bootstrap_server, name, self.kafka_options)

    def start(self, spark: SparkSession, *, once: bool = False) -> StreamingQuery:
        """Start the job. With ``once``, it stops after processing currently available messages."""
        _resident_tables.set(cached_tables := [])
        streams = [
            topic.follow(spark, subscription) for topic, subscription in self.inputs()
        ]
        writer = self.writer(*streams).option(
            "checkpointLocation", self.checkpoint_location
        )
        if once:
            writer = writer.trigger(availableNow=True)
        elif self.trigger_interval:
            writer = writer.trigger(processingTime=self.trigger_interval)
        settings = dict(self.spark_settings)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _START_LOCK, _override_spark_conf(spark, settings):
            query = writer.start()
        for table in cached_tables:
            QueryWatcher(spark, query, on_end=table.release)
        return query

    def run_once(self, spark: SparkSession) -> StreamingQuery:
        """Process all messages received since the last run and return the terminated query."""
        query = self.start(spark, once=True)
        with stopping(query):
            query.awaitTermination()
        return query


class QueryWatcher(StreamingQueryListener):
    """Invokes callbacks for a single query's subsequent progress events and its termination."""

    def __init__(
        self,
        spark: SparkSession,
        query: StreamingQuery,
        on_progress: Callable[[StreamingQueryProgress], None] = lambda report: None,
        on_end: Callable[[], None] = lambda: None,
    ):
        self._streams = spark.streams
        self._run_id = query.runId
        self._on_progress = on_progress
        self._on_end = on_end
        self._streams.addListener(self)
        if not query.isActive:
            self._finish()

    def onQueryStarted(self, event) -> None:
        """Do nothing; the listener is registered after the query has started."""

    def onQueryProgress(self, event) -> None:
        if str(event.progress.runId) == self._run_id:
            self._on_progress(event.progress)

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self._run_id:
            self._finish()

    def _finish(self) -> None:
        self._streams.removeListener(self)
        self._on_end()


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop ``query`` when the ``with`` block exits, even if an exception is raised."""
    try:
        yield query
    finally:
        query.stop()


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration.

    A streaming query copies the configuration on start, so it can be restored right afterwards.
    """
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
