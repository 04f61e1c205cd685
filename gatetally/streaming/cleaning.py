"""Stage 1: jobs that clean and validate messages from the raw topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatetally.functions.times import duration_micros
from gatetally.operators.codec import decode, encode
from gatetally.operators.logins import apply_cleaning_rules, is_future_dated
from gatetally.operators.quality import with_rejection_reason
from gatetally.schemas import load_schema
from gatetally.sources.quarantine import Quarantine, rejection_struct
from gatetally.sources.scratch import cached
from gatetally.sources.tables import Batch
from gatetally.sources.topics import ENVELOPE, for_each_batch
from gatetally.streaming.job import StreamJob


@dataclass(frozen=True, kw_only=True)
class CleanLogins(StreamJob):
    """Clean every raw message and publish it to ``topic_out`` under the same key.

    A single far-future timestamp would advance the downstream watermark and make all subsequent
    logins late. If ``max_clock_lead`` is set, logins whose event time exceeds their arrival time
    by more than that duration are written to ``quarantine_location`` instead.
    """

    topic_out: str
    schema_location: str
    max_clock_lead: str | None = None
    quarantine_location: str | None = None

    def __post_init__(self):
        super().__post_init__()
        if (self.max_clock_lead is None) != (self.quarantine_location is None):
            raise ValueError(
                "max_clock_lead and quarantine_location must be set together"
            )
        if self.max_clock_lead:
            duration_micros(self.max_clock_lead)

    def set_aside(self, spark: SparkSession, batch: Batch) -> int:
        if self.quarantine_location is None:
            return 0
        return Quarantine(spark, self.quarantine_location).count(batch)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        schema = load_schema(self.schema_location)
        output_topic = self.topic(self.topic_out)
        if self.max_clock_lead is None:
            return output_topic.stream_writer(
                encode(apply_cleaning_rules(decode(messages, schema)))
            )

        publish = output_topic.publisher(messages.sparkSession)
        quarantine = Quarantine(messages.sparkSession, self.quarantine_location)

        def route_batch(batch_df: DataFrame, batch: Batch) -> None:
            with cached(batch_df):
                publish(batch_df.filter(F.col("rejected").isNull()), batch)
                quarantine.add(batch_df.select("rejected.*"), batch)

        reason = F.when(
            is_future_dated(F.col("timestamp"), self.max_clock_lead), "future"
        )
        logins = apply_cleaning_rules(decode(messages, schema, keep=ENVELOPE))
        flagged_logins = logins.withColumn("rejected", rejection_struct(reason)).drop(
            *ENVELOPE
        )
        return for_each_batch(encode(flagged_logins, keep=["rejected"]), route_batch)


@dataclass(frozen=True, kw_only=True)
class ValidateLogins(StreamJob):
    """Forward valid raw messages to ``topic_out`` unchanged and quarantine invalid ones."""

    topic_out: str
    quarantine_location: str

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        publish = self.topic(self.topic_out).publisher(messages.sparkSession)
        quarantine = Quarantine(messages.sparkSession, self.quarantine_location)

        def route_batch(batch_df: DataFrame, batch: Batch) -> None:
            with cached(batch_df):
                publish(batch_df.filter(F.col("reason").isNull()), batch)
                quarantine.add(batch_df, batch)

        return for_each_batch(with_rejection_reason(messages), route_batch)
