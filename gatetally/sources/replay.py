"""Replay a stored topic to a streaming job in chunks, in arrival order.

Which records a watermark drops depends on micro-batch boundaries. A replay sets those boundaries
at chosen arrival times to reproduce or simulate a job's behavior on historical traffic.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.times import duration_micros, timestamp_literal, period_start
from gatetally.sources import files
from gatetally.sources.scratch import create_scratch_folder


class Replay:
    """An initially empty folder topic at ``path`` that receives one chunk per iteration."""

    def __init__(self, messages: DataFrame, chunk_id: Column):
        self._spark = messages.sparkSession
        folder = create_scratch_folder(self._spark)
        self._waiting = f"{folder}/waiting"
        self.path = f"{folder}/topic"
        messages.withColumn("piece", chunk_id).write.partitionBy("piece").parquet(
            self._waiting
        )
        files.make_folder(self._spark, self.path)

    @classmethod
    def by_interval(cls, messages: DataFrame, interval: str) -> "Replay":
        """Create one chunk per arrival-time interval, keyed by its start in epoch microseconds."""
        interval_start = period_start(F.col("broker_time"), duration_micros(interval))
        return cls(messages, F.unix_micros(interval_start))

    @classmethod
    def in_halves(cls, messages: DataFrame) -> "Replay":
        """Split the arrival-time range in half: chunk 1 runs through the midpoint, chunk 2 after it."""
        arrival_micros = F.unix_micros("broker_time")
        min_arrival, max_arrival = messages.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).first()
        midpoint = 0 if min_arrival is None else (min_arrival + max_arrival) // 2
        return cls(
            messages,
            F.when(F.col("broker_time") <= timestamp_literal(midpoint), 1).otherwise(2),
        )

    def release(self, chunk_id: int) -> None:
        """Atomically publish a chunk's messages to the topic; do nothing if the chunk is empty."""
        staging_path = f"{self._waiting}/piece={chunk_id}"
        if files.exists(self._spark, staging_path):
            files.publish(self._spark, staging_path, f"{self.path}/piece={chunk_id}")

    def __iter__(self) -> Iterator[int]:
        """Publish the pending chunks in order, yielding each chunk's ID once it is visible."""
        names = files.list_matching_names(self._spark, f"{self._waiting}/piece=*")
        for chunk_id in sorted(int(name.removeprefix("piece=")) for name in names):
            self.release(chunk_id)
            yield chunk_id
