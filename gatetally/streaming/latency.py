"""Measure the cleaning stage's latency by consuming both the raw and clean topics."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally.functions.times import MINUTE, duration_micros, timestamp_literal
from gatetally.operators.logins import logins_from_clean, logins_from_raw
from gatetally.operators.reconciliation import compute_latencies, latency_by_minute
from gatetally.sources.scratch import materialize
from gatetally.sources.tables import AppendTable, Batch
from gatetally.sources.topics import ENVELOPE
from gatetally.streaming.carry_over import (
    INITIAL_WATERMARK,
    StatefulStreamJob,
    BatchContext,
)

_ID_COLUMNS = ["user_id", "device_id"]


@dataclass(frozen=True, kw_only=True)
class StageLatency(StatefulStreamJob):
    """Append cleaning latency metrics and overdue login counts per minute of raw arrival time.

    ``topic_in`` is the raw topic. A raw login is overdue unless one with the same time, user and
    device arrives on ``clean_topic`` within the ``deadline``. A minute is finalized once both
    topics have advanced past its end by more than ``deadline`` plus ``allowed_disorder``. Messages
    for an already finalized minute are quarantined. Minutes with overdue logins are also written
    to ``alerts_location``.
    """

    clean_topic: str
    alerts_location: str
    deadline: str = "1 minute"
    allowed_disorder: str = "1 minute"

    RESULT_SCHEMA: ClassVar[str] = (
        "minute_start timestamp, logins bigint, overdue bigint, "
        "p50_ms bigint, p95_ms bigint, max_ms bigint"
    )

    def __post_init__(self):
        super().__post_init__()
        self._wait_micros()

    def topics_in(self) -> list[str]:
        return [self.topic_in, self.clean_topic]

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Read the metrics for minutes that had overdue logins."""
        return AppendTable(spark, self.alerts_location).read(self.RESULT_SCHEMA)

    def logins(self, raw: DataFrame, clean: DataFrame) -> DataFrame:
        raw_logins = logins_from_raw(raw, _ID_COLUMNS, keep=ENVELOPE).withColumn(
            "is_raw", F.lit(True)
        )
        clean_logins = logins_from_clean(clean, _ID_COLUMNS, keep=ENVELOPE).withColumn(
            "is_raw", F.lit(False)
        )
        return raw_logins.unionByName(clean_logins)

    def objection(self, watermark: int) -> Column:
        return F.when(F.col("broker_time") <= timestamp_literal(watermark), "late")

    def advanced(self, metadata: dict, logins: DataFrame) -> dict:
        """Advance the watermark to the last microsecond of the latest finalized minute."""
        batch_max_times = dict(
            logins.groupBy("is_raw").agg(F.max(F.unix_micros("broker_time"))).collect()
        )
        max_times = {
            key: max(
                metadata.get(key, INITIAL_WATERMARK),
                batch_max_times.get(is_raw, INITIAL_WATERMARK),
            )
            for key, is_raw in (("newest_raw", True), ("newest_clean", False))
        }
        window_end = (
            (min(max_times.values()) - self._wait_micros() - 1) // MINUTE * MINUTE
        )
        return max_times | {"watermark": max(window_end - 1, metadata["watermark"])}

    def combine(self, context: BatchContext) -> DataFrame:
        login_key = F.struct("login_time", *_ID_COLUMNS).alias("login")
        return context.with_carried(
            context.logins.groupBy(login_key, "broker_time", "is_raw").count()
        )

    def finished(self, combined: DataFrame, context: BatchContext) -> DataFrame:
        latencies = compute_latencies(combined, duration_micros(self.deadline))
        return latency_by_minute(
            latencies.filter(
                F.col("broker_time") <= timestamp_literal(context.watermark)
            )
        )

    def unfinished(self, combined: DataFrame, context: BatchContext) -> DataFrame:
        return combined.filter(
            F.col("broker_time") > timestamp_literal(context.watermark)
        )

    def publisher(self, spark: SparkSession) -> Callable[[DataFrame, Batch], None]:
        append_metrics = super().publisher(spark)
        alerts_table = AppendTable(spark, self.alerts_location)

        def publish(metrics: DataFrame, batch: Batch) -> None:
            metrics = materialize(metrics)
            append_metrics(metrics, batch)
            alerts_table.append(metrics.filter("overdue > 0"), batch)

        return publish

    def _wait_micros(self) -> int:
        return duration_micros(self.deadline) + duration_micros(self.allowed_disorder)
