"""Supervision and health monitoring for streaming jobs."""

import logging
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property
from queue import SimpleQueue

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from gatetally.functions.times import MILLISECOND, SECOND, duration_micros
from gatetally.settings import require_positive
from gatetally.sources import files
from gatetally.sources.tables import AppendTable, Batch, create_local_df
from gatetally.streaming.job import QueryWatcher, StreamJob, stopping

_log = logging.getLogger(__name__)

LOG_SCHEMA = (
    "job string, run_id string, batch_no bigint, started_at timestamp, input_rows bigint, "
    "duration_ms bigint, backlog bigint, state_rows bigint, state_bytes bigint, "
    "late_rows bigint, alert string, detail string"
)


@dataclass(frozen=True, kw_only=True)
class HealthLog:
    """A metrics table with one row per micro-batch of each job, and one per failure.

    ``backlog`` is the number of messages still unread after a batch, measured at batch start for
    Kafka and at logging time for file sources. ``late_rows`` counts rows dropped by the watermark
    or quarantined because of their timestamp. ``alert`` is ``failed``, ``behind`` (the backlog
    exceeded ``max_backlog``) or ``slow`` (the batch exceeded ``max_batch_duration``). Alerts are
    also sent to this module's logger.
    """

    table_location: str
    max_backlog: int = 1_000_000
    max_batch_duration: str = "1 minute"
    poll_interval: str = "10 seconds"

    def __post_init__(self):
        duration_micros(self.max_batch_duration)
        require_positive("poll_interval", duration_micros(self.poll_interval))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the entries logged so far."""
        return AppendTable(spark, self.table_location).read(LOG_SCHEMA)


@dataclass
class _ProgressMonitor:
    """Converts a running job's progress reports into deduplicated log entries."""

    spark: SparkSession
    health: HealthLog
    name: str
    job: StreamJob
    query: StreamingQuery
    last_batch_logged: int = -1
    failure_logged: bool = False
    heard: SimpleQueue[StreamingQueryProgress] = field(default_factory=SimpleQueue)

    def __post_init__(self):
        QueryWatcher(self.spark, self.query, on_progress=self.heard.put)
        for report in self.query.recentProgress:
            self.heard.put(report)

    def news(self) -> list[dict]:
        entries = [*self._batch_entries(), *self._failure_entries()]
        return [
            {"job": self.name, "run_id": self.query.runId, **entry} for entry in entries
        ]

    def _new_reports(self) -> list[StreamingQueryProgress]:
        """Return unlogged batch reports from the listener queue and ``recentProgress``.

        Both are needed: the query retains only recent reports, and listener events are delayed.
        """
        queued_reports = [self.heard.get() for _ in range(self.heard.qsize())]
        reports_by_batch = {
            report.batchId: report
            for report in (*queued_reports, *self.query.recentProgress)
            if report.batchId > self.last_batch_logged
            and "addBatch" in report.durationMs
        }
        return [reports_by_batch[batch_id] for batch_id in sorted(reports_by_batch)]

    def _batch_entries(self) -> list[dict]:
        if not (reports := self._new_reports()):
            return []
        self.last_batch_logged = reports[-1].batchId
        backlogs_by_topic = [
            topic.backlogs(
                self.spark,
                subscription,
                [report.sources[subscription.source_no] for report in reports],
            )
            for topic, subscription in self.job.inputs()
        ]
        entries = [
            self._entry(report, sum(backlogs))
            for report, *backlogs in zip(reports, *backlogs_by_topic)
        ]
        # The state table size is measured now, so it applies only to the latest batch.
        entries[-1] |= self._size_of_stored_state()
        return entries

    def _failure_entries(self) -> list[dict]:
        if self.failure_logged or not (failure := self.query.exception()):
            return []
        self.failure_logged = True
        detail = str(failure).partition("\n")[0]
        return [{"started_at": datetime.now(UTC), "alert": "failed", "detail": detail}]

    def _entry(self, report: StreamingQueryProgress, backlog: int) -> dict:
        dropped_count = sum(
            state.numRowsDroppedByWatermark for state in report.stateOperators
        )
        quarantined_count = self.job.set_aside(
            self.spark, Batch(self.query.id, report.batchId)
        )
        entry = {
            "batch_no": report.batchId,
            "started_at": datetime.fromisoformat(report.timestamp),
            "input_rows": report.numInputRows,
            "duration_ms": report.batchDuration,
            "backlog": backlog,
            "state_rows": sum(state.numRowsTotal for state in report.stateOperators),
            "state_bytes": sum(
                state.memoryUsedBytes for state in report.stateOperators
            ),
            "late_rows": dropped_count + quarantined_count,
        }
        if backlog > self.health.max_backlog:
            entry |= {"alert": "behind", "detail": f"{backlog} messages are waiting"}
        elif report.batchDuration * MILLISECOND > duration_micros(
            self.health.max_batch_duration
        ):
            entry |= {
                "alert": "slow",
                "detail": f"the batch took {report.batchDuration} ms",
            }
        return entry

    def _size_of_stored_state(self) -> dict:
        state_table = self.job.stored_state(self.spark)
        if state_table is None or not state_table.exists():
            return {}
        size_bytes = sum(
            files.size_in_bytes(self.spark, path) for path in state_table.folders()
        )
        return {"state_rows": state_table.read().count(), "state_bytes": size_bytes}


@dataclass
class Supervisor:
    """Starts named jobs, logs their health, and stops all of them when one fails."""

    spark: SparkSession
    health: HealthLog | None = None
    _monitors: list[_ProgressMonitor] = field(default_factory=list)

    def run(self, jobs: Mapping[str, StreamJob], once: bool = False) -> None:
        """Run ``jobs`` concurrently until one terminates, raising its exception if it failed.

        With ``once``, jobs run sequentially and each processes all available input, so data flows
        end to end through a pipeline of jobs.
        """
        for group in [{name: job} for name, job in jobs.items()] if once else [jobs]:
            with ExitStack() as stack:
                queries = [
                    stack.enter_context(stopping(self.start(name, job, once)))
                    for name, job in group.items()
                ]
                self._watch(queries)

    def start(self, name: str, job: StreamJob, once: bool = False) -> StreamingQuery:
        """Start a job and monitor it if a health log is configured."""
        query = job.start(self.spark, once=once)
        if self.health:
            self._monitors.append(
                _ProgressMonitor(self.spark, self.health, name, job, query)
            )
        return query

    def record(self) -> None:
        """Log the batches and failures since the last call."""
        entries = [entry for monitor in self._monitors for entry in monitor.news()]
        for entry in entries:
            if entry.get("alert"):
                _log.warning("%(job)s: %(alert)s: %(detail)s", entry)
        if entries:
            self._table.append(
                create_local_df(self.spark, entries, LOG_SCHEMA).hint("rebalance")
            )

    @cached_property
    def _table(self) -> AppendTable:
        return AppendTable(self.spark, self.health.table_location)

    def _watch(self, queries: list[StreamingQuery]) -> None:
        interval = self.health.poll_interval if self.health else HealthLog.poll_interval
        timeout_seconds = duration_micros(interval) / SECOND / len(queries)
        try:
            while not any(query.awaitTermination(timeout_seconds) for query in queries):
                self.record()
        except StreamingQueryException:
            self.record()
            raise
        self.record()
