"""Stateful login jobs: sessionization, state-hop alerts and deduplication.

Spark's keyed streaming state sends all rows for a key to one task, and a shared account can be a
third of the traffic. Its watermark also drops late rows silently. These jobs instead store their
state in a table alongside the checkpoint, update it with the skew-aware batch operators, and
quarantine any rows they cannot process.
"""

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatetally.functions.times import (
    MIN_EPOCH_SECONDS,
    SECOND,
    duration_micros,
    floor_div,
    timestamp_literal,
    micros_between,
    period_index,
)
from gatetally.operators import sessions, travel
from gatetally.operators.joins import HotKeys, join_null_safe, lookup_join
from gatetally.operators.logins import (
    LOGIN_ORDER,
    TEXT_FIELDS,
    filter_by_states,
    is_future_dated,
    logins_from_clean,
    filter_has_user,
)
from gatetally.settings import require_positive
from gatetally.sources.datasets import load_states
from gatetally.sources.quarantine import Quarantine, rejection_struct
from gatetally.sources.scratch import cached
from gatetally.sources.tables import (
    AppendTable,
    Batch,
    VersionedTable,
    get_partition_names,
)
from gatetally.sources.topics import ENVELOPE, for_each_batch
from gatetally.streaming.job import StreamJob

INITIAL_WATERMARK = MIN_EPOCH_SECONDS * SECOND - 1

_SLICES_PER_HORIZON = 8


@dataclass(frozen=True)
class BatchContext:
    """Inputs for one micro-batch: its logins, the prior state, and the old and new watermarks."""

    logins: DataFrame
    state: VersionedTable
    old_watermark: int
    notes: dict

    @property
    def watermark(self) -> int:
        """The watermark after this batch."""
        return self.notes["watermark"]

    def with_carried(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the stored state, if any."""
        return df.unionByName(self.state.read()) if self.state.exists() else df


@dataclass(frozen=True, kw_only=True)
class StatefulStreamJob(StreamJob):
    """Appends results to ``table_location`` once the watermark has made them final.

    Attributes:
        quarantine_location: Path for rejected messages, stored with their raw bytes and rejection
            reason. Defaults to ``table_location`` with ``-quarantine`` appended.
    """

    table_location: str
    quarantine_location: str | None = None

    RESULT_SCHEMA: ClassVar[str]
    STATE_PARTITION: ClassVar[str | None] = None

    @abstractmethod
    def logins(self, *messages: DataFrame) -> DataFrame:
        """Return the input stream of logins, including their envelope columns."""

    @abstractmethod
    def objection(self, watermark: int) -> Column:
        """Return a login's rejection reason at ``watermark``, or null if it is valid."""

    @abstractmethod
    def advanced(self, metadata: dict, logins: DataFrame) -> dict:
        """Return the state metadata, including ``watermark``, after a batch's valid logins."""

    def reconsidered(self, ctx: BatchContext, rejected: DataFrame) -> DataFrame:
        """Revalidate rejected logins, setting ``rejected`` to null for those now accepted."""
        return rejected

    @abstractmethod
    def combine(self, ctx: BatchContext) -> DataFrame:
        """Build the intermediate rows from which the results and the next state are derived."""

    @abstractmethod
    def finished(self, combined: DataFrame, ctx: BatchContext) -> DataFrame:
        """Return the results that become final in this batch."""

    @abstractmethod
    def unfinished(self, combined: DataFrame, ctx: BatchContext) -> DataFrame:
        """Return the rows to store as state for later batches."""

    def is_released(self, partition: str, ctx: BatchContext) -> bool:
        """Return whether to evict a state partition. By default ``unfinished`` replaces all."""
        return True

    def publisher(self, spark: SparkSession) -> Callable[[DataFrame, Batch], None]:
        """Return a function that writes a batch's results."""
        return AppendTable(spark, self.table_location).append

    def results(self, spark: SparkSession) -> DataFrame:
        """Read the results written so far."""
        return AppendTable(spark, self.table_location).read(self.RESULT_SCHEMA)

    def quarantine(self, spark: SparkSession) -> Quarantine:
        """Return the quarantine for this job's rejected messages."""
        default_location = f"{self.table_location.rstrip('/')}-quarantine"
        return Quarantine(spark, self.quarantine_location or default_location)

    def set_aside(self, spark: SparkSession, batch: Batch) -> int:
        return self.quarantine(spark).count(batch)

    def stored_state(self, spark: SparkSession) -> VersionedTable:
        """Return the table that persists state between batches."""
        return VersionedTable(
            spark, f"{self.checkpoint_location}/carried", self.STATE_PARTITION
        )

    def writer(self, *messages: DataFrame) -> DataStreamWriter:
        spark = messages[0].sparkSession
        state = self.stored_state(spark)
        quarantine = self.quarantine(spark)
        publish = self.publisher(spark)
        is_valid = F.col("rejected").isNull()

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            if state.has_taken(batch):
                return
            metadata = {"watermark": INITIAL_WATERMARK} | state.notes()
            old_watermark = metadata["watermark"]
            validated = batch_df.withColumn(
                "rejected", rejection_struct(self.objection(old_watermark))
            )
            with cached(validated.drop("topic", "msg_key", "msg_value")) as df:
                logins, rejected = df.filter(is_valid), df.filter(~is_valid)
                ctx = BatchContext(
                    logins, state, old_watermark, self.advanced(metadata, logins)
                )
                if not rejected.isEmpty():
                    rejected = self.reconsidered(ctx, rejected)
                    quarantine.add(rejected.select("rejected.*"), batch)
                    ctx = replace(
                        ctx, logins=logins.unionByName(rejected.filter(is_valid))
                    )
                # Commit the state last, so a batch that fails earlier replays with the same input.
                with cached(self.combine(ctx)) as combined:
                    publish(self.finished(combined, ctx), batch)
                    state.replace_partitions(
                        self.unfinished(combined, ctx),
                        lambda partition: self.is_released(partition, ctx),
                        batch,
                        **ctx.notes,
                    )

        return for_each_batch(self.logins(*messages), process_batch)


@dataclass(frozen=True, kw_only=True)
class LoginTimeJob(StatefulStreamJob):
    """A job whose watermark lags the latest login time. Logins at or before it are ``late``.

    Attributes:
        max_clock_lead: A login dated more than this after its arrival is quarantined as ``future``.
            It would otherwise advance the watermark and make all subsequent logins late.
    """

    max_clock_lead: str | None = "1 minute"

    def __post_init__(self):
        super().__post_init__()
        self.delay_micros()
        if self.max_clock_lead:
            duration_micros(self.max_clock_lead)

    @abstractmethod
    def delay_micros(self) -> int:
        """Return the watermark delay in microseconds."""

    def objection(self, watermark: int) -> Column:
        login_time = F.col("login_time")
        reason = F.when(login_time <= timestamp_literal(watermark), "late")
        if self.max_clock_lead is None:
            return reason
        return reason.when(is_future_dated(login_time, self.max_clock_lead), "future")

    def advanced(self, metadata: dict, logins: DataFrame) -> dict:
        batch_watermark = F.max(F.unix_micros("login_time")) - self.delay_micros()
        return {
            "watermark": logins.agg(
                F.greatest(batch_watermark, F.lit(metadata["watermark"]))
            ).first()[0]
        }


@dataclass(frozen=True, kw_only=True)
class UserSessions(LoginTimeJob):
    """Publish each user's closed sessions. Inactivity longer than ``session_gap`` ends a session.

    A late login is still merged into an open session. Published sessions are never updated.
    """

    watermark_duration: str = "1 minute"
    session_gap: str = "5 minutes"

    RESULT_SCHEMA: ClassVar[str] = (
        "user_id string, first_login timestamp, last_login timestamp, logins bigint, devices bigint"
    )

    def __post_init__(self):
        super().__post_init__()
        require_positive("session_gap", duration_micros(self.session_gap))

    def delay_micros(self) -> int:
        return duration_micros(self.watermark_duration)

    def logins(self, messages: DataFrame) -> DataFrame:
        return filter_has_user(
            logins_from_clean(messages, ["user_id", "device_id"], keep=ENVELOPE)
        )

    def reconsidered(self, ctx: BatchContext, rejected: DataFrame) -> DataFrame:
        # An open session ends at most one gap before the watermark, so only check its start.
        open_intervals = ctx.with_carried(sessions.to_activity_intervals(ctx.logins))
        starts = open_intervals.groupBy("user_id").agg(
            F.min("first_login").alias("open_since")
        )
        gap_micros = micros_between(F.col("login_time"), F.col("open_since"))
        can_merge = (F.col("rejected.reason") == "late") & (
            gap_micros <= duration_micros(self.session_gap)
        )
        return (
            lookup_join(rejected, starts, ["user_id"], "left")
            .withColumn(
                "rejected", F.when(can_merge, None).otherwise(F.col("rejected"))
            )
            .drop("open_since")
        )

    def combine(self, ctx: BatchContext) -> DataFrame:
        intervals = ctx.with_carried(sessions.to_activity_intervals(ctx.logins))
        return sessions.merge_activity_intervals(intervals, self.session_gap)

    def finished(self, combined: DataFrame, ctx: BatchContext) -> DataFrame:
        return sessions.aggregate_sessions(combined.filter(self._is_over(ctx)))

    def unfinished(self, combined: DataFrame, ctx: BatchContext) -> DataFrame:
        return combined.filter(~self._is_over(ctx)).select(*sessions.INTERVAL_COLUMNS)

    def _is_over(self, ctx: BatchContext) -> Column:
        return F.col("session_end") <= timestamp_literal(
            ctx.watermark - duration_micros(self.session_gap)
        )


@dataclass(frozen=True, kw_only=True)
class StateHopAlerts(LoginTimeJob):
    """Alert when an account logs in from another state within ``max_gap`` of its previous login.

    Attributes:
        states_location: Path to a table of the states to include. Defaults to the 50 US states.
    """

    watermark_duration: str = "1 minute"
    max_gap: str = "5 minutes"
    states_location: str | None = None

    RESULT_SCHEMA: ClassVar[str] = (
        "partition_no bigint, msg_offset bigint, user_id string, login_time timestamp, "
        "from_state string, to_state string, gap_seconds bigint"
    )

    def __post_init__(self):
        super().__post_init__()
        duration_micros(self.max_gap)

    def delay_micros(self) -> int:
        return duration_micros(self.watermark_duration)

    def logins(self, messages: DataFrame) -> DataFrame:
        logins = filter_has_user(
            logins_from_clean(messages, ["user_id", "locale"], keep=ENVELOPE)
        )
        return filter_by_states(
            logins, load_states(messages.sparkSession, self.states_location)
        )

    def combine(self, ctx: BatchContext) -> DataFrame:
        return ctx.with_carried(ctx.logins.select(*LOGIN_ORDER, "user_id", "locale"))

    def finished(self, combined: DataFrame, ctx: BatchContext) -> DataFrame:
        finalized = combined.filter(
            F.col("login_time") <= timestamp_literal(ctx.watermark)
        )
        hops = travel.get_locale_transitions(
            finalized, HotKeys.of(finalized, "user_id")
        ).filter(
            (F.col("login_time") > timestamp_literal(ctx.old_watermark))
            & (F.col("gap_micros") <= duration_micros(self.max_gap))
        )
        gap_seconds = floor_div(F.col("gap_micros"), SECOND)
        return hops.withColumn("gap_seconds", gap_seconds).drop("gap_micros")

    def unfinished(self, combined: DataFrame, ctx: BatchContext) -> DataFrame:
        login_time = F.col("login_time")
        is_pending = login_time > timestamp_literal(ctx.watermark)
        is_within_gap = login_time > timestamp_literal(
            ctx.watermark - duration_micros(self.max_gap)
        )
        previous_logins = (
            combined.filter(~is_pending & is_within_gap)
            .groupBy("user_id")
            .agg(F.max(F.struct(*LOGIN_ORDER, "locale")).alias("last"))
        )
        return combined.filter(is_pending).unionByName(
            previous_logins.select("user_id", "last.*")
        )


@dataclass(frozen=True, kw_only=True)
class DeduplicateLogins(LoginTimeJob):
    """Deduplicate logins from the clean topic, appending each as soon as it is first seen.

    Logins at least ``horizon`` older than the latest are evicted from state. Incoming logins that
    old cannot be checked for duplicates, so they are quarantined. State is partitioned by login
    time: a batch appends its new logins, reads only the affected slices, and drops expired ones.
    """

    horizon: str = "1 hour"

    RESULT_SCHEMA: ClassVar[str] = " string, ".join(
        [*TEXT_FIELDS, "login_time timestamp"]
    )
    STATE_PARTITION: ClassVar[str] = "slice"

    def delay_micros(self) -> int:
        return duration_micros(self.horizon)

    def logins(self, messages: DataFrame) -> DataFrame:
        return logins_from_clean(messages, keep=ENVELOPE)

    def combine(self, ctx: BatchContext) -> DataFrame:
        deduplicated = ctx.logins.select(*TEXT_FIELDS, "login_time").distinct()
        if not ctx.state.exists():
            return deduplicated
        existing = ctx.state.read(get_partition_names(ctx.logins, self._slice())).drop(
            "slice"
        )
        return join_null_safe(deduplicated, existing, deduplicated.columns, "left_anti")

    def finished(self, combined: DataFrame, ctx: BatchContext) -> DataFrame:
        return combined

    def unfinished(self, combined: DataFrame, ctx: BatchContext) -> DataFrame:
        retained = combined.filter(
            F.col("login_time") > timestamp_literal(ctx.watermark)
        )
        return retained.withColumn("slice", self._slice())

    def is_released(self, partition: str, ctx: BatchContext) -> bool:
        return int(partition) < (ctx.watermark + 1) // self._slice_micros()

    def _slice_micros(self) -> int:
        return max(self.delay_micros() // _SLICES_PER_HORIZON, SECOND)

    def _slice(self) -> Column:
        return period_index(F.col("login_time"), self._slice_micros())
