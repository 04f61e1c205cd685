"""Window aggregation plans covering window configs, output modes, restarts and late data."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally.functions.times import SECOND
from gatetally.jobs.late_data import RepairLateWindows, ReportLateLogins
from gatetally.operators import lateness
from gatetally.operators.stats_feed import GROUP_KEYS
from gatetally.operators.windows import DEVICES, LOGINS, USERS, WindowConfig
from gatetally.plans import sql_inputs as sql
from gatetally.plans.stored_run import ALLOWED_CLOCK_LEAD, BATCH_INTERVAL, StoredRun
from gatetally.sources.datasets import (
    CLEAN_TOPIC,
    RAW_TOPIC,
    read_messages,
    read_states,
)
from gatetally.sources.topics import POSITION_COLUMNS, FolderTopic
from gatetally.streaming.job import stopping
from gatetally.streaming.window_counts import PublishWindowCounts, StoreWindowCounts

TUMBLING = WindowConfig("1 minute", "1 minute", delay="1 minute")
LONG_SLIDING = WindowConfig("5 minutes", "1 minute", delay="2 minutes")
UNEVENLY_SLIDING = WindowConfig("25 seconds", "10 seconds", delay="30 seconds")

_EXACT_USERS = {"measures": (LOGINS, USERS), "exact": True}
_ALL_MEASURES = (LOGINS, USERS, DEVICES)


class _ReplayStepTracker:
    """Tracks the replay step in which each of a job's output messages was published."""

    def __init__(self, spark: SparkSession, job: PublishWindowCounts):
        self._spark = spark
        self._topic = job.topic(job.topic_out)
        self._step_of_write: list[int] = []

    def finished(self, step: int) -> None:
        num_new_writes = self._topic.writes(self._spark) - len(self._step_of_write)
        self._step_of_write += [step] * num_new_writes

    def of_message(self) -> Column:
        steps = F.lit(self._step_of_write).cast("array<bigint>")
        return steps[FolderTopic.write_no(F.col("msg_offset"))]


def configured_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run concurrent window jobs with tumbling, long sliding and unevenly sliding windows."""
    run = StoredRun(spark, data_dir)
    jobs = {
        window_config.duration_micros
        // SECOND: run.window_job(
            run.input(CLEAN_TOPIC),
            windowing=window_config,
            topic_out=f"stats-{index}",
            measures=_ALL_MEASURES,
        )
        for index, window_config in enumerate(
            (TUMBLING, LONG_SLIDING, UNEVENLY_SLIDING)
        )
    }
    with ExitStack() as stack:
        query_contexts = (
            stopping(job.start(spark, once=True)) for job in jobs.values()
        )
        for query in [stack.enter_context(context) for context in query_contexts]:
            query.awaitTermination()
    output_dfs = (
        job.published(spark).select(
            F.lit(seconds).alias("window_seconds"), *GROUP_KEYS, *_ALL_MEASURES
        )
        for seconds, job in jobs.items()
    )
    return reduce(DataFrame.unionByName, output_dfs)


EXACT_CONFIGURED_WINDOWS_SQL = " UNION ALL ".join(
    f"""(
    WITH {sql.CLEAN_LOGINS}, {sql.windowed_cte("logins", duration, slide)}
    SELECT {duration} AS window_seconds, {sql.WINDOW_BOUNDS}, locale, count(*) AS logins,
        count(DISTINCT user_id) AS unique_users, count(DISTINCT device_id) AS distinct_devices
    FROM windowed WHERE we <= (SELECT max(t) - {delay} * 1000000 FROM logins)
    GROUP BY ALL)"""
    for duration, slide, delay in ((60, 60, 60), (300, 60, 120), (25, 10, 30))
)


def stats_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the window job halfway through the clean topic, resume it, and return its output.

    A third run finds no new input, so no row has a ``run_no`` of 3.
    """
    run = StoredRun(spark, data_dir)
    replay = run.in_halves(CLEAN_TOPIC)
    job = run.window_job(replay.path, topic_out="stats", **_EXACT_USERS)
    tracker = _ReplayStepTracker(spark, job)
    for run_no in (1, 2, 3):
        replay.release(run_no)
        job.run_once(spark)
        tracker.finished(run_no)
    run_no = tracker.of_message().cast("int").alias("run_no")
    return job.published(spark, keep=["msg_offset"]).select(
        *GROUP_KEYS, run_no, LOGINS, USERS
    )


STATS_RESTART_RECOVERY_SQL = f"""
WITH {sql.CLEAN_LOGINS},
halved AS (
    SELECT *, 2 * arrival <= (SELECT min(arrival) + max(arrival) FROM messages) AS in_first_run
    FROM logins),
{sql.windowed_cte("halved")},
judged AS (
    SELECT *, coalesce(we <= (SELECT max(t) - 60000000 FROM halved WHERE in_first_run), false)
        AS closed_by_first_run
    FROM windowed WHERE we <= (SELECT max(t) - 60000000 FROM logins))
SELECT {sql.WINDOW_BOUNDS}, locale, CASE WHEN closed_by_first_run THEN 1 ELSE 2 END AS run_no,
    count(*) AS logins, count(DISTINCT user_id) AS unique_users
FROM judged WHERE in_first_run OR NOT closed_by_first_run
GROUP BY ALL
"""


def watermark_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the clean topic in batches; return finalized windows and when each was emitted."""
    run = StoredRun(spark, data_dir)
    replay = run.by_interval(CLEAN_TOPIC)
    job = run.window_job(replay.path, topic_out="stats", **_EXACT_USERS)
    tracker = _ReplayStepTracker(spark, job)
    with stopping(job.start(spark)) as query:
        for interval_start in replay:
            query.processAllAvailable()
            tracker.finished(interval_start)
    published_in = F.timestamp_micros(tracker.of_message()).alias("published_in")
    return job.published(spark, keep=["msg_offset"]).select(
        *GROUP_KEYS, LOGINS, USERS, published_in
    )


_ON_TIME = "(newest_before IS NULL OR we > newest_before - 60000000)"

WATERMARK_LATE_DATA_SQL = f"""
WITH {sql.CLEAN_LOGINS}, {sql.batched_cte()}, {sql.windowed_cte("batched")},
reach AS (SELECT batch, max(t) - 60000000 AS watermark FROM batched GROUP BY batch)
SELECT {sql.WINDOW_BOUNDS}, locale, count(*) AS logins, count(DISTINCT user_id) AS unique_users,
    make_timestamp((SELECT min(batch) FROM reach WHERE watermark >= we)) AS published_in
FROM windowed WHERE {_ON_TIME} AND we <= (SELECT max(watermark) FROM reach)
GROUP BY ws, we, locale
"""


def window_stats_update_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the clean topic, upserting the groups that each batch changes; return the table."""
    run = StoredRun(spark, data_dir)
    replay = run.by_interval(CLEAN_TOPIC)
    job = run.window_job(
        replay.path,
        StoreWindowCounts,
        table_location=run.output("counts"),
        **_EXACT_USERS,
    )
    with stopping(job.start(spark)) as query:
        for _ in replay:
            query.processAllAvailable()
    return job.table(spark).read().select(*GROUP_KEYS, LOGINS, USERS, "times_sent")


WINDOW_STATS_UPDATE_MODE_SQL = f"""
WITH {sql.CLEAN_LOGINS}, {sql.batched_cte()}, {sql.windowed_cte("batched")}
SELECT {sql.WINDOW_BOUNDS}, locale, count(*) AS logins, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT batch) AS times_sent
FROM windowed WHERE {_ON_TIME}
GROUP BY ALL
"""


def window_stats_complete_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean topic in complete mode and return the last snapshot of window counts."""
    run = StoredRun(spark, data_dir)
    job = run.window_job(
        run.input(CLEAN_TOPIC),
        StoreWindowCounts,
        table_location=run.output("snapshot"),
        output_mode="complete",
        measures=_ALL_MEASURES,
    )
    job.run_once(spark)
    return job.table(spark).read()


EXACT_ALL_WINDOWS_SQL = f"""
WITH {sql.CLEAN_LOGINS}, {sql.windowed_cte()}
SELECT {sql.WINDOW_BOUNDS}, locale, count(*) AS logins, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT device_id) AS distinct_devices
FROM windowed GROUP BY ALL
"""


def future_clock_guard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic with future-dated logins quarantined; return the finalized windows."""
    run = StoredRun(spark, data_dir)
    replay = run.by_interval(RAW_TOPIC)
    clean_job = run.cleaning_job(
        replay.path,
        max_clock_lead=ALLOWED_CLOCK_LEAD,
        quarantine_location=run.output("quarantine"),
    )
    stats_job = run.window_job(clean_job.topic_out, topic_out="stats", **_EXACT_USERS)
    with stopping(clean_job.start(spark)) as upstream, stopping(
        stats_job.start(spark)
    ) as downstream:
        for _ in replay:
            upstream.processAllAvailable()
            downstream.processAllAvailable()
    return stats_job.published(spark).drop("key")


FUTURE_CLOCK_GUARD_STREAM_SQL = f"""
WITH {sql.RAW_LOGINS},
trusted AS (FROM logins WHERE t <= arrival + 60000000),
{sql.batched_cte("trusted")}, {sql.windowed_cte("batched")}
SELECT {sql.WINDOW_BOUNDS}, locale, count(*) AS logins, count(DISTINCT user_id) AS unique_users
FROM windowed WHERE {_ON_TIME} AND we <= (SELECT max(t) - 60000000 FROM trusted)
GROUP BY ALL
"""


def late_login_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the logins that the watermark drops from one or more windows."""
    run = StoredRun(spark, data_dir)
    job = ReportLateLogins(
        bootstrap_server=run.folder,
        topic_in=run.input(CLEAN_TOPIC),
        table_location=run.output("late"),
        batch_interval=BATCH_INTERVAL,
    )
    late_df = job.run(spark)
    return late_df.select(
        *POSITION_COLUMNS, "login_time", "locale", "watermark_time", "windows_missed"
    )


LATE_LOGIN_REPORT_SQL = f"""
WITH {sql.CLEAN_LOGINS}, {sql.batched_cte()}, {sql.windowed_cte("batched")}
SELECT partition_no, msg_offset, make_timestamp(t) AS login_time, locale,
    make_timestamp(newest_before - 60000000) AS watermark_time, count(*)::INT AS windows_missed
FROM windowed WHERE NOT {_ON_TIME}
GROUP BY ALL
"""


def late_window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the on-time window counts, correct them with late logins, and return the changes."""
    run = StoredRun(spark, data_dir)
    job = RepairLateWindows(
        bootstrap_server=run.folder,
        topic_in=run.input(CLEAN_TOPIC),
        table_location=run.output("counts"),
    )
    return job.run(spark)


LATE_WINDOW_REPAIR_SQL = f"""
WITH {sql.CLEAN_LOGINS}, {sql.windowed_cte()},
on_time AS (
    SELECT ws, locale, count(DISTINCT user_id) AS users, count(DISTINCT device_id) AS devices
    FROM windowed WHERE arrival < we + 60000000 GROUP BY ALL),
whole AS (
    SELECT ws, locale, count(DISTINCT user_id) AS users, count(DISTINCT device_id) AS devices
    FROM windowed GROUP BY ALL)
SELECT make_timestamp(w.ws) AS window_start, w.locale,
    CASE WHEN o.ws IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    o.users AS old_users, w.users AS new_users, o.devices AS old_devices, w.devices AS new_devices
FROM whole w LEFT JOIN on_time o ON o.ws = w.ws AND o.locale IS NOT DISTINCT FROM w.locale
WHERE o.ws IS NULL OR o.users <> w.users OR o.devices <> w.devices
"""


def stage_loss_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw messages by outcome: shown on the map, or the reason they were excluded."""
    return lateness.count_message_outcomes(
        read_messages(spark, data_dir, RAW_TOPIC),
        read_states(spark, data_dir),
        BATCH_INTERVAL,
        ALLOWED_CLOCK_LEAD,
    )


STAGE_LOSS_ACCOUNTING_SQL = f"""
WITH {sql.RAW_LOGINS},
trusted AS (FROM logins WHERE t <= arrival + 60000000),
{sql.batched_cte("trusted")},
fates AS (
    SELECT CASE WHEN doc IS NULL THEN 'not_object' WHEN t IS NULL THEN 'no_time' ELSE 'future' END
        AS fate
    FROM cleaned WHERE t IS NULL OR t > arrival + 60000000
    UNION ALL
    SELECT CASE
        WHEN {sql.floor_to("t", 10)} + 30000000 <= newest_before - 60000000 THEN 'too_late'
        WHEN {sql.floor_to("t", 10)} + 10000000 > (SELECT max(t) - 60000000 FROM trusted)
            THEN 'still_open'
        WHEN user_id IS NULL THEN 'no_user'
        WHEN NOT {sql.IS_MAP_STATE} THEN 'off_map'
        ELSE 'shown' END
    FROM batched)
SELECT outcome, (SELECT count(*) FROM fates WHERE fate = outcome) AS messages
FROM (SELECT unnest({list(lateness.OUTCOMES)}) AS outcome)
"""
