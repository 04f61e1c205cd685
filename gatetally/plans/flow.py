"""Plans for the three pipeline stages on stored topics: cleaning, window counts and dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally import schemas
from gatetally.operators import visits
from gatetally.operators.codec import decode
from gatetally.operators.stats_feed import COUNT_COLUMNS, GROUP_KEYS
from gatetally.plans import sql_inputs as sql
from gatetally.plans.stored_run import StoredRun
from gatetally.sources.datasets import (
    CLEAN_TOPIC,
    RAW_TOPIC,
    STATES,
    STATS_TOPIC,
    read_states,
)
from gatetally.streaming.dashboard import DashboardTotals, DecodeStatsFeed, UpsertStats
from gatetally.streaming.health import HealthLog, Supervisor
from gatetally.streaming.job import stopping


def login_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw topic and return the decoded clean topic."""
    run = StoredRun(spark, data_dir)
    job = run.cleaning_job(run.input(RAW_TOPIC))
    job.run_once(spark)
    logins = decode(
        job.topic(job.topic_out).read(spark), schemas.load_schema(schemas.CLEAN_LOGIN)
    )
    return logins.withColumnsRenamed({"key": "msg_key", "timestamp": "login_time"})


LOGIN_CLEAN_STREAM_SQL = f"""
WITH {sql.RAW_LOGINS}
SELECT decode(msg_key) AS msg_key, user_id, app_version, device_type, ip, locale, device_id,
    make_timestamp(t) AS login_time
FROM cleaned
"""


def login_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clean topic and estimate users and devices per finalized window and locale."""
    run = StoredRun(spark, data_dir)
    job = run.window_job(run.input(CLEAN_TOPIC), topic_out="stats")
    job.run_once(spark)
    return job.published(spark).withColumnRenamed("key", "stats_key")


EXACT_FINISHED_WINDOWS_SQL = f"""
WITH {sql.CLEAN_LOGINS}, {sql.windowed_cte()}
SELECT {sql.WINDOW_BOUNDS}, locale, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT device_id) AS distinct_devices
FROM windowed WHERE we <= (SELECT max(t) - 60000000 FROM logins)
GROUP BY ALL
"""


def dashboard_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stats topic into the dashboard tables and return the counters per locale."""
    run = StoredRun(spark, data_dir)
    job = _build_dashboard_job(
        run, run.input(STATS_TOPIC), states_location=run.input(STATES)
    )
    job.run_once(spark)
    return job.table(spark, "counters").read().drop("latest")


DASHBOARD_TOTALS_STREAM_SQL = f"""
WITH {sql.STATS_RECORDS}
SELECT locale, sum(unique_users)::BIGINT AS visits, sum(distinct_devices)::BIGINT AS devices,
    count(*) AS records, {sql.IS_MAP_STATE} AS on_map
FROM records GROUP BY locale
"""


def latest_stats_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stats topic and return the latest record per locale by arrival time."""
    run = StoredRun(spark, data_dir)
    job = _build_dashboard_job(run, run.input(STATS_TOPIC))
    job.run_once(spark)
    return visits.get_latest_records(job.table(spark, "counters").read())


LATEST_STATS_RECORD_SQL = f"""
WITH {sql.STATS_RECORDS},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY arrival DESC, partition_no DESC, msg_offset DESC) AS age
    FROM records)
SELECT locale, make_timestamp(arrival) AS broker_time, {sql.WINDOW_BOUNDS}, unique_users,
    distinct_devices, age = 1 AS is_latest
FROM ranked QUALIFY age = min(age) OVER (PARTITION BY locale)
"""


def login_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain all three stages through their topics, from raw messages to visits per locale."""
    run = StoredRun(spark, data_dir)
    cleaning_job = run.cleaning_job(run.input(RAW_TOPIC))
    stats_job = run.window_job(cleaning_job.topic_out, topic_out="stats")
    dashboard_job = _build_dashboard_job(
        run, stats_job.topic_out, states_location=run.input(STATES)
    )
    Supervisor(spark).run(
        {"clean": cleaning_job, "stats": stats_job, "dashboard": dashboard_job},
        once=True,
    )

    counters = (
        dashboard_job.table(spark, "counters")
        .read()
        .withColumnRenamed("records", "windows")
    )
    states = read_states(spark, data_dir).select(F.col("state_code").alias("locale"))
    count_columns = ["windows", "visits", "devices"]
    locale_totals = (
        states.join(counters, "locale", "full")
        .fillna(0, count_columns)
        .fillna(True, ["on_map"])
    )
    return locale_totals.select("locale", "on_map", *count_columns)


EXACT_VISITS_FROM_RAW_SQL = f"""
WITH {sql.RAW_LOGINS}, {sql.windowed_cte()},
counted AS (
    SELECT locale, 1 AS windows, count(DISTINCT user_id) AS users,
        count(DISTINCT device_id) AS devices
    FROM windowed WHERE we <= (SELECT max(t) - 60000000 FROM logins)
    GROUP BY ws, locale
    UNION ALL SELECT state_code, 0, 0, 0 FROM map_states)
SELECT locale, {sql.IS_MAP_STATE} AS on_map, sum(windows)::BIGINT AS windows,
    sum(users)::BIGINT AS visits, sum(devices)::BIGINT AS devices
FROM counted GROUP BY locale
"""


def stats_feed_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the stats topic halfway through a replay and return the subsequent records."""
    run = StoredRun(spark, data_dir)
    replay = run.in_halves(STATS_TOPIC)
    job = run.job(DecodeStatsFeed, replay.path, table_location=run.output("records"))
    replay.release(1)
    with stopping(job.start(spark)) as query:
        replay.release(2)
        query.processAllAvailable()
    return job.records(spark).drop("broker_time")


STATS_FEED_FROM_LATEST_SQL = f"""
WITH {sql.STATS_RECORDS}
SELECT partition_no, msg_offset, {sql.WINDOW_BOUNDS}, locale, unique_users, distinct_devices, stats_key
FROM records WHERE 2 * arrival > (SELECT min(arrival) + max(arrival) FROM messages)
"""


def stats_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stats topic into a table keyed by window and locale."""
    run = StoredRun(spark, data_dir)
    job = _build_upsert_job(run)
    job.run_once(spark)
    updated_at = F.col("broker_time").alias("updated_at")
    return (
        job.table(spark)
        .read()
        .select(*GROUP_KEYS, *COUNT_COLUMNS, updated_at, "deliveries")
    )


STATS_TABLE_UPSERT_SQL = f"""
WITH {sql.STATS_RECORDS}
SELECT {sql.WINDOW_BOUNDS}, locale, unique_users, distinct_devices,
    make_timestamp(arrival) AS updated_at, deliveries
FROM kept
"""


def retry_safe_visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stats topic into visit totals, counting only each window's latest delivery."""
    run = StoredRun(spark, data_dir)
    job = _build_upsert_job(run, totals_location=run.output("totals"))
    job.run_once(spark)
    return job.totals(spark)


RETRY_SAFE_VISIT_TOTALS_SQL = f"""
WITH {sql.STATS_RECORDS}
SELECT locale, sum(unique_users)::BIGINT AS visits, count(*) AS windows,
    sum(delivered_users)::BIGINT AS plain_visits, sum(deliveries - 1)::BIGINT AS replaced_records
FROM kept GROUP BY locale
"""


def stream_health_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both login topics through their supervised jobs and return the health log."""
    run = StoredRun(spark, data_dir)
    health_log = HealthLog(table_location=run.output("health"))
    supervisor = Supervisor(spark, health_log)
    raw_replay, clean_replay = (
        run.in_halves(topic) for topic in (RAW_TOPIC, CLEAN_TOPIC)
    )
    stats_job = run.window_job(clean_replay.path, topic_out="stats")
    with (
        stopping(
            supervisor.start("clean", run.cleaning_job(raw_replay.path))
        ) as cleaning_query,
        stopping(supervisor.start("stats", stats_job)) as stats_query,
    ):
        for half in (1, 2):
            raw_replay.release(half)
            clean_replay.release(half)
            cleaning_query.processAllAvailable()
            stats_query.processAllAvailable()
        supervisor.record()
    return health_log.read(spark)


def _build_dashboard_job(run: StoredRun, topic_in: str, **settings) -> DashboardTotals:
    return run.job(
        DashboardTotals, topic_in, output_location=run.output("dashboard"), **settings
    )


def _build_upsert_job(run: StoredRun, **settings) -> UpsertStats:
    return run.job(
        UpsertStats,
        run.input(STATS_TOPIC),
        table_location=run.output("current"),
        quarantine_location=run.output("rejected"),
        **settings,
    )
