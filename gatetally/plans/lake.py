"""Archives, typed tables and exports built from the topics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gatetally.jobs.archive import (
    CompactArchive,
    RebuildWindowStats,
    TrackDeviceVersions,
)
from gatetally.jobs.exports import ExportPseudonymised, PublishAnonymisedCounts
from gatetally.operators.topic_health import manifest
from gatetally.plans import sql_inputs as sql
from gatetally.plans.stored_run import StoredRun
from gatetally.sources.datasets import ARCHIVE, CLEAN_TOPIC, RAW_TOPIC
from gatetally.streaming.carry_over import DeduplicateLogins
from gatetally.streaming.lake import ArchiveTopic, LoadCleanTable, MergeUserProfiles


def raw_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into an archive and return a manifest of the archived messages."""
    run = StoredRun(spark, data_dir)
    job = run.job(
        ArchiveTopic, run.input(RAW_TOPIC), archive_location=run.output("archive")
    )
    job.run_once(spark)
    return manifest(job.stored(spark))


RAW_TOPIC_ARCHIVE_SQL = f"""
SELECT make_timestamp({sql.floor_to("epoch_us(broker_time)", 3600)}) AS arrival_hour, partition_no,
    count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) FILTER (msg_value IS NULL) AS null_values
FROM login_messages GROUP BY ALL
"""


def archive_reprocess(
    spark: SparkSession,
    data_dir: str,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Rebuild the exact window statistics from the archive, by default for all history."""
    run = StoredRun(spark, data_dir)
    job = RebuildWindowStats(
        archive_location=run.input(ARCHIVE),
        table_location=run.output("stats"),
        first_date=first_date,
        last_date=last_date,
    )
    return job.run(spark)


ARCHIVE_REPROCESS_SQL = f"""
WITH {sql.ARCHIVED_LOGINS}, {sql.windowed_cte("history")}
SELECT make_timestamp(ws)::DATE AS window_date, {sql.WINDOW_BOUNDS}, locale,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT device_id) AS distinct_devices
FROM windowed GROUP BY ALL
"""


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the archive into daily partitions and return a summary per day."""
    run = StoredRun(spark, data_dir)
    job = CompactArchive(
        archive_location=run.input(ARCHIVE), output_location=run.output("archive")
    )
    return job.run(spark)


ARCHIVE_COMPACTION_SQL = """
SELECT arrival::DATE AS arrival_date, count(*) AS rows_read,
    count(DISTINCT (partition_no, msg_offset)) AS rows_written,
    rows_read - rows_written AS rows_removed,
    min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM (SELECT *, make_timestamp(epoch_us(broker_time)) AS arrival FROM login_archive)
GROUP BY arrival_date
"""


def clean_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clean topic into a typed table partitioned by date and return the table."""
    run = StoredRun(spark, data_dir)
    job = run.job(
        LoadCleanTable, run.input(CLEAN_TOPIC), table_location=run.output("logins")
    )
    job.run_once(spark)
    return job.loaded(spark)


CLEAN_TABLE_LOAD_SQL = f"""
WITH {sql.CLEAN_LOGINS}
SELECT partition_no, msg_offset, make_timestamp(t)::DATE AS login_date,
    make_timestamp(t) AS login_time, user_id, app_version, device_type, ip, locale, device_id
FROM logins
"""


def login_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clean topic and return the deduplicated logins."""
    run = StoredRun(spark, data_dir)
    return run.results_of(DeduplicateLogins, CLEAN_TOPIC, max_clock_lead=None)


LOGIN_DEDUP_STREAM_SQL = f"""
WITH {sql.CLEAN_LOGINS}
SELECT DISTINCT user_id, app_version, device_type, ip, locale, device_id,
    make_timestamp(t) AS login_time
FROM logins
"""


def user_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user profiles from the archive, merge in the raw topic, and return them."""
    run = StoredRun(spark, data_dir)
    job = run.job(
        MergeUserProfiles,
        run.input(RAW_TOPIC),
        archive_location=run.input(ARCHIVE),
        table_location=run.output("profiles"),
    )
    job.run_once(spark)
    return job.profiles(spark)


USER_PROFILE_MERGE_SQL = f"""
WITH {sql.ARCHIVED_LOGINS}, {sql.RAW_LOGINS},
together AS (
    SELECT user_id, t, locale, 'archive' AS origin FROM history
    UNION ALL SELECT user_id, t, locale, 'topic' FROM logins)
SELECT user_id, make_timestamp(min(t)) AS first_login, make_timestamp(max(t)) AS last_login,
    count(*) AS logins, last(locale ORDER BY t, locale) AS last_locale,
    CASE WHEN count(DISTINCT origin) = 2 THEN 'both' ELSE min(origin) END AS origin
FROM together WHERE user_id IS NOT NULL GROUP BY user_id
"""


def device_version_history(
    spark: SparkSession, data_dir: str, first_load_before: str = "2025-11-03"
) -> DataFrame:
    """Build each device's app version history (SCD Type 2) in two loads and return it."""
    run = StoredRun(spark, data_dir)
    job = TrackDeviceVersions(
        archive_location=run.input(ARCHIVE), table_location=run.output("runs")
    )
    replace(job, arrived_before=first_load_before).run(spark)
    return job.run(spark)


DEVICE_VERSION_HISTORY_SQL = f"""
WITH {sql.ARCHIVED_LOGINS},
flagged AS (
    SELECT *, app_version IS DISTINCT FROM lag(app_version)
        OVER (PARTITION BY device_id ORDER BY t, partition_no, msg_offset) AS opens
    FROM history WHERE device_id IS NOT NULL AND app_version IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY device_id ORDER BY t, partition_no, msg_offset) AS run_no
    FROM flagged)
SELECT device_id, run_no, app_version, make_timestamp(min(t)) AS valid_from,
    make_timestamp(lead(min(t)) OVER (PARTITION BY device_id ORDER BY run_no)) AS valid_to,
    count(*) AS logins
FROM numbered GROUP BY device_id, run_no, app_version
"""


def ip_pseudonym_export(
    spark: SparkSession, data_dir: str, salt: str = "example-salt"
) -> DataFrame:
    """Export the cleaned archive with pseudonymised IPs. Use a secret salt in production."""
    run = StoredRun(spark, data_dir)
    job = ExportPseudonymised(
        archive_location=run.input(ARCHIVE),
        table_location=run.output("export"),
        salt=salt,
    )
    return job.run(spark)


IP_PSEUDONYM_EXPORT_SQL = f"""
WITH {sql.ARCHIVED_LOGINS}
SELECT partition_no, msg_offset, user_id, app_version, device_type,
    sha256('example-salt' || ip) AS ip_hash, locale, device_id, make_timestamp(t) AS login_time
FROM archive
"""


def anonymous_login_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish anonymised daily login counts with at least five users per row."""
    run = StoredRun(spark, data_dir)
    job = PublishAnonymisedCounts(
        archive_location=run.input(ARCHIVE), table_location=run.output("release")
    )
    return job.run(spark)


ANONYMOUS_LOGIN_COUNTS_SQL = f"""
WITH {sql.ARCHIVED_LOGINS},
sized AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY login_date, locale, device_type) < 5
        AS pooled
    FROM history WHERE user_id IS NOT NULL)
SELECT login_date, pooled, CASE WHEN NOT pooled THEN locale END AS locale,
    CASE WHEN NOT pooled THEN device_type END AS device_type,
    count(*) AS logins, count(DISTINCT user_id) AS users
FROM sized GROUP BY 1, 2, 3, 4 HAVING users >= 5
"""
