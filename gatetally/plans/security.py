"""Sessionization, alerts and shared-device graph analysis for detecting account abuse."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.operators import graph
from gatetally.plans import sql_inputs as sql
from gatetally.plans.stored_run import StoredRun
from gatetally.sources.datasets import ARCHIVE, CLEAN_TOPIC, STATES, read_archive
from gatetally.streaming.alerts import AddressBurstAlerts, NewDeviceAlerts, ScoreLogins
from gatetally.streaming.carry_over import StateHopAlerts, UserSessions


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clean topic and return the sessions closed by a five-minute inactivity gap."""
    return StoredRun(spark, data_dir).results_of(
        UserSessions, CLEAN_TOPIC, max_clock_lead=None
    )


USER_SESSIONS_STREAM_SQL = f"""
WITH {sql.CLEAN_LOGINS},
paused AS (
    SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 300000000 AS after_pause
    FROM logins WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY t) AS session_no
    FROM paused)
SELECT user_id, make_timestamp(min(t)) AS first_login, make_timestamp(max(t)) AS last_login,
    count(*) AS logins, count(DISTINCT device_id) AS devices
FROM numbered GROUP BY user_id, session_no
HAVING max(t) <= (SELECT max(t) - 360000000 FROM paused)
"""


def new_device_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clean topic and alert on devices absent from a known user's archived history."""
    run = StoredRun(spark, data_dir)
    job = run.job(
        NewDeviceAlerts,
        run.input(CLEAN_TOPIC),
        archive_location=run.input(ARCHIVE),
        history_location=run.output("history"),
        table_location=run.output("alerts"),
    )
    job.run_once(spark)
    return job.table(spark).read().drop("raised_on")


NEW_DEVICE_ALERTS_STREAM_SQL = f"""
WITH {sql.CLEAN_LOGINS},
known AS (
    SELECT DISTINCT user_id, device_id FROM login_archive
    WHERE user_id IS NOT NULL AND device_id IS NOT NULL)
SELECT user_id, device_id, make_timestamp(min(t)) AS first_login, known_devices
FROM logins
    JOIN (SELECT user_id, count(*) AS known_devices FROM known GROUP BY ALL) USING (user_id)
    ANTI JOIN known USING (user_id, device_id)
WHERE device_id IS NOT NULL GROUP BY ALL
"""


def ip_burst_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clean topic and alert on IP addresses with ten or more accounts in one window."""
    run = StoredRun(spark, data_dir)
    job = run.job(
        AddressBurstAlerts, run.input(CLEAN_TOPIC), table_location=run.output("alerts")
    )
    job.run_once(spark)
    return job.alerts(spark)


IP_BURST_ALERTS_STREAM_SQL = f"""
WITH {sql.CLEAN_LOGINS},
addressed AS (FROM logins WHERE ip IS NOT NULL),
{sql.windowed_cte("addressed")}
SELECT {sql.WINDOW_BOUNDS}, ip, count(DISTINCT user_id) AS users, count(DISTINCT device_id) AS devices,
    count(*) AS logins
FROM windowed WHERE we <= (SELECT max(t) - 60000000 FROM addressed)
GROUP BY ALL HAVING users >= 10
"""


def state_hop_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clean topic and alert on accounts seen in two states within five minutes."""
    run = StoredRun(spark, data_dir)
    states_location = run.input(STATES)
    return run.results_of(
        StateHopAlerts,
        CLEAN_TOPIC,
        states_location=states_location,
        max_clock_lead=None,
    )


STATE_HOP_ALERTS_STREAM_SQL = f"""
WITH {sql.CLEAN_LOGINS},
located AS (FROM logins WHERE user_id IS NOT NULL AND {sql.IS_MAP_STATE})
SELECT partition_no, msg_offset, user_id, make_timestamp(t) AS login_time,
    lag(locale) OVER own AS from_state, locale AS to_state,
    (t - lag(t) OVER own) // 1000000 AS gap_seconds
FROM located WINDOW own AS (PARTITION BY user_id ORDER BY t, partition_no, msg_offset)
QUALIFY from_state <> to_state AND t - lag(t) OVER own <= 300000000
    AND t <= (SELECT max(t) - 60000000 FROM located)
"""


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the clean topic's logins against per-account baselines learned from the archive."""
    run = StoredRun(spark, data_dir)
    job = run.job(
        ScoreLogins,
        run.input(CLEAN_TOPIC),
        archive_location=run.input(ARCHIVE),
        model_location=run.output("habits"),
        table_location=run.output("scores"),
    )
    job.run_once(spark)
    return job.scores(spark)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are connected through shared devices."""
    return graph.find_user_clusters(
        graph.build_user_device_edges(read_archive(spark, data_dir))
    )


def burst_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance in device hops from a multi-account burst device."""
    archive = read_archive(spark, data_dir)
    return graph.compute_hop_distances(
        graph.build_user_device_edges(archive), graph.find_burst_devices(archive)
    )


def account_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by propagating risk from devices with multi-account login bursts."""
    archive = read_archive(spark, data_dir)
    return graph.propagate_risk(
        graph.build_user_device_edges(archive), graph.find_burst_devices(archive)
    )
