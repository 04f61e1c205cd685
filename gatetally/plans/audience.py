"""User engagement, location and device analytics over the login archive."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.operators import devices, engagement, travel
from gatetally.plans import sql_inputs as sql
from gatetally.plans.stored_run import read_archived_logins
from gatetally.sources.datasets import read_archive, read_states

_NAMED = f"{sql.ARCHIVED_LOGINS}, named AS (FROM history WHERE user_id IS NOT NULL)"


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling 7-day and rolling 28-day active users for each date."""
    return engagement.rolling_active_users(read_archived_logins(spark, data_dir))


ACTIVE_USERS_SQL = f"""
WITH {_NAMED}
SELECT d.login_date, count(*) FILTER (n.login_date = d.login_date) AS logins,
    count(DISTINCT user_id) FILTER (n.login_date = d.login_date) AS daily_users,
    count(DISTINCT user_id) FILTER (n.login_date > d.login_date - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users, daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT login_date FROM named) d
    JOIN named n ON n.login_date BETWEEN d.login_date - 27 AND d.login_date
GROUP BY d.login_date
"""


def weekly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return engagement.weekly_growth(read_archived_logins(spark, data_dir))


WEEKLY_USER_GROWTH_SQL = f"""
WITH {_NAMED},
weeks AS (
    SELECT *, week_start - lag(week_start) OVER own AS days_since,
        lead(week_start) OVER own - week_start AS days_until
    FROM (SELECT DISTINCT user_id, week_start FROM named)
    WINDOW own AS (PARTITION BY user_id ORDER BY week_start))
SELECT week_start, count(*) AS active_users, count(*) FILTER (days_since IS NULL) AS new_users,
    count(*) FILTER (days_since = 7) AS retained_users,
    count(*) FILTER (days_since > 7) AS revived_users,
    (SELECT count(*) FROM weeks b
        WHERE b.week_start = w.week_start - 7 AND b.days_until IS DISTINCT FROM 7) AS lost_users
FROM weeks w GROUP BY week_start
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for user cohorts defined by first login week."""
    return engagement.cohort_retention(read_archived_logins(spark, data_dir))


RETENTION_COHORTS_SQL = f"""
WITH {_NAMED},
members AS (SELECT user_id, min(week_start) AS cohort_week FROM named GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT user_id) AS users, cohort_size, users / cohort_size AS retention
FROM named JOIN members USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
"""


def login_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of login, user and device counts by locale, device type and app version."""
    return engagement.build_login_cube(read_archived_logins(spark, data_dir))


LOGIN_CUBE_SQL = f"""
WITH {sql.ARCHIVED_LOGINS}
SELECT grouping(locale) = 0 AS by_locale, grouping(device_type) = 0 AS by_device_type,
    grouping(app_version) = 0 AS by_app_version, locale, device_type, app_version,
    count(*) AS logins, count(DISTINCT user_id) AS users, count(DISTINCT device_id) AS devices
FROM history GROUP BY CUBE (locale, device_type, app_version) HAVING count(*) > 0
"""


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily app version distribution of devices active in the trailing 14 days."""
    return devices.version_adoption(read_archived_logins(spark, data_dir))


APP_VERSION_ADOPTION_SQL = f"""
WITH {sql.ARCHIVED_LOGINS},
versioned AS (FROM history WHERE device_id IS NOT NULL AND app_version IS NOT NULL),
active AS (
    SELECT report_date, last(app_version ORDER BY t, partition_no, msg_offset) AS app_version
    FROM (SELECT DISTINCT login_date AS report_date FROM versioned)
        JOIN versioned ON login_date BETWEEN report_date - 13 AND report_date
    GROUP BY report_date, device_id)
SELECT report_date, app_version, count(*) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY report_date) AS share
FROM active GROUP BY report_date, app_version
"""


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's login distribution across all 168 hours of the week."""
    return engagement.count_by_hour_of_week(
        read_archived_logins(spark, data_dir), read_states(spark, data_dir)
    )


HOUR_OF_WEEK_PROFILE_SQL = f"""
WITH {sql.ARCHIVED_LOGINS},
grid AS (
    SELECT state_code, (slot // 24 + 1)::INT AS weekday_no, (slot % 24)::INT AS hour_no
    FROM (SELECT state_code, unnest(range(168)) AS slot FROM map_states))
SELECT state_code, weekday_no, hour_no, count(t) AS logins, count(DISTINCT user_id) AS users,
    count(t) / nullif(sum(count(t)) OVER (PARTITION BY state_code), 0) AS share
FROM grid LEFT JOIN history ON locale = state_code
    AND isodow(login_date) = weekday_no AND hour(make_timestamp(t)) = hour_no
GROUP BY state_code, weekday_no, hour_no
"""


def login_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's streaks of consecutive login days."""
    return engagement.compute_login_streaks(read_archived_logins(spark, data_dir))


LOGIN_STREAKS_SQL = f"""
WITH {_NAMED},
days AS (
    SELECT *, login_date - (row_number() OVER (PARTITION BY user_id ORDER BY login_date))::INT
        AS streak
    FROM (SELECT DISTINCT user_id, login_date FROM named)),
runs AS (
    SELECT user_id, count(*) AS length, min(login_date) AS first_date,
        min(login_date) - lag(max(login_date)) OVER (PARTITION BY user_id ORDER BY streak) - 1
            AS days_off
    FROM days GROUP BY user_id, streak)
SELECT user_id, sum(length)::BIGINT AS active_days, count(*) AS streaks,
    max(length) AS longest_streak,
    first(first_date ORDER BY length DESC, first_date) AS longest_from,
    coalesce(max(days_off), 0) AS longest_break
FROM runs GROUP BY user_id
"""


def state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count state-to-state transitions between users' consecutive logins."""
    return travel.build_state_transition_matrix(
        read_archived_logins(spark, data_dir), read_states(spark, data_dir)
    )


STATE_MOVES_SQL = f"""
WITH {_NAMED},
steps AS (
    SELECT user_id, lag(locale) OVER own AS from_state, locale AS to_state,
        login_epoch - lag(login_epoch) OVER own AS gap
    FROM named WHERE {sql.IS_MAP_STATE}
    WINDOW own AS (PARTITION BY user_id ORDER BY t, partition_no, msg_offset))
SELECT from_state, to_state, count(*) AS moves, count(DISTINCT user_id) AS users,
    avg(gap) AS mean_gap_seconds
FROM steps WHERE from_state <> to_state GROUP BY ALL
"""


def locale_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill unknown locales with the user's last known state from the preceding week."""
    logins = read_archived_logins(spark, data_dir)
    return travel.fill_unknown_locales(logins, read_states(spark, data_dir))


LOCALE_BACKFILL_SQL = f"""
WITH {sql.ARCHIVED_LOGINS},
donors AS (FROM history WHERE {sql.IS_MAP_STATE})
SELECT n.partition_no, n.msg_offset, n.user_id, coalesce(d.locale, 'UNK') AS filled_locale,
    n.login_epoch - d.login_epoch AS age_seconds
FROM (FROM history WHERE locale = 'UNK') n
    LEFT JOIN donors d ON d.user_id = n.user_id AND d.t BETWEEN n.t - 604800000000 AND n.t
QUALIFY row_number() OVER (PARTITION BY n.partition_no, n.msg_offset
    ORDER BY d.t DESC, d.partition_no DESC, d.msg_offset DESC) = 1
"""


def shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices shared by three or more accounts."""
    return devices.find_shared_devices(read_archive(spark, data_dir))


SHARED_DEVICES_SQL = f"""
WITH {sql.ARCHIVED_LOGINS},
pairs AS (
    SELECT user_id, device_id, count(*) AS n, count(*) OVER (PARTITION BY user_id) AS devices
    FROM stored_once WHERE user_id IS NOT NULL AND device_id IS NOT NULL
    GROUP BY user_id, device_id)
SELECT device_id, count(*) AS users, sum(n)::BIGINT AS logins,
    first(user_id ORDER BY n DESC, user_id) AS top_user, max(n) / sum(n) AS top_share,
    count(*) FILTER (devices = 1) AS exclusive_users
FROM pairs GROUP BY device_id HAVING users >= 3
"""
