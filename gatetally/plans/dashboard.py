"""Dashboard metrics computed from the stored stats topic."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.operators import visits
from gatetally.operators.logins import logins_from_clean
from gatetally.operators.stats_feed import (
    COUNT_COLUMNS,
    get_latest_records,
    parse_stats_records,
)
from gatetally.plans import sql_inputs as sql
from gatetally.sources.datasets import (
    CLEAN_TOPIC,
    STATS_TOPIC,
    read_messages,
    read_states,
)


def state_visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total visits, devices and records per locale, including unmapped locales."""
    return visits.aggregate_locale_counters(_read_stats_records(spark, data_dir))


STATE_VISIT_TOTALS_SQL = f"""
WITH {sql.STATS_RECORDS}
SELECT locale, sum(unique_users)::BIGINT AS visits, sum(distinct_devices)::BIGINT AS devices,
    count(*) AS records
FROM records GROUP BY locale
"""


def global_visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total visits and devices across the whole feed."""
    return visits.compute_feed_totals(read_messages(spark, data_dir, STATS_TOPIC))


GLOBAL_VISIT_TOTALS_SQL = f"""
WITH {sql.STATS_RECORDS}
SELECT coalesce(sum(unique_users), 0)::BIGINT AS visits,
    coalesce(sum(distinct_devices), 0)::BIGINT AS devices, count(*) AS records,
    (SELECT count(*) FROM messages WHERE doc IS NULL) AS skipped
FROM records
"""


def state_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's visits and share of the total for the dashboard map."""
    return visits.build_state_map(
        state_visit_totals(spark, data_dir), read_states(spark, data_dir)
    )


STATE_MAP_TABLE_SQL = f"""
WITH {sql.STATS_RECORDS}
SELECT *, visits / nullif(sum(visits) OVER (), 0) AS share
FROM (
    SELECT state_code, coalesce(sum(unique_users), 0)::BIGINT AS visits
    FROM map_states LEFT JOIN records ON locale = state_code GROUP BY state_code)
"""


def running_visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's running totals after each record."""
    return visits.compute_running_totals(_read_stats_records(spark, data_dir))


RUNNING_VISIT_TOTALS_SQL = f"""
WITH {sql.STATS_RECORDS}
SELECT partition_no, msg_offset, row_number() OVER arrived AS seq_no, locale,
    (sum(unique_users) OVER (PARTITION BY locale ORDER BY arrival, partition_no, msg_offset))
        ::BIGINT AS locale_visits,
    (sum(unique_users) OVER arrived)::BIGINT AS total_visits,
    (sum(distinct_devices) OVER arrived)::BIGINT AS total_devices
FROM records WINDOW arrived AS (ORDER BY arrival, partition_no, msg_offset)
"""


def visit_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visits with logins and users per locale to show overcounting from window overlap."""
    messages = read_messages(spark, data_dir, CLEAN_TOPIC)
    return visits.compute_visit_overcount(
        logins_from_clean(messages, ["locale", "user_id"])
    )


VISIT_OVERCOUNT_SQL = f"""
WITH {sql.CLEAN_LOGINS}, {sql.windowed_cte()}
SELECT *, visits / logins AS visits_per_login
FROM (
    SELECT locale, count(*) // 3 AS logins, count(DISTINCT user_id) AS users,
        count(DISTINCT (ws, user_id)) AS visits
    FROM windowed WHERE user_id IS NOT NULL GROUP BY locale)
"""


def top_states_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by visits for each hour."""
    return visits.rank_states_by_hour(
        _current(spark, data_dir), read_states(spark, data_dir)
    )


TOP_STATES_PER_HOUR_SQL = f"""
WITH {sql.STATS_RECORDS},
hourly AS (
    SELECT date_trunc('hour', make_timestamp(ws)) AS hour_start, locale AS state_code,
        sum(unique_users)::BIGINT AS visits
    FROM kept WHERE {sql.IS_MAP_STATE} GROUP BY ALL)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY visits DESC, state_code))::INT AS place,
    state_code, visits, visits / nullif(sum(visits) OVER (PARTITION BY hour_start), 0) AS share
FROM hourly QUALIFY place <= 5
"""


def daily_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window with the most users for each date and locale."""
    return visits.find_daily_peaks(_current(spark, data_dir))


DAILY_PEAK_WINDOWS_SQL = f"""
WITH {sql.STATS_RECORDS}
SELECT window_date, locale, make_timestamp(first(ws ORDER BY unique_users DESC, ws)) AS peak_start,
    max(unique_users) AS peak_users, count(*) AS windows, avg(unique_users) AS mean_users
FROM kept WHERE we - ws = 30000000 GROUP BY window_date, locale
"""


def visit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up visits from locale to area, day and grand total."""
    return visits.rollup(_current(spark, data_dir), read_states(spark, data_dir))


VISIT_ROLLUP_SQL = f"""
WITH {sql.STATS_RECORDS},
located AS (
    SELECT kept.*, coalesce(area, 'unmapped') AS area
    FROM kept LEFT JOIN map_states ON state_code = locale)
SELECT (3 - grouping(window_date) - grouping(area) - grouping(locale))::INT AS depth,
    window_date, area, locale, sum(unique_users)::BIGINT AS visits,
    sum(distinct_devices)::BIGINT AS devices
FROM located GROUP BY ROLLUP (window_date, area, locale) HAVING count(*) > 0
"""


def state_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where a locale's user count exceeds three times its trailing 5-minute mean."""
    return visits.detect_spikes(_current(spark, data_dir))


STATE_SPIKE_ALERTS_SQL = f"""
WITH {sql.STATS_RECORDS}
SELECT make_timestamp(ws) AS window_start, locale, unique_users,
    count(*) OVER baseline AS baseline_windows, avg(unique_users) OVER baseline AS baseline_users
FROM kept WHERE we - ws = 30000000
WINDOW baseline AS (
    PARTITION BY locale ORDER BY ws RANGE BETWEEN 300000000 PRECEDING AND 30000000 PRECEDING)
QUALIFY baseline_windows >= 3 AND unique_users >= 10
    AND unique_users * baseline_windows > 3 * sum(unique_users) OVER baseline
"""


def _read_stats_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_stats_records(
        read_messages(spark, data_dir, STATS_TOPIC), ["locale", *COUNT_COLUMNS]
    )


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_records(
        parse_stats_records(read_messages(spark, data_dir, STATS_TOPIC))
    )
