"""Sketch-based estimates and the SQL queries that compute their exact equivalents."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.jobs.archive import SummariseDays
from gatetally.operators import sketches
from gatetally.operators.logins import clean_archive, logins_from_clean
from gatetally.plans import sql_inputs as sql
from gatetally.plans.stored_run import StoredRun, read_archived_logins
from gatetally.sources.datasets import ARCHIVE, CLEAN_TOPIC, read_archive, read_messages


def sketch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact user counts per window and locale with estimates at 5% and 1% standard error."""
    messages = read_messages(spark, data_dir, CLEAN_TOPIC)
    return sketches.compare_precisions(
        logins_from_clean(messages, ["locale", "user_id"])
    )


def weekly_users_from_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write summaries per date and locale, then merge them to estimate weekly users and devices."""
    run = StoredRun(spark, data_dir)
    job = SummariseDays(
        archive_location=run.input(ARCHIVE), table_location=run.output("days")
    )
    return sketches.roll_up_weekly_summaries(job.run(spark))


EXACT_WEEKLY_USERS_SQL = f"""
WITH {sql.ARCHIVED_LOGINS}
SELECT week_start, locale, count(*) AS logins, count(DISTINCT user_id) AS users,
    count(DISTINCT device_id) AS devices
FROM history GROUP BY GROUPING SETS ((week_start, locale), (week_start))
"""


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, devices and IP addresses that each account for at least 0.5% of the archive."""
    return sketches.find_heavy_hitters(read_archive(spark, data_dir))


HEAVY_HITTERS_SQL = f"""
WITH {sql.ARCHIVED_LOGINS}
SELECT field_name, field_value, count(*) AS logins,
    (sum(count(*)) OVER (PARTITION BY field_name))::BIGINT AS field_rows
FROM stored_once UNPIVOT (field_value FOR field_name IN (user_id, device_id, ip))
GROUP BY field_name, field_value QUALIFY logins * 200 >= field_rows
"""


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay between login time and broker arrival."""
    return sketches.delay_percentiles(read_archived_logins(spark, data_dir))


SORTED_ARRIVAL_DELAYS_SQL = f"""
WITH {sql.ARCHIVED_LOGINS}
SELECT make_timestamp(arrival)::DATE AS arrival_date,
    list_sort(list(arrival // 1000 - t // 1000)) AS delays_ms
FROM history GROUP BY ALL
"""


def device_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user union and intersection sizes for each pair of device types."""
    return sketches.estimate_audience_overlap(
        clean_archive(read_archive(spark, data_dir))
    )


AUDIENCE_BY_DEVICE_TYPE_SQL = f"""
WITH {sql.ARCHIVED_LOGINS}
SELECT device_type, list(DISTINCT user_id) AS users FROM archive WHERE user_id IS NOT NULL
GROUP BY ALL
"""
