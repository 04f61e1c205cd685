"""Plans for tuning streaming job settings against stored traffic."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.operators import lateness, tuning
from gatetally.operators.logins import logins_from_clean
from gatetally.plans import sql_inputs as sql
from gatetally.plans.stored_run import ALLOWED_CLOCK_LEAD
from gatetally.sources.datasets import CLEAN_TOPIC, RAW_TOPIC, read_messages

CANDIDATE_DELAY_SECONDS = (0, 10, 30, 60, 120, 300, 600, 1800)
CANDIDATE_PERCENTS_OF_MEAN = (100, 110, 125, 150, 200, 400)
CANDIDATE_HORIZON_SECONDS = (60, 300, 1800, 3600, 21_600, 86_400, 604_800)


def watermark_delay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logins each candidate watermark delay would drop with ten-second batches."""
    logins = logins_from_clean(read_messages(spark, data_dir, CLEAN_TOPIC), fields=())
    return lateness.count_dropped_by_delay(
        logins, CANDIDATE_DELAY_SECONDS, batch_interval="10 seconds"
    )


WATERMARK_DELAY_TUNING_SQL = f"""
WITH {sql.CLEAN_LOGINS}, {sql.batched_cte(seconds=10)}, {sql.windowed_cte("batched")},
tried AS (SELECT *, unnest({list(CANDIDATE_DELAY_SECONDS)}) AS delay_seconds FROM windowed),
per_login AS (
    SELECT delay_seconds, count(*) FILTER (we <= newest_before - delay_seconds * 1000000) AS missed
    FROM tried GROUP BY delay_seconds, partition_no, msg_offset)
SELECT delay_seconds, count(missed) AS logins, count(*) FILTER (missed IN (1, 2)) AS partly_lost,
    count(*) FILTER (missed = 3) AS fully_lost, sum(missed) / (3 * count(missed)) AS lost_share
FROM (SELECT unnest({list(CANDIDATE_DELAY_SECONDS)}) AS delay_seconds)
    LEFT JOIN per_login USING (delay_seconds)
GROUP BY delay_seconds
"""


def batch_limit_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the raw topic's backlog for each candidate size limit on ten-second batches."""
    messages = read_messages(spark, data_dir, RAW_TOPIC)
    return tuning.simulate_backlog_by_batch_limit(
        messages, "10 seconds", CANDIDATE_PERCENTS_OF_MEAN
    )


BATCH_LIMIT_TUNING_SQL = f"""
WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT {sql.floor_to("epoch_us(broker_time)", 10)} // 10000000 AS batch, count(*) AS n
    FROM login_messages GROUP BY ALL),
queue AS (
    SELECT *, ceil(messages * percent_of_mean / (100 * (last_batch - batch)))::BIGINT
        AS max_per_batch, 0::BIGINT AS backlog
    FROM (
        SELECT min(batch) - 1 AS batch, max(batch) AS last_batch, sum(n) AS messages,
            unnest({list(CANDIDATE_PERCENTS_OF_MEAN)}) AS percent_of_mean
        FROM arrivals HAVING count(*) > 0)
    UNION ALL
    SELECT queue.* REPLACE (
        queue.batch + 1 AS batch, greatest(backlog + coalesce(n, 0) - max_per_batch, 0) AS backlog)
    FROM queue LEFT JOIN arrivals ON arrivals.batch = queue.batch + 1
    WHERE queue.batch < last_batch)
SELECT percent_of_mean, max_per_batch, max(backlog) AS peak_backlog,
    max_by(backlog, batch) AS final_backlog,
    10 * ceil(peak_backlog / max_per_batch) AS peak_wait_seconds
FROM queue GROUP BY percent_of_mean, max_per_batch
"""


def dedup_horizon_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logins each candidate dedup horizon would quarantine with one-minute batches."""
    logins = logins_from_clean(read_messages(spark, data_dir, CLEAN_TOPIC))
    return tuning.simulate_dedup_by_horizon(
        logins, CANDIDATE_HORIZON_SECONDS, "1 minute", ALLOWED_CLOCK_LEAD
    )


DEDUP_HORIZON_TUNING_SQL = f"""
WITH {sql.CLEAN_LOGINS},
trusted AS (FROM logins WHERE t <= arrival + 60000000), {sql.batched_cte("trusted", 60)},
deliveries AS MATERIALIZED (
    SELECT newest_before - t AS age, 1 = row_number() OVER (
        PARTITION BY user_id, app_version, device_type, ip, locale, device_id, t ORDER BY arrival)
        AS is_first
    FROM batched)
""" + " UNION ALL ".join(
    f"""SELECT {seconds} AS horizon_seconds, count(*) FILTER (is_first) AS logins,
        count(*) FILTER (is_first AND age >= {seconds * 1_000_000}) AS logins_beyond,
        count(*) FILTER (NOT is_first) AS repeats,
        count(*) FILTER (NOT is_first AND age >= {seconds * 1_000_000}) AS repeats_beyond
    FROM deliveries""" for seconds in CANDIDATE_HORIZON_SECONDS
)
