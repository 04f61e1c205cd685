"""Cross-stage reconciliation and latency, using topics captured over the same period."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.jobs.checks import ReconcileStages
from gatetally.plans import sql_inputs as sql
from gatetally.plans.stored_run import StoredRun
from gatetally.sources.datasets import TRACED_CLEAN, TRACED_RAW, TRACED_STATS
from gatetally.streaming.latency import StageLatency

_LOGIN = "user_id, app_version, device_type, ip, locale, device_id"


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins dropped or duplicated during cleaning, and incorrectly published windows."""
    run = StoredRun(spark, data_dir)
    job = ReconcileStages(
        bootstrap_server=run.folder,
        raw_topic=run.input(TRACED_RAW),
        clean_topic=run.input(TRACED_CLEAN),
        stats_topic=run.input(TRACED_STATS),
        table_location=run.output("findings"),
        on_failure="warn",
    )
    return job.run(spark)


STAGE_RECONCILIATION_SQL = f"""
WITH {sql.TRACED_LOGINS}, {sql.TRACED_RECORDS}, {sql.windowed_cte("delivered")},
closings AS (
    SELECT ws, (SELECT min(arrival) FROM published p WHERE p.ws >= w.ws) AS closed_at
    FROM (SELECT DISTINCT ws FROM windowed) w),
exact AS (
    SELECT ws, locale, count(DISTINCT user_id) AS users, count(DISTINCT device_id) AS devices
    FROM windowed JOIN closings USING (ws) WHERE arrival < closed_at GROUP BY ALL),
told AS (
    SELECT ws, locale, count(*) AS records,
        first([coalesce(unique_users, 0), coalesce(distinct_devices, 0)]
            ORDER BY arrival, partition_no, msg_offset) AS counts
    FROM published WHERE ws % 10000000 = 0 GROUP BY ALL),
checks AS (
    SELECT coalesce(e.ws, p.ws) AS ws, coalesce(e.locale, p.locale) AS locale, records,
        unnest(['unpublished', 'republished', 'users_off', 'devices_off']) AS finding,
        unnest([1, 1, coalesce(users, 0), coalesce(devices, 0)]) AS expected,
        unnest([0, records, counts[1], counts[2]]) AS found
    FROM exact e FULL JOIN told p ON e.ws = p.ws AND e.locale IS NOT DISTINCT FROM p.locale)
SELECT CASE WHEN count(*) FILTER (NOT is_due) < count(*) FILTER (is_due) THEN 'lost'
    ELSE 'surplus' END AS finding, make_timestamp(t) AS event_time, {_LOGIN},
    count(*) FILTER (is_due) AS expected, count(*) FILTER (NOT is_due) AS found
FROM (
    SELECT t, {_LOGIN}, true AS is_due FROM due UNION ALL SELECT t, {_LOGIN}, false FROM delivered)
GROUP BY t, {_LOGIN} HAVING expected <> found
UNION ALL BY NAME
SELECT finding, make_timestamp(ws) AS event_time, locale, expected, found FROM checks
WHERE CASE finding WHEN 'unpublished' THEN records IS NULL WHEN 'republished' THEN records > 1
    ELSE abs(found::HUGEINT - expected) > greatest(5, 0.3 * expected) END
"""


def stage_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw and clean streams and return per-minute cleaning latency."""
    run = StoredRun(spark, data_dir)
    settings = {
        "clean_topic": run.input(TRACED_CLEAN),
        "alerts_location": run.output("alerts"),
    }
    return run.results_of(StageLatency, TRACED_RAW, **settings)


STAGE_LATENCY_STREAM_SQL = f"""
WITH {sql.TRACED_LOGINS},
timed AS (
    SELECT {sql.floor_to("r.arrival", 60)} AS minute_start, min(c.arrival - r.arrival) // 1000 AS ms
    FROM due r LEFT JOIN delivered c ON c.t = r.t AND c.user_id IS NOT DISTINCT FROM r.user_id
        AND c.device_id IS NOT DISTINCT FROM r.device_id
        AND c.arrival BETWEEN r.arrival AND r.arrival + 60000000
    WHERE r.t IS NOT NULL GROUP BY r.partition_no, r.msg_offset, r.arrival)
SELECT make_timestamp(minute_start) AS minute_start, count(*) AS logins,
    count(*) - count(ms) AS overdue, list(ms ORDER BY ms)[(count(ms) + 1) // 2] AS p50_ms,
    list(ms ORDER BY ms)[(95 * count(ms) + 99) // 100] AS p95_ms, max(ms) AS max_ms
FROM timed
WHERE minute_start + 180000000 < (SELECT max(arrival) FROM due WHERE t IS NOT NULL)
    AND minute_start + 180000000 < (SELECT max(arrival) FROM delivered WHERE t IS NOT NULL)
GROUP BY timed.minute_start
"""
