"""Reconcile each stage's output with its input and measure the cleaning stage's latency.

Offsets do not correspond across topics, so messages are matched by content.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally import schemas
from gatetally.functions.measures import zero_if_null, sum_or_zero
from gatetally.functions.times import (
    MILLISECOND,
    MINUTE,
    floor_div,
    period_index,
    period_start,
)
from gatetally.operators.codec import decode
from gatetally.operators.joins import HotKeys, broadcast_if_small
from gatetally.operators.logins import TEXT_FIELDS, apply_cleaning_rules
from gatetally.operators.ordered import (
    RANGE_BUCKET,
    Ordering,
    apply_per_key,
    with_preceding_max,
)
from gatetally.operators.window_ranges import with_window_range
from gatetally.operators.windows import (
    DEVICES,
    USERS,
    CountConfig,
    WindowConfig,
    count_groups,
)
from gatetally.sources.scratch import materialize
from gatetally.sources.topics import ARRIVAL_ORDER

# A published estimate may differ from the exact count by the greater of these tolerances.
TOLERATED_IDS = 5
TOLERATED_PERCENT = 30

_WINDOWS_PER_BUCKET_BITS = 12


def find_discrepancies(
    raw: DataFrame, cleaned: DataFrame, stats: DataFrame, windowing: WindowConfig
) -> DataFrame:
    """Return discrepancies between the three topics as ``finding``, ``expected`` and ``found``.

    A login is ``lost`` or ``surplus`` if it occurs less or more often in the clean topic than in
    the raw topic after cleaning. A locale's closed window can be ``unpublished``, ``republished``,
    or have ``users_off`` or ``devices_off`` in its first record.
    """
    actual = decode(
        cleaned, schemas.load_schema(schemas.CLEAN_LOGIN), keep=["broker_time"]
    )
    actual = materialize(actual.drop("key"))
    expected = apply_cleaning_rules(decode(raw, schemas.load_schema(schemas.RAW_LOGIN)))
    records = decode(
        stats, schemas.load_schema(schemas.STATS_RECORD), keep=ARRIVAL_ORDER
    )
    window_discrepancies = _find_window_discrepancies(actual, records, windowing)
    return _find_login_discrepancies(expected, actual).unionByName(
        window_discrepancies, allowMissingColumns=True
    )


def _find_login_discrepancies(expected: DataFrame, actual: DataFrame) -> DataFrame:
    login_columns = [F.col("timestamp").alias("event_time"), *TEXT_FIELDS]
    combined = expected.select(*login_columns, F.lit(True).alias("due")).union(
        actual.select(*login_columns, F.lit(False))
    )
    return (
        combined.groupBy("event_time", *TEXT_FIELDS)
        .agg(
            F.count_if("due").alias("expected"),
            F.count_if(~F.col("due")).alias("found"),
        )
        .filter("expected != found")
        .selectExpr("if(found < expected, 'lost', 'surplus') as finding", "*")
    )


def _find_window_discrepancies(
    cleaned: DataFrame, records: DataFrame, windowing: WindowConfig
) -> DataFrame:
    slide = windowing.slide_micros
    start = F.col("window.start")
    group_keys = ["window_no", "locale"]
    records = records.filter(start.isNotNull()).withColumn(
        "window_no", period_index(start, slide)
    )
    records = materialize(records)
    logins = cleaned.withColumnRenamed("timestamp", "login_time").dropna(
        subset="login_time"
    )
    window_index = F.explode(F.sequence("first_window", "last_window"))
    windowed = with_window_range(logins, windowing).withColumn(
        "window_no", window_index
    )
    close_times = broadcast_if_small(
        materialize(_window_close_times(windowed, records))
    )

    on_time_logins = windowed.join(close_times, "window_no").filter(
        "broker_time < closed_at"
    )
    exact_counts = count_groups(on_time_logins, group_keys, CountConfig(exact=True))
    published = records.filter(F.unix_micros(start) % slide == 0).select(
        *group_keys, F.struct(*ARRIVAL_ORDER, USERS, DEVICES).alias("record")
    )
    comparison = (
        exact_counts.unionByName(published, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *(sum_or_zero(measure).alias(measure) for measure in (USERS, DEVICES)),
            F.count("record").alias("records"),
            F.min("record").alias("first"),
        )
    )

    def build_check(
        finding: str, expected: Column, found: Column, fails: Column
    ) -> Column:
        fields = {
            "finding": F.lit(finding),
            "expected": expected,
            "found": found,
            "fails": fails,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def check_estimate(finding: str, measure: str) -> Column:
        expected = F.col(measure)
        found = zero_if_null(f"first.{measure}")
        tolerance = F.greatest(
            floor_div(expected * TOLERATED_PERCENT, 100), F.lit(TOLERATED_IDS)
        )
        exceeds_tolerance = ~found.between(expected - tolerance, expected + tolerance)
        return build_check(
            finding, expected, found, (record_count > 0) & exceeds_tolerance
        )

    record_count = F.col("records")
    expected_count = F.lit(1).cast("bigint")
    checks = F.array(
        build_check("unpublished", expected_count, record_count, record_count == 0),
        build_check("republished", expected_count, record_count, record_count > 1),
        check_estimate("users_off", USERS),
        check_estimate("devices_off", DEVICES),
    )
    event_time = F.timestamp_micros(F.col("window_no") * slide).alias("event_time")
    return (
        comparison.select(event_time, "locale", F.inline(checks))
        .filter("fails")
        .drop("fails")
    )


def _window_close_times(windowed: DataFrame, records: DataFrame) -> DataFrame:
    """Return when each window closed: the first arrival of a record for it or a later window."""
    # Negating both the window index and the arrival time turns this into a running maximum.
    arrivals = records.select(
        "window_no", (-F.unix_micros("broker_time")).alias("earliness")
    )
    windows = (
        arrivals.unionByName(windowed.select("window_no"), allowMissingColumns=True)
        .groupBy("window_no")
        .agg(F.max("earliness").alias("own"))
        .withColumn("backwards", -F.col("window_no"))
        .withColumn(RANGE_BUCKET, F.shiftright("backwards", _WINDOWS_PER_BUCKET_BITS))
    )
    latest_first = Ordering([], ["backwards"], in_stretches=True)
    closed_at = F.timestamp_micros(-F.greatest("own", "later")).alias("closed_at")
    running_max = with_preceding_max(windows, latest_first, later=F.col("own"))
    return running_max.select("window_no", closed_at).dropna()


def compute_latencies(arrivals: DataFrame, deadline_micros: int) -> DataFrame:
    """Return the raw ``arrivals`` with ``latency_ms``, or null if unmatched within the deadline.

    Each input row has a ``login``, its ``broker_time``, an ``is_raw`` flag and a message ``count``.
    A raw arrival matches the first clean arrival of the same login at or after it. Scanning each
    login's arrivals in reverse time order finds that match without a self-join.
    """

    def with_next_clean(df: DataFrame, ordering: Ordering) -> DataFrame:
        clean_arrival = F.when(~F.col("is_raw"), F.col("earliness"))
        return with_preceding_max(df, ordering, next_clean=clean_arrival).filter(
            "is_raw"
        )

    with_sort_key = arrivals.withColumn("earliness", -F.unix_micros("broker_time"))
    hot_keys = HotKeys.of(arrivals, "login")
    matched = apply_per_key(
        with_sort_key, "login", ["earliness", "is_raw"], hot_keys, with_next_clean
    )
    latency_micros = F.col("earliness") - F.col("next_clean")
    latency_ms = F.when(
        latency_micros <= deadline_micros, floor_div(latency_micros, MILLISECOND)
    )
    return matched.select("broker_time", "count", latency_ms.alias("latency_ms"))


def latency_by_minute(latencies: DataFrame) -> DataFrame:
    """Compute login counts, overdue counts and exact latency percentiles per minute.

    Takes the output of :func:`compute_latencies`. Each minute is first reduced to a histogram
    with at most one row per millisecond of latency.
    """
    minute = period_start(F.col("broker_time"), MINUTE).alias("minute_start")
    histogram = latencies.groupBy(minute, "latency_ms").agg(
        F.sum("count").alias("count")
    )
    latency = F.col("latency_ms")
    minute_window = Window.partitionBy("minute_start")
    matched_count = F.sum(F.when(latency.isNotNull(), F.col("count")))
    cumulative = histogram.withColumns(
        {
            "reached": matched_count.over(minute_window.orderBy(latency)),
            "matched": matched_count.over(minute_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("reached") >= percent * F.col("matched"), latency)
        )

    return cumulative.groupBy("minute_start").agg(
        F.sum("count").alias("logins"),
        sum_or_zero("count", where=latency.isNull()).alias("overdue"),
        *(percentile(percent).alias(f"p{percent}_ms") for percent in (50, 95)),
        F.max(latency).alias("max_ms"),
    )
