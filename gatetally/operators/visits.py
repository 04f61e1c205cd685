"""Visit metrics for the dashboard.

*Visits* are the sum of each window's distinct users. Windows overlap, so one isolated login counts
as three visits. The metric measures activity and is not a count of logins or unique users.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatetally import schemas
from gatetally.functions.measures import zero_if_null, sum_or_zero
from gatetally.functions.times import HOUR, duration_micros, floor_div, period_start
from gatetally.operators.codec import with_payload
from gatetally.operators.joins import broadcast_if_small
from gatetally.operators.logins import filter_by_states, filter_has_user
from gatetally.operators.ordered import (
    Ordering,
    assign_range_buckets,
    with_preceding_sums,
)
from gatetally.operators.stats_feed import (
    COUNT_COLUMNS,
    matches_window_duration,
    latest_by_arrival,
)
from gatetally.operators.window_ranges import (
    explode_window_blocks,
    window_block,
    with_window_range,
)
from gatetally.operators.windows import DEVICES, USERS, WindowConfig
from gatetally.sources.scratch import materialize
from gatetally.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS


def aggregate_locale_counters(
    records: DataFrame, with_latest: bool = False
) -> DataFrame:
    """Total visits, devices and records per locale, optionally with a ``latest`` record struct."""
    latest = latest_by_arrival("window_start", "window_end", *COUNT_COLUMNS).alias(
        "latest"
    )
    return records.groupBy("locale").agg(
        F.sum(USERS).alias("visits"),
        F.sum(DEVICES).alias("devices"),
        F.count("*").alias("records"),
        *([latest] if with_latest else []),
    )


def headline(counters: DataFrame) -> DataFrame:
    """Return one row with the totals across all locales and the latest record by arrival."""
    return counters.agg(
        *(sum_or_zero(name).alias(name) for name in ("visits", "devices", "records")),
        F.max(F.col("latest").withField("locale", F.col("locale"))).alias("latest"),
    )


def get_latest_records(counters: DataFrame) -> DataFrame:
    """Return the latest record per locale; ``is_latest`` flags the latest across all locales."""
    global_latest = counters.agg(F.max("latest")).scalar()
    return counters.select(
        "locale",
        *(
            f"latest.{name}"
            for name in ("broker_time", "window_start", "window_end", *COUNT_COLUMNS)
        ),
        (F.col("latest") == global_latest).alias("is_latest"),
    )


def compute_feed_totals(messages: DataFrame) -> DataFrame:
    """Return one row with a feed's total visits, devices, records and skipped messages."""
    parsed = with_payload(
        messages, schemas.load_schema(schemas.STATS_RECORD, COUNT_COLUMNS)
    )
    return parsed.agg(
        sum_or_zero(f"payload.{USERS}").alias("visits"),
        sum_or_zero(f"payload.{DEVICES}").alias("devices"),
        F.count("payload").alias("records"),
        F.count_if(F.col("payload").isNull()).alias("skipped"),
    )


def build_state_map(counters: DataFrame, states: DataFrame) -> DataFrame:
    """Return every state with its visits (0 if none) and its share of the total across states."""
    state_visits = states.join(
        counters, F.col("state_code") == F.col("locale"), "left"
    ).select("state_code", zero_if_null("visits").alias("visits"))
    total_visits = state_visits.agg(F.sum("visits")).scalar()
    return state_visits.withColumn("share", F.try_divide("visits", total_visits))


def compute_running_totals(records: DataFrame) -> DataFrame:
    """Compute per-locale and global running totals after each record, in arrival order."""
    users, devices = F.col(USERS), F.col(DEVICES)
    # The sort scans its input twice (once to sample it), so materialize to avoid parsing twice.
    projected = materialize(records.select(*ARRIVAL_ORDER, "locale", *COUNT_COLUMNS))
    df = assign_range_buckets(projected, ARRIVAL_ORDER)
    locale_order = Ordering(["locale"], ARRIVAL_ORDER, in_stretches=True)
    global_order = Ordering([], ARRIVAL_ORDER, in_stretches=True)
    df = with_preceding_sums(df, locale_order, locale_before=users)
    df = with_preceding_sums(
        df,
        global_order,
        records_before=F.lit(1),
        visits_before=users,
        devices_before=devices,
    )
    return df.select(
        *POSITION_COLUMNS,
        (F.col("records_before") + 1).alias("seq_no"),
        "locale",
        (F.col("locale_before") + users).alias("locale_visits"),
        (F.col("visits_before") + users).alias("total_visits"),
        (F.col("devices_before") + devices).alias("total_devices"),
    )


def compute_deduplicated_totals(latest_records: DataFrame) -> DataFrame:
    """Compute visits per date and locale, with and without deduplication."""
    return latest_records.groupBy("window_date", "locale").agg(
        F.sum(USERS).alias("visits"),
        F.count("*").alias("windows"),
        F.sum("delivered_users").alias("plain_visits"),
        F.sum(F.col("deliveries") - 1).alias("replaced_records"),
    )


def compute_visit_overcount(
    logins: DataFrame, windowing: WindowConfig = WindowConfig()
) -> DataFrame:
    """Compare visits with the underlying login and distinct user counts per locale."""
    is_first_block = F.col("block") == window_block(F.col("first_window"))
    user_bitmasks = (
        explode_window_blocks(with_window_range(filter_has_user(logins), windowing))
        .groupBy("locale", "user_id", "block")
        .agg(
            F.bit_or("windows").alias("windows"),
            F.count_if(is_first_block).alias("logins"),
        )
    )
    per_locale = user_bitmasks.groupBy("locale").agg(
        F.sum("logins").alias("logins"),
        F.count_distinct("user_id").alias("users"),
        F.sum(F.bit_count("windows")).alias("visits"),
    )
    return per_locale.withColumn("visits_per_login", F.col("visits") / F.col("logins"))


def rank_states_by_hour(
    latest_records: DataFrame, states: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top states by visits per hour, with their share of that hour's all-state total."""
    hour_start = period_start(F.col("window_start"), HOUR).alias("hour_start")
    hourly = latest_records.groupBy(hour_start, "locale").agg(
        F.sum(USERS).alias("visits")
    )
    hour_window = Window.partitionBy("hour_start")
    ranked = filter_by_states(hourly, states).select(
        "hour_start",
        F.row_number()
        .over(hour_window.orderBy(F.desc("visits"), "locale"))
        .alias("place"),
        F.col("locale").alias("state_code"),
        "visits",
        F.try_divide("visits", F.sum("visits").over(hour_window)).alias("share"),
    )
    return ranked.filter(F.col("place") <= top_n)


def find_daily_peaks(
    latest_records: DataFrame, windowing: WindowConfig = WindowConfig()
) -> DataFrame:
    """Return the peak window (earliest on ties) and mean users per date and locale."""
    sort_key = F.struct(
        F.col(USERS), (-F.unix_micros("window_start")).alias("earliness")
    )
    daily_groups = latest_records.filter(matches_window_duration(windowing)).groupBy(
        "window_date", "locale"
    )
    return daily_groups.agg(
        F.max_by("window_start", sort_key).alias("peak_start"),
        F.max(USERS).alias("peak_users"),
        F.count("*").alias("windows"),
        F.avg(USERS).alias("mean_users"),
    )


def rollup(latest_records: DataFrame, states: DataFrame) -> DataFrame:
    """Roll up visits and devices by date, area and locale; ``depth`` counts the grouped levels."""
    levels = ("window_date", "area", "locale")
    daily_totals = latest_records.groupBy("window_date", "locale").agg(
        *(F.sum(c).alias(c) for c in COUNT_COLUMNS)
    )
    totals = (
        daily_totals.join(
            broadcast_if_small(states), F.col("locale") == F.col("state_code"), "left"
        )
        .fillna("unmapped", ["area"])
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum(USERS).alias("visits"),
            F.sum(DEVICES).alias("devices"),
        )
    )
    return totals.select("depth", *levels, "visits", "devices")


def detect_spikes(
    latest_records: DataFrame,
    windowing: WindowConfig = WindowConfig(),
    lookback: str = "5 minutes",
    factor: int = 3,
    min_users: int = 10,
    min_baseline_windows: int = 3,
) -> DataFrame:
    """Find windows whose user count exceeds ``factor`` times the locale's mean over ``lookback``.

    The baseline excludes windows that overlap the one being evaluated.
    """
    lookback_micros = duration_micros(lookback)
    bucket_micros = 12 * lookback_micros
    start = F.unix_micros("window_start")
    primary_bucket = floor_div(start, bucket_micros)
    # Replicate lookback records into the next time bucket so each one can be evaluated independently.
    target_buckets = F.explode(
        F.sequence(primary_bucket, floor_div(start + lookback_micros, bucket_micros))
    )
    baseline_spec = (
        Window.partitionBy("locale", "stretch")
        .orderBy("start")
        .rangeBetween(-lookback_micros, -windowing.duration_micros)
    )
    baseline_df = (
        latest_records.filter(matches_window_duration(windowing))
        .withColumns({"start": start, "stretch": target_buckets})
        .withColumn("baseline_windows", F.count("*").over(baseline_spec))
        .withColumn("baseline_sum", F.sum(USERS).over(baseline_spec))
    )
    users = F.col(USERS)
    window_count = F.col("baseline_windows")
    return baseline_df.filter(
        (F.col("stretch") == primary_bucket)
        & (window_count >= min_baseline_windows)
        & (users >= min_users)
        & (users * window_count > factor * F.col("baseline_sum"))
    ).select(
        "window_start",
        "locale",
        users,
        window_count,
        (F.col("baseline_sum") / window_count).alias("baseline_users"),
    )
