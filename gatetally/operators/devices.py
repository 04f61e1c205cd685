"""Device analytics: shared devices, app version adoption and version history."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.measures import zero_if_null
from gatetally.functions.times import epoch_day_to_date, to_epoch_day
from gatetally.operators.joins import HotKeys, broadcast_if_small, lookup_join
from gatetally.operators.logins import LOGIN_ORDER, deduplicate_messages
from gatetally.operators.ordered import (
    Ordering,
    apply_per_key,
    with_previous_row,
    with_preceding_sums,
)
from gatetally.sources.scratch import materialize


def find_shared_devices(rows: DataFrame, min_users: int = 3) -> DataFrame:
    """Return devices with at least ``min_users`` users, their top user and exclusive user count."""
    identified = rows.filter(
        F.col("user_id").isNotNull() & F.col("device_id").isNotNull()
    )
    pair_counts = (
        deduplicate_messages(identified, "user_id", "device_id")
        .groupBy("user_id", "device_id")
        .count()
    )
    most_logins_first = F.struct((-F.col("count")).alias("rarity"), "user_id")
    device_stats = pair_counts.groupBy("device_id").agg(
        F.count("*").alias("users"),
        F.sum("count").alias("logins"),
        F.min_by("user_id", most_logins_first).alias("top_user"),
        (F.max("count") / F.sum("count")).alias("top_share"),
    )
    has_single_device = F.max("count") == F.sum("count")
    exclusive_user_counts = (
        pair_counts.groupBy("user_id")
        .agg(
            F.min("device_id").alias("device_id"), has_single_device.alias("exclusive")
        )
        .filter("exclusive")
        .groupBy("device_id")
        .agg(F.count("*").alias("exclusive_users"))
    )
    shared_devices = device_stats.filter(F.col("users") >= min_users)
    return shared_devices.join(exclusive_user_counts, "device_id", "left").fillna(
        0, ["exclusive_users"]
    )


def version_adoption(logins: DataFrame, active_days: int = 14) -> DataFrame:
    """For each login date, count devices active in the last ``active_days`` by latest version."""
    device_days = (
        _filter_versioned_logins(logins)
        .groupBy("device_id", to_epoch_day(F.col("login_time")).alias("day"))
        .agg(F.max_by("app_version", F.struct(*LOGIN_ORDER)).alias("app_version"))
    )
    # Forward-fill each day's last version until the device logs in again or becomes inactive.
    days_until_next = F.lead("day").over(
        Window.partitionBy("device_id").orderBy("day")
    ) - F.col("day")
    spans = (
        device_days.withColumn("span", F.least(days_until_next, F.lit(active_days)))
        .groupBy("day", "span", "app_version")
        .count()
    )
    version_counts = (
        spans.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .groupBy(
            epoch_day_to_date(F.col("day") + F.col("age")).alias("report_date"),
            "app_version",
        )
        .agg(F.sum("count").alias("devices"), F.min("age").alias("age"))
    )
    date_window = Window.partitionBy("report_date")
    shares = version_counts.withColumns(
        {
            "share": F.col("devices") / F.sum("devices").over(date_window),
            "age": F.min("age").over(date_window),
        }
    )
    return shares.filter(F.col("age") == 0).drop("age")


def build_version_runs(logins: DataFrame) -> DataFrame:
    """Return one row per run of a device's consecutive logins with the same app version.

    ``opened_by`` and ``closed_by`` hold the sort keys of the run's first and last logins.
    """
    return _build_offset_runs(
        _to_single_login_runs(
            _filter_versioned_logins(logins).withColumn("runs_kept", F.lit(0))
        )
    )


def merge_version_runs(
    history: DataFrame,
    new_logins: DataFrame,
    read_logins_since: Callable[[int], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the runs in ``history`` invalidated by ``new_logins``, and their replacements.

    For each device, the run containing or preceding its earliest new login is reopened. If all new
    logins follow the stored ones, that run's aggregates are reused and no old logins are read.
    Otherwise runs are recomputed from that point, so a late-arriving login can split a run and the
    merge is idempotent. ``read_logins_since`` returns all logins at or after a timestamp given in
    epoch microseconds.
    """
    sort_key = F.struct(*LOGIN_ORDER)
    join_keys = ["device_id"]
    new_logins = materialize(_filter_versioned_logins(new_logins))
    earliest_logins = materialize(
        new_logins.groupBy("device_id").agg(F.min(sort_key).alias("earliest"))
    )
    affected_runs = materialize(
        history.join(broadcast_if_small(earliest_logins), join_keys)
    )
    run = F.struct("run_no", "opened_by", "closed_by", "app_version", "logins")
    reopened_runs = affected_runs.groupBy("device_id").agg(
        F.max(F.when(F.col("opened_by") <= F.col("earliest"), run)).alias("run"),
        F.bool_or(F.col("closed_by") >= F.col("earliest")).alias("is_late"),
    )
    cutoffs = earliest_logins.join(reopened_runs, join_keys, "left").fillna(
        False, ["is_late"]
    )
    cutoffs = materialize(
        cutoffs.withColumn("redo_from", F.coalesce("run.opened_by", "earliest"))
        .withColumn("runs_kept", zero_if_null(F.col("run.run_no") - 1))
        .drop("earliest")
    )
    in_order_cutoffs = cutoffs.filter("not is_late")
    late_cutoffs = cutoffs.filter("is_late")

    logins = lookup_join(new_logins, in_order_cutoffs, join_keys)
    if (
        min_cutoff_micros := late_cutoffs.agg(
            F.min(F.unix_micros("redo_from.login_time"))
        ).first()[0]
    ) is not None:
        recent_logins = _filter_versioned_logins(read_logins_since(min_cutoff_micros))
        replayed_logins = recent_logins.join(
            broadcast_if_small(late_cutoffs), join_keys
        ).filter(sort_key >= F.col("redo_from"))
        logins = logins.unionByName(replayed_logins)
    reused_runs = (
        in_order_cutoffs.filter("run is not null")
        .select("device_id", "runs_kept", "run.*", "run.opened_by.*")
        .drop("run_no", "opened_by")
    )
    rebuilt_runs = _build_offset_runs(
        _to_single_login_runs(logins).unionByName(reused_runs)
    )
    stale_runs = lookup_join(affected_runs, cutoffs, join_keys).filter(
        "run_no > runs_kept"
    )
    return materialize(stale_runs.select(*history.columns)), materialize(rebuilt_runs)


def _to_single_login_runs(logins: DataFrame) -> DataFrame:
    """Deduplicate logins and represent each as a run of length one."""
    deduplicated = deduplicate_messages(
        logins, "device_id", "app_version", "login_time", "runs_kept"
    )
    return deduplicated.withColumns(
        {"closed_by": F.struct(*LOGIN_ORDER), "logins": F.lit(1)}
    )


def _build_offset_runs(rows: DataFrame) -> DataFrame:
    rows = materialize(rows)
    runs = apply_per_key(
        rows, "device_id", LOGIN_ORDER, HotKeys.of(rows, "device_id"), _build_runs
    )
    return runs.withColumn("run_no", F.col("run_no") + F.col("runs_kept")).drop(
        "runs_kept"
    )


def _build_runs(rows: DataFrame, ordering: Ordering) -> DataFrame:
    version_changed = ~F.col("app_version").eqNullSafe(F.col("previous.app_version"))
    flagged = with_previous_row(rows, ordering, "app_version").select(
        *rows.columns, version_changed.cast("bigint").alias("opens")
    )
    if ordering.in_stretches:
        flagged = materialize(flagged)
    numbered = with_preceding_sums(flagged, ordering, runs_before=F.col("opens"))
    # Also emit each run's first login for the previous run, to set that run's valid_to.
    current_run_no = F.col("runs_before") + F.col("opens")
    run_numbers = F.explode(
        F.sequence(F.greatest("runs_before", F.lit(1)), current_run_no)
    )
    is_in_run = F.col("run_no") == current_run_no
    return (
        numbered.withColumn("run_no", run_numbers)
        .groupBy("device_id", "run_no", "runs_kept")
        .agg(
            F.min(F.when(is_in_run, F.col("app_version"))).alias("app_version"),
            F.min("login_time").alias("valid_from"),
            F.min(F.when(~is_in_run, F.col("login_time"))).alias("valid_to"),
            F.sum(F.when(is_in_run, F.col("logins"))).alias("logins"),
            F.min(F.struct(*LOGIN_ORDER)).alias("opened_by"),
            F.max(F.when(is_in_run, F.col("closed_by"))).alias("closed_by"),
        )
    )


def _filter_versioned_logins(logins: DataFrame) -> DataFrame:
    return logins.select("device_id", "app_version", *LOGIN_ORDER).filter(
        F.col("device_id").isNotNull() & F.col("app_version").isNotNull()
    )
