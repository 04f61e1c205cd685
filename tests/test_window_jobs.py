"""Micro-batch tests for the window jobs: watermarks, output modes, restarts and state."""

import pytest

from gatetally.operators.windows import CountConfig, WindowConfig
from gatetally.streaming.job import stopping
from gatetally.streaming.window_counts import PublishWindowCounts, StoreWindowCounts
from tests.support import START, WINDOW_SETTINGS, clean_login, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("side_by_side")

# User d's login arrives late, after the watermark has closed two of its three windows.
LOGIN_BATCHES = [[("a", 5), ("a", 7), ("b", 12)], [("c", 80)], [("d", 6)], [("e", 200)]]
EARLY_CLOSED_WINDOWS = [(-20, 1), (-10, 2)]
LATER_CLOSED_WINDOWS = [(0, 3), (10, 1), (60, 1), (70, 1), (80, 1)]
OPEN_WINDOW_COUNTS = [(180, 1), (190, 1), (200, 1)]

ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_login_batches():
    return [
        [clean_login(user_id, event_time) for user_id, event_time in batch]
        for batch in LOGIN_BATCHES
    ]


def get_unique_users_by_window(stats_df):
    return collect_sorted_tuples(stats_df, "window_start", "unique_users")


@pytest.mark.parametrize(
    ("exact", "store"), [(False, {}), (True, {}), (True, ROCKSDB_CONF)]
)
def test_each_window_is_published_once_across_restarts(spark, work, exact, store):
    settings = {"exact": exact, "spark_settings": store, **WINDOW_SETTINGS}
    job = work.job(PublishWindowCounts, topic_out="stats", **settings)
    original_conf = spark.conf.getAll
    output_snapshots = []
    for batch in build_login_batches():
        query = work.feed(job, *batch)
        output_snapshots.append(get_unique_users_by_window(job.published(spark)))
    assert output_snapshots == [
        [],
        EARLY_CLOSED_WINDOWS,
        EARLY_CLOSED_WINDOWS,
        EARLY_CLOSED_WINDOWS + LATER_CLOSED_WINDOWS,
    ]
    # Each open window has one state row for both sketches, or two in exact mode (one user, one device).
    state_row_count = sum(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    )
    assert state_row_count == len(OPEN_WINDOW_COUNTS) * (2 if exact else 1)

    work.crash_and_resume(job)
    job.run_once(spark)
    assert get_unique_users_by_window(job.published(spark)) == output_snapshots[-1]
    assert spark.conf.getAll == original_conf


def test_update_mode_emits_only_changed_groups(spark, work):
    job = work.job(
        PublishWindowCounts, topic_out="stats", output_mode="update", **WINDOW_SETTINGS
    )
    work.send()
    with stopping(job.start(spark)) as query:
        for batch in build_login_batches():
            work.send(*batch)
            query.processAllAvailable()
    superseded_counts = [(0, 2)]
    expected_counts = (
        EARLY_CLOSED_WINDOWS
        + superseded_counts
        + LATER_CLOSED_WINDOWS
        + OPEN_WINDOW_COUNTS
    )
    assert get_unique_users_by_window(job.published(spark)) == sorted(expected_counts)


@pytest.mark.parametrize("exact", [False, True])
def test_count_upsert_is_idempotent_on_batch_replay(spark, work, exact):
    measures = ["logins", "unique_users", "distinct_devices"]
    settings = {"measures": measures, "exact": exact, **WINDOW_SETTINGS}
    job = work.job(StoreWindowCounts, table_location=work.path("counts"), **settings)
    work.feed(job, clean_login("a", 7))
    work.feed(job, clean_login("a", 5), clean_login("b", 5))
    work.crash_and_resume(job)
    work.feed(job, clean_login("b", 6), clean_login(None, 6, device_id=None))
    assert (
        collect_sorted_tuples(job.table(spark).read(), *measures, "times_sent")
        == [(5, 2, 1, 3)] * 3
    )


def test_complete_mode_retains_late_events(spark, work):
    settings = {"output_mode": "complete", **WINDOW_SETTINGS}
    job = work.job(StoreWindowCounts, table_location=work.path("counts"), **settings)
    for batch in build_login_batches():
        work.feed(job, *batch)
    assert get_unique_users_by_window(job.table(spark).read()) == [
        (-20, 2),
        (-10, 3),
        *LATER_CLOSED_WINDOWS,
        *OPEN_WINDOW_COUNTS,
    ]


def test_windows_are_epoch_aligned_for_any_slide_including_pre_epoch(spark, work):
    durations = {"window_duration": "11 seconds", "slide_duration": "11 seconds"}
    job = work.job(
        PublishWindowCounts, topic_out="stats", **WINDOW_SETTINGS | durations
    )
    work.feed(
        job,
        *(clean_login("a", epoch_seconds - START) for epoch_seconds in (-30, 23, 1000))
    )
    assert get_unique_users_by_window(job.published(spark)) == [
        (-33 - START, 1),
        (22 - START, 1),
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: WindowConfig("10 seconds", "30 seconds"),
        lambda: WindowConfig(slide="0 seconds"),
        lambda: WindowConfig(delay="soon"),
        lambda: CountConfig(["unique_users", "visitors"]),
        lambda: CountConfig(relative_error=0),
    ],
)
def test_rejects_invalid_window_and_count_configs(build):
    with pytest.raises(ValueError):
        build()
