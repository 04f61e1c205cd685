"""Test scheduled batch jobs with reruns, incremental loads and invalid input."""

import hashlib
import random
from dataclasses import replace
from pathlib import Path

import pytest

from gatetally.jobs.archive import (
    CompactArchive,
    RebuildWindowStats,
    SummariseDays,
    TrackDeviceVersions,
    reconcile,
)
from gatetally.jobs.exports import ExportPseudonymised
from gatetally.jobs.late_data import RepairLateWindows, ReportLateLogins
from tests.support import (
    make_archive_df,
    archived_login,
    to_multiset,
    clean_login,
    to_iso_timestamp,
    records,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

DAY = 86_400


def test_single_date_rebuild_preserves_other_dates_and_windows_spanning_midnight(
    spark, work
):
    archive_path = work.archive(
        archived_login("a", 5),
        archived_login("a", DAY - 5),
        archived_login("b", DAY + 19),
    )
    job = RebuildWindowStats(
        archive_location=archive_path, table_location=work.path("stats")
    )
    initial_rows = collect_sorted_tuples(job.run(spark), "window_start", "unique_users")
    assert (DAY - 10, 2) in initial_rows

    work.archive(archived_login("c", 1000), archived_login("c", DAY + 1000))
    single_date_job = replace(job, first_date="2024-01-01", last_date="2024-01-01")
    new_rows = [(980, 1), (990, 1), (1000, 1)]
    assert collect_sorted_tuples(
        single_date_job.run(spark), "window_start", "unique_users"
    ) == sorted(initial_rows + new_rows)


def test_rebuild_clears_dates_with_no_remaining_windows(spark, work):
    archive_path = work.archive(archived_login("a", 5))
    job = RebuildWindowStats(
        archive_location=archive_path, table_location=work.path("stats")
    )
    job.run(spark)
    assert collect_sorted_tuples(
        replace(job, window_duration="10 seconds").run(spark), "window_start"
    ) == [(0,)]


@pytest.mark.parametrize(
    "dates", [("2024-01-02", "2024-01-01"), ("20240101", None), (None, "x")]
)
def test_rejects_invalid_date_ranges(dates):
    first_date, last_date = dates
    with pytest.raises(ValueError):
        SummariseDays(
            archive_location="a",
            table_location="t",
            first_date=first_date,
            last_date=last_date,
        )


def test_reloading_date_overwrites_its_summaries(spark, work):
    archive_path = work.archive(archived_login("a", 0), archived_login("a", DAY))
    job = SummariseDays(archive_location=archive_path, table_location=work.path("days"))
    job.run(spark)
    work.archive(
        archived_login("b", DAY - 1),
        archived_login("b", 2 * DAY - 1),
        archived_login("b", 2 * DAY),
    )
    reloaded_df = replace(job, first_date="2024-01-02", last_date="2024-01-02").run(
        spark
    )
    assert [
        logins
        for _, logins in collect_sorted_tuples(reloaded_df, "login_date", "logins")
    ] == [1, 2]


def test_compaction_preserves_retries_and_is_idempotent(spark, work):
    rows = [
        archived_login("a", 0),
        archived_login("a", 0),
        archived_login(None, DAY, login_epoch=None),
    ]
    archive_path = work.archive(*rows, rows[0])
    job = CompactArchive(
        archive_location=archive_path, output_location=work.path("once")
    )
    assert collect_sorted_tuples(job.run(spark), "rows_read", "rows_written") == [
        (1, 1),
        (3, 2),
    ]
    assert len(list(Path(job.output_location).glob("arrival_date=*/*.parquet"))) == 2
    assert spark.read.parquet(archive_path).count() == 4

    recompact_job = CompactArchive(
        archive_location=job.output_location, output_location=work.path("twice")
    )
    assert collect_sorted_tuples(recompact_job.run(spark), "rows_removed") == [
        (0,),
        (0,),
    ]
    with pytest.raises(ValueError, match="must lie outside"):
        replace(job, output_location=archive_path)

    output_files = set(Path(job.output_location).rglob("*.parquet"))
    assert collect_sorted_tuples(job.run(spark), "rows_read", "rows_written") == [
        (1, 1),
        (3, 2),
    ]
    assert set(Path(job.output_location).rglob("*.parquet")) == output_files


def test_reconcile_detects_missing_duplicated_added_and_changed_messages(spark):
    unchanged, missing, duplicated, added, changed = (
        archived_login("a", 0) for _ in range(5)
    )
    source_df = make_archive_df(spark, [unchanged, missing, duplicated, changed])
    target_df = make_archive_df(
        spark, [unchanged, duplicated, duplicated, added, changed | {"locale": None}]
    )
    assert collect_sorted_tuples(reconcile(source_df, target_df), "not_once") == [(4,)]


def test_incremental_version_merge_does_not_rewrite_unaffected_partitions(spark, work):
    def make_login(device, day, version, arrival=None):
        return archived_login(
            "u", day * DAY, arrival, device_id=device, app_version=version
        )

    work.archive(make_login("a", 0, "1"), make_login("a", 1, "2"))
    archive_path = work.archive(make_login("b", 2, "1"), make_login("b", 4, "1"))
    job = TrackDeviceVersions(
        archive_location=archive_path, table_location=work.path("runs")
    )
    first_day_files = [
        file for file in job.run(spark).inputFiles() if "2024-01-01" in file
    ]
    work.archive(
        make_login("a", 5, "2"),
        make_login("a", 6, "3"),
        make_login("b", 3, "0", arrival=4 * DAY),
    )
    merged_df = job.run(spark)

    assert collect_sorted_tuples(
        merged_df, "device_id", "run_no", "app_version", "valid_to", "logins"
    ) == [
        ("a", 1, "1", DAY, 1),
        ("a", 2, "2", 6 * DAY, 2),
        ("a", 3, "3", None, 1),
        ("b", 1, "1", 3 * DAY, 1),
        ("b", 2, "0", 4 * DAY, 1),
        ("b", 3, "1", None, 1),
    ]
    assert first_day_files and set(first_day_files) < set(merged_df.inputFiles())
    assert set(job.run(spark).inputFiles()) == set(merged_df.inputFiles())


def test_incremental_version_history_matches_full_rebuild(spark, work, tiny_shards):
    rng = random.Random(3)
    rows = [
        archived_login(
            "u",
            20 * rng.randrange(12),
            arrival=rng.randrange(100),
            device_id=rng.choice("hhhhhhhhabcdefgijklm"),
            app_version=rng.choice("1112"),
        )
        for _ in range(120)
    ]
    archive_path = work.archive(*rows, *rows[:10])
    job = TrackDeviceVersions(
        archive_location=archive_path, table_location=work.path("merged")
    )
    expected = to_multiset(
        records(replace(job, table_location=work.path("whole")).run(spark))
    )

    assert (
        to_multiset(
            records(replace(job, arrived_before=to_iso_timestamp(80)).run(spark))
        )
        != expected
    )
    assert to_multiset(records(job.run(spark))) == expected
    assert (
        to_multiset(records(replace(job, arrived_from=to_iso_timestamp(80)).run(spark)))
        == expected
    )


def test_late_window_repair_is_idempotent(spark, work):
    work.send(
        clean_login("a", 5, locale=None), clean_login("b", 5, arrival=80, locale=None)
    )
    work.send(clean_login("c", DAY + 100))
    job = RepairLateWindows(
        bootstrap_server=work.broker, topic_in="in", table_location=work.path("counts")
    )
    changes = collect_sorted_tuples(
        job.run(spark), "window_start", "change_type", "old_users", "new_users"
    )
    assert changes == [(-20, "update", 1, 2), (-10, "update", 1, 2)]
    assert job.run(spark).isEmpty()
    assert (
        collect_sorted_tuples(job.table(spark).read(), "unique_users")
        == [(1,)] * 3 + [(2,)] * 3
    )


def expire_messages(work):
    for file in Path(work.broker, "in").iterdir():
        file.unlink()


def test_incremental_repair_matches_full_rebuild_after_messages_expire(spark, work):
    first_batch = [
        clean_login("a", 100),
        clean_login("a", 2 * DAY - 5),
        clean_login("b", 2 * DAY + 15),
    ]
    second_batch = [
        clean_login("c", 2 * DAY + 5, arrival=3 * DAY),
        clean_login("d", 3 * DAY + 100),
    ]
    job = RepairLateWindows(
        bootstrap_server=work.broker, topic_in="in", table_location=work.path("counts")
    )
    work.send(*first_batch)
    assert job.run(spark).isEmpty()
    first_day_files = job.table(spark).read({"2024-01-01"}).inputFiles()
    expire_messages(work)
    work.send(*second_batch)

    changes = collect_sorted_tuples(
        job.run(spark), "window_start", "old_users", "new_users"
    )
    assert changes == [(2 * DAY - 20, 1, 2), (2 * DAY - 10, 2, 3), (2 * DAY, 1, 2)]
    assert job.table(spark).read({"2024-01-01"}).inputFiles() == first_day_files
    work.send(*first_batch, *second_batch, topic="all")
    rebuild_job = replace(job, topic_in="all", table_location=work.path("at once"))
    rebuild_job.run(spark)
    columns = ("window_start", "locale", "unique_users", "distinct_devices")
    actual, expected = (
        collect_sorted_tuples(repair_job.table(spark).read(), *columns)
        for repair_job in (job, rebuild_job)
    )
    assert actual == expected


def test_late_messages_are_stored_with_raw_payload(spark, work):
    late_message = clean_login("b", 5, arrival=600)
    work.send(clean_login("a", 70), late_message)
    job = ReportLateLogins(
        bootstrap_server=work.broker,
        topic_in="in",
        table_location=work.path("late"),
        batch_interval="10 minutes",
    )
    assert collect_sorted_tuples(job.run(spark), "msg_value", "windows_missed") == [
        (late_message["msg_value"], 1)
    ]

    expire_messages(work)
    work.send(clean_login("c", -1, arrival=601), clean_login("d", 500, arrival=602))
    job.run(spark)
    work.send(clean_login("e", 20, arrival=603), clean_login("f", 20, arrival=1200))
    stored_rows = collect_sorted_tuples(
        job.run(spark), "msg_key", "watermark_time", "windows_missed"
    )
    assert stored_rows == [(b"b", 10, 1), (b"c", 10, 2), (b"f", 440, 3)]


def test_export_overwrites_previous_output_without_leaking_ip_or_salt(spark, work):
    # The salts are dummy test values.
    archive_path = work.archive(archived_login("a", 0, ip="192.0.2.1"))
    job = ExportPseudonymised(
        archive_location=archive_path, table_location=work.path("out"), salt="one"
    )
    job.run(spark)
    unrelated_file = Path(job.table_location, "_README")
    unrelated_file.write_text("not the job's")
    job = replace(job, salt="pepper")
    [row] = records(job.run(spark))
    assert row["ip_hash"] == hashlib.sha256(b"pepper192.0.2.1").hexdigest()
    assert collect_sorted_tuples(spark.read.parquet(job.table_location), "ip_hash") == [
        (row["ip_hash"],)
    ]
    all_files_df = spark.read.parquet(
        *map(str, Path(job.table_location).rglob("*.parquet"))
    )
    assert (
        collect_sorted_tuples(all_files_df, "ip_hash") == [(row["ip_hash"],)]
        and unrelated_file.exists()
    )
    stored_bytes = b"".join(
        f.read_bytes() for f in Path(job.table_location).rglob("*") if f.is_file()
    )
    assert (
        b"pepper" not in stored_bytes
        and b"192.0.2.1" not in stored_bytes
        and "pepper" not in repr(job)
    )
