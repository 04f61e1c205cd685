"""Test the remaining streaming jobs across multiple micro-batches, restarts and crashes."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from gatetally import schemas
from gatetally.operators.logins import read_login_archive, logins_from_clean
from gatetally.operators.tuning import simulate_dedup_by_horizon
from gatetally.sources.quarantine import Quarantine
from gatetally.sources.tables import Batch
from gatetally.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS, FolderTopic
from gatetally.streaming.alerts import AddressBurstAlerts, NewDeviceAlerts, ScoreLogins
from gatetally.streaming.carry_over import (
    DeduplicateLogins,
    StateHopAlerts,
    UserSessions,
)
from gatetally.streaming.cleaning import CleanLogins, ValidateLogins
from gatetally.streaming.dashboard import DashboardTotals, DecodeStatsFeed, UpsertStats
from gatetally.streaming.job import stopping
from gatetally.streaming.lake import ArchiveTopic, LoadCleanTable, MergeUserProfiles
from gatetally.streaming.latency import StageLatency
from tests.support import (
    archived_login,
    to_multiset,
    clean_login,
    message,
    raw_login,
    records,
    stats_record,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

DAY = 86_400
CLEANING_SETTINGS = {"topic_out": "out", "schema_location": schemas.RAW_LOGIN}


def test_cleaning_limits_batch_size_and_publishes_exactly_once(spark, work):
    job = work.job(CleanLogins, max_per_batch=1, **CLEANING_SETTINGS)
    work.send(raw_login("a", 1))
    query = work.feed(job, raw_login("a", 1))
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]
    work.crash_and_resume(job)
    work.feed(job, raw_login("b", 0), raw_login("c", 0))

    published_df = job.topic("out").read(spark)
    keys = [row["msg_key"] for row in records(published_df.orderBy(*ARRIVAL_ORDER))]
    assert keys == [b"a", b"a", b"b", b"c"]
    assert published_df.select(*POSITION_COLUMNS).distinct().count() == 4


def test_future_dated_logins_are_quarantined_with_raw_payload(spark, work):
    settings = {
        "max_clock_lead": "1 minute",
        "quarantine_location": work.path("quarantine"),
    }
    job = work.job(CleanLogins, **settings, **CLEANING_SETTINGS)
    future_login = raw_login("future", 61, arrival=0)
    work.feed(job, raw_login("ahead", 60, arrival=0), future_login, message(None))
    query = work.crash_and_resume(job)
    assert job.set_aside(spark, Batch(query.id, 0)) == 1

    published_df = job.topic("out").read(spark)
    assert published_df.count() == 2
    assert collect_sorted_tuples(logins_from_clean(published_df), "user_id") == [
        ("ahead",)
    ]
    quarantined_df = Quarantine(spark, job.quarantine_location).read()
    assert records(quarantined_df) == [future_login | {"reason": "future"}]


def test_validation_routes_each_message_to_one_output(spark, work):
    job = work.job(
        ValidateLogins, topic_out="out", quarantine_location=work.path("quarantine")
    )
    valid_logins = [raw_login("a", 0), raw_login("b", 1)]
    work.feed(job, valid_logins[0], raw_login("", 0))
    work.crash_and_resume(job)
    work.feed(job, valid_logins[1], message("ping"))

    assert collect_sorted_tuples(job.topic("out").read(spark), "msg_value") == [
        (m["msg_value"],) for m in valid_logins
    ]
    reasons = collect_sorted_tuples(
        Quarantine(spark, job.quarantine_location).read(), "reason"
    )
    assert reasons == [("no_user",), ("not_object",)]


def test_dashboard_persists_counters_and_reports_unmapped_locales(spark, work):
    job = work.job(DashboardTotals, output_location=work.path("dashboard"))
    work.feed(
        job, stats_record(0, 3), stats_record(0, 2, "DC", arrival=500), message("ping")
    )
    work.crash_and_resume(job)
    work.feed(job, stats_record(0, 3), stats_record(10, None, None))

    def collect_table(name, *columns):
        return collect_sorted_tuples(job.table(spark, name).read(), *columns)

    assert collect_table("counters", "locale", "visits") == [
        ("CA", 6),
        ("DC", 2),
        ("UNK", 0),
    ]
    [(visits, count, latest)] = collect_table("headline", "visits", "records", "latest")
    assert (visits, count, latest["locale"]) == (8, 4, "DC")
    assert collect_table("off_map", "locale") == [("DC",), ("UNK",)]
    assert collect_table("map", "visits", "share") == [(0, 0.0)] * 49 + [(6, 1.0)]


def test_consumer_starts_at_latest_offset_and_resumes_from_checkpoint(spark, work):
    job = work.job(DecodeStatsFeed, table_location=work.path("records"))
    work.feed(job, stats_record(0, 1))
    work.feed(job, stats_record(0, 2))
    work.feed(job, stats_record(10, 3), message("ping", arrival=500))
    assert collect_sorted_tuples(job.records(spark), "unique_users") == [(2,), (3,)]


def test_new_message_with_same_timestamp_as_starting_position_is_consumed(spark, work):
    job = work.job(DecodeStatsFeed, table_location=work.path("records"))
    work.feed(job, stats_record(0, 1) | {"partition_no": 1})
    work.feed(job, stats_record(0, 2), stats_record(-50, 3))
    assert collect_sorted_tuples(job.records(spark), "unique_users") == [(2,), (3,)]


def test_starting_offsets_are_ignored_when_checkpoint_exists(spark, work):
    job = work.job(
        DecodeStatsFeed, table_location=work.path("records"), starting_offsets="latest"
    )
    work.feed(replace(job, starting_offsets="earliest"), stats_record(0, 1))
    work.feed(job, stats_record(10, 2))
    assert collect_sorted_tuples(job.records(spark), "unique_users") == [(1,), (2,)]


@pytest.mark.parametrize("step", [1, -1], ids=["in order", "reversed"])
def test_upsert_result_is_independent_of_batch_order(spark, work, step):
    locations = {
        f"{name}_location": work.path(name)
        for name in ("table", "quarantine", "totals")
    }
    job = work.job(UpsertStats, **locations)
    batches = [
        [stats_record(0, 9), stats_record(DAY, 5)],
        [message("ping"), message({"locale": "CA"})],
        [stats_record(0, 4, arrival=30 * DAY)],
    ]
    for batch in batches[::step]:
        work.feed(job, *batch)
    work.crash_and_resume(job)

    actual = collect_sorted_tuples(
        job.table(spark).read(), "window_start", "unique_users", "deliveries"
    )
    assert actual == [(0, 4, 2), (DAY, 5, 1)]
    assert records(job.totals(spark)) == [
        {
            "locale": "CA",
            "visits": 9,
            "windows": 2,
            "plain_visits": 18,
            "replaced_records": 1,
        }
    ]
    reasons = collect_sorted_tuples(
        Quarantine(spark, job.quarantine_location).read(), "reason"
    )
    assert reasons == [("no_window",), ("not_object",)]


def test_archive_stores_raw_messages_exactly_once_and_can_be_reprocessed(spark, work):
    job = work.job(ArchiveTopic, archive_location=work.path("lake"))
    messages = [raw_login("a", -1), message(None), message(b"\xff", arrival=3600)]
    work.feed(job, *messages[:2])
    initial_files = set(Path(job.archive_location).rglob("*.parquet"))
    work.feed(job, messages[2])
    work.crash_and_resume(job)

    assert to_multiset(records(job.stored(spark))) == to_multiset(messages)
    assert initial_files < set(Path(job.archive_location).rglob("*.parquet"))
    assert Path(
        job.archive_location, "arrival_date=2023-12-31", "arrival_hour=23"
    ).is_dir()
    assert collect_sorted_tuples(
        read_login_archive(spark, job.archive_location), "user_id"
    ) == [(None,), (None,), ("a",)]

    replay_job = work.job(
        CleanLogins, topic_in=job.archive_location, **CLEANING_SETTINGS
    )
    replay_job.run_once(spark)
    assert FolderTopic(job.archive_location).read(spark).count() == 3
    assert replay_job.topic("out").read(spark).count() == 3


def test_table_load_stores_rejected_messages_separately(spark, work):
    job = work.job(LoadCleanTable, table_location=work.path("table"))
    no_timestamp_message = message({"user_id": "b"}, key="b")
    work.feed(job, clean_login("a", 0), no_timestamp_message)
    work.crash_and_resume(job)
    work.feed(job, clean_login("a", -DAY))

    assert collect_sorted_tuples(job.loaded(spark), "login_time") == [(-DAY,), (0,)]
    assert records(job.rejected(spark)) == [no_timestamp_message]
    assert Path(job.table_location, "status=loaded", "login_date=2023-12-31").is_dir()


def test_deduplication_state_survives_restarts_and_expires_after_horizon(spark, work):
    job = work.job(
        DeduplicateLogins, table_location=work.path("logins"), horizon="1 minute"
    )
    work.feed(job, clean_login("a", 0), clean_login("a", 0), clean_login(None, 0))
    same_instant_login = clean_login("a", 0, timestamp="2023-12-31T19:00:00-05:00")
    work.feed(job, same_instant_login, clean_login(None, 0), clean_login("b", 0))
    work.crash_and_resume(job)
    work.feed(job, clean_login("b", 0), clean_login("c", 100))

    assert collect_sorted_tuples(job.results(spark), "user_id") == [
        (None,),
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_sorted_tuples(job.stored_state(spark).read(), "user_id") == [("c",)]


def test_deduplication_quarantines_late_and_future_logins_and_tolerates_clock_skew(
    spark, work
):
    job = work.job(DeduplicateLogins, table_location=work.path("logins"))
    late_login = clean_login("late", 100, arrival=10_000)
    future_login = clean_login("ahead", 365 * DAY, arrival=10_001)
    work.feed(job, clean_login("a", 10_000))
    work.feed(job, late_login, future_login)
    work.crash_and_resume(job)
    work.feed(job, clean_login("b", 10_002), clean_login("a", 10_000))

    assert collect_sorted_tuples(job.results(spark), "user_id") == [("a",), ("b",)]
    expected_quarantined = [
        late_login | {"reason": "late"},
        future_login | {"reason": "future"},
    ]
    assert to_multiset(records(job.quarantine(spark).read())) == to_multiset(
        expected_quarantined
    )


def test_dedup_horizon_simulation_matches_streaming_job(spark, work):
    rng = random.Random(4)
    job = work.job(
        DeduplicateLogins, table_location=work.path("logins"), horizon="1 minute"
    )
    for arrival in (30, 90, 150, 270):
        event_times = (arrival - 30 * rng.randrange(-3, 9) for _ in range(25))
        work.feed(
            job,
            *(clean_login(rng.choice("abc"), time, arrival) for time in event_times),
        )

    logins_df = logins_from_clean(job.topic("in").read(spark))
    [predicted] = records(
        simulate_dedup_by_horizon(logins_df, [60], "1 minute", job.max_clock_lead)
    )
    late_count = job.quarantine(spark).read().filter("reason = 'late'").count()
    assert predicted["logins_beyond"] > 0 and predicted["repeats_beyond"] > 0
    assert (
        predicted["logins"] - predicted["logins_beyond"] == job.results(spark).count()
    )
    assert predicted["logins_beyond"] + predicted["repeats_beyond"] == late_count


def test_profiles_merge_each_batch_once_without_rereading_archive(spark, work):
    archive_path = work.archive(
        archived_login("a", 100, locale="NY"), archived_login("old", 0)
    )
    locations = {
        "archive_location": archive_path,
        "table_location": work.path("profiles"),
    }
    job = work.job(MergeUserProfiles, max_parts=2, **locations)
    work.feed(job, raw_login("a", 50, locale="TX"))
    work.archive(archived_login("unseen", 0))
    work.feed(job, raw_login("new", 5, locale=None))
    work.crash_and_resume(job)
    work.feed(job, raw_login("new", 5, locale="AK"))

    assert collect_sorted_tuples(job.profiles(spark), *job.profiles(spark).columns) == [
        ("a", 50, 100, 2, "NY", "both"),
        ("new", 5, 5, 2, "UNK", "topic"),
        ("old", 0, 0, 1, "CA", "archive"),
    ]


def test_sessions_stay_open_across_restarts_and_are_emitted_when_closed(spark, work):
    settings = {
        "table_location": work.path("sessions"),
        "watermark_duration": "10 minutes",
    }
    job = work.job(UserSessions, **settings)
    work.feed(job, clean_login("a", 0), clean_login("a", 600, device_id="e"))
    bridging_login = clean_login("a", 300)
    late_login = clean_login("late", 0)
    work.feed(
        job, bridging_login, late_login, clean_login("a", 901), clean_login("b", 1499)
    )
    assert job.results(spark).isEmpty()
    work.feed(job, clean_login("b", 1500))
    work.crash_and_resume(job)

    assert collect_sorted_tuples(job.results(spark), *job.results(spark).columns) == [
        ("a", 0, 600, 3, 2)
    ]
    assert collect_sorted_tuples(
        job.stored_state(spark).read(), "user_id", "logins"
    ) == [("a", 1), ("b", 2)]


def test_late_login_joins_open_session_and_clock_skew_closes_no_sessions(spark, work):
    job = work.job(UserSessions, table_location=work.path("sessions"))
    work.feed(
        job,
        clean_login("a", 0),
        clean_login("other", 350),
        clean_login("x", 365 * DAY, 0),
    )
    work.feed(
        job, clean_login("a", 250, 351), clean_login("other", 49), clean_login("y", 9)
    )
    work.feed(
        job, clean_login("a", 400), clean_login("other", 50), clean_login("z", 2000)
    )

    sessions = collect_sorted_tuples(
        job.results(spark), "user_id", "first_login", "last_login", "logins"
    )
    assert sessions == [("a", 0, 400, 3), ("other", 50, 350, 2)]
    quarantined = collect_sorted_tuples(
        job.quarantine(spark).read(), "msg_key", "reason"
    )
    assert quarantined == [(b"other", "late"), (b"x", "future"), (b"y", "late")]


def test_state_hop_alerts_tolerate_clock_skew_and_quarantine_late_logins(spark, work):
    job = work.job(StateHopAlerts, table_location=work.path("alerts"))
    work.feed(job, clean_login("a", 100), clean_login("x", 365 * DAY, 0))
    work.feed(
        job,
        clean_login("a", 110, locale="TX"),
        clean_login("y", 0),
        clean_login("z", 999),
    )
    assert collect_sorted_tuples(job.results(spark), "user_id", "to_state") == [
        ("a", "TX")
    ]
    quarantined = collect_sorted_tuples(
        job.quarantine(spark).read(), "msg_key", "reason"
    )
    assert quarantined == [(b"x", "future"), (b"y", "late")]


def test_stage_latency_matches_raw_to_clean_logins_across_restarts(spark, work):
    locations = {
        "table_location": work.path("minutes"),
        "alerts_location": work.path("alerts"),
    }
    job = work.job(StageLatency, clean_topic="clean", **locations)
    work.send(clean_login("quick", 0, arrival=1.0009), topic="clean")
    work.feed(
        job,
        *(raw_login(user, 0) for user in ("quick", "slow", "lost")),
        raw_login("b", 60),
    )
    clean_login_args = [
        ("slow", 0, 60),
        ("lost", 0, 60.001),
        ("b", 60, 62),
        ("c", 240, 240),
    ]
    work.send(*(clean_login(*args) for args in clean_login_args), topic="clean")
    work.feed(job, raw_login("c", 240))
    work.crash_and_resume(job)
    first_minute = (0, 3, 1, 1000, 60_000, 60_000)
    assert collect_sorted_tuples(job.results(spark), *job.results(spark).columns) == [
        first_minute
    ]

    work.send(clean_login("d", 241), topic="clean")
    work.feed(job, raw_login("d", 241), raw_login("too late", 59))
    second_minute = (60, 1, 0, 2000, 2000, 2000)
    assert collect_sorted_tuples(job.results(spark), *job.results(spark).columns) == [
        first_minute,
        second_minute,
    ]
    assert collect_sorted_tuples(job.alerts(spark), "minute_start", "overdue") == [
        (0, 1)
    ]
    assert set(
        collect_sorted_tuples(job.stored_state(spark).read(), "broker_time")
    ) == {(240,), (241,)}
    assert collect_sorted_tuples(job.quarantine(spark).read(), "msg_key") == [
        (b"too late",)
    ]


def test_state_hop_alerts_use_event_time_across_restarts_and_evict_idle_users(
    spark, work
):
    job = work.job(StateHopAlerts, table_location=work.path("alerts"))
    work.feed(job, clean_login("a", 0), clean_login("a", 100, locale="TX"))
    work.feed(job, clean_login("a", 50, locale="NY"), clean_login("a", 60, locale="DC"))
    work.feed(job, clean_login("a", 400))
    work.crash_and_resume(job)
    work.feed(job, clean_login("a", 701, locale="NY"), clean_login("b", 2000))

    hops = collect_sorted_tuples(
        job.results(spark), "login_time", "from_state", "to_state", "gap_seconds"
    )
    assert hops == [(50, "CA", "NY", 50), (100, "NY", "TX", 50), (400, "TX", "CA", 300)]
    assert collect_sorted_tuples(job.stored_state(spark).read(), "user_id") == [("b",)]


@pytest.mark.parametrize("job_type", [UserSessions, StateHopAlerts])
def test_results_are_independent_of_batch_boundaries_without_late_data(
    spark, work, job_type
):
    rng = random.Random(9)
    batches = [[] for _ in range(4)]
    for _ in range(150):
        event_time = 20 * rng.randrange(150)
        arrival = event_time + rng.choice([0, 20, 59])
        user, locale, device = map(
            rng.choice, ["ggggabcdefhi", ["CA", "NY"], ["d", "e", None]]
        )
        login = clean_login(user, event_time, arrival, locale=locale, device_id=device)
        batches[arrival // 800].append(login)

    def make_job(name):
        return work.job(
            job_type,
            table_location=work.path(name),
            checkpoint_location=work.path(f"at/{name}"),
        )

    for batch in batches:
        work.feed(make_job("in steps"), *batch)
    make_job("at once").run_once(spark)
    single_batch_rows = records(make_job("at once").results(spark))
    assert len(single_batch_rows) > 15
    assert to_multiset(records(make_job("in steps").results(spark))) == to_multiset(
        single_batch_rows
    )


def test_ip_burst_is_counted_across_restart(spark, work):
    job = work.job(AddressBurstAlerts, table_location=work.path("alerts"), min_users=3)

    def make_logins(users, event_time):
        return [clean_login(user, event_time, ip="192.0.2.1") for user in users]

    work.feed(job, *make_logins("ab", 5))
    query = work.feed(job, *make_logins("bc", 25), *make_logins("d", 200))
    assert collect_sorted_tuples(
        job.alerts(spark), "window_start", "users", "logins"
    ) == [(0, 3, 4)]
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 6


def test_new_device_raises_one_alert_with_earliest_login(spark, work):
    job = work.job(
        NewDeviceAlerts,
        archive_location=work.archive(
            archived_login("a", 0), archived_login("a", 0, device_id="e")
        ),
        history_location=work.path("history"),
        table_location=work.path("alerts"),
    )
    work.feed(
        job,
        clean_login("a", 9),
        clean_login("a", 9, device_id="x"),
        clean_login("new", 9),
    )
    earlier_login = clean_login("a", 2, arrival=DAY, device_id="x")
    work.feed(job, earlier_login, clean_login("a", DAY, device_id="y"))
    work.crash_and_resume(job)
    work.feed(job, clean_login("a", 2 * DAY, device_id="y"))

    alerts = collect_sorted_tuples(
        job.table(spark).read(), "device_id", "first_login", "known_devices"
    )
    assert alerts == [("x", 2, 2), ("y", DAY, 2)]


def test_scoring_flags_account_takeover_but_not_guest_on_new_device(
    spark, work, tiny_shards
):
    user_history = [archived_login("a", day * DAY) for day in range(20)]
    guest_history = [
        archived_login("guest", n * 3600, device_id=f"k{n}") for n in range(48)
    ]
    job = work.job(
        ScoreLogins,
        archive_location=work.archive(*user_history, *guest_history),
        model_location=work.path("model"),
        table_location=work.path("scores"),
    )
    normal_logins = [clean_login("a", 1)] * 5
    takeover_login = clean_login("a", DAY / 2, device_id="x", locale="NY")
    work.feed(
        job,
        *normal_logins,
        takeover_login,
        clean_login("guest", 2, device_id="x"),
        clean_login("new", 3),
    )
    work.crash_and_resume(job)

    scores = collect_sorted_tuples(
        job.scores(spark), "login_time", "known_logins", "unusual"
    )
    assert scores == [(1, 20, False)] * 5 + [
        (2, 48, False),
        (3, 0, False),
        (DAY / 2, 20, True),
    ]


@pytest.mark.parametrize(
    ("job_type", "setting"),
    [(NewDeviceAlerts, "history_location"), (ScoreLogins, "model_location")],
)
def test_second_batch_does_not_reread_history(spark, work, job_type, setting):
    locations = {setting: work.path("history"), "table_location": work.path("out")}
    job = work.job(
        job_type, archive_location=work.archive(archived_login("a", 0)), **locations
    )
    work.send(clean_login("a", 1, device_id="x"))
    with stopping(job.start(spark)) as query:
        query.processAllAvailable()
        parquet_files = [
            f for path in locations.values() for f in Path(path).rglob("*.parquet")
        ]
        original_contents = [file.read_bytes() for file in parquet_files]
        # Deliberately corrupt the files so that any read of the history or earlier results fails.
        for file in parquet_files:
            file.write_bytes(b"spoilt")
        work.send(
            clean_login("a", DAY, device_id="y"), clean_login("a", DAY, device_id="x")
        )
        query.processAllAvailable()
    for file, content in zip(parquet_files, original_contents):
        file.write_bytes(content)
    actual_df = (
        job.scores(spark) if job_type is ScoreLogins else job.table(spark).read()
    )
    assert actual_df.count() == (3 if job_type is ScoreLogins else 2)
