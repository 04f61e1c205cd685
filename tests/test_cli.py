"""Tests for settings files, the CLI and job supervision."""

import json
import re
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gatetally import cli, schemas
from gatetally.settings import SettingsError, load_job, read_sections
from gatetally.sources.tables import VersionedTable
from gatetally.sources.topics import ENVELOPE
from gatetally.streaming.carry_over import UserSessions
from gatetally.streaming.cleaning import CleanLogins
from gatetally.streaming.health import HealthLog, Supervisor
from gatetally.streaming.job import stopping
from gatetally.streaming.latency import StageLatency
from tests.support import (
    WINDOW_SETTINGS,
    to_multiset,
    clean_login,
    message,
    raw_login,
    records,
    get_sample_folder,
    collect_sorted_tuples,
)

EXAMPLE_SETTINGS = str(Path(__file__).parents[1] / "conf" / "settings.json")


def flow_sections(work):
    def make_stage_config(name, topic_in, **overrides):
        common = {
            "bootstrap_server": work.broker,
            "checkpoint_location": work.path(f"at/{name}"),
        }
        return common | {"topic_in": topic_in} | overrides

    return {
        "clean": make_stage_config(
            "clean", "in", topic_out="clean", schema_location=schemas.RAW_LOGIN
        ),
        "stats": make_stage_config(
            "stats", "clean", topic_out="stats", **WINDOW_SETTINGS
        ),
        "dashboard": make_stage_config(
            "dashboard", "stats", output_location=work.path("dashboard")
        ),
    }


def write_settings(work, sections) -> str:
    Path(work.path("settings.json")).write_text(json.dumps(sections))
    return work.path("settings.json")


def test_example_settings_cover_all_jobs():
    assert set(read_sections(EXAMPLE_SETTINGS)) == {
        *cli.JOBS,
        "health",
        "compact_login_archive",
    }
    cli.load_job_configs(
        EXAMPLE_SETTINGS, [*cli.JOBS, "compact_archive:compact_login_archive"]
    )
    load_job(HealthLog, EXAMPLE_SETTINGS, "health")


@pytest.mark.parametrize("stage", cli.FLOW)
def test_run_fails_when_required_setting_is_missing(work, stage, capsys):
    for setting in flow_sections(work)[stage]:
        sections = flow_sections(work)
        del sections[stage][setting]
        assert cli.main(["run", "--settings", write_settings(work, sections)]) == 2
        assert f"missing setting '{setting}'" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"slide_duration": "1 minute"}, "no longer than the window"),
        ({"watermark_duration": "60"}, "not a duration"),
        ({"topic_out": ""}, "missing setting 'topic_out'"),
        ({"topic": "stats"}, "unknown setting 'topic'"),
        ({"max_per_batch": "10"}, "wrong type"),
        ({"max_per_batch": 0}, "must be positive"),
        ({"measures": "logins"}, "wrong type"),
        ({"kafka_options": {"minPartitions": 8}}, "wrong type"),
        ({"output_mode": "upsert"}, "append, update, complete"),
        ({"output_mode": "complete", "exact": True}, "of exact counts"),
    ],
)
def test_rejects_invalid_settings(work, change, complaint):
    path = write_settings(work, {"mine": flow_sections(work)["stats"] | change})
    with pytest.raises(SettingsError, match=complaint):
        cli.load_job_configs(path, ["stats:mine"])


def test_rejects_unknown_jobs_missing_sections_and_shared_checkpoints(work):
    sections = flow_sections(work)
    path = write_settings(work, sections | {"again": sections["clean"]})
    for job_names in (["polish"], ["sessions"], ["clean", "clean:again"]):
        with pytest.raises(SettingsError):
            cli.load_job_configs(path, job_names)
    with pytest.raises(SettingsError, match="cannot read"):
        cli.load_job_configs(work.path("absent.json"), ["clean"])


def test_pipeline_runs_end_to_end_and_each_stage_recovers_from_crash(spark, work):
    path = write_settings(
        work, flow_sections(work) | {"health": {"table_location": work.path("health")}}
    )
    work.send(raw_login("a", 5), raw_login("b", 5, locale="TX"))
    assert cli.main(["run", "--once", "--settings", path]) == 0
    work.send(raw_login("a", 6), raw_login("c", 6), raw_login("z", 200))
    assert cli.main(["run", "--once", "--settings", path]) == 0
    for job in cli.load_job_configs(path, cli.FLOW).values():
        work.crash_and_resume(job)

    counters_df = VersionedTable(spark, work.path("dashboard/counters")).read()
    assert collect_sorted_tuples(counters_df, "locale", "visits") == [
        ("CA", 6),
        ("TX", 3),
    ]
    logged_jobs_df = spark.read.parquet(work.path("health")).select("job").distinct()
    assert collect_sorted_tuples(logged_jobs_df, "job") == [
        ("clean",),
        ("dashboard",),
        ("stats",),
    ]


@contextmanager
def running(spark, *arguments):
    """Run a non-terminating CLI command in a background thread until the ``with`` block exits."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(cli.main, arguments)
        try:
            yield
        finally:
            for query in spark.streams.active:
                query.stop()
        assert future.result(timeout=60) == 0


def wait_for(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.3)


def test_stages_process_live_messages_concurrently(spark, work):
    counters_table = VersionedTable(spark, work.path("dashboard/counters"))
    work.send(raw_login("a", 5))
    with running(spark, "run", "--settings", write_settings(work, flow_sections(work))):
        wait_for(lambda: len(spark.streams.active) == 3)
        work.send(raw_login("z", 200))
        wait_for(counters_table.folders)
        for query in spark.streams.active:
            query.processAllAvailable()
    assert collect_sorted_tuples(counters_table.read(), "locale", "visits") == [
        ("CA", 3)
    ]


def test_inspect_follow_writes_existing_and_new_messages(spark, work):
    work.send(raw_login("old", 0))
    topic_args = ["--topic", "in", "--bootstrap-server", work.broker]
    with running(
        spark, "inspect", *topic_args, "--follow", "--output", work.path("seen")
    ):
        wait_for(lambda: spark.streams.active)
        work.send(raw_login("new", 1))
        spark.streams.active[0].processAllAvailable()
    assert collect_sorted_tuples(spark.read.parquet(work.path("seen")), "key_text") == [
        ("new",),
        ("old",),
    ]


def test_inspect_follow_prints_all_messages_across_pages(
    spark, work, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "PAGE_BYTES", 10_000)
    work.send(*(raw_login(f"old{i}", 0) for i in range(300)))
    with running(
        spark, "inspect", "--topic", "in", "--bootstrap-server", work.broker, "--follow"
    ):
        wait_for(lambda: spark.streams.active)
        work.send(message("two\nlines", key="new"))
        spark.streams.active[0].processAllAvailable()
    keys = [line.split("\t")[3] for line in capsys.readouterr().out.splitlines()]
    assert keys == [*(f"old{i}" for i in range(300)), "new"]


def test_example_archive_jobs_run_end_to_end_and_prune_date_partitions(
    spark, work, capsys
):
    example_json = (
        Path(EXAMPLE_SETTINGS).read_text().replace("localhost:9092", work.broker)
    )
    path = write_settings(
        work, json.loads(example_json.replace("/data/gatetally", work.path("data")))
    )
    late_login = raw_login("late", 0, arrival=9 * 86_400)
    messages = [
        raw_login("a", 5, unknown=1),
        raw_login("b", 2 * 86_400),
        late_login,
        message(b"\xff"),
    ]
    compaction_jobs = ["compact_archive", "compact_archive:compact_login_archive"]
    for batch in (messages[:2] + messages[:1], messages[2:]):
        work.send(*batch, topic="user-login")
        for job_args in (["archive", "login_archive", "--once"], compaction_jobs):
            assert cli.main(["run", *job_args, "--settings", path]) == 0
    compacted_df = spark.read.parquet(work.path("data/archive_compacted"))
    assert to_multiset(records(compacted_df.select(*ENVELOPE))) == to_multiset(messages)

    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    for job in cli.load_job_configs(
        path, ["rebuild_stats", "daily_summaries"]
    ).values():
        single_day_df = replace(
            job, first_date="2024-01-01", last_date="2024-01-01"
        ).archive(session)
        single_day_df.explain()
        plan = capsys.readouterr().out
        assert re.search(r"PartitionFilters: .* >= 2024-01-01.* <= 2024-01-01", plan)
        assert set(collect_sorted_tuples(single_day_df, "user_id")) == {
            ("a",),
            ("late",),
        }


def test_inspect_creates_no_files(spark, work, capsys):
    work.send(raw_login("a", 0), message(b"\xff"))
    paths_before = set(work.folder.rglob("*"))
    assert (
        cli.main(["inspect", "--topic", "in", "--bootstrap-server", work.broker]) == 0
    )
    assert '{"user_id": "a"' in capsys.readouterr().out
    assert set(work.folder.rglob("*")) == paths_before


def test_lists_plans_and_writes_plan_output(spark, work, capsys):
    assert cli.main(["list"]) == 0
    assert "state_map_table" in capsys.readouterr().out
    path_args = [
        "--data-dir",
        get_sample_folder("sf0.001"),
        "--output",
        work.path("map"),
    ]
    assert cli.main(["plan", "state_map_table", *path_args]) == 0
    assert spark.read.parquet(work.path("map")).count() == 50


def test_table_command_shows_current_version_and_unused_paths(spark, work, capsys):
    for row_id in (1001, 1002):
        VersionedTable(spark, work.path("table")).replace(
            spark.range(row_id, row_id + 1)
        )
    assert cli.main(["table", work.path("table")]) == 0
    output = capsys.readouterr().out
    assert "1002" in output and "1001" not in output
    assert cli.main(["table", work.path("table"), "--unused"]) == 0
    assert spark.read.parquet(capsys.readouterr().out.strip()).first()["id"] == 1001


def make_cleaning_job(work, **settings):
    defaults = {"topic_out": "out", "schema_location": schemas.RAW_LOGIN}
    return work.job(CleanLogins, **defaults | settings)


def test_alerts_on_slow_batch_or_excess_backlog(spark, work, caplog):
    thresholds = {"max_backlog": 2, "max_batch_duration": "1 millisecond"}
    health_log = HealthLog(table_location=work.path("health"), **thresholds)
    supervisor = Supervisor(spark, health_log)
    work.send(raw_login("a", 0))
    with stopping(supervisor.start("clean", make_cleaning_job(work))) as query:
        query.processAllAvailable()
        work.send(raw_login("a", 1))
        query.processAllAvailable()
    work.send(raw_login("a", 2), raw_login("a", 3))
    supervisor.record()
    supervisor.record()
    log_rows = collect_sorted_tuples(
        health_log.read(spark), "batch_no", "backlog", "alert"
    )
    assert log_rows == [(0, 3, "behind"), (1, 2, "slow")]
    assert "clean: behind: 3 messages are waiting" in caplog.text


def test_backlog_counts_unread_messages_regardless_of_arrival_time(spark, work):
    health_log = HealthLog(table_location=work.path("health"), max_backlog=10)
    for _ in range(4):
        work.send(*(raw_login("a", 0) for _ in range(1250)))
    Supervisor(spark, health_log).run(
        {"clean": make_cleaning_job(work, max_per_batch=1)}, once=True
    )
    log_rows = [
        row[1:]
        for row in collect_sorted_tuples(
            health_log.read(spark), "batch_no", "backlog", "alert"
        )
    ]
    assert log_rows == [(3750, "behind"), (2500, "behind"), (1250, "behind"), (0, None)]


def test_health_log_records_every_batch_between_polls(spark, work):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", 3)
    health_log = HealthLog(table_location=work.path("health"), poll_interval="1 hour")
    for _ in range(12):
        work.send(raw_login("a", 0))
    Supervisor(session, health_log).run(
        {"clean": make_cleaning_job(work, max_per_batch=1)}, once=True
    )
    assert collect_sorted_tuples(health_log.read(spark), "batch_no", "backlog") == [
        (i, 11 - i) for i in range(12)
    ]


def test_health_log_counts_quarantined_logins_and_backlog_across_two_topics(
    spark, work
):
    health_log = HealthLog(table_location=work.path("health"))
    latency_settings = {
        "clean_topic": "in",
        "topic_in": "raw",
        "alerts_location": work.path("alerts"),
    }
    jobs = {
        "sessions": work.job(
            UserSessions, table_location=work.path("sessions"), max_per_batch=1
        ),
        "timing": work.job(
            StageLatency,
            table_location=work.path("t"),
            max_per_batch=1,
            **latency_settings,
        ),
    }
    work.send(raw_login("a", 0), topic="raw")
    work.send(clean_login("a", 1000), clean_login("ahead", 9000, arrival=0))
    time.sleep(0.05)
    work.send(clean_login("b", 0), clean_login("c", 0))
    Supervisor(spark, health_log).run(jobs, once=True)
    assert collect_sorted_tuples(
        health_log.read(spark), "job", "batch_no", "backlog", "late_rows"
    ) == [
        ("sessions", 0, 2, 1),
        ("sessions", 1, 0, 2),
        ("timing", 0, 2, 0),
        ("timing", 1, 0, 0),
    ]


def test_health_log_reports_state_rows_and_ignores_backlog_before_starting_offsets(
    spark, work
):
    health_log = HealthLog(table_location=work.path("health"), max_backlog=0)
    work.send(clean_login("a", 0), clean_login("b", 1))
    jobs = {
        "sessions": work.job(UserSessions, table_location=work.path("sessions")),
        "newcomer": make_cleaning_job(work, starting_offsets="latest"),
    }
    Supervisor(spark, health_log).run(jobs, once=True)
    log_rows = collect_sorted_tuples(
        health_log.read(spark), "job", "state_rows", "alert"
    )
    assert log_rows == [("newcomer", 0, None), ("sessions", 2, None)]


def test_job_failure_is_logged_and_stops_other_jobs(spark, work):
    health_log = HealthLog(table_location=work.path("health"), poll_interval="1 second")
    work.send(raw_login("a", 0))
    work.send(topic="damaged")
    # Synthetic test data: an invalid Parquet file.
    Path(work.broker, "damaged", "bad.parquet").write_text("not a table at all")
    overrides = {
        "topic_in": "damaged",
        "topic_out": "other",
        "checkpoint_location": work.path("other"),
    }
    with pytest.raises(StreamingQueryException):
        Supervisor(spark, health_log).run(
            {
                "sound": make_cleaning_job(work),
                "failing": make_cleaning_job(work, **overrides),
            }
        )
    assert not spark.streams.active
    assert collect_sorted_tuples(
        health_log.read(spark).filter("alert = 'failed'"), "job"
    ) == [("failing",)]
