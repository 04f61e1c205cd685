"""Command-line interface: run jobs from a settings file, inspect topics or tables, or run plans."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gatetally.functions.measures import zero_if_null, sum_or_zero
from gatetally.jobs import (
    archive,
    checks,
    erasure,
    exports,
    late_data,
    redrive,
    upgrade,
    warehouse,
)
from gatetally.jobs.job import BatchJob, CheckFailed
from gatetally.operators.codec import decode_for_display
from gatetally.plans import all_plans
from gatetally.session import build_session
from gatetally.settings import SettingsError, load_job, read_sections
from gatetally.sources.scratch import materialize, create_scratch_folder, scratch_scope
from gatetally.sources.tables import VersionedTable
from gatetally.sources.topics import (
    POSITION_COLUMNS,
    Subscription,
    for_each_batch,
    open_topic,
)
from gatetally.streaming import (
    alerts,
    carry_over,
    cleaning,
    dashboard,
    lake,
    latency,
    window_counts,
)
from gatetally.streaming.health import HealthLog, Supervisor
from gatetally.streaming.job import StreamJob, stopping

JOBS: dict[str, type[StreamJob | BatchJob]] = {
    "clean": cleaning.CleanLogins,
    "stats": window_counts.PublishWindowCounts,
    "dashboard": dashboard.DashboardTotals,
    "validate": cleaning.ValidateLogins,
    "early_counts": window_counts.StoreWindowCounts,
    "stats_feed": dashboard.DecodeStatsFeed,
    "stats_table": dashboard.UpsertStats,
    "archive": lake.ArchiveTopic,
    "login_archive": lake.ArchiveLogins,
    "raw_table": upgrade.LoadRawTable,
    "clean_table": lake.LoadCleanTable,
    "deduplicate": carry_over.DeduplicateLogins,
    "profiles": lake.MergeUserProfiles,
    "sessions": carry_over.UserSessions,
    "state_hops": carry_over.StateHopAlerts,
    "address_bursts": alerts.AddressBurstAlerts,
    "new_devices": alerts.NewDeviceAlerts,
    "anomaly_scores": alerts.ScoreLogins,
    "stage_latency": latency.StageLatency,
    "rebuild_stats": archive.RebuildWindowStats,
    "daily_summaries": archive.SummariseDays,
    "compact_archive": archive.CompactArchive,
    "device_versions": archive.TrackDeviceVersions,
    "late_logins": late_data.ReportLateLogins,
    "repair_windows": late_data.RepairLateWindows,
    "redrive": redrive.RedriveQuarantine,
    "backfill": upgrade.BackfillRawTable,
    "warehouse": warehouse.LoadWarehouse,
    "erase": erasure.EraseAccounts,
    "pseudonym_export": exports.ExportPseudonymised,
    "crowd_counts": exports.PublishAnonymisedCounts,
    "expectations": checks.CheckLoginExpectations,
    "freshness": checks.CheckFreshness,
    "reconcile": checks.ReconcileStages,
}

FLOW = ("clean", "stats", "dashboard")

PAGE_BYTES = 1 << 20
_ENVELOPE_BYTES = 100
_ESCAPED_CONTROLS = {code: f"\\x{code:02x}" for code in range(32)}

_CHECK_FAILED = 1
_BAD_SETTINGS = 2
_INTERRUPTED = 130


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        options.command(options)
    except (SettingsError, CheckFailed) as error:
        print(f"gatetally: {error}", file=sys.stderr)
        return _BAD_SETTINGS if isinstance(error, SettingsError) else _CHECK_FAILED
    except KeyboardInterrupt:
        return _INTERRUPTED
    return 0


def load_job_configs(
    path: str, job_specs: Sequence[str]
) -> dict[str, StreamJob | BatchJob]:
    """Load jobs given as ``JOB`` or ``JOB:SECTION``, keyed by section.

    All jobs are validated before any of them starts.
    """
    jobs = {}
    for name, _, section in (spec.partition(":") for spec in job_specs):
        if name not in JOBS:
            raise SettingsError(
                f"there is no job '{name}'; 'gatetally list' shows them all"
            )
        jobs[section or name] = load_job(JOBS[name], path, section or name)
    checkpoints = [
        job.checkpoint_location for job in jobs.values() if isinstance(job, StreamJob)
    ]
    if len(set(checkpoints)) < len(checkpoints):
        raise SettingsError("each job needs a checkpoint_location of its own")
    return jobs


def _run_jobs(options: argparse.Namespace) -> None:
    jobs = load_job_configs(options.settings, options.jobs or FLOW)
    has_health_config = "health" in read_sections(options.settings)
    health_log = (
        load_job(HealthLog, options.settings, "health") if has_health_config else None
    )
    spark = build_session(f"gatetally {' '.join(jobs)}")
    for job in jobs.values():
        if isinstance(job, BatchJob):
            job.run(spark)
    if stream_jobs := {
        name: job for name, job in jobs.items() if isinstance(job, StreamJob)
    }:
        Supervisor(spark, health_log).run(stream_jobs, options.once)


def _inspect_topic(options: argparse.Namespace) -> None:
    spark = build_session(f"gatetally inspect {options.topic}")
    topic = open_topic(options.bootstrap_server, options.topic)
    if not options.follow:
        messages = decode_for_display(topic.read(spark))
        if options.output:
            messages.write.parquet(options.output)
        else:
            _print_messages(messages)
        return
    # The checkpoint is in scratch space, so offsets are discarded when the process exits.
    subscription = Subscription(
        create_scratch_folder(spark), starting_offsets="earliest"
    )
    messages = decode_for_display(topic.follow(spark, subscription))
    if options.output:
        writer = messages.writeStream.format("parquet").option("path", options.output)
    else:
        writer = for_each_batch(
            messages, lambda batch_df, batch: _print_messages(batch_df)
        )
    with stopping(
        writer.start(checkpointLocation=subscription.checkpoint_location)
    ) as query:
        query.awaitTermination()


def _print_messages(messages: DataFrame) -> None:
    """Print one line per message in position order. The driver holds one page at a time."""
    with scratch_scope():
        messages = materialize(messages)
        total_bytes = messages.agg(
            sum_or_zero(zero_if_null("value_bytes") + _ENVELOPE_BYTES)
        ).first()[0]
        pages = messages.repartitionByRange(
            total_bytes // PAGE_BYTES + 1, *POSITION_COLUMNS
        )
        for row in pages.sortWithinPartitions(*POSITION_COLUMNS).toLocalIterator():
            print(*(str(cell).translate(_ESCAPED_CONTROLS) for cell in row), sep="\t")
    sys.stdout.flush()


def _run_plan(options: argparse.Namespace) -> None:
    spark = build_session(f"gatetally {options.name}")
    _write_or_show(all_plans()[options.name](spark, options.data_dir), options)


def _table(options: argparse.Namespace) -> None:
    spark = build_session("gatetally table")
    table = VersionedTable(spark, options.location)
    if options.unused:
        print(*table.unused_folders(), sep="\n")
    else:
        _write_or_show(
            table.read() if table.exists() else spark.read.parquet(options.location),
            options,
        )


def _list_jobs_and_plans(options: argparse.Namespace) -> None:
    for title, entries in (("Jobs", JOBS), ("Plans", all_plans())):
        print(f"{title}:")
        for name, entry in entries.items():
            print(f"  {name:<28}{entry.__doc__.splitlines()[0].replace('``', '')}")


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gatetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    display_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    display_parser.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )

    run = subparsers.add_parser("run", help="run jobs from a settings file")
    run.add_argument(
        "jobs", nargs="*", metavar="JOB[:SECTION]", help=f"default: {' '.join(FLOW)}"
    )
    run.add_argument(
        "--settings", required=True, help="JSON file with a section per job"
    )
    run.add_argument(
        "--once", action="store_true", help="end after what has arrived so far"
    )
    run.set_defaults(command=_run_jobs)

    inspect = subparsers.add_parser(
        "inspect", parents=[output_parser], help="show a topic from its start"
    )
    inspect.add_argument("--topic", required=True)
    inspect.add_argument(
        "--bootstrap-server", required=True, help="Kafka address or folder"
    )
    inspect.add_argument(
        "--follow", action="store_true", help="keep showing new messages"
    )
    inspect.set_defaults(command=_inspect_topic)

    plan = subparsers.add_parser(
        "plan", parents=[display_parser], help="compute a plan over a data folder"
    )
    plan.add_argument("name", choices=all_plans(), metavar="NAME")
    plan.add_argument("--data-dir", required=True)
    plan.set_defaults(command=_run_plan)

    table = subparsers.add_parser(
        "table", parents=[display_parser], help="show a table that a job keeps"
    )
    table.add_argument("location")
    table.add_argument(
        "--unused", action="store_true", help="list its superseded folders instead"
    )
    table.set_defaults(command=_table)

    subparsers.add_parser("list", help="list all jobs and plans").set_defaults(
        command=_list_jobs_and_plans
    )
    return parser
