"""Machine activity reports from the position logs of CNC cutting machines."""

import argparse
import datetime
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from kerf.jobs.activity import ActivityStore
from kerf.jobs.daily import DailyRun, run_daily_report, load_fleet_log
from kerf.jobs.intake import CsvStagingStore
from kerf.jobs.plant import run_plant_report
from kerf.jobs.reissue import ReissueJob
from kerf.jobs.reports import reissue_last_report
from kerf.operators.schedule import (
    with_control_dates,
    build_machine_roster,
    get_pending_dates,
)
from kerf.plans.catalog import QUERIES
from kerf.rules import DEFAULT_RULES, Rules
from kerf.session import build_session
from kerf.sources.inputs import Inputs
from kerf.sources.landing import LandingFolder
from kerf.sources.streams import read_log_stream
from kerf.sources.time_formats import TimeFormats
from kerf.streaming import views
from kerf.streaming.closed_days import ClosedDays
from kerf.streaming.distinct_events import EventDeduplicator
from kerf.streaming.status_board import StatusBoard

# Exit code for a run that completed but skipped a site, as opposed to one that aborted.
EXIT_SITES_SKIPPED = 3

STREAMING_TABLES = (
    "totals",
    "segments",
    "windows",
    "status",
    "alerts",
    "closed-days",
    "distinct",
)

OPTIONS = {
    "--input": {"required": True, "help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder to write to"},
    "--state": {
        "required": True,
        "help": "folder of the progress, failures and loaded files",
    },
    "--landing": {
        "help": "stream new files from this folder instead of the log_files table"
    },
    "--time-format": {"help": "Spark datetime pattern of DATE_TIME, if it is not ISO"},
    "--site-format": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("SITE", "PATTERN"),
        "help": "the datetime pattern of one site; otherwise each file's date format is detected",
    },
    "--no-documents": {
        "action": "store_true",
        "help": "write the tables but no PDF files",
    },
    "--attempt": {
        "type": int,
        "default": 1,
        "help": "the scheduler's try number, for the ledger",
    },
    "--settings": {"required": True, "help": "JSON file with the plant's settings"},
    "--sync-file": {
        "required": True,
        "help": "text file with the date of the last sync",
    },
    "--day": {"type": datetime.date.fromisoformat, "help": "only this day"},
    "--site": {
        "type": int,
        "help": "with --day: rebuild this reported day and queue its message again",
    },
    "--changed": {
        "action": "store_true",
        "help": "rebuild all reported days whose events have changed",
    },
    "--close": {
        "action": "store_true",
        "help": "all deliveries are complete: issue the last closed days",
    },
    "file_ids": {"nargs": "+", "type": int, "help": "the files to withdraw"},
    "--since": {
        "type": datetime.date.fromisoformat,
        "help": "only deliveries from this date on",
    },
    "--machine": {"help": "only the machines of this name"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--save": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "source": {"help": "file or folder to read"},
    "table": {"choices": STREAMING_TABLES},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}


def daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest new files and report all sites' pending days. Exits with 3 if a site was skipped."""
    folders = (args.input, args.output, args.state, args.landing)
    job = run_daily_report(
        spark,
        *folders,
        args.rules,
        not args.no_documents,
        args.attempt,
        _parse_time_formats(args)
    )
    return EXIT_SITES_SKIPPED if job.failed_sites else 0


def plant(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report one plant's pending days from its CSV log."""
    paths = (args.source, args.settings, args.sync_file, args.output, args.state)
    job = run_plant_report(spark, *paths, args.rules, args.time_format)
    return EXIT_SITES_SKIPPED if job.failed_sites else 0


def reissue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild daily reports from all events ingested so far; defaults to each site's latest report."""
    if (args.site is None) != (args.day is None):
        raise SystemExit("--site and --day go together")
    inputs = Inputs(spark, args.input)
    job = DailyRun(
        spark, args.output, args.state, args.rules, documents=not args.no_documents
    )
    log = load_fleet_log(inputs, args.state)
    if args.day:
        ReissueJob(job, log, inputs.site_settings).one_day(args.site, args.day)
    elif args.changed:
        ReissueJob(job, log, inputs.site_settings).changed_days()
    else:
        reissue_last_report(
            job.store, log, job.progress.advance(inputs.site_settings), args.rules
        )


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retract files from the log, as if they had never been ingested."""
    file_ids_df = spark.createDataFrame(
        [(file_id,) for file_id in args.file_ids], "file_id bigint"
    )
    load_fleet_log(Inputs(spark, args.input), args.state).withdraw(file_ids_df)


def replace(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace ingested files, matched by file ID, with corrected files in landing folder layout."""
    lines = LandingFolder(spark, args.source).lines()
    load_fleet_log(Inputs(spark, args.input), args.state).replace(
        lines, _parse_time_formats(args)
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files that ingestion has left in the stored log."""
    load_fleet_log(Inputs(spark, args.input), args.state).compact()


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the steps, segments and totals for the pending days."""
    inputs = Inputs(spark, args.input)
    pending_dates = get_pending_dates(
        with_control_dates(inputs.site_settings, inputs.sync_marks)
    )
    roster = build_machine_roster(inputs.site_settings)
    store = ActivityStore(spark, args.output, args.rules)
    store.backfill(inputs.machine_log, pending_dates, roster, args.day, args.machine)


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the stored segments and totals of machine-days with late-arriving events."""
    inputs = Inputs(spark, args.input)
    store = ActivityStore(spark, args.output, args.rules)
    store.restate_late_days(inputs.machine_log, inputs.sync_marks, args.since)


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a typed staging copy of a landing folder."""
    lines = LandingFolder(spark, args.source).lines()
    CsvStagingStore(spark, args.output).stage(lines, args.time_format)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a streaming table from Parquet log files arriving in a folder."""
    inputs = Inputs(spark, args.input)
    root = args.output
    rules = args.rules
    job_factories = {
        "totals": lambda: views.LiveTotals(spark, root, rules),
        "segments": lambda: views.LiveSegments(spark, root, rules),
        "windows": lambda: views.ActivityWindows(spark, root, rules=rules),
        "status": lambda: StatusBoard(spark, root, rules),
        "alerts": lambda: views.StopAlerts(
            spark, root, build_machine_roster(inputs.site_settings), rules=rules
        ),
        "closed-days": lambda: ClosedDays(spark, root, inputs.sync_marks, rules),
        "distinct": lambda: EventDeduplicator(spark, root),
    }
    if args.close and (args.every or args.table != "closed-days"):
        raise SystemExit("--close is for closed-days, without --every")
    job = job_factories[args.table]()
    job.start(read_log_stream(spark, args.source), args.every).awaitTermination()
    if args.close:
        job.close()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query with the default rules."""
    result = QUERIES[args.name](spark, args.input)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def read_rules(path: str) -> Rules:
    """Load rules from a JSON object whose fields override the defaults."""
    overrides = json.loads(Path(path).read_text("utf-8")).items()
    return Rules(
        **{
            key: tuple(value) if isinstance(value, list) else value
            for key, value in overrides
        }
    )


def _parse_time_formats(args: argparse.Namespace) -> TimeFormats:
    patterns_by_site = {int(site): pattern for site, pattern in args.site_format}
    return TimeFormats(patterns_by_site, args.time_format, detect=True)


def build_parser() -> argparse.ArgumentParser:
    """Build the command-line argument parser."""
    format_options = ("--time-format", "--site-format")
    commands = {
        daily: (
            "--input",
            "--output",
            "--state",
            "--landing",
            "--no-documents",
            "--attempt",
            *format_options,
        ),
        plant: (
            "source",
            "--settings",
            "--sync-file",
            "--output",
            "--state",
            "--time-format",
        ),
        reissue: (
            "--input",
            "--output",
            "--state",
            "--no-documents",
            "--changed",
            "--site",
            "--day",
        ),
        withdraw: ("file_ids", "--input", "--state"),
        replace: ("source", "--input", "--state", *format_options),
        compact: ("--input", "--state"),
        backfill: ("--input", "--output", "--day", "--machine"),
        restate: ("--input", "--output", "--since"),
        stage: ("source", "--output", "--time-format"),
        watch: ("table", "source", "--input", "--output", "--every", "--close"),
        query: ("name", "--input", "--save"),
    }
    parser = argparse.ArgumentParser(prog="kerf", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, options in commands.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        if command not in (stage, query, withdraw, replace, compact):
            subparser.add_argument(
                "--rules",
                type=read_rules,
                default=DEFAULT_RULES,
                help="JSON file of thresholds",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerf").setLevel(logging.INFO)
    return args.command(SparkSession.getActiveSession() or build_session(), args) or 0
