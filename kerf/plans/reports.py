"""Queries for report scheduling, report content and the jobs that write reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.distributed.scope import KeyScope
from kerf.distributed.scratch import new_persistent_path, create_scratch_folder
from kerf.documents.assembly import save_documents
from kerf.jobs.activity import ActivityStore
from kerf.jobs.daily import DailyRun, run_daily_report
from kerf.jobs.progress import ProgressStore
from kerf.jobs.reports import MESSAGE_COLUMNS, ReportStore
from kerf.operators import report, schedule
from kerf.schema import HEADLINE_FIGURES, MACHINE_DAY, SITE_DAY
from kerf.sources.inputs import Inputs
from kerf.sources.time_formats import ISO_ONLY

ROSTER_ENTRY = (*SITE_DAY, "position", "machine")


def control_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's last report and sync dates, and whether reports are due."""
    return _get_control_dates(Inputs(spark, folder)).select(
        "site_id", "last_report", "last_sync", "status"
    )


def pending_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's pending report dates and report file names."""
    days = schedule.get_pending_dates(_get_control_dates(Inputs(spark, folder)))
    return days.select(*SITE_DAY, "weekday", "report_name")


def machine_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the machines that each site reports on, with their report order."""
    return _roster(Inputs(spark, folder))


def idle_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find pending days on which a site logged no events."""
    inputs = Inputs(spark, folder)
    return report.idle_days(inputs.machine_log, _get_pending_days(inputs)).select(
        *SITE_DAY, "weekday"
    )


def idle_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Find roster machines that were idle on a pending day when their site logged events."""
    inputs = Inputs(spark, folder)
    return report.idle_machines(
        inputs.machine_log, _get_pending_days(inputs), _roster(inputs)
    )


def fleet_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute headline metrics per roster entry and pending day, including idle machines."""
    return _build_fleet_report(Inputs(spark, folder)).select(
        *ROSTER_ENTRY, "has_activity", *HEADLINE_FIGURES
    )


def report_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Format the report summary and labels per roster entry and pending day."""
    return report.with_report_headlines(
        _build_fleet_report(Inputs(spark, folder))
    ).select(*ROSTER_ENTRY, "summary", "chart_name", "date_label", "generated_label")


def report_order(spark: SparkSession, folder: str) -> DataFrame:
    """Number the lines of each site's pending reports in display order."""
    inputs = Inputs(spark, folder)
    return report.report_order(_build_report(inputs, _get_pending_days(inputs)))


def report_document(spark: SparkSession, folder: str) -> DataFrame:
    """Save each pending report as a PDF that persists after the session ends, and list the files."""
    inputs = Inputs(spark, folder)
    return save_documents(
        _build_report(inputs, _get_pending_days(inputs)),
        new_persistent_path(spark, "documents"),
    )


def outbox_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Save each pending report, link its outbox message to the file and validate the links."""
    inputs = Inputs(spark, folder)
    store = ReportStore(spark, new_persistent_path(spark, "reports"), documents=True)
    days = _get_pending_days(inputs)
    store.queue_messages(
        store.rebuild(inputs.machine_log, days, _roster(inputs), sections=["totals"]),
        days,
    )
    return store.checked_links()


def write_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six sections of each pending report and return the stored row counts."""
    inputs = Inputs(spark, folder)
    store = ReportStore(spark, create_scratch_folder(spark, "reports"))
    store.rebuild(inputs.machine_log, _get_pending_days(inputs), _roster(inputs))
    return store.inventory()


def notification_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Queue one message per site and pending day."""
    inputs = Inputs(spark, folder)
    days = _get_pending_days(inputs)
    store = ReportStore(spark, create_scratch_folder(spark, "reports"))
    store.queue_messages(report.mark_logged_days(inputs.machine_log, days), days)
    return store.outbox.read().select(*MESSAGE_COLUMNS)


def backfill_pending_days(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill steps and segments for roster machines on all pending days."""
    inputs = Inputs(spark, folder)
    store = ActivityStore(spark, create_scratch_folder(spark, "activity"))
    store.backfill(
        inputs.machine_log,
        schedule.get_pending_dates(_get_control_dates(inputs)),
        _roster(inputs),
    )
    segment_cols = [
        "start_ts",
        "end_ts",
        "vel",
        "program",
        "user_name",
        "duration_min",
        "cycle_id",
    ]
    return store.segments.read().select(*MACHINE_DAY, "segment_id", *segment_cols)


def commit_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Mark all pending days as reported and return each site's updated settings."""
    inputs = Inputs(spark, folder)
    progress = ProgressStore(spark, create_scratch_folder(spark, "progress"))
    progress.commit(
        schedule.get_pending_dates(_get_control_dates(inputs)), inputs.site_settings
    )
    previous_dates = inputs.site_settings.select(
        "site_id", F.col("last_report_date").alias("previous_text")
    )
    return (
        schedule.with_control_dates(progress.settings.read(), inputs.sync_marks)
        .withColumnRenamed("status", "status_after")
        .join(previous_dates, "site_id")
        .join(progress.last_reported(), "site_id", "left")
        .fillna({"days_committed": 0})
        .select(
            "site_id",
            "previous_text",
            "days_committed",
            "last_report_date",
            "status_after",
        )
    )


def daily_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job without PDF output and return an overview of each reported day."""
    return _run_daily_job(spark, folder).overview()


def failed_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sites skipped by the daily job, with the reason, first file to fix and blocked days."""
    return _run_daily_job(spark, folder).failures.read()


def _run_daily_job(spark: SparkSession, folder: str) -> DailyRun:
    root = create_scratch_folder(spark, "daily")
    return run_daily_report(
        spark,
        folder,
        f"{root}/output",
        f"{root}/state",
        documents=False,
        time_format=ISO_ONLY,
    )


def _get_control_dates(inputs: Inputs) -> DataFrame:
    return schedule.with_control_dates(inputs.site_settings, inputs.sync_marks)


def _get_pending_days(inputs: Inputs) -> KeyScope:
    return KeyScope.of(schedule.get_pending_dates(_get_control_dates(inputs)), SITE_DAY)


def _roster(inputs: Inputs) -> DataFrame:
    return schedule.build_machine_roster(inputs.site_settings)


def _build_fleet_report(inputs: Inputs) -> DataFrame:
    roster = _roster(inputs)
    timeline, days = report.prepare_report_inputs(
        inputs.machine_log, _get_pending_days(inputs), roster
    )
    return report.build_fleet_report(timeline.totals, days, roster)


def _build_report(inputs: Inputs, days: KeyScope) -> report.Report:
    roster = _roster(inputs)
    return report.build_daily_report(
        *report.prepare_report_inputs(inputs.machine_log, days, roster), roster
    )
