"""Daily job: ingest new files, build reports for pending days, queue messages and commit progress."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.distributed.execution import run_concurrently
from kerf.distributed.scope import KeyScope
from kerf.distributed.skew import LookupTable
from kerf.jobs.fleet_log import FleetLog
from kerf.jobs.intake import FILES_SCHEMA
from kerf.jobs.progress import ProgressStore
from kerf.jobs.reports import ReportStore
from kerf.operators.cycles import totals_aggregates
from kerf.operators.schedule import (
    BAD_REPORT_DATE,
    BAD_SYNC_DATE,
    with_control_dates,
    build_machine_roster,
    get_pending_dates,
)
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import HEADLINE_FIGURES, MACHINE_DAY, SITE_DAY
from kerf.sources.csv_log import delivered_lines
from kerf.sources.inputs import Inputs
from kerf.sources.landing import LandingFolder
from kerf.sources.table import SITE_BUCKET, Table
from kerf.sources.time_formats import AUTO_DETECT, TimeFormats
from kerf.streaming.intake import FileIngestion

REJECTED_FILE = "rejected_file"
FAILURES = (
    "site_id bigint, reason string, rejected_files bigint, bad_lines bigint, file_id bigint, "
    "file_name string, missing_columns string, withheld_days bigint"
)

logger = logging.getLogger(__name__)


class DailyRun:
    """Builds the reports for all sites' pending days in a single run.

    A day's report rows and message overwrite any previous version, atomically per table, and
    progress is committed last, so an interrupted run is safe to retry. A site with unparseable
    control dates or a rejected file is recorded as failed and skipped without blocking other sites.

    Args:
        output: Directory for the report tables, the outbox and the documents.
        state: Directory for the progress and failure tables.
        documents: Whether to also save each report as a PDF file.

    Attributes:
        store: The report tables and the outbox.
        progress: The days reported so far.
        failures: The sites skipped by the latest run, each with the reason, the earliest rejected
            file and the number of blocked days.
        failed_sites: The number of sites skipped by the latest run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        rules: Rules = DEFAULT_RULES,
        documents: bool = False,
    ) -> None:
        self.store = ReportStore(spark, output, documents)
        self.progress = ProgressStore(spark, f"{state}/progress")
        self.failures = Table(spark, f"{state}/failures", FAILURES, (SITE_BUCKET,))
        self.failed_sites = 0
        self.spark = spark
        self.state = state
        self.rules = rules

    def run(
        self,
        log: FleetLog | DataFrame,
        settings: DataFrame,
        marks: DataFrame,
        attempt: int = 1,
    ) -> None:
        """Report the days pending since the last commit, recording `attempt` in the ledger."""
        if isinstance(log, FleetLog):
            if days := self.pending_days(settings, marks, log.rejected()):
                self.report(
                    log.read_days(days), days, settings, attempt, log.last_batch()
                )
        elif days := self.pending_days(settings, marks):
            self.report(log, days, settings, attempt)

    def report(
        self,
        log: DataFrame,
        days: KeyScope,
        settings: DataFrame,
        attempt: int = 1,
        log_batch: int = 0,
    ) -> None:
        """Publish the reports for the given days, then commit progress."""
        self.publish(log, days, build_machine_roster(settings))
        self.progress.commit(days.rows, settings, attempt, log_batch)
        logger.info("Reports, messages and progress are saved")

    def pending_days(
        self,
        settings: DataFrame,
        marks: DataFrame,
        rejected_files: DataFrame | None = None,
    ) -> KeyScope:
        """Record site failures and return a snapshot of the remaining sites' pending days."""
        if rejected_files is None:
            rejected_files = self.spark.createDataFrame([], FILES_SCHEMA).filter(
                F.lit(False)
            )
        control_dates = with_control_dates(self.progress.advance(settings), marks)
        unblocked_sites = control_dates.join(rejected_files, "site_id", "left_anti")
        days, _ = run_concurrently(
            self.spark,
            [
                partial(KeyScope.of, get_pending_dates(unblocked_sites), SITE_DAY),
                partial(
                    self._record_failures,
                    get_site_failures(control_dates, rejected_files),
                ),
            ],
        )
        logger.info("Reports are pending from %s to %s", days.first, days.last)
        return days

    def publish(self, log: DataFrame, days: KeyScope, roster: DataFrame) -> None:
        """Write the reports before queuing their messages, so attachments are never missing."""
        self.store.queue_messages(
            self.store.rebuild(log, days, roster, self.rules), days
        )

    def active_machines(self, days: KeyScope | None = None) -> DataFrame:
        """Return the stored totals of active machines, deduplicating repeated roster entries."""
        active_totals = _read(self.store.sections["totals"], days).filter(
            "has_activity"
        )
        return active_totals.select(*MACHINE_DAY, *HEADLINE_FIGURES).distinct()

    def overview(self, days: KeyScope | None = None) -> DataFrame:
        """Return one row per outbox message, with the site's daily totals and last reported date."""
        totals = (
            self.active_machines(days)
            .groupBy(*SITE_DAY)
            .agg(F.count("*").alias("active_machines"), *totals_aggregates())
        )
        metric_columns = [name for name in totals.columns if name not in SITE_DAY]
        last_report = F.col("last_committed").alias("last_report")
        return (
            _read(self.store.outbox, days)
            .join(totals, list(SITE_DAY), "left")
            .join(self.progress.last_reported(), "site_id", "left")
            .fillna(0, metric_columns)
            .select(*SITE_DAY, "has_report", "attachment", *metric_columns, last_report)
        )

    def audit(self, with_detail: bool = True) -> DataFrame:
        """Count stored rows per site-day. A completed day has one message and one ledger entry.

        If `with_detail` is false, the detail table is not read and `detail_rows` is omitted.
        """
        keys = list(SITE_DAY)
        ledger_counts = (
            self.progress.ledger.read()
            .groupBy(keys)
            .agg(
                F.min("attempt").alias("attempt"),
                F.count("*").alias("progress_records"),
            )
        )
        message_counts = (
            self.store.outbox.read()
            .groupBy(keys)
            .agg(
                F.count("*").alias("messages"),
                F.bool_or("has_report").alias("has_report"),
            )
        )
        counts = ledger_counts.join(message_counts, keys, "full").select(
            *keys, "attempt", "messages", "progress_records", "has_report"
        )
        if with_detail:
            detail_counts = (
                self.store.sections["detail"]
                .read()
                .groupBy(keys)
                .agg(F.count("*").alias("detail_rows"))
            )
            counts = counts.join(detail_counts, keys, "full").fillna({"detail_rows": 0})
        return counts.fillna(0, ["messages", "progress_records"])

    def provenance(self, log: FleetLog) -> DataFrame:
        """Return the overview with each day's `attempt`, current log row count and message count."""
        keys = list(SITE_DAY)
        ledger = self.progress.ledger.read()
        counts = (
            log.read_days(KeyScope.touched_by(ledger, keys))
            .groupBy(keys)
            .agg(F.count("*").alias("log_rows"))
        )
        overview = self.overview()
        joined = overview.join(
            self.audit(with_detail=False).drop("has_report"), keys
        ).join(counts, keys, "left")
        return joined.fillna({"log_rows": 0}).select(
            *overview.columns, "attempt", "log_rows", "messages"
        )

    def file_outcomes(self, log: FleetLog) -> DataFrame:
        """Return each file's date format, validation result, time range and its site's reported day count."""
        files = log.files().join(self.progress.last_reported(), "site_id", "left")
        reported_days = F.coalesce("days_committed", F.lit(0)).alias("reported_days")
        validation_columns = (
            "date_format",
            "events",
            "bad_lines",
            "accepted",
            "first_ts",
            "last_ts",
        )
        return files.select("file_id", "site_id", *validation_columns, reported_days)

    def _record_failures(self, failures: DataFrame) -> None:
        failed = LookupTable.of(failures)
        self.failed_sites = failed.count
        if failed or self.failures.exists():
            self.failures.overwrite(failed.rows)
        if failed:
            logger.warning(
                "%d sites are left out; see %s", self.failed_sites, self.failures.path
            )


def get_site_failures(control_dates: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Return one row per site with an unparseable control date or a rejected file, even if no report is due."""
    rejection_stats = rejected_files.groupBy("site_id").agg(
        F.count("*").alias("rejected_files"),
        F.sum("bad_lines").alias("bad_lines"),
        F.min(F.struct("synced_on", "file_id", "file_name", "missing_columns")).alias(
            "earliest"
        ),
    )
    pending_counts = (
        get_pending_dates(control_dates)
        .groupBy("site_id")
        .agg(F.count("*").alias("withheld_days"))
    )
    bad_status = F.when(
        F.col("status").isin(BAD_REPORT_DATE, BAD_SYNC_DATE), F.col("status")
    )
    reason = F.coalesce(bad_status, F.when(F.isnotnull("earliest"), REJECTED_FILE))
    return (
        control_dates.join(rejection_stats, "site_id", "full")
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
        .join(pending_counts, "site_id", "left")
        .fillna(0, ["rejected_files", "bad_lines", "withheld_days"])
        .select(
            "site_id",
            "reason",
            "rejected_files",
            "bad_lines",
            "earliest.*",
            "withheld_days",
        )
    )


def run_daily_report(
    spark: SparkSession,
    input_folder: str,
    output: str,
    state: str,
    landing: str | DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
    documents: bool = True,
    attempt: int = 1,
    time_format: TimeFormats | str = AUTO_DETECT,
) -> DailyRun:
    """Ingest new files and report all pending days. This is the entry point for schedulers.

    New files are read from `landing`, either a directory to stream or a DataFrame of deliveries,
    which defaults to the `log_files` table. A rejected file blocks its site until it is corrected
    or removed at the source, or is withdrawn from the stored log.
    """
    inputs = Inputs(spark, input_folder)
    log = load_fleet_log(inputs, state)
    has_prior_batches = log.last_batch() > 0
    if isinstance(landing, str):
        folder = LandingFolder(spark, landing)
        FileIngestion(log, time_format).catch_up(folder)
        files = folder.files()
    else:
        files = inputs.log_files if landing is None else landing
        # Accepted files remain in the source table. Filter them out before their text is split and shuffled.
        log.take_in(delivered_lines(log.without_accepted(files)), time_format)
    if has_prior_batches:
        log.withdraw(
            log.rejected().join(files.select("file_id"), "file_id", "left_anti"),
            for_good=False,
        )
    job = DailyRun(spark, output, state, rules, documents)
    job.run(log, inputs.site_settings, inputs.sync_marks, attempt)
    return job


def load_fleet_log(inputs: Inputs, state: str) -> FleetLog:
    """Return the daily job's event log, combining the input events with those ingested from files."""
    return FleetLog(inputs.spark, f"{state}/log", inputs.machine_log)


def _read(table: Table, days: KeyScope | None) -> DataFrame:
    return table.read() if days is None else table.read_inside(days)
