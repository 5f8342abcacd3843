"""Rebuild published reports whose source events have changed, and notify their recipients."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.distributed.scope import KeyScope
from kerf.jobs.daily import DailyRun
from kerf.jobs.fleet_log import FleetLog
from kerf.operators.events import is_service_user
from kerf.operators.schedule import (
    with_report_metadata,
    deduplicate_roster,
    build_machine_roster,
)
from kerf.schema import MACHINE, MACHINE_DAY, SITE_DAY
from kerf.sources.table import SITE_BUCKET, Table

SITE_DAY_COLUMNS = list(SITE_DAY)
REVIEWS_SCHEMA = (
    "site_id bigint, report_date date, log_batch bigint, added_rows bigint, previous_cycles bigint, "
    "requeue boolean, done boolean"
)


class ReissueJob:
    """Reprocesses reported days from the stored log without changing reporting progress.

    Each day's planned actions are recorded before any table is modified and marked done last, so
    the next run resumes an interrupted one. A run with no new changes is a no-op.

    Attributes:
        reviews: One row per review of a reported day: the log batch at review time, the number of
            added rows, the previous cycle count and the action taken.
    """

    def __init__(self, run: DailyRun, log: FleetLog, settings: DataFrame) -> None:
        self._run = run
        self._log = log
        self._settings = settings
        self.reviews = Table(
            log.spark, f"{run.state}/reviews", REVIEWS_SCHEMA, (SITE_BUCKET,)
        )

    def changed_days(self) -> None:
        """Rebuild every reported day with added or removed rows, skipping sites with a rejected file.

        A message is requeued if its report changed: the day has a report for the first time, a
        machine on the roster has a new event from a non-service user, or a file was withdrawn.
        """
        self._finish_reviews()
        if candidates := KeyScope.of(self._candidates(), SITE_DAY):
            events = self._log.read_days(candidates)
            self.reviews.append(self._review(candidates, events))
            self._finish_reviews(events)

    def one_day(self, site_id: int, day: datetime.date) -> None:
        """Rebuild one reported day and requeue its message, whether or not it has changed."""
        day_filter = (F.col("site_id") == site_id) & (F.col("report_date") == day)
        if not (
            days := KeyScope.touched_by(
                self._run.progress.ledger.read().filter(day_filter), SITE_DAY
            )
        ):
            raise ValueError(f"Site {site_id} has not reported {day}")
        self._rebuild(days.rows.withColumn("requeue", F.lit(True)))

    def overview(self) -> DataFrame:
        """Return the daily job's overview with change metrics, excluding sites with a rejected file."""
        changes = (
            self.reviews.read()
            .groupBy(SITE_DAY_COLUMNS)
            .agg(
                F.sum("added_rows").alias("added_rows"),
                F.min_by("previous_cycles", "log_batch").alias("before"),
            )
        )
        message_counts = (
            self._run.store.outbox.read()
            .groupBy(SITE_DAY_COLUMNS)
            .agg(
                F.bool_or("requeued").alias("requeued"), F.count("*").alias("messages")
            )
        )
        days = self._run.overview().join(self._log.rejected(), "site_id", "left_anti")
        return (
            days.join(changes, SITE_DAY_COLUMNS, "left")
            .join(message_counts, SITE_DAY_COLUMNS)
            .select(
                *days.columns,
                F.coalesce("added_rows", F.lit(0)).alias("added_rows"),
                F.coalesce("before", "cycles").alias("previous_cycles"),
                "requeued",
                "messages",
            )
        )

    def _candidates(self) -> DataFrame:
        """Return reported days in the date range of a file added or withdrawn since their last build."""
        processed = self._run.progress.ledger.read().unionByName(
            self.reviews.read(), allowMissingColumns=True
        )
        latest_builds = processed.groupBy(SITE_DAY_COLUMNS).agg(
            F.max("log_batch").alias("built_from")
        )
        files = self._log.files().unionByName(
            self._log.withdrawn(), allowMissingColumns=True
        )
        in_file_range = F.col("report_date").between(
            F.to_date("first_ts"), F.to_date("last_ts")
        )
        return (
            latest_builds.join(self._log.rejected(), "site_id", "left_anti")
            .join(files.filter("accepted"), "site_id")
            .filter(in_file_range & (F.col("batch_id") > F.col("built_from")))
            .groupBy(*SITE_DAY_COLUMNS, "built_from")
            .agg((F.count("loaded_by") > 0).alias("lost_file"))
        )

    def _review(self, days: KeyScope, events: DataFrame) -> DataFrame:
        roster = deduplicate_roster(build_machine_roster(self._settings))
        batch_counts = events.groupBy(*MACHINE_DAY, "batch_id").agg(
            F.count("*").alias("rows"),
            F.count_if(~is_service_user(self._run.rules)).alias("kept"),
        )
        new_batch_counts = batch_counts.join(days.rows, SITE_DAY_COLUMNS).filter(
            F.col("batch_id") > F.col("built_from")
        )
        added_counts = (
            new_batch_counts.join(roster, list(MACHINE), "left")
            .groupBy(SITE_DAY_COLUMNS)
            .agg(
                F.sum("rows").alias("added_rows"),
                F.sum(F.when(F.isnotnull("position"), F.col("kept"))).alias("kept"),
            )
        )
        previous = self._run.overview(days).select(
            *SITE_DAY_COLUMNS, "has_report", F.col("cycles").alias("previous_cycles")
        )
        day_metadata = with_report_metadata(days.rows, self._settings)
        has_new_rows = F.col("added_rows") > 0
        is_first_report = has_new_rows & F.col("has_roster") & ~F.col("has_report")
        review_columns = {
            "log_batch": F.lit(self._log.last_batch()),
            "requeue": is_first_report | (F.col("kept") > 0) | F.col("lost_file"),
            "done": ~has_new_rows & ~F.col("lost_file"),
        }
        comparison = day_metadata.join(previous, SITE_DAY_COLUMNS).join(
            added_counts, SITE_DAY_COLUMNS, "left"
        )
        return comparison.fillna(0, ["added_rows", "kept"]).withColumns(review_columns)

    def _finish_reviews(self, events: DataFrame | None = None) -> None:
        if not self.reviews.exists():
            return
        if pending_reviews := KeyScope.of(
            self.reviews.read().filter("NOT done"), ["log_batch", *SITE_DAY_COLUMNS]
        ):
            self._rebuild(
                pending_reviews.rows.select(*SITE_DAY_COLUMNS, "requeue"), events
            )
            self.reviews.replace(
                pending_reviews.rows.withColumn("done", F.lit(True)), pending_reviews
            )

    def _rebuild(self, days: DataFrame, events: DataFrame | None = None) -> None:
        """Rebuild the given days and requeue the messages of those flagged `requeue`.

        Pass `events` to avoid rereading the log. It must contain all rows for these days and may include others.
        """
        scope = KeyScope.of(with_report_metadata(days, self._settings), SITE_DAY)
        store = self._run.store
        roster = build_machine_roster(self._settings)
        if events is None:
            events = self._log.read_days(scope)
        rebuilt_days = store.rebuild(events, scope, roster, self._run.rules)
        requeue_days = KeyScope.of(rebuilt_days.filter("requeue"), SITE_DAY)
        store.queue_messages(requeue_days.rows, requeue_days, requeued=True)
