"""Final machine-day totals, emitted once when a site's sync closes the day."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.distributed.execution import run_concurrently
from kerf.distributed.scope import KeyScope
from kerf.operators.events import filter_valid_events
from kerf.operators.lateness import mark_late_events, with_closing_date
from kerf.operators.timeline import Timeline
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE_DAY, MACHINE_DAY_FIELDS, MACHINE_LOG, TOTALS_FIELDS
from kerf.sources.table import SITE_BUCKET, Table
from kerf.streaming.base import Journal, StreamJob

CLOSED_DAYS_SCHEMA = (
    f"{MACHINE_DAY_FIELDS}, closed_on date, events bigint, {TOTALS_FIELDS}"
)
LATE_ROWS_SCHEMA = f"{MACHINE_LOG}, report_date date, closed_on date, batch_id bigint"


class ClosedDays(StreamJob):
    """Appends each machine-day's totals once and never updates them.

    The stream must be ordered by `synced_on`. A batch may end in the middle of a delivery, so a day
    is finalized only once a delivery after its closing one arrives, or by an explicit `close` call.
    Open machine-days are tracked in a separate table so that batches do not rescan finalized ones.

    Attributes:
        totals: The totals of finalized machine-days.
        late_rows: The rows that arrived after their day had closed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        marks: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, root)
        self.totals = Table(spark, f"{root}/totals", CLOSED_DAYS_SCHEMA)
        self.late_rows = Table(
            spark, f"{root}/late_rows", LATE_ROWS_SCHEMA, ("batch_id",)
        )
        self._open_days = Table(
            spark, f"{root}/open_days", MACHINE_DAY_FIELDS, (SITE_BUCKET,)
        )
        self._journal = Journal.at(spark, f"{root}/journal")
        self._marks = marks
        self._rules = rules

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = mark_late_events(batch_df, self._marks)
        on_time_df = filter_valid_events(flagged_df.filter(~F.col("late")), self._rules)
        affected_scope = KeyScope.touched_by(on_time_df, MACHINE_DAY)
        latest_sync, *_ = run_concurrently(
            self.spark,
            [
                batch_df.agg(F.max("synced_on").alias("synced_on")).first,
                partial(
                    self.late_rows.write_batch, flagged_df.filter("late"), batch_id
                ),
                partial(self._journal.record, on_time_df, batch_id, affected_scope),
                partial(self._open_days.append_new, affected_scope.rows, MACHINE_DAY),
            ],
        )
        if latest_sync["synced_on"] is not None:
            self.close(before=latest_sync["synced_on"])

    def close(self, before: datetime.date | None = None) -> None:
        """Finalize the days that closed before the given date, or all closed days if it is omitted.

        Omit the date only after every delivery with a sync mark has been read.
        """
        key_cols = list(MACHINE_DAY)
        pending_df = with_closing_date(self._open_days.read(), self._marks)
        is_closed = (
            F.isnotnull("closed_on") if before is None else F.col("closed_on") < before
        )
        if closed_scope := KeyScope.of(pending_df.filter(is_closed), key_cols):
            totals_df = Timeline.of(
                self._journal.read_inside(closed_scope), self._rules
            ).totals
            self.totals.append_new(
                totals_df.join(closed_scope.rows, key_cols), key_cols
            )
            self._open_days.replace(
                closed_scope.rows.filter(F.lit(False)), closed_scope
            )
