"""Persisted steps, segments and totals, with backfill and restatement for late-arriving events."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.distributed.execution import run_concurrently
from kerf.distributed.scope import KeyScope
from kerf.operators.cycles import machine_totals
from kerf.operators.events import (
    filter_machine,
    filter_report_date,
    filter_valid_events,
    restrict_to_days,
)
from kerf.operators.lateness import find_late_machine_days
from kerf.operators.report import build_report_timeline
from kerf.operators.timeline import Timeline
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import (
    MACHINE_DAY,
    MACHINE_DAY_FIELDS,
    MINUTES,
    SEGMENTS,
    SITE_DAY,
    STEPS,
    TOTALS_FIELDS,
)
from kerf.sources.table import Table


class ActivityStore:
    """The intermediate analysis tables, stored by day, for downstream use beyond the report.

    Args:
        keep_steps: Whether to also persist the steps table, which has one row per event.

    Attributes:
        steps: Classified steps.
        segments: Segments with their cycles.
        totals: Summary metrics for each machine-day.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Rules = DEFAULT_RULES,
        keep_steps: bool = True,
    ) -> None:
        self.spark = spark
        self.rules = rules
        self._keep_steps = keep_steps
        self.steps = Table(spark, f"{root}/steps", STEPS)
        self.segments = Table(spark, f"{root}/segments", SEGMENTS)
        self.totals = Table(
            spark, f"{root}/machine_totals", f"{MACHINE_DAY_FIELDS}, {TOTALS_FIELDS}"
        )

    def backfill(
        self,
        log_df: DataFrame,
        days_df: DataFrame,
        roster_df: DataFrame,
        day: datetime.date | None = None,
        machine: str | None = None,
    ) -> None:
        """Backfill the tables for the roster's machines on the given site-days, in one query plan.

        `day` and `machine` filter the run, and only the recomputed data is overwritten.
        """
        days_df = days_df.select(*SITE_DAY)
        keys = SITE_DAY
        if day is not None:
            days_df = filter_report_date(days_df, day)
        if machine is not None:
            days_df = days_df.withColumn("machine", F.lit(machine))
            keys = MACHINE_DAY
            log_df = filter_machine(log_df, machine)
        scope = KeyScope.of(days_df, keys)
        self._replace(
            build_report_timeline(log_df, scope, roster_df, self.rules), scope
        )

    def refresh(self, log_df: DataFrame, scope: KeyScope) -> None:
        """Recompute the site-days or machine-days in `scope`, regardless of the roster."""
        self._replace(Timeline.of(restrict_to_days(log_df, scope), self.rules), scope)

    def restate_late_days(
        self,
        log_df: DataFrame,
        watermarks_df: DataFrame,
        since: datetime.date | None = None,
    ) -> DataFrame:
        """Refresh only the machine-days that received events after their day had closed.

        With `since`, only events synced on or after that date are checked for lateness. Returns all
        stored totals with the `action` taken (kept, inserted or updated) and their values from before
        the refresh in `previous_motion_min` and `previous_cycles`.
        """
        keys = list(MACHINE_DAY)
        previous_df = self.totals.read().select(
            *keys,
            F.col("motion_min").alias("previous_motion_min"),
            F.col("cycles").alias("previous_cycles"),
        )
        recent_df = (
            log_df if since is None else log_df.filter(F.col("synced_on") >= since)
        )
        late_days_df = find_late_machine_days(
            filter_valid_events(recent_df, self.rules), watermarks_df
        ).select(*keys)
        action = F.when(F.isnull("previous_cycles"), "inserted").otherwise("updated")
        scope = KeyScope.of(
            late_days_df.join(previous_df, keys, "left").withColumn("action", action),
            keys,
        )
        self.refresh(log_df, scope)

        is_unchanged = F.isnull("action")
        previous_columns = {
            f"previous_{name}": F.when(is_unchanged, F.col(name)).otherwise(
                F.col(f"previous_{name}")
            )
            for name in ("motion_min", "cycles")
        }
        totals_df = self.totals.read().join(scope.rows, keys, "left")
        result_df = totals_df.withColumns(previous_columns).fillna({"action": "kept"})
        return result_df.select(*keys, "action", *MINUTES, "cycles", *previous_columns)

    def _replace(self, timeline: Timeline, scope: KeyScope) -> None:
        self.segments.replace(timeline.segments, scope)
        segments_df = self.segments.read_inside(scope)
        writes = [partial(self.totals.replace, machine_totals(segments_df), scope)]
        if self._keep_steps:
            sizes_df = segments_df.select(*SITE_DAY, F.col("events").alias("_rows"))
            writes.append(partial(self.steps.replace, timeline.steps, scope, sizes_df))
        run_concurrently(self.spark, writes)
