"""Daily report sections, display text and line ordering."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf import wording
from kerf.distributed.scope import KeyScope
from kerf.distributed.scratch import materialize, materialize_with_metrics
from kerf.distributed.sequences import OrderedGroups
from kerf.distributed.skew import (
    GroupSizes,
    LookupTable,
    fits_broadcast,
    max_group_rows,
)
from kerf.functions.labels import (
    chart_name,
    clock_label,
    date_label,
    program_label,
    summary_text,
)
from kerf.functions.numeric import round_display
from kerf.operators.cycles import cycle_summary, machine_totals, program_summary
from kerf.operators.events import is_service_user, restrict_to_days, restrict_to_roster
from kerf.operators.schedule import deduplicate_roster
from kerf.operators.timeline import Timeline
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import COORDINATES, MACHINE, MACHINE_DAY, SITE_DAY


@dataclass(frozen=True)
class Report:
    """Report data for multiple sites and days, with one DataFrame per section."""

    totals: DataFrame
    programs: DataFrame
    detail: DataFrame
    positions: DataFrame
    turning_points: DataFrame
    velocity: DataFrame


def build_report_timeline(
    log: DataFrame, days: KeyScope, roster: DataFrame, rules: Rules = DEFAULT_RULES
) -> Timeline:
    """Build the timeline for roster machines on the given days in a single query plan."""
    return Timeline.of(restrict_to_roster(restrict_to_days(log, days), roster), rules)


def prepare_report_inputs(
    log: DataFrame, days: KeyScope, roster: DataFrame, rules: Rules = DEFAULT_RULES
) -> tuple[Timeline, DataFrame]:
    """Return the results of `build_report_timeline` and `mark_logged_days` using one shared count.

    The row count per machine-day reads only key columns. It determines which days have events,
    which machine-days to analyse, how many tasks they need and whether any is oversized, so the
    analysis is the only other scan of the log.
    """
    counts = restrict_to_days(log, days).groupBy(*MACHINE_DAY).count()
    roster_event_count = F.when(F.isnotnull("position"), F.col("count"))
    metric_exprs = {
        "largest": F.max(roster_event_count),
        "count": F.sum(roster_event_count),
        "small": fits_broadcast(log.sparkSession, MACHINE_DAY),
    }
    counts, metrics = materialize_with_metrics(
        counts.join(deduplicate_roster(roster), list(MACHINE), "left"), metric_exprs
    )
    roster_scope = replace(
        days,
        rows=counts.filter(F.isnotnull("position")),
        keys=MACHINE_DAY,
        small=metrics["small"],
    )
    size_bounds = {name: metrics[name] or 0 for name in ("largest", "count")}
    timeline = Timeline.of(restrict_to_days(log, roster_scope), rules)
    if size_bounds["largest"] <= max_group_rows(log.sparkSession):
        group_counts = roster_scope.rows.select(
            *MACHINE_DAY, F.col("count").alias("_rows")
        )
        timeline = replace(
            timeline, sizes=GroupSizes(MACHINE_DAY, group_counts, **size_bounds)
        )
    return timeline, _with_has_events(days, counts)


def build_daily_report(
    timeline: Timeline, days: DataFrame, roster: DataFrame
) -> Report:
    """Build all report sections. Segments are materialized once and reused by five sections.

    `days` contains site-days as returned by `mark_logged_days`.
    """
    segments = materialize(timeline.segments.drop(*COORDINATES))
    return Report(
        totals=build_fleet_report(machine_totals(segments), days, roster),
        programs=program_summary(cycle_summary(segments), timeline.rules),
        detail=build_cycle_detail(segments, timeline.rules),
        positions=build_position_series(timeline),
        turning_points=turning_points(segments),
        velocity=velocity_steps(segments),
    )


def mark_logged_days(log: DataFrame, days: KeyScope) -> DataFrame:
    """Add `has_events` to site-days. Rows from service accounts and unknown machines also count."""
    return _with_has_events(days, restrict_to_days(log, days))


def idle_days(log: DataFrame, days: KeyScope) -> DataFrame:
    """Return the site-days with no logged events."""
    return mark_logged_days(log, days).filter(~F.col("has_events"))


def idle_machines(
    log: DataFrame, days: KeyScope, roster: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return roster machines with no non-service events on days when their site logged events."""
    counts = materialize(
        restrict_to_days(log, days)
        .groupBy(*MACHINE_DAY)
        .agg(
            F.count("*").alias("all_rows"),
            F.count_if(is_service_user(rules)).alias("service_rows"),
        )
    )
    expected_machine_days = (
        counts.select(*SITE_DAY).distinct().join(deduplicate_roster(roster), "site_id")
    )
    return (
        expected_machine_days.join(counts, list(MACHINE_DAY), "left")
        .fillna({"all_rows": 0, "service_rows": 0})
        .filter(F.col("all_rows") == F.col("service_rows"))
        .select(*MACHINE_DAY, "position", "service_rows")
    )


def build_fleet_report(
    totals: DataFrame, days: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return machine totals per roster entry and logged day, with nulls for idle machines."""
    roster_days = days.filter("has_events").join(roster, "site_id")
    joined = roster_days.join(totals, list(MACHINE_DAY), "left")
    return joined.withColumn("has_activity", F.isnotnull("cycles"))


def with_report_headlines(fleet_report: DataFrame) -> DataFrame:
    """Add display text columns to the output of `build_fleet_report`."""
    has_activity = F.col("has_activity")
    return fleet_report.withColumns(
        {
            "summary": F.when(has_activity, summary_text()).otherwise(
                wording.IDLE_MACHINE_MESSAGE
            ),
            "chart_name": F.when(has_activity, chart_name("machine", "report_date")),
            "date_label": date_label("report_date"),
            "generated_label": date_label("generated_on"),
        }
    )


def build_cycle_detail(segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Format segments for the detail table. An open segment has no end time or duration."""
    return segments.select(
        *MACHINE_DAY,
        "segment_id",
        (F.col("cycle_id") + 1).alias("cycle_no"),
        clock_label("start_ts").alias("start_hm"),
        clock_label("end_ts").alias("end_hm"),
        round_display("duration_min").alias("duration_min"),
        "state",
        "user_name",
        program_label("program", wording.NO_PROGRAM_IN_DETAIL, rules).alias("label"),
    )


def build_position_series(timeline: Timeline) -> DataFrame:
    """Return the time series of raw positions for the chart."""
    return timeline.positions.select(*MACHINE_DAY, "step_no", "seq", "ts", "x", "y")


def turning_points(segments: DataFrame) -> DataFrame:
    """Return the head's direction reversals, used as cycle markers on the chart."""
    reversals = segments.filter("dir_change")
    return reversals.select(
        *MACHINE_DAY, "segment_id", "start_ts", "cycle_id", "direction"
    )


def velocity_steps(segments: DataFrame) -> DataFrame:
    """Build the chart's velocity step series. Each value is valid until the next segment starts.

    Segments are contiguous, so `valid_to` is the segment's end time and needs no window function.
    """
    valid_to = F.when(~F.col("is_last"), F.col("end_ts")).alias("valid_to")
    return segments.select(*MACHINE_DAY, "segment_id", "start_ts", valid_to, "vel")


def number_programs(programs: DataFrame) -> DataFrame:
    """Add `program_no`, the row number per machine-day. The cycle count bounds the window size."""
    window = Window.partitionBy(*MACHINE_DAY).orderBy("program")
    return programs.withColumn("program_no", F.row_number().over(window))


def build_report_outline(report: Report) -> DataFrame:
    """Return the totals section with each machine's table row counts: `programs` and `segments`."""
    program_counts = report.programs.groupBy(*MACHINE_DAY).agg(
        F.count("*").alias("programs")
    )
    joined = report.totals.join(program_counts, list(MACHINE_DAY), "left")
    return joined.fillna({"programs": 0, "segments": 0})


def report_order(report: Report) -> DataFrame:
    """Number each site's report lines, ordered by day, roster position and section.

    Only the outline needs a running sum. Each line number is the machine's first line plus an
    offset within that machine's tables, which avoids sorting all of a site's lines.
    """
    outline = build_report_outline(report).select(
        *MACHINE_DAY,
        "position",
        "programs",
        (F.col("programs") + F.col("segments") + 1).alias("lines"),
    )
    line_ranges = LookupTable.of(
        OrderedGroups.of(materialize(outline), ["site_id"], ["report_date", "position"])
        .with_running_sum("last_line", "lines")
        .rows.withColumn("first_line", F.col("last_line") - F.col("lines") + 1)
    )
    programs = number_programs(report.programs).select(
        *MACHINE_DAY, F.lit("programs").alias("section"), "program", "program_no"
    )
    detail = report.detail.select(
        *MACHINE_DAY, F.lit("detail").alias("section"), "segment_id"
    )
    table_rows = programs.unionByName(detail, allowMissingColumns=True)
    lines = line_ranges.join_to(table_rows, *MACHINE_DAY).unionByName(
        line_ranges.rows.withColumn("section", F.lit("totals")),
        allowMissingColumns=True,
    )
    offset = F.coalesce("program_no", F.col("programs") + F.col("segment_id"), F.lit(0))
    line_no = (F.col("first_line") + offset).alias("line_no")
    return lines.select(
        "site_id",
        line_no,
        "report_date",
        "position",
        "machine",
        "section",
        "program",
        "segment_id",
    )


def _with_has_events(days: KeyScope, events: DataFrame) -> DataFrame:
    logged_days = events.groupBy(*SITE_DAY).agg(F.lit(True).alias("has_events"))
    return days.rows.join(logged_days, list(SITE_DAY), "left").fillna(
        {"has_events": False}
    )
