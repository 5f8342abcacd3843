"""Cutting cycle detection and aggregation by machine, cycle and program.

A cycle is travel in one direction, including the stops during and after it. Every cycle except a
day's first starts with a pass of at least `min_run_s`, so the number of passes and cycles per day
is bounded regardless of event volume: about 8,640 under the default rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf import wording
from kerf.distributed.sequences import OrderedGroups
from kerf.functions.aggregates import first_non_null
from kerf.functions.clock import duration_minutes, minutes_to_hours
from kerf.functions.kinematics import direction, is_stationary, state_name
from kerf.functions.labels import is_named, program_label
from kerf.functions.numeric import exact_sum, round_display, round_scaled
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import HOURS, MACHINE_DAY, MINUTES, MOVING, STOPPED


def flag_direction_reversals(segments: OrderedGroups, lag: int) -> OrderedGroups:
    """Flag segments whose direction is opposite to that of the segment `lag` rows earlier."""
    is_reversal = (direction("vel") * direction("earlier_vel")).eqNullSafe(-1)
    lagged = segments.with_previous("earlier_vel", "vel", lag)
    return lagged.with_columns(direction=direction("vel"), dir_change=is_reversal)


def assign_cycles(
    segments: OrderedGroups, rules: Rules = DEFAULT_RULES
) -> OrderedGroups:
    """Add a zero-based `cycle_id`, `duration_min` and `state` to each segment.

    The state depends only on velocity, and a null velocity counts as moving.
    """
    return (
        flag_direction_reversals(segments, rules.reversal_lag)
        .with_running_count("cycle_id", "dir_change")
        .with_columns(
            duration_min=duration_minutes("start_ts", "end_ts"),
            state=state_name(is_stationary("vel")),
        )
    )


def minutes_in_state(state: str) -> Column:
    """Return an aggregate that sums the minutes of segments in the given state."""
    return exact_sum(F.when(F.col("state") == state, F.col("duration_min")), 3)


def machine_totals(segments: DataFrame, keys: Sequence[str] = MACHINE_DAY) -> DataFrame:
    """Compute operating, moving and stopped time, counts and the event time range per machine-day."""
    totals = segments.groupBy(*keys).agg(
        round_scaled(exact_sum("duration_min", 3), 2).alias("operation_min"),
        round_scaled(minutes_in_state(MOVING), 2).alias("motion_min"),
        round_scaled(minutes_in_state(STOPPED), 2).alias("stopped_min"),
        (F.max("cycle_id") + 1).alias("cycles"),
        F.count("*").alias("segments"),
        F.sum("events").alias("events"),
        F.min("start_ts").alias("first_ts"),
        F.max(F.coalesce("end_ts", "start_ts")).alias("last_ts"),
    )
    return totals.withColumns(
        {
            hours: minutes_to_hours(minutes)
            for minutes, hours in zip(MINUTES, HOURS, strict=True)
        }
    )


def totals_aggregates() -> list[Column]:
    """Return aggregates that sum the reported minutes and cycles of machine totals, defaulting to 0."""
    minute_sums = [exact_sum(name, 2).alias(name) for name in MINUTES]
    return [*minute_sums, F.coalesce(F.sum("cycles"), F.lit(0)).alias("cycles")]


def cycle_summary(segments: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate segments by cycle: durations, first non-null program and any extra aggregates."""
    return segments.groupBy(*MACHINE_DAY, "cycle_id").agg(
        F.count("*").alias("segments"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        exact_sum("duration_min", 3).alias("duration_min"),
        minutes_in_state(MOVING).alias("motion_min"),
        minutes_in_state(STOPPED).alias("stopped_min"),
        first_non_null("program", "segment_id").alias("program"),
        *extra_aggregates,
    )


def production_cycles(cycles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the cycles in which the head moved under a named program."""
    return cycles.filter(is_named("program", rules) & (F.col("motion_min") > 0))


def is_closed_stop() -> Column:
    """Return whether a segment is a stop with a non-null end time."""
    return (F.col("state") == STOPPED) & F.isnotnull("end_ts")


def program_summary(cycles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the cycle count and mean durations in minutes per machine-day and program.

    Programs are grouped by their raw name, so two rows can share a label.
    """
    means = [
        round_display(exact_sum(name, 3) / F.count("*")).alias(f"avg_{name}")
        for name in ("duration_min", "motion_min", "stopped_min")
    ]
    label = program_label("program", wording.NO_PROGRAM_IN_SUMMARY, rules)
    return (
        cycles.filter(F.isnotnull("program"))
        .groupBy(*MACHINE_DAY, "program")
        .agg(label.alias("label"), F.count("*").alias("cycles"), *means)
    )
