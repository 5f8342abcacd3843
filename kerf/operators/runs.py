"""Runs and segments: consecutive same-status steps, before and after reclassifying spurious moves.

Two aggregation passes are needed because duration and net displacement can only be checked on a
complete run. Thresholds may be columns, so that one job can apply several rule sets.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.distributed.sequences import OrderedGroups, range_join
from kerf.functions.aggregates import first_non_null, last_non_null
from kerf.functions.clock import elapsed_seconds
from kerf.functions.columns import pushdown_barrier
from kerf.functions.kinematics import exceeds, is_stationary, signed_speed
from kerf.operators.steps import (
    assign_run_ids,
    mask_stopped_positions,
    measure_travel,
    zero_coordinates,
)
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import COORDINATES, NAMES, SPAN, TRAVEL

STRETCH_KEY = ("stretch", "stopped")

# Each coordinate has a companion column holding the position of its source row.
KNOWN_AT_COLUMNS = {f"{name}_at": name for name in COORDINATES}


class Measure(NamedTuple):
    """A per-step value and the aggregate function that rolls it up to a run or segment.

    The function is also applied to its own partial results, so it must behave like sum, min or max.
    """

    aggregate: Callable[[Column], Column]
    value: Column


def endpoint_aggregates(order_col: str) -> dict[str, Column]:
    """Return aggregates for the start and end times and coordinates of consecutive steps."""
    return {
        "start_ts": F.min("start_ts"),
        "end_ts": F.max("end_ts"),
        **{name: first_non_null(name, order_col) for name in ("x_start", "y_start")},
        **{name: last_non_null(name, order_col) for name in ("x_end", "y_end")},
    }


def collapse_runs(
    steps: OrderedGroups,
    rules: Rules = DEFAULT_RULES,
    measures: Mapping[str, Measure] | None = None,
) -> OrderedGroups:
    """Aggregate steps into one row per run, with its endpoints, `events` count and any `measures`."""
    measures = measures or {}
    measure_values = {name: measure.value for name, measure in measures.items()}
    enriched_steps = steps.with_columns(
        events=F.lit(1),
        is_last=F.isnull("end_ts"),
        **_non_null_positions("step_no"),
        **measure_values,
    )
    name_cols = _get_name_columns(steps)
    aggregates = _stretch_aggregates("step_no", measures)
    runs = enriched_steps.collapse_stretches(
        *STRETCH_KEY, "step_no", name_cols, aggregates
    )
    if name_cols:
        # Each run still has one row per program and operator, so weight rows by their step count.
        resolved = resolve_names(runs, "step_no", F.col("events"), rules.no_program)
        runs = resolved.collapse([*STRETCH_KEY, *name_cols], aggregates, ["step_no"])
    return runs.drop("stretch", *KNOWN_AT_COLUMNS)


def mask_short_runs(runs: DataFrame, min_run_s: Column | float) -> DataFrame:
    """Add each run's duration and zero the coordinates of runs too short to be a cut."""
    with_duration = runs.withColumn("dt", elapsed_seconds("start_ts", "end_ts"))
    return zero_coordinates(with_duration, F.col("dt") < min_run_s)


def zero_overspeed(runs: DataFrame, max_axis_speed: Column | float) -> DataFrame:
    """Zero out axis velocities above the limit, which occur when a missing position hides a jump."""
    return runs.withColumns(
        {
            name: F.when(exceeds(name, max_axis_speed), 0.0).otherwise(F.col(name))
            for name in ("x_vel", "y_vel")
        }
    )


def demote_still_runs(runs: DataFrame) -> DataFrame:
    """Add each run's signed velocity and reclassify stationary runs as stopped."""
    with_velocity = runs.withColumn(
        "vel", pushdown_barrier(signed_speed("x_vel", "y_vel"))
    )
    return with_velocity.withColumn("stopped", F.col("stopped") | is_stationary("vel"))


def rate_runs(
    runs: DataFrame, min_run_s: Column | float, max_axis_speed: Column | float
) -> DataFrame:
    """Compute each run's net velocity and reclassify its status accordingly."""
    return (
        runs.transform(mask_short_runs, min_run_s)
        .transform(measure_travel)
        .transform(zero_overspeed, max_axis_speed)
        .transform(demote_still_runs)
        .transform(mask_stopped_positions)
    )


def assign_segment_ids(classified_runs: OrderedGroups) -> OrderedGroups:
    """Add `segment_id` to runs classified by `rate_runs`."""
    return classified_runs.with_stretch_id("segment_id", "stopped")


def with_run_velocity(
    steps: OrderedGroups, rules: Rules = DEFAULT_RULES
) -> OrderedGroups:
    """Add the run-level `run_id`, `vel`, `segment_id`, `steps` and `first_step_no` to each step.

    For groups that fit in one task, window functions are cheaper than aggregating and joining back.
    For sliced groups the join is cheaper, because each window takes another pass over the steps.
    """
    classified = _run_velocity_in_place(steps.ordinary, rules)
    return (
        classified
        if steps.sliced is None
        else replace(classified, sliced=_run_velocity_by_join(steps.oversized, rules))
    )


def _run_velocity_by_join(steps: OrderedGroups, rules: Rules) -> DataFrame:
    runs = collapse_runs(steps.drop(*NAMES), rules)
    classified = runs.transform(
        rate_runs, rules.min_run_s, rules.max_axis_speed
    ).with_position("run_id")
    range_cols = (
        F.col("step_no").alias("first_step_no"),
        F.col("events").alias("steps"),
    )
    run_lookup = assign_segment_ids(classified).rows.select(
        *steps.keys, "run_id", "vel", "segment_id", *range_cols
    )
    return range_join(
        steps.sliced, run_lookup, steps.keys, "step_no", "first_step_no", "steps"
    )


def _run_velocity_in_place(steps: OrderedGroups, rules: Rules) -> OrderedGroups:
    backup_names = {
        name: f"own_{name}" for name in (*SPAN, *COORDINATES, *TRAVEL, "stopped")
    }
    run_aggregates = {
        "steps": F.count("*"),
        "first_step_no": F.min("step_no"),
        **endpoint_aggregates("step_no"),
    }
    classified = (
        assign_run_ids(steps)
        .with_columns(**{backup: F.col(name) for name, backup in backup_names.items()})
        .with_stretch_totals("run_id", run_aggregates)
        .transform(rate_runs, rules.min_run_s, rules.max_axis_speed)
    )
    original_names = {backup: name for name, backup in backup_names.items()}
    return assign_segment_ids(classified).transform(
        lambda df: df.drop(*backup_names).withColumnsRenamed(original_names)
    )


def merge_segments(
    runs: OrderedGroups,
    rules: Rules = DEFAULT_RULES,
    measures: Mapping[str, Measure] | None = None,
) -> OrderedGroups:
    """Merge classified runs, which must have a `run_id`, into one numbered row per segment.

    A segment's velocity is the mean of its runs' non-null velocities. Moving runs are never
    adjacent and stopped runs have velocity 0, so the maximum equals that mean.
    """
    measures = {"vel": Measure(F.max, F.col("vel")), **(measures or {})}
    name_cols = _get_name_columns(runs)
    keyed = runs.with_stretch_key(*STRETCH_KEY, "run_id")
    if name_cols:
        keyed = resolve_names(keyed, "run_id", F.lit(1), rules.no_program)
    return (
        keyed.with_columns(**_non_null_positions("run_id"))
        .collapse(
            [*STRETCH_KEY, *name_cols],
            _stretch_aggregates("run_id", measures),
            ["run_id"],
        )
        .drop(*STRETCH_KEY, *KNOWN_AT_COLUMNS)
        .with_position("segment_id")
    )


def resolve_names(
    groups: OrderedGroups, order_col: str, weight: Column, no_program: str
) -> OrderedGroups:
    """Assign the first non-null operator and a single program to all rows of a run or segment.

    The program comes from the first row, falling back to the weighted mode if that is `no_program`.
    The mode counts this placeholder, ignores nulls and breaks ties by the smallest name. Resolved
    names can be grouping keys, which matters because string aggregates prevent Spark's codegen.
    """
    candidates = {
        "first_program": F.min_by("program", order_col),
        "top_program": first_non_null("program", F.struct(-F.col("votes"), "program")),
        "user_name": first_non_null("user_name", order_col),
    }
    first_program = F.col("first_program")
    return (
        groups.with_totals([*STRETCH_KEY, "program"], {"votes": F.sum(weight)})
        .with_totals(STRETCH_KEY, candidates)
        .with_columns(
            program=F.when(first_program == no_program, F.col("top_program")).otherwise(
                first_program
            )
        )
    )


def run_program(no_program: str) -> Column:
    """Return an aggregate over a run's steps that selects the same program as `resolve_names`."""
    first_program = F.min_by("program", "step_no")
    return F.when(
        first_program == no_program, F.mode("program", deterministic=True)
    ).otherwise(first_program)


def _get_name_columns(groups: OrderedGroups) -> tuple[str, ...]:
    return NAMES if "program" in groups.whole.columns else ()


def _non_null_positions(order_col: str) -> dict[str, Column]:
    return {
        pos_col: F.when(F.isnotnull(name), F.col(order_col))
        for pos_col, name in KNOWN_AT_COLUMNS.items()
    }


def _stretch_aggregates(
    order_col: str, measures: Mapping[str, Measure]
) -> dict[str, Column]:
    """Return the aggregates for a run or segment. They can be reapplied to partial results."""
    aggregates = {
        order_col: F.min(order_col),
        "start_ts": F.min("start_ts"),
        "end_ts": F.max("end_ts"),
        "events": F.sum("events"),
        "is_last": F.bool_or("is_last"),
        **{name: measure.aggregate(F.col(name)) for name, measure in measures.items()},
    }
    for pos_col, name in KNOWN_AT_COLUMNS.items():
        value_agg, pos_agg = (
            (F.min_by, F.min) if name.endswith("start") else (F.max_by, F.max)
        )
        aggregates |= {name: value_agg(name, pos_col), pos_col: pos_agg(pos_col)}
    return aggregates
