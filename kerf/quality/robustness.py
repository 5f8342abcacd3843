"""Sensitivity of the reported metrics to data quality issues and threshold settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.distributed.sequences import OrderedGroups
from kerf.functions.columns import pushdown_barrier
from kerf.functions.kinematics import exceeds
from kerf.operators.cycles import assign_cycles, machine_totals, totals_aggregates
from kerf.operators.events import (
    filter_valid_events,
    order_events,
    with_deduplicated_variant,
)
from kerf.operators.runs import (
    collapse_runs,
    merge_segments,
    rate_runs,
    endpoint_aggregates,
)
from kerf.operators.steps import (
    is_gap,
    is_jump,
    mask_stopped_positions,
    build_motion_steps,
    pair_events,
)
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE_DAY, NAMES

THRESHOLDS = ("max_gap_s", "max_axis_speed", "min_run_s")

# The default thresholds, followed by a lower and a higher value for each, varied one at a time.
THRESHOLD_TRIALS = (
    (3, 50, 10),
    (2, 50, 10),
    (5, 50, 10),
    (3, 30, 10),
    (3, 100, 10),
    (3, 50, 5),
    (3, 50, 20),
)


def coordinate_resets(steps: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find steps that exceed the maximum axis speed, with their raw positions and the affected axis."""
    x_too_fast, y_too_fast = (
        exceeds(name, rules.max_axis_speed) for name in ("x_vel", "y_vel")
    )
    axis = (
        F.when(x_too_fast & y_too_fast, "both")
        .when(x_too_fast, "x")
        .when(y_too_fast, "y")
    )
    jumps = steps.withColumn("axis", pushdown_barrier(axis)).filter(F.isnotnull("axis"))
    return jumps.select(
        *MACHINE_DAY,
        "step_no",
        "start_ts",
        "dt",
        "program",
        "user_name",
        F.col("x").alias("from_x"),
        F.col("y").alias("from_y"),
        F.col("next_x").alias("to_x"),
        F.col("next_y").alias("to_y"),
        "axis",
        (F.col("next_x").eqNullSafe(0.0) & F.col("next_y").eqNullSafe(0.0)).alias(
            "to_origin"
        ),
    )


def repeated_rows_impact(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare metrics before and after deduplication for each machine-day with duplicate events.

    A duplicate creates a zero-length step with undefined velocity, which can split a stop and
    hide a reversal.
    """
    events = with_deduplicated_variant(
        order_events(filter_valid_events(log, rules))
    ).drop(*NAMES)
    metric_cols = ["segments", "motion_min", "cycles"]
    pivot_aggs = (
        F.max(F.when(F.col("clean") == is_deduplicated, F.col(name))).alias(
            prefix + name
        )
        for prefix, is_deduplicated in (("", False), ("clean_", True))
        for name in [*metric_cols, "events"]
    )
    return (
        _totals(
            build_motion_steps(events, rules),
            rules.min_run_s,
            rules.max_axis_speed,
            rules,
        )
        .groupBy(*MACHINE_DAY)
        .agg(*pivot_aggs)
        .withColumn("repeats", F.col("events") - F.col("clean_events"))
        .filter(F.col("repeats") > 0)
        .select(
            *MACHINE_DAY,
            "repeats",
            *metric_cols,
            *(f"clean_{name}" for name in metric_cols),
        )
    )


def threshold_sensitivity(
    log: DataFrame,
    trials: Sequence[tuple[float, float, float]] = THRESHOLD_TRIALS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each site's metrics under several sets of `THRESHOLDS`, shuffling the log only once.

    Consecutive steps that share a classification in every trial are merged first, so only the
    merged rows are exploded per trial.
    """
    trials = list(dict.fromkeys(trials))
    stop_flags = F.array(
        *(is_gap(max_gap) | is_jump(max_speed) for max_gap, max_speed, _ in trials)
    )
    merged_steps = (
        pair_events(order_events(filter_valid_events(log, rules).drop(*NAMES)))
        .with_columns(verdicts=stop_flags)
        .with_stretch_id("piece", "verdicts")
        .collapse(
            ["piece", "verdicts"], endpoint_aggregates("step_no"), order=["piece"]
        )
    )
    thresholds = {
        name: F.get(F.lit(list(values)), "trial")
        for name, values in zip(THRESHOLDS, zip(*trials, strict=True), strict=True)
    }
    exploded_flags = F.posexplode("verdicts").alias("trial", "stopped")
    steps = (
        merged_steps.transform(
            lambda df: df.select("*", exploded_flags, F.col("piece").alias("step_no"))
        )
        .transform(mask_stopped_positions)
        .split_by("trial")
    )
    return (
        _totals(steps, thresholds["min_run_s"], thresholds["max_axis_speed"], rules)
        .groupBy("trial", "site_id")
        .agg(F.sum("segments").alias("segments"), *totals_aggregates())
        .withColumns(thresholds)
        .select(
            *THRESHOLDS, "site_id", "segments", "motion_min", "stopped_min", "cycles"
        )
    )


def _totals(
    steps: OrderedGroups,
    min_run_s: Column | float,
    max_axis_speed: Column | float,
    rules: Rules,
) -> DataFrame:
    """Compute headline metrics for each group of classified steps."""
    runs = (
        collapse_runs(steps, rules)
        .transform(rate_runs, min_run_s, max_axis_speed)
        .with_position("run_id")
    )
    segments = assign_cycles(merge_segments(runs, rules), rules)
    return machine_totals(segments.rows, segments.keys)
