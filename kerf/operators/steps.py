"""Steps: intervals between consecutive events, classified as moving or stopped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.distributed.sequences import OrderedGroups
from kerf.functions.clock import elapsed_seconds
from kerf.functions.kinematics import axis_velocity, displacement, exceeds, state_name
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import COORDINATES


def pair_events(events: OrderedGroups) -> OrderedGroups:
    """Pair each event with the next to form numbered steps with displacement and velocity.

    A day's last step has no end. Raw positions are preserved in `x`, `y`, `next_x` and `next_y`.
    """
    paired = events.with_next("next", ["ts", "x", "y"]).with_position("step_no")
    return paired.transform(step_ends).transform(measure_travel)


def step_ends(paired: DataFrame) -> DataFrame:
    """Add each step's duration and its start and end timestamps and coordinates."""
    endpoint_cols = {
        "start_ts": F.col("ts"),
        "end_ts": F.col("next.ts"),
        "dt": elapsed_seconds("ts", "next.ts"),
        "x_start": F.col("x"),
        "y_start": F.col("y"),
        "x_end": F.col("next.x"),
        "y_end": F.col("next.y"),
        "next_x": F.col("next.x"),
        "next_y": F.col("next.y"),
    }
    return paired.withColumns(endpoint_cols).drop("next")


def measure_travel(rows: DataFrame) -> DataFrame:
    """Add displacement and velocity per axis to steps or runs."""
    with_displacement = rows.withColumns(
        {"dx": displacement("x_start", "x_end"), "dy": displacement("y_start", "y_end")}
    )
    return with_displacement.withColumns(
        {"x_vel": axis_velocity("dx", "dt"), "y_vel": axis_velocity("dy", "dt")}
    )


def is_gap(max_gap_s: float) -> Column:
    """Return whether a step lasts longer than `max_gap_s`. Machines log nothing while stopped."""
    return exceeds("dt", max_gap_s)


def is_jump(max_axis_speed: float) -> Column:
    """Return whether a step is too fast to be real motion, e.g. an operator's coordinate reset."""
    return exceeds("x_vel", max_axis_speed) | exceeds("y_vel", max_axis_speed)


def zero_coordinates(rows: DataFrame, condition: Column) -> DataFrame:
    """Set both endpoints of matching steps or runs to the origin, so their displacement is zero."""
    return rows.withColumns(
        {name: F.when(condition, 0.0).otherwise(F.col(name)) for name in COORDINATES}
    )


def mask_stopped_positions(rows: DataFrame) -> DataFrame:
    """Zero the coordinates of stopped steps or runs."""
    return zero_coordinates(rows, F.col("stopped"))


def classify_steps(steps: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flag gaps and jumps as `stopped`. A step without an end counts as moving."""
    is_stopped = is_gap(rules.max_gap_s) | is_jump(rules.max_axis_speed)
    return mask_stopped_positions(steps.withColumn("stopped", is_stopped))


def with_status(rows: DataFrame) -> DataFrame:
    """Add a `status` label to steps or runs, derived from the `stopped` flag."""
    return rows.withColumn("status", state_name("stopped"))


def build_motion_steps(
    events: OrderedGroups, rules: Rules = DEFAULT_RULES
) -> OrderedGroups:
    """Build one classified step per event, with its displacement and velocity."""
    return pair_events(events).transform(classify_steps, rules)


def assign_run_ids(steps: OrderedGroups) -> OrderedGroups:
    """Add a `run_id` shared by consecutive steps with the same `stopped` flag."""
    return steps.with_stretch_id("run_id", "stopped")
