"""Toolpath geometry metrics: path length, actual speed and bed usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize
from kerf.functions.clock import total_seconds
from kerf.functions.kinematics import norm
from kerf.functions.labels import is_named
from kerf.functions.numeric import safe_divide
from kerf.operators.runs import Measure
from kerf.operators.timeline import Timeline
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE, MACHINE_DAY

NOMINAL_FEED = 100.0


def has_full_positions() -> Column:
    """Return whether both endpoints of a step have non-null coordinates."""
    return F.isnotnull("dx") & F.isnotnull("dy")


def path_measures() -> dict[str, Measure]:
    """Build `Timeline` measures: count, length, duration and bounding box of steps with full positions."""
    has_positions = has_full_positions()
    measures = {
        "path_steps": Measure(F.sum, has_positions.cast("long")),
        "path_mm": Measure(F.sum, norm("dx", "dy")),
        "path_s": Measure(total_seconds, F.when(has_positions, F.col("dt"))),
    }
    for axis in "xy":
        endpoint_cols = (f"{axis}_start", f"{axis}_end")
        measures[f"{axis}_low"] = Measure(
            F.min, F.when(has_positions, F.least(*endpoint_cols))
        )
        measures[f"{axis}_high"] = Measure(
            F.max, F.when(has_positions, F.greatest(*endpoint_cols))
        )
    return measures


def cycle_geometry(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the path length, average speed and bounding box size of each cycle's passes."""
    passes = Timeline.of(log, rules, path_measures()).unnamed.passes.filter(
        F.col("path_steps") > 0
    )
    seconds = total_seconds("path_s")
    return passes.groupBy(*MACHINE_DAY, "cycle_id").agg(
        F.sum("path_steps").alias("steps"),
        F.sum("path_mm").alias("path_mm"),
        seconds.alias("path_s"),
        safe_divide(F.sum("path_mm"), seconds).alias("path_speed"),
        (F.max("x_high") - F.min("x_low")).alias("width_mm"),
        (F.max("y_high") - F.min("y_low")).alias("height_mm"),
    )


def feed_override_effect(timeline: Timeline) -> DataFrame:
    """Compute actual cutting speed per program and feed override, and its ratio to the speed at 100%."""
    is_valid = has_full_positions() & (F.col("dt") > 0) & F.isnotnull("feed_override")
    seconds = total_seconds("dt")
    speeds = materialize(
        timeline.pass_steps.filter(is_valid & is_named("program", timeline.rules))
        .groupBy("program", "feed_override")
        .agg(
            F.count("*").alias("steps"),
            seconds.alias("seconds"),
            safe_divide(F.sum(norm("dx", "dy")), seconds).alias("speed"),
        )
    )
    nominal = speeds.filter(F.col("feed_override") == NOMINAL_FEED)
    return (
        speeds.join(
            nominal.select("program", F.col("speed").alias("nominal")),
            "program",
            "left",
        )
        .withColumn("relative_speed", safe_divide("speed", "nominal"))
        .drop("nominal")
    )


def position_heatmap(
    steps: DataFrame, cell_mm: float = 100, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate events, active days and moving seconds per square grid cell of each machine's bed."""
    is_on_bed = (F.abs("x") <= rules.bed_limit_mm) & (F.abs("y") <= rules.bed_limit_mm)
    cell_cols = [
        F.floor(F.col(axis) / cell_mm).cast("int").alias(f"cell_{axis}")
        for axis in "xy"
    ]
    moving_s = total_seconds(F.when(~F.col("stopped"), F.col("dt")))
    by_day_and_cell = steps.filter(is_on_bed).groupBy(*MACHINE_DAY, *cell_cols)
    return (
        by_day_and_cell.agg(F.count("*").alias("events"), moving_s.alias("moving_s"))
        .groupBy(*MACHINE, "cell_x", "cell_y")
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("active_days"),
            total_seconds("moving_s").alias("moving_s"),
        )
    )
