"""Maintenance planning metrics: interruptions, axis travel and equipment effectiveness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf.analytics.programs import standard_cycle_times
from kerf.distributed.scratch import materialize
from kerf.distributed.skew import lookup_join
from kerf.functions.clock import week_start
from kerf.functions.numeric import exact_sum, safe_divide
from kerf.operators.cycles import is_closed_stop, production_cycles
from kerf.operators.steps import is_gap, is_jump
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE, MACHINE_DAY


def machine_reliability(segments: DataFrame, interruption_min: float = 5) -> DataFrame:
    """Summarize interruptions (stops of at least `interruption_min` minutes) per machine and week.

    `mean_between_min` is the running time per interruption, with shorter stops counted as running.
    `mean_resume_min` is the mean interruption duration. Both are null if there are no interruptions.
    """
    is_interruption = is_closed_stop() & (F.col("duration_min") >= interruption_min)
    minutes = F.col("duration_min")
    weekly = segments.groupBy(
        *MACHINE, week_start("report_date").alias("week_start")
    ).agg(
        F.count_if(is_interruption).alias("interruptions"),
        exact_sum(F.when(~is_interruption, minutes), 3).alias("running_min"),
        exact_sum(F.when(is_interruption, minutes), 3).alias("down_min"),
    )
    return weekly.withColumns(
        {
            "mean_between_min": safe_divide("running_min", "interruptions"),
            "mean_resume_min": safe_divide("down_min", "interruptions"),
        }
    )


def axis_odometer(steps: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute daily and cumulative travel along each axis per machine, in millimetres.

    Rails and belts wear with distance, so short positioning moves are included. Coordinate resets
    involve no motion and are excluded. Travel during a logging gap is indistinguishable from a reset,
    so it is also excluded and reported separately as `x_unlogged_mm` and `y_unlogged_mm`.
    """
    in_gap = is_gap(rules.max_gap_s)
    conditions = {"mm": ~in_gap & ~is_jump(rules.max_axis_speed), "unlogged_mm": in_gap}
    daily = steps.groupBy(*MACHINE_DAY).agg(
        *(
            exact_sum(F.when(condition, F.abs(f"d{axis}")), 3).alias(f"{axis}_{suffix}")
            for suffix, condition in conditions.items()
            for axis in "xy"
        )
    )
    running_window = Window.partitionBy(*MACHINE).orderBy("report_date")
    return daily.withColumns(
        {f"{axis}_total_mm": F.sum(f"{axis}_mm").over(running_window) for axis in "xy"}
    )


def machine_effectiveness(cycles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute overall equipment effectiveness (OEE) per machine-day, omitting quality, which is not logged.

    `availability` is the fraction of operating time spent moving. `performance` is the ratio of standard
    to actual time for production cycles; it can exceed 1 and is null if there are no such cycles.
    `effectiveness` is their product.
    """
    cycles = materialize(
        cycles.select(*MACHINE_DAY, "cycle_id", "program", "duration_min", "motion_min")
    )
    standards = standard_cycle_times(production_cycles(cycles, rules)).select(
        "program", "standard_min"
    )
    is_production = F.isnotnull("standard_min") & (F.col("motion_min") > 0)
    standard_min, actual_min = (
        F.sum(F.when(is_production, F.col(name)))
        for name in ("standard_min", "motion_min")
    )
    return (
        lookup_join(cycles, materialize(standards), ["program"], "left")
        .groupBy(*MACHINE_DAY)
        .agg(
            F.count_if(is_production).alias("production_cycles"),
            safe_divide(exact_sum("motion_min", 3), exact_sum("duration_min", 3)).alias(
                "availability"
            ),
            safe_divide(standard_min, actual_min).alias("performance"),
        )
        .withColumn("effectiveness", F.col("availability") * F.col("performance"))
    )
