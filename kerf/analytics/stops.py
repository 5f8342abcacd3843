"""Downtime analysis: longest stops and stop causes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf.functions.clock import total_seconds, week_start
from kerf.functions.numeric import safe_divide
from kerf.operators.cycles import is_closed_stop
from kerf.operators.runs import Measure
from kerf.operators.steps import is_gap
from kerf.operators.timeline import Timeline
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE


def longest_stops(segments: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` longest stops per site and week.

    Spark applies the rank limit within each task before the shuffle, so large sites do not cause skew.
    """
    rank_window = Window.partitionBy("site_id", "week_start").orderBy(
        F.desc("duration_min"), "start_ts", "machine", "segment_id"
    )
    stop_cols = [
        "machine",
        "start_ts",
        "end_ts",
        "duration_min",
        "program",
        "user_name",
    ]
    return (
        segments.filter(is_closed_stop())
        .withColumn("week_start", week_start("report_date"))
        .withColumn("stop_rank", F.row_number().over(rank_window))
        .filter(F.col("stop_rank") <= top_n)
        .select("site_id", "week_start", "stop_rank", *stop_cols)
    )


def stop_causes(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Break down each machine's stopped time by cause: gap, jump, short_move or no_net_motion."""
    in_gap = is_gap(rules.max_gap_s)
    measures = {"was_stopped": Measure(F.bool_or, F.col("stopped"))}
    for prefix, condition in (("gap", in_gap), ("other", ~in_gap)):
        dt = F.when(condition, F.col("dt"))
        measures[f"{prefix}_steps"] = Measure(F.sum, dt.isNotNull().cast("long"))
        measures[f"{prefix}_s"] = Measure(total_seconds, dt)

    other_cause = (
        F.when(F.col("was_stopped"), "jump")
        .when(F.col("dt") < rules.min_run_s, "short_move")
        .otherwise("no_net_motion")
    )
    unpivoted = F.stack(
        F.lit(2),
        F.lit("gap"),
        "gap_steps",
        "gap_s",
        other_cause,
        "other_steps",
        "other_s",
    )
    machine_seconds = F.sum("seconds").over(Window.partitionBy(*MACHINE))
    return (
        Timeline.of(log, rules, measures)
        .unnamed.rated_runs.filter("stopped")
        .select(*MACHINE, unpivoted.alias("cause", "steps", "seconds"))
        .filter(F.col("steps") > 0)
        .groupBy(*MACHINE, "cause")
        .agg(F.sum("steps").alias("steps"), total_seconds("seconds").alias("seconds"))
        .withColumn("share", safe_divide("seconds", machine_seconds))
    )
