"""Detect cuts whose toolpath deviates from the typical toolpath for their program.

A *cut* is a pass together with any passes that resume it after a pause.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize
from kerf.distributed.skew import LookupTable
from kerf.functions.kinematics import direction, norm
from kerf.functions.labels import is_named
from kerf.models.traces import (
    align_trace,
    compute_median_traces,
    trace_distance,
    path_to_trace,
)
from kerf.operators.runs import run_program
from kerf.operators.timeline import Timeline
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE_DAY

# Maps each size metric to its (too low, too high) findings. All metrics are independent of the
# part's position on the bed and of the direction of travel.
SIZE_FINDINGS = {
    "length_mm": ("cut_short", "overrun"),
    "breadth_mm": ("too_flat", "off_line"),
    "detour_mm": ("too_direct", "wandering"),
}
OTHER_SHAPE = "other_shape"

# Differences below the greater of these are within the precision of the log.
MIN_SPREAD_MM = 1.0
MIN_SPREAD_LENGTH_RATIO = 0.02

OUTLINE_POINTS = 128


def compute_pass_shapes(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the bounding box size, detour and trace for each cut of a named program.

    The detour is the travel in excess of the straight-line distance. A pass resumes the previous one
    if it has the same program and direction, and starts where that pass ended or ahead of it by at
    most the distance of a move too short to count as a run.
    """
    day_window = Window.partitionBy(*MACHINE_DAY).orderBy("segment_id")
    prev_pass = F.lag(F.struct("program", "direction", "start", "end")).over(day_window)
    gap = [F.col("start")[axis] - prev_pass.end[axis] for axis in "xy"]
    heading = [prev_pass.end[axis] - prev_pass.start[axis] for axis in "xy"]
    is_continuation = (
        (F.col("program") == prev_pass.program)
        & (F.col("direction") == prev_pass.direction)
        & (F.hypot(*gap) <= rules.min_run_s * rules.max_axis_speed)
        & (
            gap[0] * heading[0] + gap[1] * heading[1]
            >= -MIN_SPREAD_MM * F.hypot(*heading)
        )
    )
    cuts = (
        _build_pass_outlines(Timeline.of(log, rules))
        .withColumn("opens", ~is_continuation.eqNullSafe(True))
        .withColumn("cut", F.count_if("opens").over(day_window))
        .filter(is_named("program", rules))
        .groupBy(*MACHINE_DAY, "cut", "program")
        .agg(
            *(F.min(name).alias(name) for name in ("segment_id", "start_ts")),
            F.count("*").alias("passes"),
            (F.sum("mm") - F.hypot(F.sum("dx"), F.sum("dy"))).alias("detour_mm"),
            *(
                (F.max(f"{axis}_high") - F.min(f"{axis}_low")).alias(f"{axis}_mm")
                for axis in "xy"
            ),
            F.sort_array(F.flatten(F.collect_list("outline"))).alias("outline"),
        )
    )
    sizes = (F.greatest("x_mm", "y_mm"), F.least("x_mm", "y_mm"), F.col("detour_mm"))
    return cuts.select(
        *MACHINE_DAY,
        "segment_id",
        "start_ts",
        "program",
        "passes",
        *(
            F.round(size, 3).alias(name)
            for name, size in zip(SIZE_FINDINGS, sizes, strict=True)
        ),
        path_to_trace(F.col("outline.x"), F.col("outline.y")).alias("trace"),
    )


def score_toolpath_anomalies(
    shapes: DataFrame, threshold: float = 3.0, min_peers: int = 8
) -> DataFrame:
    """Score each cut by how many interquartile ranges its most extreme metric lies beyond the quartiles.

    The metrics are its sizes and `trace_mm`, its distance from the program's fleet-wide median trace.
    A cut scoring above `threshold` is `anomalous`, and `finding` gives the reason: cut_short suggests
    an aborted cut, off_line a slipping axis, and overrun or other_shape (a different trace of typical
    size) the wrong file. A program with fewer than `min_peers` cuts has no baseline yet, so its cuts
    get a null score.
    """
    shapes = materialize(shapes)
    cuts = _with_quartiles(shapes, *SIZE_FINDINGS)
    size_deviation = sum(
        F.abs(F.col(metric) - F.col(f"usual_{metric}")[1]) for metric in SIZE_FINDINGS
    )
    cuts = compute_median_traces(cuts, ["program"], size_deviation).join_to(
        cuts, "program"
    )
    cuts = cuts.withColumn("trace", align_trace("trace", "usual_trace"))
    cuts = cuts.withColumn(
        "trace_mm", F.round(trace_distance("trace", "usual_trace"), 3)
    )
    cuts = _with_quartiles(
        materialize(cuts.drop("trace", "usual_trace", "peers")), "trace_mm"
    )

    median_length = F.col("usual_length_mm")[1]
    min_spread = F.greatest(
        F.lit(MIN_SPREAD_MM), MIN_SPREAD_LENGTH_RATIO * median_length
    )
    findings = SIZE_FINDINGS | {"trace_mm": (None, OTHER_SHAPE)}
    metric_results = [
        _outlier_score(metric, *labels, min_spread)
        for metric, labels in findings.items()
    ]
    score = F.when(
        F.col("peers") >= min_peers,
        F.greatest(*(result.score for result in metric_results)),
    )
    is_anomalous = F.coalesce(score > threshold, F.lit(False))
    finding = F.coalesce(
        *(F.when(result.score > threshold, result.finding) for result in metric_results)
    )
    return cuts.select(
        *shapes.drop("trace").columns,
        "trace_mm",
        "peers",
        median_length.alias("usual_length_mm"),
        score.alias("score"),
        is_anomalous.alias("anomalous"),
        F.when(is_anomalous, finding).alias("finding"),
    )


def _build_pass_outlines(timeline: Timeline) -> DataFrame:
    """Compute each pass's endpoints, bounds, length and an `outline` of evenly spaced points.

    A pass is a single run, so it can be aggregated from its steps without another shuffle. Steps with
    zero or unknown distance contribute only to its start time and program.
    """
    has_distance = F.col("mm") > 0
    steps = timeline.ordered_pass_steps.with_columns(
        mm=F.coalesce(norm("dx", "dy"), F.lit(0.0))
    )
    steps = (
        steps.split_by("run_id")
        .with_running_sum("so_far", "mm")
        .with_totals([], {"total": F.sum("mm")})
    )
    step_no = F.col("step_no")
    cumulative_mm = F.col("so_far")
    start, end = (
        F.when(
            has_distance,
            F.struct(
                idx.alias("place"),
                *(F.col(f"{axis}_{side}").alias(axis) for axis in "xy"),
            ),
        )
        for idx, side in ((2 * step_no, "start"), (2 * step_no + 1, "end"))
    )
    start_bin, end_bin = (
        F.floor(F.try_divide(OUTLINE_POINTS * mm, "total"))
        for mm in (cumulative_mm - F.col("mm"), cumulative_mm)
    )
    passes = steps.rows.groupBy(*MACHINE_DAY, "segment_id").agg(
        F.min("start_ts").alias("start_ts"),
        run_program(timeline.rules.no_program).alias("program"),
        direction(F.max("vel")).alias("direction"),
        F.min(start).alias("start"),
        F.max(end).alias("end"),
        *(
            F.sum(F.when(has_distance, F.col(name))).alias(name)
            for name in ("mm", "dx", "dy")
        ),
        *(F.min(F.least(start[axis], end[axis])).alias(f"{axis}_low") for axis in "xy"),
        *(
            F.max(F.greatest(start[axis], end[axis])).alias(f"{axis}_high")
            for axis in "xy"
        ),
        F.collect_list(F.when(end_bin > start_bin, end)).alias("outline"),
    )
    return passes.filter(has_distance).withColumn(
        "outline", F.concat(F.array("start", "end"), "outline")
    )


def _with_quartiles(cuts: DataFrame, *metrics: str) -> DataFrame:
    """Add the per-program cut count (`peers`) and quartiles of each metric (`usual_<metric>`)."""
    quartiles = (
        F.percentile_approx(metric, [0.25, 0.5, 0.75]).alias(f"usual_{metric}")
        for metric in metrics
    )
    program_stats = cuts.groupBy("program").agg(F.count("*").alias("peers"), *quartiles)
    return LookupTable.of(program_stats).join_to(cuts, "program")


def _outlier_score(
    metric: str, low_label: str | None, high_label: str, min_spread: Column
) -> Column:
    value = F.col(metric)
    q1 = F.col(f"usual_{metric}")[0]
    q3 = F.col(f"usual_{metric}")[2]
    excess = F.greatest(value - q3, q1 - value if low_label else F.lit(0.0), F.lit(0.0))
    finding = F.when(value < q1, low_label).otherwise(high_label)
    return F.struct(
        (excess / F.greatest(q3 - q1, min_spread)).alias("score"),
        finding.alias("finding"),
    )
