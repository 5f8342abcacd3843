"""Downsampling of position time series for charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.analytics.polyline import POINT, simplify_distributed, simplify_local
from kerf.distributed.sequences import OrderedGroups
from kerf.functions.aggregates import first_non_null, last_non_null
from kerf.functions.clock import floor_time
from kerf.operators.events import arrival_order_columns, order_events
from kerf.schema import MACHINE, MACHINE_DAY


def chart_minute_series(events: DataFrame) -> DataFrame:
    """Return the first, last, minimum and maximum position on each axis per machine and clock minute."""
    sort_key = F.struct("ts", *arrival_order_columns(events))
    position_aggs = [
        aggregate.alias(f"{axis}_{name}")
        for axis in "xy"
        for name, aggregate in (
            ("first", first_non_null(axis, sort_key)),
            ("last", last_non_null(axis, sort_key)),
            ("min", F.min(axis)),
            ("max", F.max(axis)),
        )
    ]
    by_minute = events.groupBy(*MACHINE, floor_time("ts", 1).alias("minute_ts"))
    return by_minute.agg(F.count("*").alias("events"), *position_aggs)


def sample_chart_points(
    events: DataFrame, points: int = 100, seed: int = 0
) -> DataFrame:
    """Split each machine-day into at most `points` equal strata and sample one event from each.

    `weight` is the stratum size. Sampling is hash-based, so it is independent of input order.
    """
    ordered = order_events(events).with_position("step_no")
    numbered = ordered.with_totals([], {"size": F.count("*")}).rows
    scaled_index = (F.col("step_no") - 1) * F.least("size", F.lit(points))
    stratum = (
        F.call_function("div", scaled_index, F.col("size")).cast("int").alias("stratum")
    )
    sample_hash = F.xxhash64(F.lit(seed), *arrival_order_columns(events))
    sample_aggs = [
        F.min_by(name, "lot").alias(name) for name in ("seq", "ts", "x", "y")
    ]
    by_stratum = numbered.withColumn("lot", sample_hash).groupBy(*MACHINE_DAY, stratum)
    return by_stratum.agg(F.count("*").alias("weight"), *sample_aggs)


def simplify_toolpaths(
    pass_steps: OrderedGroups, tolerance_mm: float = 1.0
) -> DataFrame:
    """Simplify each pass's toolpath to within `tolerance_mm`. Supports passes of any length."""
    keys = [*MACHINE_DAY, "run_id", "segment_id"]
    simplified = simplify_local(
        _extract_pass_points(pass_steps.whole, keys), keys, tolerance_mm
    )
    if pass_steps.sliced is not None:
        skewed_points = _extract_pass_points(pass_steps.sliced, keys)
        simplified = simplified.union(
            simplify_distributed(skewed_points, keys, tolerance_mm)
        )
    return simplified.drop("run_id")


def _extract_pass_points(steps: DataFrame, keys: list[str]) -> DataFrame:
    """Return each step's start point and each pass's end point, dropping those with null coordinates."""
    end_point = F.struct(
        (F.col("step_no") + 1).alias("step_no"),
        F.col("end_ts").alias("ts"),
        F.col("next_x").alias("x"),
        F.col("next_y").alias("y"),
    )
    is_last = F.col("step_no") - F.col("first_step_no") == F.col("steps") - 1
    points = steps.select(
        *keys, F.inline(F.array(F.struct(*POINT), F.when(is_last, end_point)))
    )
    return points.filter(F.isnotnull("x") & F.isnotnull("y"))
