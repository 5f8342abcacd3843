"""Approximate statistics from fixed-size sketches, built map-side before the shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.distributed.scope import KeyScope
from kerf.functions.clock import week_start
from kerf.functions.labels import is_named
from kerf.operators.cycles import is_closed_stop
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE, SITE_DAY
from kerf.sources.table import Table

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# KLL size for a rank error of about 0.4%.
STOP_SKETCH_SIZE = 800
# Log2 of the HyperLogLog register count, for a standard error of about 0.8%.
COVERAGE_SKETCH_LG_K = 14
# Number of counters in the frequent-items sketch; the count error is under 0.1% of the total.
MAX_TRACKED_PROGRAMS = 4096

STOP_SKETCH_SCHEMA = (
    "site_id bigint, report_date date, stops bigint, max_min double, sketch binary"
)


def approx_step_quantiles(steps: DataFrame) -> DataFrame:
    """Estimate quantiles of each machine's logging gaps and axis speeds, for validating thresholds."""
    has_velocity = (F.col("dt") > 0) & F.isnotnull("x_vel") & F.isnotnull("y_vel")
    axis_speed = F.when(has_velocity, F.greatest(F.abs("x_vel"), F.abs("y_vel")))
    measures = F.stack(F.lit(2), F.lit("gap_s"), "dt", F.lit("axis_speed"), axis_speed)
    quantiles = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        steps.select(*MACHINE, measures.alias("measure", "value"))
        .filter(F.isnotnull("value"))
        .groupBy(*MACHINE, "measure")
        .agg(
            F.count("*").alias("n"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
        )
    )


def approx_bed_coverage(events: DataFrame) -> DataFrame:
    """Estimate the number of distinct 1 mm grid cells each machine visited, per week and overall."""
    cell_hash = F.xxhash64(F.floor("x"), F.floor("y"))
    weekly = (
        events.filter(F.isnotnull("x") & F.isnotnull("y"))
        .groupBy(*MACHINE, week_start("report_date").alias("week_start"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(cell_hash, COVERAGE_SKETCH_LG_K).alias("sketch"),
        )
    )
    levels = _explode_rollup_levels("week_start", "week", "all")
    return (
        weekly.select(*MACHINE, levels, "events", "sketch")
        .groupBy(*MACHINE, "level", "week_start")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("spots"),
        )
    )


def approx_frequent_programs(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find programs that account for about 1% or more of a week's named-program events across the fleet.

    The threshold is 0.75%, so sketch error can never exclude a program with a true share of 1%.
    """
    min_share = 0.0075
    max_candidates = int(1 / min_share) + 1
    top_programs = F.call_function(
        "approx_top_k",
        F.col("program"),
        F.lit(max_candidates),
        F.lit(MAX_TRACKED_PROGRAMS),
    )
    return (
        events.filter(is_named("program", rules))
        .groupBy(week_start("report_date").alias("week_start"))
        .agg(F.count("*").alias("week_events"), top_programs.alias("top"))
        .select("week_start", "week_events", F.inline("top").alias("program", "events"))
        .filter(F.col("events") >= min_share * F.col("week_events"))
        .select("week_start", "program", "week_events", "events")
    )


class StopSketchStore:
    """Stores one KLL sketch of stop durations per site-day, mergeable over any longer period.

    Attributes:
        table: The table of daily sketches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, STOP_SKETCH_SCHEMA)

    def update(self, segments: DataFrame) -> None:
        """Write sketches for the site-days in `segments`, overwriting any existing ones."""
        stop_minutes = F.when(is_closed_stop(), F.col("duration_min"))
        summaries = segments.groupBy(*SITE_DAY).agg(
            F.count(stop_minutes).alias("stops"),
            F.max(stop_minutes).alias("max_min"),
            F.kll_sketch_agg_double(stop_minutes, STOP_SKETCH_SIZE).alias("sketch"),
        )
        scope = KeyScope.of(summaries, SITE_DAY)
        self.table.replace(scope.rows.filter(F.col("stops") > 0), scope)

    def weekly_quantiles(self) -> DataFrame:
        """Estimate the weekly median and 90th percentile stop duration, per site and for the fleet."""
        week = week_start("report_date").alias("week_start")
        levels = _explode_rollup_levels("site_id", "site", "fleet")
        merged_sketch = F.kll_merge_agg_double("sketch", STOP_SKETCH_SIZE)
        return (
            self.table.read()
            .select(levels, week, "stops", "max_min", "sketch")
            .groupBy("level", "week_start", "site_id")
            .agg(
                F.sum("stops").alias("stops"),
                F.max("max_min").alias("max_min"),
                F.kll_sketch_get_quantile_double(merged_sketch, F.lit(0.5)).alias(
                    "p50_min"
                ),
                F.kll_sketch_get_quantile_double(merged_sketch, F.lit(0.9)).alias(
                    "p90_min"
                ),
            )
        )


def _explode_rollup_levels(key: str, detail_level: str, total_level: str) -> Column:
    """Return a generator column that emits each row twice, labelled by `level`: with `key` and with null."""
    stacked = F.stack(
        F.lit(2), F.lit(detail_level), key, F.lit(total_level), F.lit(None)
    )
    return stacked.alias("level", key)
