"""Fleet-wide analytics queries for utilization, stops, programs, operators and geometry."""

from pyspark.sql import DataFrame, SparkSession

from kerf.analytics import (
    charts,
    geometry,
    maintenance,
    programs,
    sketches,
    stops,
    utilization,
    workforce,
)
from kerf.analytics.sessions import SESSION, session_timeline
from kerf.distributed.scratch import create_scratch_folder
from kerf.operators.events import filter_valid_events
from kerf.operators.schedule import build_machine_roster
from kerf.plans.activity import load_timeline
from kerf.schema import MINUTES
from kerf.sources.inputs import Inputs


def fleet_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up weekly operating time and utilization at machine, site and fleet level."""
    return utilization.fleet_rollup(load_timeline(spark, folder).totals)


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate moving and stopped seconds per machine and clock hour."""
    return utilization.hourly_activity(load_timeline(spark, folder).unnamed.segments)


def utilization_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each machine-day's utilization with the machine's previous seven days."""
    return utilization.utilization_trend(load_timeline(spark, folder).totals)


def idle_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of consecutive working days on which a roster machine was idle."""
    inputs = Inputs(spark, folder)
    return utilization.idle_streaks(
        inputs.machine_log, build_machine_roster(inputs.site_settings)
    )


def site_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long each site had zero, one, two or more machines cutting concurrently."""
    return utilization.site_concurrency(load_timeline(spark, folder).unnamed.passes)


def work_session_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute machine totals per continuous work session, so night shifts are not split at midnight."""
    totals = session_timeline(Inputs(spark, folder).machine_log).totals
    return totals.withColumnsRenamed(
        {"first_ts": "start_ts", "last_ts": "end_ts"}
    ).select(*SESSION, "start_ts", "end_ts", "events", *MINUTES, "cycles")


def longest_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five longest stops per site and week."""
    return stops.longest_stops(load_timeline(spark, folder).segments)


def stop_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each machine's stopped time by the rule that classified it as a stop."""
    return stops.stop_causes(Inputs(spark, folder).machine_log)


def machine_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly interruptions per machine, the uptime between them and the recovery time."""
    return maintenance.machine_reliability(
        load_timeline(spark, folder).unnamed.segments
    )


def axis_odometer(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and cumulative travel distance per machine and axis."""
    return maintenance.axis_odometer(load_timeline(spark, folder).steps)


def machine_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each machine-day spent cutting, based on standard cycle times."""
    return maintenance.machine_effectiveness(load_timeline(spark, folder).cycles)


def program_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet-wide cycle times per program and rank programs by cutting time."""
    return programs.program_benchmarks(load_timeline(spark, folder).production_cycles)


def standard_cycle_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a standard cutting time per program, iteratively trimming outliers until none remain."""
    return programs.standard_cycle_times(load_timeline(spark, folder).production_cycles)


def program_changeovers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute changeover frequency and duration per site and program pair."""
    return programs.program_changeovers(load_timeline(spark, folder).passes)


def slow_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find cycles that took more than twice the typical time for their program and machine."""
    return programs.slow_cycles(load_timeline(spark, folder).production_cycles)


def cycle_time_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure day-to-day cycle time drift per machine and program, as an indicator of wear."""
    return programs.cycle_time_drift(load_timeline(spark, folder).production_cycles)


def operator_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate weekly moving and stopped time per operator."""
    return workforce.operator_summary(load_timeline(spark, folder).segments)


def operator_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find operators logged as cutting on two machines at the same time."""
    return workforce.operator_overlaps(load_timeline(spark, folder).passes)


def cycle_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the length, actual speed and extent of each cycle's toolpath."""
    return geometry.cycle_geometry(Inputs(spark, folder).machine_log)


def feed_override_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the effect of the feed override on each program's actual cutting speed."""
    return geometry.feed_override_effect(load_timeline(spark, folder))


def position_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Build a heatmap of each machine's activity across its bed on a 100 mm grid."""
    return geometry.position_heatmap(load_timeline(spark, folder).steps)


def chart_minute_series(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each machine's positions to one row per minute."""
    return charts.chart_minute_series(_events(spark, folder))


def sample_chart_points(spark: SparkSession, folder: str) -> DataFrame:
    """Draw an evenly distributed random sample of at most 100 positions per machine-day."""
    return charts.sample_chart_points(_events(spark, folder))


def simplify_toolpaths(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify each pass's toolpath to within a 1 mm tolerance."""
    return charts.simplify_toolpaths(
        load_timeline(spark, folder).unnamed.ordered_pass_steps
    )


def approx_step_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of logging gaps and axis speeds per machine."""
    return sketches.approx_step_quantiles(load_timeline(spark, folder).steps)


def approx_stop_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly stop duration quantiles per site and fleet-wide from stored daily sketches."""
    sketch_store = sketches.StopSketchStore(
        spark, create_scratch_folder(spark, "stops")
    )
    sketch_store.update(load_timeline(spark, folder).unnamed.segments)
    return sketch_store.weekly_quantiles()


def approx_bed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct bed positions each machine visited, per week and overall."""
    return sketches.approx_bed_coverage(_events(spark, folder))


def approx_frequent_programs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequently logged programs per week, with approximate counts."""
    return sketches.approx_frequent_programs(_events(spark, folder))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_events(Inputs(spark, folder).machine_log)
