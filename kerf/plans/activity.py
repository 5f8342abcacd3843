"""Queries that derive steps, runs, segments, cycles and totals for every machine-day in the log."""

from pyspark.sql import DataFrame, SparkSession

from kerf.operators import cycles, report
from kerf.operators.timeline import Timeline
from kerf.schema import COORDINATES, HEADLINE_FIGURES, MACHINE_DAY, NAMES, SPAN, TRAVEL
from kerf.sources.inputs import Inputs

SEGMENT_COLUMNS = (*MACHINE_DAY, "segment_id", *SPAN, *COORDINATES, "vel", *NAMES)


def load_timeline(spark: SparkSession, folder: str) -> Timeline:
    """Build a timeline from the full log in `folder` using the default rules."""
    return Timeline.of(Inputs(spark, folder).machine_log)


def position_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw position time series per machine-day, excluding service accounts."""
    return report.build_position_series(load_timeline(spark, folder))


def motion_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each event with the next, measure the step and classify it as moving or stopped."""
    return load_timeline(spark, folder).steps.select(
        *MACHINE_DAY,
        "step_no",
        *SPAN,
        *NAMES,
        *TRAVEL,
        "status",
        *COORDINATES,
        "run_id"
    )


def status_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive steps with the same status into runs, with endpoints, program and operator."""
    return load_timeline(spark, folder).runs.select(
        *MACHINE_DAY, "run_id", "steps", "status", *SPAN, *COORDINATES, *NAMES
    )


def run_velocities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute signed net velocity per run, reclassifying short or zero-displacement moves as stops."""
    return load_timeline(spark, folder).unnamed.rated_runs.select(
        *MACHINE_DAY, "run_id", *TRAVEL, "vel", "status", *COORDINATES, "segment_id"
    )


def activity_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Split each machine-day into alternating moving and stopped segments."""
    return load_timeline(spark, folder).segments.select(*SEGMENT_COLUMNS)


def cycled_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return segments with their duration in minutes, state, direction and cutting cycle."""
    cycle_cols = ["duration_min", "state", "direction", "dir_change", "cycle_id"]
    segments = load_timeline(spark, folder).segments
    return segments.select(
        *MACHINE_DAY, "segment_id", *SPAN, "vel", *NAMES, *cycle_cols
    )


def machine_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute operating, moving and stopped time and the cycle count per machine-day."""
    return load_timeline(spark, folder).totals.select(*MACHINE_DAY, *HEADLINE_FIGURES)


def cycle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cycle's program and its total, moving and stopped minutes."""
    return load_timeline(spark, folder).cycles


def program_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cycle count and mean durations in minutes per machine-day and program."""
    return cycles.program_summary(load_timeline(spark, folder).cycles)


def cycle_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Format each segment as a row of the report's breakdown table."""
    return report.build_cycle_detail(load_timeline(spark, folder).segments)


def turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find the times at which each machine reversed direction."""
    return report.turning_points(load_timeline(spark, folder).unnamed.segments)


def velocity_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's signed velocity and the timestamp until which it applies."""
    return report.velocity_steps(load_timeline(spark, folder).unnamed.segments)


def events_with_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each event with its segment and cycle, for drill-down from a report line to raw positions."""
    return load_timeline(spark, folder).tagged_events.select(
        "seq",
        *MACHINE_DAY,
        "ts",
        "run_id",
        "segment_id",
        "cycle_id",
        "state",
        "cycle_program"
    )
