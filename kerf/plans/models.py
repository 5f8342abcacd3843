"""Prediction, scoring, clustering and anomaly detection queries. Backtests use the log's last week."""

from pyspark.sql import DataFrame, SparkSession

from kerf.models import (
    cycle_time,
    day_profiles,
    families,
    forecast,
    pace,
    program_inference,
    stop_risk,
    toolpaths,
)
from kerf.plans.activity import load_timeline
from kerf.sources.inputs import Inputs


def cycle_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual cutting minutes for production cycles in the last seven days."""
    return cycle_time.backtest_cycle_times(Inputs(spark, folder).machine_log)


def motion_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual moving minutes per machine for the last seven complete days."""
    return forecast.backtest_motion(load_timeline(spark, folder).totals)


def infer_missing_program(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the program for cycles logged without one and for cycles in a holdout week."""
    return program_inference.infer_missing_programs(Inputs(spark, folder).machine_log)


def long_stop_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each stop in the last seven days lasts at least five minutes.

    Each prediction is made as of the start of the stop.
    """
    return stop_risk.backtest_stop_risk(load_timeline(spark, folder).unnamed.segments)


def machine_day_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster machine-days into four working-day profiles."""
    return day_profiles.cluster_days(load_timeline(spark, folder).totals)


def unusual_machine_days(spark: SparkSession, folder: str) -> DataFrame:
    """Score each machine-day's deviation from that machine's baseline."""
    return day_profiles.score_day_anomalies(load_timeline(spark, folder).totals)


def machine_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group machines that are connected through the programs they regularly run."""
    return families.machine_families(load_timeline(spark, folder).production_cycles)


def machine_pace_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each machine's cutting pace, controlling for its program mix."""
    return pace.machine_pace_factors(load_timeline(spark, folder).production_cycles)


def toolpath_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score each pass's deviation from its program's typical shape and identify how it differs."""
    return toolpaths.score_toolpath_anomalies(
        toolpaths.compute_pass_shapes(Inputs(spark, folder).machine_log)
    )
