"""Data quality queries for the log and the metrics derived from it."""

from pyspark.sql import DataFrame, SparkSession

from kerf.operators.events import filter_valid_events
from kerf.operators.lateness import find_late_machine_days
from kerf.operators.schedule import build_machine_roster
from kerf.plans.activity import load_timeline
from kerf.quality import coverage, deliveries, robustness
from kerf.sources.inputs import Inputs


def late_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find machine-days with late-arriving events, received after the day had closed."""
    inputs = Inputs(spark, folder)
    return find_late_machine_days(
        filter_valid_events(inputs.machine_log), inputs.sync_marks
    )


def sync_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find each site's sync outages and the resulting backlogs."""
    inputs = Inputs(spark, folder)
    return deliveries.sync_outages(inputs.machine_log, inputs.sync_marks)


def log_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count incomplete, duplicate, out-of-order and out-of-range rows per delivery."""
    return deliveries.log_quality_profile(Inputs(spark, folder).machine_log)


def report_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each site's reportable and excluded rows, broken down by exclusion reason."""
    inputs = Inputs(spark, folder)
    return coverage.report_coverage(
        inputs.machine_log, inputs.site_settings, inputs.sync_marks
    )


def unlisted_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Find logged machines missing from the roster and suggest a match for likely misspellings."""
    inputs = Inputs(spark, folder)
    return coverage.unlisted_machines(
        inputs.machine_log, build_machine_roster(inputs.site_settings)
    )


def repeated_rows_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how duplicate events change the metrics of the affected machine-days."""
    return robustness.repeated_rows_impact(Inputs(spark, folder).machine_log)


def coordinate_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Find position jumps that are too fast to be cutting moves."""
    return robustness.coordinate_resets(load_timeline(spark, folder).steps)


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's metrics under the default thresholds and six variations."""
    return robustness.threshold_sensitivity(Inputs(spark, folder).machine_log)
