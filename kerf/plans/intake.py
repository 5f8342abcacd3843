"""Ingestion queries that parse, validate and load the delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from kerf.distributed.scratch import create_scratch_folder
from kerf.jobs.intake import IncrementalLog, CsvStagingStore, accepted_events
from kerf.operators.events import restrict_to_roster
from kerf.operators.schedule import build_machine_roster
from kerf.operators.timeline import Timeline
from kerf.plans.activity import SEGMENT_COLUMNS
from kerf.sources.csv_log import (
    extract_bad_lines,
    delivered_lines,
    extract_events,
    parse_lines,
    validate_files,
)
from kerf.sources.inputs import Inputs


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all delivered files into typed events, resolving columns by header name."""
    return extract_events(parse_lines(_lines(spark, folder)))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine each invalid line with its source and failure reason."""
    quarantine = CsvStagingStore(
        spark, create_scratch_folder(spark, "staging")
    ).quarantine
    quarantine.write_partitions(extract_bad_lines(parse_lines(_lines(spark, folder))))
    return quarantine.read().drop("synced_on")


def validate_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each delivered file and reconcile its line counts."""
    return validate_files(parse_lines(_lines(spark, folder))).drop("synced_on")


def merge_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered files into a copy of the log and count inserted and skipped rows.

    The files are ingested twice to simulate a job retry. The merge is idempotent, so the second
    attempt inserts nothing.
    """
    log = IncrementalLog(spark, create_scratch_folder(spark, "log"))
    log.seed(Inputs(spark, folder).machine_log)
    lines = _lines(spark, folder)
    log.take_in(lines)
    log.take_in(lines)
    return log.balance()


def csv_to_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Build segments for roster machines directly from the accepted CSV files."""
    events = accepted_events(
        _lines(spark, folder), create_scratch_folder(spark, "rejections")
    )
    roster_events = restrict_to_roster(
        events, build_machine_roster(Inputs(spark, folder).site_settings)
    )
    return Timeline.of(roster_events).segments.select(*SEGMENT_COLUMNS)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return delivered_lines(Inputs(spark, folder).log_files)
