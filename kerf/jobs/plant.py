"""Daily job for a single plant that appends to one CSV log instead of using input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.distributed.paths import path_exists
from kerf.distributed.scratch import materialize
from kerf.jobs.daily import DailyRun
from kerf.operators.events import restrict_to_days
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import SITE_SETTINGS, SYNC_MARKS
from kerf.sources.landing import read_event_log

SITE_ID = 1


def run_plant_report(
    spark: SparkSession,
    csv_path: str,
    settings_path: str,
    sync_path: str,
    output: str,
    state: str,
    rules: Rules = DEFAULT_RULES,
    time_format: str | None = None,
) -> DailyRun:
    """Build reports and PDFs for a plant's pending days. The log is read once, and only if a report is due.

    Args:
        csv_path: Path to a CSV log file or directory. A malformed line fails the run.
        settings_path: Path to a JSON object with the fields of a `site_settings` row.
        sync_path: Path to a text file containing the last sync date.
    """
    reader = spark.read.schema(SITE_SETTINGS).options(multiLine=True, mode="FAILFAST")
    settings = reader.json(settings_path).withColumn(
        "site_id", F.lit(SITE_ID).cast("long")
    )
    job = DailyRun(spark, output, state, rules, documents=True)
    days = job.pending_days(settings, _read_sync_marker(spark, sync_path))
    if days:
        events = read_event_log(spark, csv_path, SITE_ID, time_format)
        log = materialize(restrict_to_days(events, days))
        job.report(log.withColumn("seq", F.lit(None).cast("long")), days, settings)
    return job


def _read_sync_marker(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], SYNC_MARKS)
    return spark.read.text(path, wholetext=True).select(
        F.lit(0).alias("mark_id"),
        F.lit(SITE_ID).alias("site_id"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("mark_text"),
    )
