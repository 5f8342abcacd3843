"""Report scheduling: each site's machine roster, reporting status and pending dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.functions.clock import parse_control_date
from kerf.functions.labels import report_name
from kerf.schema import MACHINE

DUE = "due"
UP_TO_DATE = "up_to_date"
BAD_REPORT_DATE = "bad_report_date"
BAD_SYNC_DATE = "bad_sync_date"


def build_machine_roster(settings: DataFrame) -> DataFrame:
    """Explode each site's machine list into rows with a one-based `position`."""
    entries = settings.select(
        "site_id", F.posexplode("machine_names").alias("index", "machine")
    )
    position = (F.col("index") + 1).alias("position")
    return entries.filter(F.isnotnull("machine")).select("site_id", position, "machine")


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Deduplicate the roster by machine, keeping the first position."""
    return roster.groupBy(*MACHINE).agg(F.min("position").alias("position"))


def parse_sync_date() -> Column:
    """Parse a sync mark's date, ignoring surrounding whitespace. Return null if it is invalid."""
    return parse_control_date(F.btrim("mark_text", F.lit(" \t\r\n")))


def with_control_dates(settings: DataFrame, sync_marks: DataFrame) -> DataFrame:
    """Add `last_report`, `last_sync` and `status` to each site's settings.

    Only the latest sync mark is used. If it cannot be parsed, the state of the log is unknown, so
    falling back to an older mark would be unsafe.
    """
    latest_syncs = sync_marks.groupBy("site_id").agg(
        F.max_by(parse_sync_date(), F.struct("written_at", "mark_id")).alias(
            "last_sync"
        )
    )
    status = (
        F.when(F.isnull("last_report"), BAD_REPORT_DATE)
        .when(F.isnull("last_sync"), BAD_SYNC_DATE)
        .when(F.datediff("last_sync", "last_report") > 1, DUE)
        .otherwise(UP_TO_DATE)
    )
    return (
        with_last_report(settings)
        .join(latest_syncs, "site_id", "left")
        .withColumn("status", status)
    )


def with_last_report(settings: DataFrame) -> DataFrame:
    """Add `last_report`, parsed from each site's `last_report_date`; null if invalid."""
    return settings.withColumn(
        "last_report", parse_control_date(F.col("last_report_date"))
    )


def filter_due_sites(site_status: DataFrame) -> DataFrame:
    """Keep sites with at least one full day between their last report and their last sync."""
    return site_status.filter(F.col("status") == DUE)


def is_report_day(day: Column | str) -> Column:
    """Return whether a date's weekday is in the site's `report_days`, where Monday is 0."""
    return F.coalesce(F.array_contains("report_days", F.weekday(day)), F.lit(False))


def get_pending_dates(site_status: DataFrame) -> DataFrame:
    """Return each site's pending report dates, with the metadata needed for notifications.

    The last sync date is still incomplete, so it is never pending. It is used as the report
    generation date so that reruns produce identical documents.
    """
    date_range = F.sequence(F.date_add("last_report", 1), F.date_sub("last_sync", 1))
    return (
        filter_due_sites(site_status)
        .withColumn("has_roster", _has_roster())
        .withColumn("report_date", F.explode(date_range))
        .filter(is_report_day("report_date"))
        .select(
            "site_id",
            "report_date",
            F.weekday("report_date").alias("weekday"),
            report_name("report_file_base_name", "report_date").alias("report_name"),
            F.col("last_sync").alias("generated_on"),
            "has_roster",
            "mail",
        )
    )


def get_last_reported_days(settings: DataFrame) -> DataFrame:
    """Return each site's last report date, if valid, with metadata for a report generated today."""
    days = with_last_report(settings).select(
        "site_id", F.col("last_report").alias("report_date")
    )
    return with_report_metadata(days.filter(F.isnotnull("report_date")), settings)


def with_report_metadata(days: DataFrame, settings: DataFrame) -> DataFrame:
    """Add report metadata to site-days as in `get_pending_dates`, with `generated_on` set to today."""
    return days.join(settings, "site_id").select(
        *days.columns,
        report_name("report_file_base_name", "report_date").alias("report_name"),
        F.current_date().alias("generated_on"),
        _has_roster().alias("has_roster"),
        "mail",
    )


def _has_roster() -> Column:
    return F.coalesce(F.exists("machine_names", F.isnotnull), F.lit(False))
