"""Day closing dates and detection of late-arriving events.

A day closes at its site's first sync on a later date. Its report uses the events received by then.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.distributed.skew import LookupTable
from kerf.operators.events import with_report_date
from kerf.operators.schedule import parse_sync_date
from kerf.schema import MACHINE_DAY, SITE_DAY


def build_sync_calendars(sync_marks: DataFrame) -> DataFrame:
    """Collect each site's distinct, parseable sync dates into a sorted `sync_dates` array."""
    dates = F.sort_array(F.collect_set(parse_sync_date()))
    return sync_marks.groupBy("site_id").agg(dates.alias("sync_dates"))


def first_sync_after(day: Column) -> Column:
    """Return the earliest date in `sync_dates` after `day`, or null if there is none."""
    return F.array_min(F.filter("sync_dates", lambda sync_date: sync_date > day))


def with_closing_date(days: DataFrame, sync_marks: DataFrame) -> DataFrame:
    """Add `closed_on` to summaries with a site and report date. It is null while the day is open."""
    return (
        LookupTable.of(build_sync_calendars(sync_marks))
        .join_to(days, "site_id", how="left")
        .withColumn("closed_on", first_sync_after(F.col("report_date")))
        .drop("sync_dates")
    )


def is_late() -> Column:
    """Return whether a row arrived after its day had closed."""
    return F.coalesce(F.col("synced_on") > F.col("closed_on"), F.lit(False))


def mark_late_events(log: DataFrame, sync_marks: DataFrame) -> DataFrame:
    """Add `closed_on` and `late` to events. Closing dates are computed per site-day, not per event."""
    dated_events = with_report_date(log)
    closing_dates = LookupTable.of(
        with_closing_date(dated_events.select(*SITE_DAY).distinct(), sync_marks)
    )
    return closing_dates.join_to(dated_events, *SITE_DAY, how="left").withColumn(
        "late", is_late()
    )


def find_late_machine_days(valid_events: DataFrame, sync_marks: DataFrame) -> DataFrame:
    """Return machine-days with late-arriving events, with counts and the maximum delay in days."""
    counts_by_sync = valid_events.groupBy(*MACHINE_DAY, "synced_on").agg(
        F.count("*").alias("events")
    )
    return (
        with_closing_date(counts_by_sync, sync_marks)
        .groupBy(*MACHINE_DAY, "closed_on")
        .agg(
            F.sum("events").alias("events"),
            F.sum(F.when(is_late(), F.col("events"))).alias("late_events"),
            F.max(F.datediff("synced_on", "closed_on")).alias("max_days_late"),
        )
        .filter(F.col("late_events") > 0)
    )
