"""Coverage checks that identify which log rows are excluded from reports and why."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf.distributed.skew import lookup_join
from kerf.functions.numeric import safe_divide
from kerf.operators.events import is_service_user, with_report_date
from kerf.operators.lateness import is_late, with_closing_date
from kerf.operators.schedule import (
    is_report_day,
    deduplicate_roster,
    build_machine_roster,
)
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE, MACHINE_DAY


def report_coverage(
    log: DataFrame,
    settings: DataFrame,
    sync_marks: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count each site's rows by the first rule that excludes them from reports, if any.

    The log is pre-aggregated to counts per machine, day and delivery before any joins.
    """
    is_service = is_service_user(rules).alias("service")
    counts = (
        with_report_date(log).groupBy(*MACHINE_DAY, "synced_on", is_service).count()
    )
    outcome = (
        F.when(F.isnull("report_date"), "no_time")
        .when(~is_report_day("report_date"), "skipped_weekday")
        .when(F.isnull("position"), "unlisted_machine")
        .when(F.col("service"), "service_user")
        .when(is_late(), "late")
        .otherwise("reportable")
    )
    site_row_count = F.sum("row_count").over(Window.partitionBy("site_id"))
    report_days = settings.select("site_id", "report_days")
    return (
        lookup_join(
            with_closing_date(counts, sync_marks), report_days, ["site_id"], "left"
        )
        .join(deduplicate_roster(build_machine_roster(settings)), list(MACHINE), "left")
        .select("site_id", outcome.alias("outcome"), "count")
        .groupBy("site_id", "outcome")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("share", safe_divide("row_count", site_row_count))
    )


def unlisted_machines(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Find machines that appear in the log but not in their site's roster.

    `likely_machine` is the first roster entry that matches after trimming spaces and lowercasing.
    """
    events = with_report_date(log.filter(F.isnotnull("machine")))
    daily_stats = events.groupBy(*MACHINE_DAY).agg(
        F.count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    machine_stats = daily_stats.groupBy(*MACHINE).agg(
        F.sum("row_count").alias("row_count"),
        F.count("report_date").alias("active_days"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    normalized_name = F.lower(F.trim("machine")).alias("spelling")
    roster_lookup = roster.groupBy("site_id", normalized_name).agg(
        F.min_by("machine", "position").alias("likely_machine")
    )
    return (
        machine_stats.join(roster, list(MACHINE), "left")
        .filter(F.isnull("position"))
        .select(*machine_stats.columns, normalized_name)
        .join(roster_lookup, ["site_id", "spelling"], "left")
        .select(*machine_stats.columns, "likely_machine")
    )
