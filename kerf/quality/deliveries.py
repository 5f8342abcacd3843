"""Sync reliability and data quality checks for each site's event deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.distributed.sequences import OrderedGroups
from kerf.functions.kinematics import exceeds
from kerf.operators.events import is_service_user, nullify_non_finite
from kerf.operators.lateness import first_sync_after, build_sync_calendars
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import EVENT_IDENTITY

DELIVERY_KEY = ("site_id", "synced_on")


def sync_outages(log: DataFrame, sync_marks: DataFrame) -> DataFrame:
    """Find gaps in each site's sync dates and the resulting backlogs.

    The backlog counts rows delivered from the first missed day through the day syncing resumed.
    """
    calendars = build_sync_calendars(sync_marks)
    syncs = calendars.select(
        "*", F.posexplode("sync_dates").alias("index", "last_good")
    )
    outages = syncs.select(
        "site_id",
        F.date_add("last_good", 1).alias("first_missed"),
        F.get("sync_dates", F.col("index") + 1).alias("resumed_on"),
    ).withColumn("missed_days", F.datediff("resumed_on", "first_missed"))

    # Map each delivery to the first sync on or after it, so outages can be matched with an equi-join.
    deliveries = log.groupBy(*DELIVERY_KEY).count().join(calendars, "site_id")
    resumed_on = first_sync_after(F.date_sub("synced_on", 1)).alias("resumed_on")
    backlogs = (
        deliveries.select("site_id", resumed_on, "count")
        .groupBy("site_id", "resumed_on")
        .agg(F.sum("count").alias("backlog_rows"))
    )
    return (
        outages.filter(F.col("missed_days") > 0)
        .join(backlogs, ["site_id", "resumed_on"], "left")
        .fillna({"backlog_rows": 0})
        .select("site_id", "first_missed", "resumed_on", "missed_days", "backlog_rows")
    )


def log_quality_profile(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count incomplete, out-of-range, duplicate and out-of-order rows per delivery."""
    log = nullify_non_finite(log)
    is_out_of_range = exceeds("x", rules.bed_limit_mm) | exceeds(
        "y", rules.bed_limit_mm
    )
    checks = {
        "no_time": F.isnull("ts"),
        "no_machine": F.isnull("machine"),
        "no_user": F.isnull("user_name"),
        "no_program": F.isnull("program"),
        "no_position": F.isnull("x") | F.isnull("y"),
        "unloaded": F.col("program") == rules.no_program,
        "service_rows": is_service_user(rules),
        "out_of_range": is_out_of_range,
    }
    counts = log.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    duplicate_count = (F.col("row_count") - F.col("originals")).alias("repeats")
    return (
        counts.join(_count_first_seen_events(log), list(DELIVERY_KEY), "left")
        .join(_count_out_of_order(log), list(DELIVERY_KEY), "left")
        .fillna(0, ["originals", "out_of_order"])
        .select(*counts.columns, duplicate_count, "out_of_order")
    )


def _count_first_seen_events(log: DataFrame) -> DataFrame:
    """Count the distinct events first seen in each delivery. Its remaining rows are duplicates."""
    first_seen = log.groupBy(*EVENT_IDENTITY).agg(
        F.min_by("synced_on", "seq").alias("synced_on")
    )
    return first_seen.groupBy(*DELIVERY_KEY).agg(F.count("*").alias("originals"))


def _count_out_of_order(log: DataFrame) -> DataFrame:
    """Count rows with an earlier timestamp than a preceding row of the same machine and delivery."""
    events = log.select(*DELIVERY_KEY, "machine", "seq", "ts").dropna(
        subset=["machine", "ts"]
    )
    ordered = OrderedGroups.of(
        events, [*DELIVERY_KEY, "machine"], ["seq"]
    ).with_running_max("newest", "ts")
    out_of_order_count = F.count_if(F.col("ts") < F.col("newest"))
    return ordered.rows.groupBy(*DELIVERY_KEY).agg(
        out_of_order_count.alias("out_of_order")
    )
