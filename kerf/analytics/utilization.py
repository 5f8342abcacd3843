"""Hourly, daily and weekly utilization metrics for machines, sites and the fleet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize
from kerf.distributed.sequences import OrderedGroups
from kerf.functions.clock import elapsed_seconds, total_seconds, week_start
from kerf.functions.numeric import safe_divide, to_scaled_int
from kerf.operators.cycles import totals_aggregates
from kerf.operators.events import is_service_user, with_report_date
from kerf.operators.schedule import deduplicate_roster
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE, MACHINE_DAY, MINUTES, MOVING, SITE_DAY, STOPPED


def fleet_rollup(totals: DataFrame) -> DataFrame:
    """Roll up weekly totals and utilization at the machine, site and fleet levels."""
    level = (
        F.when(F.isnull("site_id"), "fleet")
        .when(F.isnull("machine"), "site")
        .otherwise("machine")
    )
    grouping_sets = [
        ("week_start", *MACHINE),
        ("week_start", "site_id"),
        ("week_start",),
    ]
    return (
        totals.withColumn("week_start", week_start("report_date"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.count("*").alias("machine_days"), *totals_aggregates())
        .select(
            level.alias("level"), *grouping_sets[0], "machine_days", *MINUTES, "cycles"
        )
        .withColumn("utilization", safe_divide("motion_min", "operation_min"))
    )


def hourly_activity(segments: DataFrame) -> DataFrame:
    """Sum moving and stopped seconds per machine and clock hour. A segment spans at most 24 hours."""
    one_hour = F.make_dt_interval(hours=F.lit(1))
    hours = F.sequence(F.hour("start_ts"), F.hour("end_ts"))
    hour_ts = F.col("report_date").cast("timestamp_ntz") + F.make_dt_interval(
        hours="hour"
    )
    overlap_s = elapsed_seconds(
        F.greatest("start_ts", "hour_ts"),
        F.least("end_ts", F.col("hour_ts") + one_hour),
    )
    state_aggs = [
        total_seconds(F.when(F.col("state") == state, F.col("seconds"))).alias(name)
        for name, state in (("motion_s", MOVING), ("stopped_s", STOPPED))
    ]
    return (
        segments.filter(F.col("end_ts") > F.col("start_ts"))
        .withColumn("hour", F.explode(hours))
        .withColumn("hour_ts", hour_ts)
        .withColumn("seconds", overlap_s)
        .filter(F.col("seconds") > 0)
        .groupBy(*MACHINE, "hour_ts")
        .agg(*state_aggs)
    )


def utilization_trend(totals: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare each machine's daily utilization with its rolling baseline over the preceding calendar days."""
    machine_window = Window.partitionBy(*MACHINE).orderBy(F.unix_date("report_date"))
    baseline_window = machine_window.rangeBetween(-baseline_days, -1)
    motion_sum, operation_sum = (
        F.sum(to_scaled_int(name, 2)).over(baseline_window)
        for name in ("motion_min", "operation_min")
    )
    return totals.select(
        *MACHINE_DAY,
        safe_divide("motion_min", "operation_min").alias("utilization"),
        F.count("*").over(baseline_window).alias("baseline_days"),
        safe_divide(motion_sum, operation_sum).alias("baseline_utilization"),
    ).withColumn("ratio", safe_divide("utilization", "baseline_utilization"))


def idle_streaks(
    log: DataFrame, roster: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find streaks of consecutive site working days on which a machine in the roster was idle.

    A working day is any day on which the site logged an event. Streaks are derived from the gaps between
    a machine's active days, which avoids a cross join of machines and days.
    """
    machine_days = materialize(
        with_report_date(log.filter(F.isnotnull("ts")))
        .groupBy(*MACHINE_DAY)
        .agg(F.bool_or(~is_service_user(rules)).alias("worked"))
    )
    calendars = machine_days.groupBy("site_id").agg(
        F.sort_array(F.collect_set("report_date")).alias("days")
    )
    active_days = (
        machine_days.filter("worked")
        .groupBy(*MACHINE)
        .agg(F.collect_list("report_date").alias("active"))
    )
    machines = (
        deduplicate_roster(roster)
        .join(active_days, list(MACHINE), "left")
        .join(calendars, "site_id")
    )

    # Exclusive end positions of the streaks: each active day, plus one past the site's last day.
    days = F.col("days")
    active_positions = F.transform(
        F.coalesce("active", F.array()), lambda day: F.array_position(days, day)
    )
    streak_ends = F.sort_array(
        F.array_append(active_positions, F.size(days).cast("long") + 1)
    )
    gaps = F.transform(
        "ends",
        lambda end, index: F.struct(
            (F.coalesce(F.get("ends", index - 1), F.lit(0)) + 1)
            .cast("int")
            .alias("first"),
            (end - 1).cast("int").alias("last"),
        ),
    )
    first, last = F.col("first"), F.col("last")
    return (
        machines.withColumn("ends", streak_ends)
        .select(*MACHINE, "days", F.inline(gaps))
        .filter(first <= last)
        .select(
            *MACHINE,
            F.element_at(days, first).alias("first_day"),
            F.element_at(days, last).alias("last_day"),
            (last - first + 1).cast("long").alias("idle_days"),
            (last == F.size(days)).alias("ongoing"),
        )
    )


def site_concurrency(passes: DataFrame) -> DataFrame:
    """Sum the time per site-day at each count of machines cutting, from the first pass to the last.

    The count is a running sum over pass start and end timestamps.
    """
    boundaries = F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("change")),
        F.struct(F.col("end_ts").alias("ts"), F.lit(-1).alias("change")),
    )
    by_timestamp = passes.select(*SITE_DAY, F.inline(boundaries)).groupBy(
        *SITE_DAY, "ts"
    )
    changes = materialize(by_timestamp.agg(F.sum("change").alias("change")))
    return (
        OrderedGroups.of(changes, SITE_DAY, ["ts"])
        .with_running_sum("moving", "change")
        .with_next("next", ["ts"])
        .rows.filter(F.isnotnull("next"))
        .groupBy(*SITE_DAY, F.col("moving").cast("int").alias("machines_moving"))
        .agg(
            total_seconds(elapsed_seconds("ts", "next.ts")).alias("seconds"),
            F.min("ts").alias("first_ts"),
        )
    )
