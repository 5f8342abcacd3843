"""Machine activity metrics by logged-in operator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize
from kerf.functions.clock import (
    elapsed_seconds,
    second_of_day,
    total_seconds,
    week_start,
)
from kerf.functions.kinematics import is_pass
from kerf.functions.numeric import exact_sum, safe_divide
from kerf.operators.cycles import minutes_in_state
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE_DAY, MOVING, SITE_DAY, STOPPED


def operator_summary(segments: DataFrame) -> DataFrame:
    """Sum weekly passes, moving minutes and stopped minutes per operator. Unknown operators form one group."""
    daily = segments.groupBy(*MACHINE_DAY, "user_name").agg(
        F.count_if(is_pass()).alias("passes"),
        minutes_in_state(MOVING).alias("motion_min"),
        minutes_in_state(STOPPED).alias("stopped_min"),
    )
    by_week = daily.groupBy(
        "site_id", week_start("report_date").alias("week_start"), "user_name"
    )
    return by_week.agg(
        F.count_distinct("report_date").alias("active_days"),
        F.count_distinct("machine").alias("machines"),
        F.sum("passes").alias("passes"),
        exact_sum("motion_min", 3).alias("motion_min"),
        exact_sum("stopped_min", 3).alias("stopped_min"),
    ).withColumn(
        "utilization",
        safe_divide("motion_min", F.col("motion_min") + F.col("stopped_min")),
    )


def operator_overlaps(passes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find pairs of machines on which the same operator was logged as cutting at the same time.

    Uses a bucketed range join. When two passes overlap, one starts during the other, and they match only
    in the time bucket of that start. A bucket is no longer than the shortest pass, so all passes that
    start in the same bucket overlap, as do those that end in it. The join cost therefore scales with the
    number of actual overlaps rather than quadratically with an operator's passes.
    """
    operator_day_keys = [*SITE_DAY, "user_name"]
    first_bucket, last_bucket = (
        F.floor(second_of_day(name) / rules.min_run_s)
        for name in ("start_ts", "end_ts")
    )
    operator_passes = materialize(
        passes.filter(F.isnotnull("user_name")).select(
            *operator_day_keys, "machine", "start_ts", "end_ts"
        )
    )
    interval = F.struct("start_ts", "machine", "end_ts")
    pass_starts = operator_passes.select(
        *operator_day_keys, first_bucket.alias("slot"), interval.alias("later")
    )
    active_passes = operator_passes.select(
        *operator_day_keys,
        F.explode(F.sequence(first_bucket, last_bucket)).alias("slot"),
        interval.alias("earlier"),
    )
    earlier, later = F.col("earlier"), F.col("later")
    overlap_s = elapsed_seconds(
        later["start_ts"], F.least(earlier["end_ts"], later["end_ts"])
    )
    return (
        pass_starts.join(active_passes, [*operator_day_keys, "slot"])
        .filter((earlier < later) & (later["start_ts"] < earlier["end_ts"]))
        .groupBy(
            *operator_day_keys,
            F.least(earlier["machine"], later["machine"]).alias("machine_a"),
            F.greatest(earlier["machine"], later["machine"]).alias("machine_b"),
        )
        .agg(
            F.count("*").alias("pass_pairs"),
            total_seconds(overlap_s).alias("overlap_s"),
            F.min(later["start_ts"]).alias("first_ts"),
        )
    )
