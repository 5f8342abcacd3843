"""Cycle time and changeover metrics for cutting programs.

Functions that take `cycles` expect production cycles. The number of cycles per machine-day is bounded,
so grouping by machine-day is safe. A program may run for years or across the whole fleet, so broader
statistics are computed from histograms: durations have three decimals and last at most a day, which limits
a histogram to 1,440,001 bins regardless of the number of cycles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerf.analytics.trimming import TRIMMED_STATS_SCHEMA, trim_histograms
from kerf.distributed.scratch import materialize
from kerf.distributed.sequences import OrderedGroups
from kerf.distributed.skew import LookupTable
from kerf.functions.clock import elapsed_seconds, total_seconds
from kerf.functions.labels import is_named
from kerf.functions.numeric import safe_divide, to_scaled_int
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE, MACHINE_DAY


def to_thousandths(minutes_col: str = "motion_min") -> Column:
    """Convert minutes to integer thousandths so that sums and medians are exact."""
    return to_scaled_int(minutes_col, 3)


def time_histogram(cycles: DataFrame, minutes_col: str) -> DataFrame:
    """Count cycles per program and `time`, the duration in thousandths of a minute."""
    time = to_thousandths(minutes_col).alias("time")
    return cycles.groupBy("program", time).agg(F.count("*").alias("cycles"))


def program_benchmarks(cycles: DataFrame) -> DataFrame:
    """Compute each program's exact median and 90th percentile cycle time, and its rank by motion time."""
    cycles = materialize(
        cycles.select(*MACHINE, "program", "duration_min", "motion_min")
    )
    quantiles = (
        time_histogram(cycles, "duration_min")
        .groupBy("program")
        .agg(
            F.sum("cycles").alias("cycles"),
            F.percentile("time", [0.5, 0.9], F.col("cycles")).alias("at"),
        )
    )
    usage = (
        cycles.groupBy("program", *MACHINE)
        .agg(F.sum(to_thousandths()).alias("motion"))
        .groupBy("program")
        .agg(
            F.count("*").alias("machines"),
            F.count_distinct("site_id").alias("sites"),
            F.sum("motion").alias("motion"),
        )
    )
    programs = materialize(
        quantiles.join(usage, "program").withColumn("rank_key", -F.col("motion"))
    )
    fleet_motion = F.lit(programs.agg(F.sum("motion")).first()[0])
    ranked = (
        OrderedGroups.single(programs, ["rank_key", "program"])
        .with_position("motion_rank")
        .with_running_sum("motion_so_far", "motion")
    )
    return ranked.rows.select(
        "program",
        "cycles",
        "machines",
        "sites",
        (F.col("at")[0] / 1000).alias("median_min"),
        (F.col("at")[1] / 1000).alias("p90_min"),
        (F.col("motion") / 1000).alias("motion_min"),
        "motion_rank",
        safe_divide("motion_so_far", fleet_motion).alias("cumulative_share"),
    )


def standard_cycle_times(cycles: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each program's standard cutting time as the mean motion time after sigma clipping.

    Clipping repeats until no outliers remain. It runs on each program's histogram, so all iterations
    share a single shuffle.
    """
    bins = F.sort_array(F.collect_list(F.struct("time", "cycles")))
    histograms = (
        time_histogram(cycles, "motion_min").groupBy("program").agg(bins.alias("bins"))
    )
    bin_arrays = histograms.select("program", "bins.time", "bins.cycles")
    return bin_arrays.mapInPandas(
        lambda batches: trim_histograms(batches, num_stddevs), TRIMMED_STATS_SCHEMA
    )


def program_changeovers(passes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count changeovers per site and program pair, and summarize the seconds between their passes."""
    day_window = Window.partitionBy(*MACHINE_DAY).orderBy("segment_id")
    transitions = passes.where(is_named("program", rules)).select(
        "site_id",
        F.lag("program").over(day_window).alias("from_program"),
        F.col("program").alias("to_program"),
        elapsed_seconds(F.lag("end_ts").over(day_window), "start_ts").alias("seconds"),
    )
    return (
        transitions.where(F.col("from_program") != F.col("to_program"))
        .groupBy("site_id", "from_program", "to_program")
        .agg(
            F.count("*").alias("changeovers"),
            total_seconds("seconds").alias("total_s"),
            F.min("seconds").alias("min_s"),
            F.max("seconds").alias("max_s"),
        )
    )


def slow_cycles(cycles: DataFrame, factor: float = 2, min_cycles: int = 5) -> DataFrame:
    """Return cycles whose motion time exceeds `factor` times the median for their machine and program."""
    group_keys = [*MACHINE, "program"]
    cycle_times = materialize(
        cycles.select(
            *MACHINE_DAY,
            "cycle_id",
            "program",
            "motion_min",
            to_thousandths().alias("time"),
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_keys).orderBy("time")
    )
    bins = (
        cycle_times.groupBy(*group_keys, "time")
        .count()
        .withColumns(
            {
                "so_far": cumulative_count,
                "peers": F.sum("count").over(Window.partitionBy(group_keys)),
            }
        )
    )
    lower, upper = (
        F.min(F.when(2 * F.col("so_far") >= F.col("peers") + n, F.col("time")))
        for n in (0, 1)
    )
    medians = (
        bins.where(F.col("peers") >= min_cycles)
        .groupBy(*group_keys, "peers")
        .agg(((lower + upper) / 2).alias("median"))
    )
    with_medians = LookupTable.of(medians).join_to(cycle_times, *group_keys)
    return with_medians.where(F.col("time") > factor * F.col("median")).select(
        *MACHINE_DAY,
        "cycle_id",
        "program",
        "motion_min",
        "peers",
        (F.col("median") / 1000).alias("median_min"),
        safe_divide("time", "median").alias("ratio"),
    )


def cycle_time_drift(cycles: DataFrame, min_days: int = 4) -> DataFrame:
    """Fit a linear trend to daily median motion time per machine and program, and return its endpoints.

    The slope is computed from integer sums, so a constant series has a slope of exactly zero.
    """
    daily = cycles.groupBy(*MACHINE_DAY, "program").agg(
        F.median(to_thousandths()).alias("median")
    )
    epoch_day = F.unix_date("report_date").cast("decimal(7,0)")
    doubled_median = (F.col("median") * 2).cast("decimal(7,0)")
    num_days = F.count("*").cast("decimal(7,0)")
    slope = safe_divide(
        num_days * F.sum(epoch_day * doubled_median)
        - F.sum(epoch_day) * F.sum(doubled_median),
        num_days * F.sum(epoch_day * epoch_day) - F.sum(epoch_day) * F.sum(epoch_day),
    )
    mean = safe_divide(F.sum(doubled_median), num_days)

    def predict_minutes(day: Column) -> Column:
        return (
            mean + slope * safe_divide(day * num_days - F.sum(epoch_day), num_days)
        ) / 2000

    return (
        daily.groupBy(*MACHINE, "program")
        .agg(
            F.count("*").alias("days"),
            F.min("report_date").alias("first_day"),
            F.max("report_date").alias("last_day"),
            (mean / 2000).alias("mean_min"),
            predict_minutes(F.min(epoch_day)).alias("fitted_first_min"),
            predict_minutes(F.max(epoch_day)).alias("fitted_last_min"),
        )
        .where(F.col("days") >= min_days)
    )
