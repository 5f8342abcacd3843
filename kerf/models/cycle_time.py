"""Predict a cycle's cutting minutes from features known at its start, for planning and quoting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize
from kerf.distributed.skew import lookup_join
from kerf.functions.numeric import round_scaled
from kerf.models.holdout import is_test_day, get_latest_date
from kerf.operators.cycles import cycle_summary, production_cycles
from kerf.operators.runs import Measure
from kerf.operators.timeline import Timeline
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE, MACHINE_DAY

# (grouping keys, shrinkage) for each factor, in fitting order. Shrinkage is the cycle count at which
# a group's own median gets 50% weight, so that rare groups stay close to the coarser estimate.
FACTORS = (
    (("program",), 0),
    (("feed_class",), 5),
    (MACHINE, 5),
    ((*MACHINE, "program"), 2),
)
FEED_CLASS_WIDTH = 5


@dataclass(frozen=True)
class CycleTimeModel:
    """Multiplicative model: the median cycle time scaled by one factor per entry in `FACTORS`.

    Each factor is fitted to the median residual of the earlier ones, making it robust to aborted cuts
    and multi-pass cycles. Factors are stored as DataFrames and stay distributed; keys not seen in
    training get a factor of 1.
    """

    log_typical: float | None
    log_factors: tuple[DataFrame, ...]

    @classmethod
    def fit(cls, cycles: DataFrame) -> CycleTimeModel:
        """Fit the model on production cycles that include the `feed_override` of their first event."""
        log_typical = cycles.agg(F.log(F.median("motion_min"))).first()[0]
        residual = F.log("motion_min") - F.lit(log_typical)
        df = _with_feed_class(cycles).withColumn("residual", residual)
        # An exact median keeps one count per distinct value, so round to bound the cardinality.
        median_residual = F.median(round_scaled("residual", 3))
        effect_tables = []
        for keys, shrinkage in FACTORS:
            effect = median_residual * F.count("*") / (F.count("*") + shrinkage)
            effect_tables.append(
                materialize(df.groupBy(*keys).agg(effect.alias("effect")))
            )
            df = _add_effect(df, effect_tables[-1], "residual", -1)
        return cls(log_typical, tuple(effect_tables))

    def predict(self, cycles: DataFrame) -> DataFrame:
        """Add `predicted_min`, which is null only if there was no training data."""
        df = _with_feed_class(cycles).withColumn(
            "log_min", F.lit(self.log_typical).cast("double")
        )
        for effect_table in self.log_factors:
            df = _add_effect(df, effect_table, "log_min", 1)
        return df.select(*cycles.columns, F.exp("log_min").alias("predicted_min"))


def backtest_cycle_times(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Train on all but the last seven days and predict production cycle times for the held-out days."""
    first_step = Measure(F.min, F.struct("step_no", "feed_override"))
    timeline = Timeline.of(log, rules, {"opening": first_step})
    first_feed = F.min("opening")["feed_override"].alias("feed_override")
    all_cycles = materialize(cycle_summary(timeline.segments, first_feed))
    is_test = is_test_day(get_latest_date(all_cycles))
    cycles = production_cycles(all_cycles, rules)
    predictions = CycleTimeModel.fit(cycles.filter(~is_test)).predict(
        cycles.filter(is_test)
    )
    return predictions.select(
        *MACHINE_DAY, "cycle_id", "program", "motion_min", "predicted_min"
    )


def _with_feed_class(cycles: DataFrame) -> DataFrame:
    return cycles.withColumn(
        "feed_class", F.rint(F.col("feed_override") / FEED_CLASS_WIDTH)
    )


def _add_effect(
    df: DataFrame, effect_table: DataFrame, target_col: str, sign: int
) -> DataFrame:
    joined = lookup_join(df, effect_table, effect_table.columns[:-1], "left")
    effect = sign * F.coalesce("effect", F.lit(0.0))
    return joined.withColumn(target_col, F.col(target_col) + effect).drop("effect")
