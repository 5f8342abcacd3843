"""Infer which program a cycle ran from the machine's motion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.analytics.geometry import path_measures
from kerf.distributed.scratch import materialize
from kerf.distributed.skew import lookup_join
from kerf.functions.aggregates import first_non_null
from kerf.functions.kinematics import is_pass
from kerf.functions.labels import is_named
from kerf.models.holdout import is_test_day, get_latest_date
from kerf.operators.cycles import cycle_summary
from kerf.operators.timeline import Timeline
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE, MACHINE_DAY

CYCLE_KEY = (*MACHINE_DAY, "cycle_id")

# Features that cycles of the same program tend to share. The lengths identify the part; the later
# sets only capture what a machine or site usually cuts, and the empty set is the global fallback.
FEATURE_SETS = (
    ("site_id", "reach_mm"),
    ("site_id", "first_pass_mm"),
    ("reach_mm", "first_pass_mm"),
    (*MACHINE_DAY, "hour"),
    MACHINE,
    ("site_id",),
    (),
)


def build_cycle_features(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize cycles with their start hour and the extents of all passes and of the first pass.

    An extent is the longer side of the bounding box, in whole mm.
    """

    def null_unless_pass(name: str) -> Column:
        return F.when(is_pass(), F.col(name))

    bounds = [
        (null_unless_pass(f"{axis}_low"), null_unless_pass(f"{axis}_high"))
        for axis in "xy"
    ]
    cycle_extent = F.greatest(*(F.max(high) - F.min(low) for low, high in bounds))
    pass_extent = F.greatest(*(high - low for low, high in bounds))
    return cycle_summary(
        Timeline.of(log, rules, path_measures()).segments,
        _to_whole_mm(cycle_extent).alias("reach_mm"),
        _to_whole_mm(first_non_null(pass_extent, "segment_id")).alias("first_pass_mm"),
    ).withColumn("hour", F.hour("start_ts"))


def fit_program_model(cycles: DataFrame) -> DataFrame:
    """Find the most frequent program (`guess`) and its error rate (`doubt`) per feature key (`clue`).

    The error rate is the share of other programs, smoothed with one extra miss to penalize rare keys.
    """
    program_counts = (
        cycles.select(_explode_feature_sets(), "program")
        .groupBy("clue", "program")
        .count()
    )
    return program_counts.groupBy("clue").agg(
        F.min_by("program", F.struct(-F.col("count"), "program")).alias("guess"),
        (1 - F.max("count") / (F.sum("count") + 1)).alias("doubt"),
    )


def predict_programs(cycles: DataFrame, model: DataFrame) -> DataFrame:
    """Return each cycle's `predicted_program`, using its feature key with the lowest error rate."""
    candidates = lookup_join(
        cycles.select(*CYCLE_KEY, _explode_feature_sets()), model, ["clue"], "left"
    )
    best_candidate = F.min(F.when(F.isnotnull("guess"), F.struct("doubt", "guess")))
    return candidates.groupBy(*CYCLE_KEY).agg(
        best_candidate["guess"].alias("predicted_program")
    )


def infer_missing_programs(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Predict the program for cycles that have motion but no program name (role `unnamed`).

    Named cycles from the last seven days are held out of training and also predicted (role `test`),
    so that prediction accuracy can be measured.
    """
    cycles = materialize(build_cycle_features(log, rules))
    role = F.when(~is_named("program", rules), "unnamed").when(
        is_test_day(get_latest_date(cycles)), "test"
    )
    moving_cycles = cycles.filter(F.col("motion_min") > 0).withColumn("role", role)
    model = materialize(fit_program_model(moving_cycles.filter(F.isnull("role"))))
    to_score = moving_cycles.filter(F.isnotnull("role"))
    return to_score.select(*CYCLE_KEY, "role", "program").join(
        predict_programs(to_score, model), list(CYCLE_KEY)
    )


def _to_whole_mm(length: Column) -> Column:
    # Part lengths often end in .0 or .5, so offset the bin edges to avoid those values.
    return F.floor(length + 0.25)


def _explode_feature_sets() -> Column:
    """Explode into one `clue` per entry in `FEATURE_SETS`: a JSON key of feature names and values."""
    feature_keys = [
        (
            F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
            if columns
            else F.lit("{}")
        )
        for columns in FEATURE_SETS
    ]
    return F.explode(F.array(*feature_keys)).alias("clue")
