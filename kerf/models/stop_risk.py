"""Predict, at the moment a machine stops, whether the stop will be long."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize
from kerf.distributed.sequences import OrderedGroups
from kerf.distributed.skew import lookup_join
from kerf.models.holdout import is_test_day, get_latest_date
from kerf.operators.cycles import is_closed_stop
from kerf.schema import MACHINE, MACHINE_DAY

# Both values were tuned on a validation week within the training days of the sample fleet.
# Stop count at which a machine's or a day's observed long-stop rate gets 50% weight against the prior.
PRIOR_STOPS = 30
# Prior scale of the regression coefficients. For a small fleet, the coefficients stay near zero.
PRIOR_WEIGHT = 0.05


def backtest_stop_risk(segments: DataFrame, long_stop_min: float = 5) -> DataFrame:
    """Train on all but the last seven days and predict the `risk` of each stop on the held-out days.

    The baseline is the machine's historical long-stop rate, which a logistic regression adjusts for
    the machine's earlier stops that day. Predictions use no data from after the stop starts.
    """
    segments = materialize(
        segments.select(
            *MACHINE_DAY, "segment_id", "state", "start_ts", "end_ts", "duration_min"
        )
    )
    stops = segments.filter(is_closed_stop()).withColumns(
        {
            "label": (F.col("duration_min") >= long_stop_min).cast("long"),
            "training": ~is_test_day(get_latest_date(segments)),
        }
    )
    num_examples, base_rate = (
        stops.filter("training").agg(F.count("*"), F.avg("label")).first()
    )
    if base_rate in (None, 0, 1):
        scored = stops.withColumn("risk", F.lit(base_rate).cast("double"))
    else:
        featurized = materialize(_with_features(stops, base_rate))
        featurized = featurized.withColumn("features", array_to_vector("features"))
        regression = GeneralizedLinearRegression(
            family="binomial",
            offsetCol="habit_odds",
            predictionCol="risk",
            regParam=1 / (PRIOR_WEIGHT**2 * num_examples * base_rate * (1 - base_rate)),
        )
        scored = regression.fit(featurized.filter("training")).transform(featurized)
    is_long = F.col("label").cast("boolean").alias("is_long")
    return scored.filter(~F.col("training")).select(
        *MACHINE_DAY, "segment_id", "start_ts", is_long, "risk"
    )


def _with_features(stops: DataFrame, base_rate: float) -> DataFrame:
    ordered_stops = (
        OrderedGroups.of(stops, MACHINE_DAY, ["segment_id"])
        .with_position("stop_no")
        .with_running_sum("long_so_far", "label")
        .with_previous("previous_min", "duration_min")
    )
    machine_rate = F.col("habit")
    intraday_rate = _smoothed_rate(
        F.col("long_so_far") - F.col("label"), F.col("stop_no") - 1, machine_rate
    )
    features = F.array(
        _log_odds(intraday_rate) - _log_odds(machine_rate),
        F.isnull("previous_min").cast("double"),
        F.log1p(F.coalesce("previous_min", F.lit(0.0))),
    )
    rate_lookup = materialize(_machine_long_stop_rates(stops, base_rate))
    joined = lookup_join(ordered_stops.rows, rate_lookup, MACHINE_DAY, "inner")
    return joined.withColumns(
        {"habit_odds": _log_odds(machine_rate), "features": features}
    )


def _machine_long_stop_rates(stops: DataFrame, base_rate: float) -> DataFrame:
    """For each machine-day, compute the machine's smoothed long-stop rate on all other training days.

    Excluding the day itself prevents a training stop's label from leaking into its own feature.
    """
    daily_counts = stops.groupBy(*MACHINE_DAY).agg(
        F.count_if(F.col("training") & (F.col("label") == 1)).alias("long"),
        F.count_if("training").alias("stops"),
    )
    machine_window = Window.partitionBy(*MACHINE)
    num_long, num_stops = (
        F.sum(name).over(machine_window) - F.col(name) for name in ("long", "stops")
    )
    return daily_counts.select(
        *MACHINE_DAY,
        _smoothed_rate(num_long, num_stops, F.lit(base_rate)).alias("habit")
    )


def _smoothed_rate(num_long: Column, num_stops: Column, prior_rate: Column) -> Column:
    return (num_long + PRIOR_STOPS * prior_rate) / (num_stops + PRIOR_STOPS)


def _log_odds(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)
