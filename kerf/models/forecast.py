"""Forecast each machine's daily motion minutes."""

import datetime
import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize
from kerf.functions.numeric import clamp, exact_sum
from kerf.models.holdout import TEST_DAYS, get_latest_date
from kerf.schema import MACHINE, MACHINE_DAY

MINUTES_PER_DAY = 1440
WEEKDAYS = range(7)

# Values at maximum uncertainty (a 50% chance of working each day): the prior weight of the fleet's
# weekly seasonality, in weeks of machine history, and the damping of the resulting seasonal effect.
# Both were tuned on a validation week within the training days of the sample fleet.
MAX_SEASONALITY_WEEKS = 30
MAX_DAMPING = 0.25


def forecast_motion(
    history: DataFrame, start: datetime.date, horizon_days: int = TEST_DAYS
) -> DataFrame:
    """Forecast `horizon_days` dates beginning at `start`, given the machine totals for earlier dates.

    A machine's mean weekly total is allocated to weekdays by its probability of working on each.
    The less predictable the machine, the more the forecast is damped toward its daily mean.
    """
    weekday = F.weekday("report_date")
    machines = materialize(
        history.groupBy(*MACHINE).agg(
            F.min("report_date").alias("first_day"),
            F.count("*").alias("days_worked"),
            exact_sum("motion_min", 2).alias("total_min"),
            F.array(*(F.count_if(weekday == day) for day in WEEKDAYS)).alias("worked"),
        )
    )
    fleet_aggs = [
        F.coalesce(F.avg(F.get("worked", day)), F.lit(0.0)) for day in WEEKDAYS
    ]
    first_day, *fleet_means = machines.agg(F.min("first_day"), *fleet_aggs).first()
    span_days = (start - first_day).days if first_day else 1
    weekday_counts = Counter(
        (start - datetime.timedelta(offset + 1)).weekday()
        for offset in range(span_days)
    )

    probs = [F.get("chances", day) for day in WEEKDAYS]
    seasonality = 7 * F.get("chances", weekday) / sum(probs) - 1
    forecast = (
        F.col("total_min")
        / span_days
        * (1 + (1 - MAX_DAMPING * _outcome_uncertainty(probs)) * seasonality)
    )
    dates = F.sequence(F.lit(start), F.date_add(F.lit(start), horizon_days - 1))
    return (
        machines.withColumn(
            "chances", _working_probabilities(fleet_means, weekday_counts)
        )
        .withColumn("report_date", F.explode(dates))
        .select(
            *MACHINE_DAY, clamp(forecast, 0.0, MINUTES_PER_DAY).alias("forecast_min")
        )
    )


def _working_probabilities(fleet_means: list[float], weekday_counts: Counter) -> Column:
    """Estimate a machine's probability of working on each weekday, with fleet seasonality as a prior.

    Seasonality is applied as an exponent on the machine's overall activity rate, so a machine that
    works every day is expected to work on Sunday too.
    """

    def clipped_log(rate: float) -> float:
        return math.log(min(max(rate, 0.001), 0.999))

    activity_rate = F.col("days_worked") / weekday_counts.total()
    log_overall = clipped_log(sum(fleet_means) / weekday_counts.total())
    observed_rates = [
        F.get("worked", day) / weeks for day, weeks in weekday_counts.items()
    ]
    prior_weeks = 1 + (MAX_SEASONALITY_WEEKS - 1) * _outcome_uncertainty(observed_rates)
    probs = []
    for day in WEEKDAYS:
        power = (
            clipped_log(fleet_means[day] / weekday_counts[day]) / log_overall
            if weekday_counts[day]
            else 1.0
        )
        pseudo_count = prior_weeks * F.pow(activity_rate, power)
        probs.append(
            (F.get("worked", day) + pseudo_count) / (weekday_counts[day] + prior_weeks)
        )
    return F.array(*probs)


def _outcome_uncertainty(probs: list[Column]) -> Column:
    """Return the mean Bernoulli variance, scaled from 0 (all certain) to 1 (all probabilities 0.5)."""
    return sum(4 * p * (1 - p) for p in probs) / len(probs)


def backtest_motion(totals: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast the last `test_days` complete days from earlier history; return actuals and forecasts.

    The latest day in a log is excluded because it is still incomplete.
    """
    totals = materialize(totals.select(*MACHINE_DAY, "motion_min"))
    start = (get_latest_date(totals) or datetime.date.max) - datetime.timedelta(
        test_days
    )
    forecast = forecast_motion(
        totals.filter(F.col("report_date") < start), start, test_days
    )
    actual = F.coalesce("motion_min", F.lit(0.0)).alias("actual_min")
    return forecast.join(totals, list(MACHINE_DAY), "left").select(
        *MACHINE_DAY, actual, "forecast_min"
    )
