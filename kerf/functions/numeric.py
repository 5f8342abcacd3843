"""Rounding, exact sums and safe division.

Rounded values are compared with the speed thresholds, so the rounding rule can change a machine's
state and not just a digit. Spark's `round` and `bround` work on a double's shortest decimal
representation and match neither rule used here.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerf.functions.columns import to_column


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one check covers both."""
    return F.when(F.abs(value) < math.inf, to_column(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def round_scaled(value: Column | str, decimals: int) -> Column:
    """Round a measurement: scale, round half to even, scale back. Never returns -0.0."""
    scale = 10.0**decimals
    return F.rint(to_column(value) * scale) / scale + 0.0


def round_display(value: Column | str) -> Column:
    """Round to two decimals for display in tables, based on the double's exact binary value."""
    return F.call_function("format_number", to_column(value), F.lit("0.00")).cast(
        "double"
    )


def to_scaled_int(value: Column | str, decimals: int) -> Column:
    """Convert a value to a fixed-point integer, e.g. 1.25 with two decimals becomes 125."""
    return F.rint(to_column(value) * 10.0**decimals).cast("long")


def exact_sum(value: Column | str, decimals: int) -> Column:
    """Aggregate: the sum of values with `decimals` decimal places; 0 if there are none.

    Values are scaled to whole numbers before summing, so the result does not depend on how the rows
    are partitioned. As doubles they are exact up to 2^53 and, unlike integers, cannot overflow.
    """
    scale = 10.0**decimals
    return F.coalesce(F.sum(F.rint(to_column(value) * scale)), F.lit(0.0)) / scale


def clamp(value: Column, low: float, high: float) -> Column:
    """The value limited to a range; null stays null."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
