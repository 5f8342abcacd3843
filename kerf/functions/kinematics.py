"""Displacement and velocity of the cutting head, in millimetres and seconds."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerf.functions.columns import to_column
from kerf.functions.numeric import round_scaled
from kerf.schema import MOVING, STOPPED


def displacement(start: Column | str, end: Column | str) -> Column:
    """Return the displacement along one axis, rounded to three decimals."""
    return round_scaled(to_column(end) - to_column(start), 3)


def axis_velocity(distance: Column | str, seconds: Column | str) -> Column:
    """Return the velocity along one axis, rounded to three decimals.

    For a zero duration, the result is signed infinity if the position changed and null otherwise.
    """
    distance = to_column(distance)
    seconds = to_column(seconds)
    signed_infinity = F.when(distance > 0, math.inf).when(distance < 0, -math.inf)
    return F.when(seconds == 0, signed_infinity).otherwise(
        round_scaled(F.try_divide(distance, seconds), 3)
    )


def exceeds(value: Column | str, threshold: Column | float) -> Column:
    """Check whether the absolute value exceeds a threshold; false for null."""
    return F.coalesce(F.abs(value) > threshold, F.lit(False))


def direction(velocity: Column | str) -> Column:
    """Return the sign of a velocity as -1, 0 or 1, preserving nulls."""
    return F.signum(velocity).cast("int")


def norm(x: Column | str, y: Column | str) -> Column:
    """Return the Euclidean norm of a vector."""
    x, y = to_column(x), to_column(y)
    return F.sqrt(x * x + y * y)


def speed(x_vel: Column | str, y_vel: Column | str) -> Column:
    """Return the speed in the XY plane, rounded to three decimals."""
    return round_scaled(norm(x_vel, y_vel), 3)


def signed_speed(x_vel: Column | str, y_vel: Column | str) -> Column:
    """Return the speed with the sign of `x_vel`, or of `y_vel` when `x_vel` is zero."""
    reference_vel = F.when(to_column(x_vel) == 0, to_column(y_vel)).otherwise(
        to_column(x_vel)
    )
    return direction(reference_vel) * speed(x_vel, y_vel) + 0.0


def is_stationary(velocity: Column | str) -> Column:
    """Check whether a velocity is zero; false for null."""
    return to_column(velocity).eqNullSafe(0.0)


def is_pass(velocity: Column | str = "vel") -> Column:
    """Check whether a run or segment is a cutting pass: its velocity is non-null and non-zero."""
    return exceeds(velocity, 0.0)


def state_name(is_stopped: Column | str) -> Column:
    """Map a stopped flag to the state label used in reports."""
    return F.when(to_column(is_stopped), STOPPED).otherwise(MOVING)
