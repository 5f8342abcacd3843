"""Aggregates with an explicit ordering, unlike `first` and `last`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerf.functions.columns import to_column


def first_non_null(value: Column | str, order_by: Column | str) -> Column:
    """Return the first non-null value, ordered by `order_by`."""
    return F.min_by(value, F.when(F.isnotnull(value), to_column(order_by)))


def last_non_null(value: Column | str, order_by: Column | str) -> Column:
    """Return the last non-null value, ordered by `order_by`."""
    return F.max_by(value, F.when(F.isnotnull(value), to_column(order_by)))
