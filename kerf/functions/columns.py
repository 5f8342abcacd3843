"""Helpers for building expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def pushdown_barrier(value: Column) -> Column:
    """Wrap a value in a single-row generator to block predicate pushdown on it.

    A pushed-down filter inlines every expression that it depends on, once per reference. For a
    value that is built in many steps, that costs far more than filtering early saves.
    """
    return F.explode(F.array(value))
