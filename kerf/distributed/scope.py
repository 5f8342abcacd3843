"""Key-based filtering of tables to the data that one job run processes."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize_with_metrics
from kerf.distributed.skew import fits_broadcast, lookup_join


@dataclass(frozen=True)
class KeyScope:
    """A snapshot of dated keys, such as the pending site-days or the machine-days of a batch.

    The keys are materialized and their metrics computed once. They can then filter many tables, and
    stay unchanged while the job modifies their source tables. An empty scope is falsy.

    Attributes:
        rows: One row per key, with any additional attribute columns.
        keys: The key columns, with the date column last.
        first, last: The minimum and maximum date, or None if the scope is empty.
        small: Whether the keys are small enough to broadcast.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    first: datetime.date | None
    last: datetime.date | None
    small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeyScope:
        """Create a scope by materializing a DataFrame that has one row per key."""
        date_bounds = {
            name: agg_fn(keys[-1]).cast("string")
            for name, agg_fn in (("first", F.min), ("last", F.max))
        }
        keys_df, metrics = materialize_with_metrics(
            df, date_bounds | {"small": fits_broadcast(df.sparkSession, keys)}
        )
        min_date, max_date = (
            metrics[name] and datetime.date.fromisoformat(metrics[name])
            for name in date_bounds
        )
        return cls(keys_df, tuple(keys), min_date, max_date, metrics["small"])

    @classmethod
    def touched_by(cls, df: DataFrame, keys: Sequence[str]) -> KeyScope:
        """Create a scope from the distinct keys in a DataFrame."""
        return cls.of(df.select(*keys).distinct(), keys)

    def __bool__(self) -> bool:
        return self.first is not None

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are in the scope. The date filter is pushed down to the scan."""
        if not self:
            return df.filter(F.lit(False))
        in_range = F.col(self.keys[-1]).between(str(self.first), str(self.last))
        return self._join(df.filter(in_range), "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not in the scope."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        joined = lookup_join(
            df, self.rows.select(*self.keys), self.keys, how, self.small
        )
        return joined.select(*df.columns)
