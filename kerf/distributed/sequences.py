"""Skew-tolerant window functions over ordered groups of any size.

A Spark window processes each group in a single task. That is the best plan for a typical machine-day:
all later windows and aggregations reuse one shuffle. It fails on heavily skewed data, so groups above
`spark.kerf.maxGroupRows` are range-partitioned into consecutive slices instead. The window then runs
per slice. The value a slice needs from other slices (its carry), such as the preceding row count or
the next slice's first row, comes from a summary with one row per slice. Both plans return the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize, materialize_with_metrics
from kerf.distributed.skew import (
    GroupSizes,
    LookupTable,
    count_groups,
    find_skewed_groups,
    max_group_rows,
    configure_split_size,
    salted_join,
    spread,
    estimate_num_tasks,
)

_PARTITION_ID_COL = "_slice"
_ROW_POSITION_COL = "_place"
_CARRY_COL = "_carry"
_REQUIRE_ALL_CLUSTER_KEYS_KEY = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered within each group.

    Attributes:
        keys: The grouping columns. They are never null.
        order: The sort columns, which order a group's rows without ties.
        whole: The rows of non-skewed groups.
        sliced: The rows of skewed groups, if any. Each row also has the partition ID of its slice
            and a position that increases monotonically in sort order.
        tasks: The number of tasks for the non-skewed groups. It scales with the row count to keep
            per-task memory bounded.
        slices: The number of slices (range partitions). Each is processed by a separate task.
        dealt: Whether `sliced` has been repartitioned by slice since it was last materialized.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None = None
    tasks: int | None = None
    slices: int = 0
    dealt: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sizes: GroupSizes | None = None,
    ) -> OrderedGroups:
        """Group and order a DataFrame. Its groups are counted first, so it should be cheap to scan twice.

        Pass precomputed group `sizes` to skip the count.
        """
        sizes = sizes or count_groups(df, keys)
        configure_split_size(df.sparkSession, sizes.tasks)
        hot_keys, sliced, slices = sizes.hot, None, 0
        if hot_keys is not None:
            skewed_df = df.join(hot_keys.groups, list(keys), "left_semi")
            slices = _estimate_num_partitions(df.sparkSession, sizes)
            sliced = _range_partition(skewed_df, [*keys, *order], slices)
            df = df.join(hot_keys.groups, list(keys), "left_anti")
        return cls(
            tuple(keys),
            tuple(order),
            spread(df, keys, sizes.tasks),
            sliced,
            sizes.tasks,
            slices,
        )

    @classmethod
    def single(cls, df: DataFrame, order: Sequence[str]) -> OrderedGroups:
        """Treat an entire DataFrame as one ordered group, which is always range-partitioned."""
        df = df.withColumn("_all", F.lit(0))
        slices = _estimate_num_partitions(df.sparkSession, count_groups(df, ["_all"]))
        sliced = _range_partition(df, order, slices)
        return cls(
            ("_all",), tuple(order), df.filter(F.lit(False)), sliced, slices=slices
        )

    @property
    def rows(self) -> DataFrame:
        """The rows of all groups as one DataFrame."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(
            self.sliced.drop(_PARTITION_ID_COL, _ROW_POSITION_COL)
        )

    @property
    def ordinary(self) -> OrderedGroups:
        """Only the non-skewed groups, which each fit in one task."""
        return replace(self, sliced=None)

    @property
    def oversized(self) -> OrderedGroups:
        """Only the skewed groups, which are range-partitioned."""
        return replace(self, whole=self.whole.filter(F.lit(False)), tasks=self.slices)

    def transform(self, func: Callable[..., DataFrame], *args) -> OrderedGroups:
        """Apply a row-wise transformation, which must pass through any extra columns."""
        sliced = None if self.sliced is None else func(self.sliced, *args)
        return replace(self, whole=func(self.whole, *args), sliced=sliced)

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add or replace columns using row-wise expressions."""
        return self.transform(lambda df: df.withColumns(columns))

    def drop(self, *cols: str) -> OrderedGroups:
        """Drop columns."""
        return self.transform(lambda df: df.drop(*cols))

    def split_by(self, *cols: str) -> OrderedGroups:
        """Subdivide each group by adding columns to the grouping key."""
        order = tuple(name for name in self.order if name not in cols)
        return replace(self, keys=(*self.keys, *cols), order=order or self.order)

    def with_position(self, output_col: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self._scan(
            output_col,
            local=lambda window: F.row_number().over(window).cast("long"),
            summary=F.count("*"),
            carry=_sum_preceding,
            combine=_add_carry,
        )

    def with_running_count(self, output_col: str, flag_col: str) -> OrderedGroups:
        """Add a running count of flagged rows, including the current row."""
        return self._running(
            output_col, F.count_if(flag_col), _sum_preceding, _add_carry
        )

    def with_running_sum(self, output_col: str, value_col: str) -> OrderedGroups:
        """Add a running sum of a non-null column, including the current row."""
        return self._running(output_col, F.sum(value_col), _sum_preceding, _add_carry)

    def with_running_max(self, output_col: str, value_col: str) -> OrderedGroups:
        """Add a running maximum, including the current row."""
        return self._running(output_col, F.max(value_col), _max_preceding, F.greatest)

    def with_next(self, output_col: str, columns: Sequence[str]) -> OrderedGroups:
        """Add a struct of the next row's `columns` (lead); null for a group's last row."""
        return self._neighbour(output_col, columns, F.lead, F.min_by)

    def with_previous(
        self, output_col: str, value_col: str, offset: int = 1
    ) -> OrderedGroups:
        """Add the value from `offset` rows earlier (lag); null where the group has no such row."""
        whole = self.whole.withColumn(
            output_col, F.lag(value_col, offset).over(self._window())
        )
        if self.sliced is None:
            return replace(self, whole=whole)
        # A slice may have fewer rows than the offset, so lag the skewed groups one row at a time.
        lagged = self.with_columns(**{output_col: F.col(value_col)})
        for _ in range(offset):
            with_struct = lagged._neighbour(output_col, [output_col], F.lag, F.max_by)
            lagged = with_struct.with_columns(
                **{output_col: F.col(output_col)[output_col]}
            )
        return replace(lagged, whole=whole)

    def with_stretch_id(self, output_col: str, value_col: str) -> OrderedGroups:
        """Assign a 1-based ID to each run of consecutive equal values in a non-null column."""
        is_run_start = ~F.col(output_col).eqNullSafe(F.col(value_col))
        flagged = self.with_previous(output_col, value_col).with_columns(
            **{output_col: is_run_start}
        )
        return flagged._stored().with_running_count(output_col, output_col)

    def with_stretch_key(
        self, output_col: str, flag_col: str, position_col: str
    ) -> OrderedGroups:
        """Add a gaps-and-islands key that, together with the flag, identifies each run of equal flags.

        The key is the count of preceding rows with the opposite flag. It takes one window where
        `with_stretch_id` takes two, but requires `position_col` to be a row number without gaps.
        """
        counted = self.with_running_count(output_col, flag_col)
        return counted.with_columns(
            **{output_col: _run_key(flag_col, F.col(position_col), F.col(output_col))}
        )

    def with_totals(
        self, by: Sequence[str], aggregates: dict[str, Column]
    ) -> OrderedGroups:
        """Add window aggregates partitioned by the grouping keys and `by`."""
        if self.sliced is not None and self.order[0] in by:
            return self._totals_of_ties(by, aggregates)
        return self._totals(by, aggregates, Window.partitionBy(*self.keys, *by))

    def with_stretch_totals(
        self, run_id_col: str, aggregates: dict[str, Column]
    ) -> OrderedGroups:
        """Like `with_totals`, by a run ID that increases in sort order; later windows reuse its sort."""
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        window = self._window(run_id_col).rowsBetween(*unbounded_frame)
        with_totals = self._totals([run_id_col], aggregates, window)
        return replace(with_totals, order=(run_id_col, *self.order))

    def collapse(
        self, by: Sequence[str], aggregates: dict[str, Column], order: Sequence[str]
    ) -> OrderedGroups:
        """Aggregate each group on the `by` columns; an output row keeps its first input row's position.

        `order` names the output columns that express that ordering. If no group is still skewed
        after aggregation, all groups switch to the non-skewed plan.
        """
        whole = self.whole.groupBy(*self.keys, *by).agg(*_alias_aggregates(aggregates))
        if self.sliced is None:
            return replace(self, order=tuple(order), whole=whole)
        position_aggs = {
            name: F.min(name) for name in (_PARTITION_ID_COL, _ROW_POSITION_COL)
        }
        sliced = materialize(
            self.sliced.groupBy(*self.keys, *by).agg(
                *_alias_aggregates(aggregates | position_aggs)
            )
        )
        aggregated = replace(
            self, order=tuple(order), whole=whole, sliced=sliced, dealt=False
        )
        if find_skewed_groups(sliced, self.keys):
            return aggregated
        return replace(
            aggregated,
            whole=spread(aggregated.rows, self.keys, self.tasks),
            sliced=None,
        )

    def collapse_stretches(
        self,
        output_col: str,
        flag_col: str,
        position_col: str,
        by: Sequence[str],
        aggregates: dict[str, Column],
    ) -> OrderedGroups:
        """Aggregate runs: apply `with_stretch_key`, then `collapse` by that key, the flag and `by`.

        The aggregates must produce `position_col` and be reapplicable to their own output. Each slice
        can then be partially aggregated and its run keys offset afterwards, so it is scanned only once.
        """
        by = [output_col, flag_col, *by]
        keyed = self.ordinary.with_stretch_key(output_col, flag_col, position_col)
        if self.sliced is not None:
            running_flag_count = F.count_if(flag_col).over(
                _cumulative_window(self._window(_PARTITION_ID_COL))
            )
            helper_aggs = {
                _ROW_POSITION_COL: F.min(_ROW_POSITION_COL),
                "_flagged": F.count_if(flag_col),
            }
            partial_df = materialize(
                self._in_own_tasks()
                .withColumn(
                    output_col,
                    _run_key(flag_col, F.col(position_col), running_flag_count),
                )
                .groupBy(*self.keys, _PARTITION_ID_COL, *by)
                .agg(*_alias_aggregates(aggregates | helper_aggs))
            )
            key_offset = _run_key(flag_col, F.lit(0), F.coalesce(_CARRY_COL, F.lit(0)))
            with_carry = _join_carries(
                partial_df, self._carries(partial_df, F.sum("_flagged"), _sum_preceding)
            )
            keyed = replace(
                keyed,
                sliced=with_carry.withColumn(
                    output_col, F.col(output_col) + key_offset
                ),
            )
        return keyed.collapse(by, aggregates, [position_col])

    def join(self, lookup_df: DataFrame, by: str) -> OrderedGroups:
        """Inner-join a lookup table that has one row per group and value of `by`."""
        join_keys = [*self.keys, by]
        if self.sliced is None:
            return replace(self, whole=self._join_whole(lookup_df, join_keys))
        lookup_df = materialize(lookup_df)
        sliced = salted_join(materialize(self.sliced), lookup_df, join_keys, "inner")
        return replace(
            self,
            whole=self._join_whole(lookup_df, join_keys),
            sliced=sliced,
            dealt=False,
        )

    def _join_whole(self, lookup_df: DataFrame, join_keys: list[str]) -> DataFrame:
        """Join the non-skewed rows, keeping the task count if Spark requires a shuffle on all join keys."""
        if (
            self.tasks
            and lookup_df.sparkSession.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_KEY).lower()
            == "true"
        ):
            return spread(self.whole, join_keys, self.tasks).join(
                spread(lookup_df, join_keys, self.tasks), join_keys
            )
        return self.whole.join(lookup_df, join_keys)

    def _stored(self) -> OrderedGroups:
        return (
            self
            if self.sliced is None
            else replace(self, sliced=materialize(self.sliced), dealt=False)
        )

    def _in_own_tasks(self) -> DataFrame:
        """Return `sliced` with one slice per task. Hash partitioning would give some tasks several."""
        return (
            self.sliced
            if self.dealt
            else self.sliced.repartitionById(self.slices, _PARTITION_ID_COL)
        )

    def _totals(
        self, by: Sequence[str], aggregates: dict[str, Column], window: WindowSpec
    ) -> OrderedGroups:
        window_exprs = {name: expr.over(window) for name, expr in aggregates.items()}
        whole = self.whole.withColumns(window_exprs)
        if self.sliced is None:
            return replace(self, whole=whole)
        # Replicate the totals to the slices that need them, so the join stays partitioned by slice.
        key = F.struct(*self.keys, *by)
        totals = _aggregate_per_partition(
            self.sliced.withColumn("_by", key), aggregates
        )
        with_carry = _join_carries(self._in_own_tasks().withColumn("_by", key), totals)
        sliced = with_carry.withColumns(
            {name: F.col(_CARRY_COL)[name] for name in aggregates}
        )
        return replace(
            self, whole=whole, sliced=sliced.drop("_by", _CARRY_COL), dealt=True
        )

    def _totals_of_ties(
        self, by: Sequence[str], aggregates: dict[str, Column]
    ) -> OrderedGroups:
        """Add aggregates over rows that tie on the first sort column, such as duplicate events.

        Only ties at a slice boundary can span slices. All others are aggregated within their slice.
        """
        sort_col = F.col(self.order[0])
        key = F.struct(*self.keys, *by)
        carry = F.col(_CARRY_COL)
        bounds = F.array(
            F.min_by(sort_col, _ROW_POSITION_COL), F.max_by(sort_col, _ROW_POSITION_COL)
        )
        with_bounds = _join_carries(
            self.sliced,
            self.sliced.groupBy(*self.keys, _PARTITION_ID_COL).agg(
                bounds.alias(_CARRY_COL)
            ),
        )
        boundary_rows = with_bounds.filter(
            sort_col.eqNullSafe(carry[0]) | sort_col.eqNullSafe(carry[1])
        )
        boundary_totals = _aggregate_per_partition(
            boundary_rows.withColumn("_by", key), aggregates
        )
        slice_window = Window.partitionBy(*self.keys, _PARTITION_ID_COL, *by)
        totals = {
            name: F.when(carry.isNull(), expr.over(slice_window)).otherwise(carry[name])
            for name, expr in aggregates.items()
        }
        sliced = _join_carries(
            self._in_own_tasks().withColumn("_by", key), boundary_totals
        ).withColumns(totals)
        return replace(
            self.ordinary.with_totals(by, aggregates),
            sliced=sliced.drop("_by", _CARRY_COL),
        )._stored()

    def _running(
        self, output_col: str, agg: Column, carry: Callable, combine: Callable
    ) -> OrderedGroups:
        return self._scan(
            output_col,
            lambda window: agg.over(_cumulative_window(window)),
            agg,
            carry,
            combine,
        )

    def _neighbour(
        self,
        output_col: str,
        columns: Sequence[str],
        offset_fn: Callable,
        boundary_fn: Callable,
    ) -> OrderedGroups:
        return self._scan(
            output_col,
            local=lambda window: offset_fn(F.struct(*columns)).over(window),
            summary=F.struct(
                *(
                    boundary_fn(column, _ROW_POSITION_COL).alias(column)
                    for column in columns
                )
            ),
            carry=lambda boundary_row, slices: offset_fn(boundary_row).over(slices),
            combine=F.coalesce,
        )

    def _scan(
        self,
        output_col: str,
        local: Callable[[WindowSpec], Column],
        summary: Column,
        carry: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Apply the window function `local`; within a slice, `combine` merges its result with the carry."""
        whole = self.whole.withColumn(output_col, local(self._window()))
        if self.sliced is None:
            return replace(self, whole=whole)
        expr = combine(local(self._window(_PARTITION_ID_COL)), F.col(_CARRY_COL))
        with_carry = _join_carries(
            self._in_own_tasks(), self._carries(self.sliced, summary, carry)
        )
        return replace(
            self,
            whole=whole,
            sliced=with_carry.withColumn(output_col, expr).drop(_CARRY_COL),
            dealt=True,
        )

    def _carries(
        self,
        df: DataFrame,
        summary: Column,
        carry: Callable[[Column, WindowSpec], Column],
    ) -> DataFrame:
        """Aggregate each slice, then apply the `carry` window function over each group's summaries."""
        summary_window = Window.partitionBy(*self.keys).orderBy(_PARTITION_ID_COL)
        summaries = df.groupBy(*self.keys, _PARTITION_ID_COL).agg(
            summary.alias(_CARRY_COL)
        )
        return summaries.withColumn(
            _CARRY_COL, carry(F.col(_CARRY_COL), summary_window)
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)


def range_join(
    df: DataFrame,
    ranges_df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    start_col: str,
    length: str,
) -> DataFrame:
    """Join each row to its containing range, which covers `length` positions from `start_col`.

    Both sides are binned by position, with the mean range length as the bin size. However much the
    lengths vary, this takes about two comparisons per row and two copies per range.
    """
    ranges_df, metrics = materialize_with_metrics(
        ranges_df, {"mean": F.ceil(F.avg(length))}
    )
    start = F.col(start_col)
    end = F.col(start_col) + F.col(length) - 1

    def to_bin(position: Column) -> Column:
        return F.call_function("div", position, F.lit(metrics["mean"] or 1))

    binned_ranges = LookupTable.of(
        ranges_df.withColumn(
            "_block", F.explode(F.sequence(to_bin(start), to_bin(end)))
        )
    )
    candidates = binned_ranges.join_to(
        df.withColumn("_block", to_bin(F.col(position_col))), *keys, "_block"
    )
    return candidates.filter(F.col(position_col).between(start, end)).drop("_block")


def _aggregate_per_partition(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """Aggregate by `_by` and replicate each result to every slice that contains that key."""
    totals = F.struct(*_alias_aggregates(aggregates)).alias(_CARRY_COL)
    aggregated = df.groupBy("_by").agg(
        F.collect_set(_PARTITION_ID_COL).alias(_PARTITION_ID_COL), totals
    )
    return aggregated.withColumn(_PARTITION_ID_COL, F.explode(_PARTITION_ID_COL))


def _join_carries(df: DataFrame, carry_df: DataFrame) -> DataFrame:
    """Left-join `carry_df` on its non-carry columns, broadcasting it if small to avoid a shuffle."""
    lookup = LookupTable.of(carry_df)
    join_keys = [name for name in carry_df.columns if name != _CARRY_COL]
    return df.join(
        F.broadcast(lookup.rows) if lookup.small else lookup.rows, join_keys, "left"
    )


def _estimate_num_partitions(spark: SparkSession, sizes: GroupSizes) -> int:
    """Choose enough partitions that each fits a normal task, and several per core to keep all cores busy."""
    min_partitions = sizes.hot.parts if sizes.hot else 1
    num_tasks = estimate_num_tasks(
        spark, min(sizes.count, min_partitions * max_group_rows(spark))
    )
    return max(
        min_partitions, num_tasks or 1, 4 * spark.sparkContext.defaultParallelism
    )


def _range_partition(
    df: DataFrame, order: Sequence[str], num_partitions: int
) -> DataFrame:
    """Range-partition and materialize rows, so partition IDs and positions are stable across reads."""
    partitioned = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    id_columns = {
        _PARTITION_ID_COL: F.spark_partition_id(),
        _ROW_POSITION_COL: F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(id_columns))


def _run_key(flag_col: str, position: Column, running_flag_count: Column) -> Column:
    return F.when(F.col(flag_col), position - running_flag_count).otherwise(
        running_flag_count
    )


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in aggregates.items()]


def _add_carry(local: Column, carried: Column) -> Column:
    return local + F.coalesce(carried, F.lit(0))


def _sum_preceding(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _max_preceding(summary: Column, slices: WindowSpec) -> Column:
    return F.max(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
