"""Data skew detection and skew-resistant joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize, materialize_with_metrics

MAX_GROUP_ROWS_KEY = "spark.kerf.maxGroupRows"
MEAN_TASK_ROWS_KEY = "spark.kerf.meanTaskRows"
MAX_BROADCAST_BYTES_KEY = "spark.kerf.maxBroadcastBytes"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
DEFAULT_MAX_GROUP_ROWS = 1_000_000
DEFAULT_MEAN_TASK_ROWS = 500_000
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Rows that a salted join samples per full task. This estimates a hot key's size to about 3%.
COUNTED_PER_TASK = 1000
# Groups below this fraction of a task are numerous enough for hash partitioning to balance them.
LARGE_GROUP_FRACTION = 0.1
# Maximum expected rows in the largest task, as a multiple of the mean task or the largest group.
TASK_SIZE_TOLERANCE = 1.25
# Multipliers (1x to 4x) of the minimum task count that are tried to meet that tolerance.
TASK_FACTORS = tuple(4 ** (step / 128) for step in range(129))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group allowed in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def mean_task_rows(spark: SparkSession) -> int:
    """Return the target mean number of rows per task."""
    return int(spark.conf.get(MEAN_TASK_ROWS_KEY, str(DEFAULT_MEAN_TASK_ROWS)))


def estimate_num_tasks(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count for `row_count` rows, or None if they are few enough to let Spark decide.

    Spark sizes tasks by compressed bytes and caps their number at `spark.sql.shuffle.partitions`.
    Either can assign millions of rows to a task that has to sort them several times.
    """
    num_tasks = math.ceil(row_count / mean_task_rows(spark))
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )


def configure_split_size(spark: SparkSession, num_tasks: int | None) -> None:
    """Use 32 MB input splits before a shuffle to many partitions, unless the session sets a size.

    A map task with many output partitions buffers all its rows, and Spark's default 128 MB split
    holds millions.
    """
    many_tasks = (num_tasks or 0) > int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if many_tasks and spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None:
        spark.conf.set(MAX_PARTITION_BYTES_KEY, "32m")


def spread(df: DataFrame, keys: Sequence[str], num_tasks: int | None) -> DataFrame:
    """Repartition by key, using the task count from `estimate_num_tasks` if there is one."""
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)


@dataclass(frozen=True)
class SkewedGroups:
    """The groups that are too large for one task.

    Attributes:
        groups: The skewed keys, with the number of splits (`_parts`) that each needs. The DataFrame
            is materialized, and has a broadcast hint if it is within the broadcast threshold.
        parts: The total number of splits across all groups.
    """

    groups: DataFrame
    parts: int


@dataclass(frozen=True)
class GroupSizes:
    """Row counts per group, or upper bounds on them.

    Attributes:
        keys: The grouping columns.
        groups: A materialized DataFrame with the keys and `_rows` of the groups that fit in one task.
            It may omit those below `LARGE_GROUP_FRACTION` of a task.
        largest: The row count of the largest group that fits in one task.
        count: The total row count across all groups.
        hot: The skewed groups, if any.
    """

    keys: tuple[str, ...]
    groups: DataFrame
    largest: int
    count: int
    hot: SkewedGroups | None = None

    @cached_property
    def tasks(self) -> int | None:
        """The task count from `estimate_num_tasks`, raised as needed to keep large groups from colliding.

        Hash partitioning ignores group sizes, so a task may get several large groups on top of its share
        of small ones. If two such groups would overload a task, a small job estimates the largest task
        for each of `TASK_FACTORS`. The lowest task count within `TASK_SIZE_TOLERANCE` is chosen, or the
        best balanced if none qualifies.
        """
        spark = self.groups.sparkSession
        min_tasks = estimate_num_tasks(spark, self.count)
        mean_rows = mean_task_rows(spark)
        if min_tasks is None or 2 * self.largest <= mean_rows:
            return min_tasks
        candidates = sorted({round(min_tasks * factor) for factor in TASK_FACTORS})
        largest_task_rows = F.max("_rows") + (self.count - F.sum("_rows")) / F.col(
            "_tasks"
        )
        row_limit = F.lit(TASK_SIZE_TOLERANCE * max(mean_rows, self.largest))
        return (
            self.groups.filter(F.col("_rows") > LARGE_GROUP_FRACTION * mean_rows)
            .withColumn("_tasks", F.explode(F.lit(candidates)))
            .groupBy("_tasks", F.pmod(F.hash(*self.keys), F.col("_tasks")))
            .agg(F.sum("_rows").alias("_rows"))
            .groupBy("_tasks")
            .agg(F.greatest(largest_task_rows, row_limit).alias("_fullest"))
            .orderBy("_fullest", "_tasks")
            .first()["_tasks"]
        )


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], share: float = 1.0
) -> SkewedGroups | None:
    """Count the rows per key and return the skewed groups, if any."""
    return count_groups(df, keys, share).hot


def count_groups(df: DataFrame, keys: Sequence[str], share: float = 1.0) -> GroupSizes:
    """Compute the total row count and identify the large and the skewed groups.

    This runs one job, which reads only the key columns and shuffles only partial counts. With
    high-cardinality keys there are about as many partial counts as rows, so sizes can instead be
    estimated from a sample, with `share` as the sampling fraction.
    """
    spark = df.sparkSession
    sampled_df = df.select(*keys).sample(share, seed=0) if share < 1 else df
    observation = Observation()
    is_skewed = F.col("_parts") > 1
    largest = F.max(F.when(~is_skewed, F.col("_rows")))
    sizes_df = (
        sampled_df.groupBy(*keys)
        .agg(F.round(F.count("*") / share).cast("long").alias("_rows"))
        .withColumn("_parts", F.ceil(F.col("_rows") / max_group_rows(spark)))
        .observe(observation, F.sum("_rows").alias("count"), largest.alias("largest"))
    )
    is_large = F.col("_rows") > LARGE_GROUP_FRACTION * mean_task_rows(spark)
    total_splits = F.sum(F.when(is_skewed, F.col("_parts")))
    metric_exprs = {
        "parts": total_splits,
        "small": fits_broadcast(spark, [*keys, "_parts"]),
    }
    groups_df, metrics = materialize_with_metrics(
        sizes_df.filter(is_large | is_skewed), metric_exprs
    )
    skewed = None
    if metrics["parts"]:
        skewed_df = groups_df.filter(is_skewed).drop("_rows")
        skewed = SkewedGroups(
            F.broadcast(skewed_df) if metrics["small"] else skewed_df, metrics["parts"]
        )
    stats = {name: value or 0 for name, value in observation.get.items()}
    return GroupSizes(
        tuple(keys), groups_df.filter(~is_skewed).drop("_parts"), hot=skewed, **stats
    )


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Shuffle join, salting each skewed key of `fact_df` across as many tasks as it needs.

    Only the lookup rows of skewed keys are replicated. The salt is a hash of the row and its source
    partition ID. That splits even identical rows, and unlike a random salt it sends every row to
    the same task on a retry. Key sizes are estimated, which affects only load balancing: every row
    is joined. `how` is inner, left, left_semi or left_anti.
    """
    keys = list(keys)
    skewed = find_skewed_groups(
        fact_df, keys, min(1.0, COUNTED_PER_TASK / max_group_rows(fact_df.sparkSession))
    )
    if skewed is None:
        return fact_df.join(lookup_df, keys, how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed.groups, keys, "left")
            .withColumn("_salt", salt)
            .drop("_parts")
        )

    num_salts = F.coalesce("_parts", F.lit(1))
    hashable_columns = (
        name
        for name, dtype in fact_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    hashed_df = fact_df.withColumn(
        "_salt", F.xxhash64(F.spark_partition_id(), *hashable_columns)
    )
    salted_df = with_salt(hashed_df, F.pmod("_salt", num_salts))
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(spark: SparkSession, columns: Sequence[str]) -> Column:
    """Aggregate: whether these columns are small enough to broadcast, based on their size as JSON."""
    max_bytes = int(
        spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*columns))))
    return F.coalesce(size_bytes, F.lit(0)) <= max_bytes


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    can_broadcast: bool | None = None,
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small enough and a salted join otherwise.

    Pass `can_broadcast` to reuse an earlier result of `fits_broadcast`.
    """
    if can_broadcast is None:
        can_broadcast = lookup_df.agg(
            fits_broadcast(lookup_df.sparkSession, lookup_df.columns)
        ).first()[0]
    if can_broadcast:
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(fact_df, lookup_df, keys, how)


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with size metrics collected on write, reusable across joins. Falsy if empty.

    Attributes:
        rows: The materialized DataFrame.
        count: Its row count.
        small: Whether it is small enough to broadcast.
    """

    rows: DataFrame
    count: int
    small: bool

    _store = staticmethod(materialize)

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Materialize a DataFrame and collect its size metrics."""
        metric_exprs = {
            "count": F.count(F.lit(1)),
            "small": fits_broadcast(df.sparkSession, df.columns),
        }
        materialized_df, metrics = materialize_with_metrics(
            df, metric_exprs, cls._store
        )
        return cls(materialized_df, **metrics)

    def __bool__(self) -> bool:
        return self.count > 0

    def named(self, *columns: str) -> LookupTable:
        """Return a copy with the columns renamed."""
        return replace(self, rows=self.rows.toDF(*columns))

    def part(self, *columns: str, where: Column | str = "true") -> LookupTable:
        """Return a filtered and projected copy. Its inherited size metrics are upper bounds."""
        return replace(self, rows=self.rows.filter(where).select(*columns))

    def join_to(self, fact_df: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
        """Join `fact_df` to this table using `lookup_join`."""
        return lookup_join(fact_df, self.rows, keys, how, self.small)
