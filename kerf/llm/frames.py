"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.distributed import skew
from kerf.distributed.scratch import create_scratch_folder
from kerf.llm.arrays import SLICE_BYTES

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory as zstd-compressed Parquet and read it back.

    This truncates the lineage, so losing an executor does not recompute earlier stages. Upstream
    shuffle files are no longer needed, so Spark is asked to clean them up immediately. An operator's
    peak disk usage is therefore that of its largest step rather than the sum of all steps.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "corpus")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.mode("append").parquet(path, compression="zstd")
    finally:
        if previous_setting != "true":
            spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


class Lookup(skew.LookupTable):
    """A lookup table of known size for joins, materialized with `store`."""

    _store = staticmethod(store)

    def join_once(self, facts: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
        """Join like `join_to`, but checkpoint the result for reuse if the join requires a shuffle."""
        joined_df = self.join_to(facts, *keys, how=how)
        return joined_df if self.small else store(joined_df)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_BYTES`, unless the user has already configured a size.

    The default is 16 times larger, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(SLICE_BYTES))


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes. Nulls are treated as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def text_key(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash as a join key. Nulls are treated as empty."""
    return F.unhex(F.substring(F.sha2(utf8(text), 256), 1, 32))


def wrap_row(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so that `temp_columns` can be added without name collisions."""
    return rows.select(F.struct("*").alias("row"), *_alias_columns(temp_columns))


def unwrap_row(wrapped_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the input columns from `row` and append `result_columns`, replacing any with the same name."""
    names = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return wrapped_df.select(
        *_alias_columns({name: F.col("row")[name] for name in names} | result_columns)
    )


def assign_tiles(
    members: DataFrame, group_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Partition each group's cross join of `is_probe` rows with all its rows into tiles of bounded size.

    Both sides are hash-partitioned by `key` into blocks with a total weight of about `capacity`, and
    each pair of blocks forms one `tile`. A row is emitted once per tile and side, with `is_probe` now
    identifying the side. A typical group fits in one tile; a skewed one is spread across many tasks.
    """
    block_counts_df = members.groupBy(group_col).agg(
        F.ceil(F.sum(F.when(F.col("is_probe"), weight).otherwise(0)) / capacity).alias(
            "across"
        ),
        F.ceil(F.sum(weight) / capacity).alias("down"),
    )
    overrides = Lookup.of(block_counts_df.filter(F.col("across") * F.col("down") != 1))
    probe_blocks, member_blocks = (
        F.coalesce(name, F.lit(1)) for name in ("across", "down")
    )

    def list_tiles(
        count: Column, start: Column, step: Column, is_probe: bool
    ) -> Column:
        return F.transform(
            F.sequence(F.lit(0), count - 1),
            lambda n: F.struct(
                (start + n * step).alias("tile"), F.lit(is_probe).alias("is_probe")
            ),
        )

    member_tiles = list_tiles(
        probe_blocks, F.pmod(F.xxhash64("key"), member_blocks), member_blocks, False
    )
    probe_tiles = list_tiles(
        member_blocks,
        F.pmod(F.xxhash64("key"), probe_blocks) * member_blocks,
        F.lit(1),
        True,
    )
    tiles = F.when(F.col("is_probe"), F.concat(probe_tiles, member_tiles)).otherwise(
        member_tiles
    )
    other_cols = [name for name in members.columns if name != "is_probe"]
    return (
        overrides.join_to(members, group_col, how="left")
        .filter(probe_blocks > 0)
        .select(*other_cols, F.inline(tiles))
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
