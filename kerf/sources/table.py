"""Output tables stored as plain partitioned Parquet directories, with atomic writes."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerf.distributed.paths import Folder
from kerf.distributed.scope import KeyScope
from kerf.distributed.scratch import materialize
from kerf.distributed.skew import estimate_num_tasks
from kerf.sources.publishing import Change

# Partition column hashed from `site_id`, so updating some sites leaves other buckets untouched.
SITE_BUCKET = "site_bucket"
BUCKETS_CONFIG_KEY = "spark.kerf.siteBuckets"
TASKS_PER_BUCKET, MAX_DEFAULT_BUCKETS = 32, 256
BUCKETS_FILE = "_site_buckets"

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SMALL_FILE_BYTES = 4 << 20
SUCCESS_MARKER_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema. Concurrent writers are not supported.

    Attributes:
        path: The table's root directory.
        columns: The schema as a DDL string. Other columns are dropped on write.
        partition_by: The partition columns, chosen from the schema columns and `SITE_BUCKET`.
    """

    spark: SparkSession
    path: str
    columns: str
    partition_by: tuple[str, ...] = ("report_date", SITE_BUCKET)

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.columns)

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return self._folder.exists()

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return self._scan().select(*self.schema.names)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the full partitions that `rows` map to, pruning all others."""
        return self._scan(self._partitions_near(rows)).select(*self.schema.names)

    def read_inside(self, scope: KeyScope) -> DataFrame:
        """Read the rows whose keys are in `scope`."""
        return scope.inside(self.read_near(scope.rows))

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._publish(self._stage(rows), [])

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not already in their partitions. Key comparison is null-safe."""
        if self.exists():
            rows = materialize(self._conform(rows))
            join_key = F.struct(*keys).alias("_key")
            rows = rows.select("*", join_key).join(
                self.read_near(rows).select(join_key), "_key", "left_anti"
            )
        self.append(rows)

    def write_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        change = self._stage(rows)
        self._publish(change, self._partitions_under(change.path))

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch to a table partitioned by `batch_id`. A replay overwrites the earlier attempt."""
        self.write_partitions(rows.withColumn("batch_id", F.lit(batch_id)))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table unless it already matches `rows`, which should be cheap to evaluate twice."""
        rows = self._conform(rows)
        if self.exists():
            existing_df = self.read()
            if existing_df.exceptAll(rows).union(rows.exceptAll(existing_df)).isEmpty():
                return
        self._publish(self._stage(rows), self._partitions_under("."))

    def replace(
        self, rows: DataFrame, scope: KeyScope, sizes: DataFrame | None = None
    ) -> None:
        """Replace all existing rows in `scope` with `rows`.

        Only partitions that already contain rows in the scope are rewritten. Other partitions are
        appended to, so backfilling one site does not rewrite other sites' data.

        `sizes` holds the row counts of `rows` in `_rows`, grouped by the columns that determine the
        partition. It is only used to size the write tasks. Without it, Spark sizes them by compressed
        bytes, which can put millions of rows in one task.
        """
        if not scope:
            return
        stale = self._partitions_near(scope.rows)
        if stale := stale and _collect_distinct_values(
            scope.inside(self._scan(stale)), self._partition_path()
        ):
            retained_df = scope.outside(self._conform(self._scan(stale)))
            rows = retained_df.union(self._conform(rows))
            if sizes is not None:
                sizes = sizes.union(
                    retained_df.withColumn("_rows", F.lit(1)).select(sizes.columns)
                )
        self._publish(self._stage(rows, sizes), stale)

    def compact(self, filter_df: DataFrame | None = None, min_files: int = 2) -> int:
        """Compact partitions made up of small files and return the number of partitions rewritten.

        If `filter_df` is given, only the partitions that its rows map to are considered.
        """
        sizes_df = self.file_sizes(filter_df)
        is_fragmented = (F.col("files") >= min_files) & (
            F.col("bytes") < F.col("files") * SMALL_FILE_BYTES
        )
        if partitions := _collect_distinct_values(
            sizes_df.filter(is_fragmented), self._partition_path()
        ):
            self._publish(self._stage(self._scan(partitions)), partitions)
        else:
            self._settle()
        return len(partitions)

    def file_sizes(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return each partition's `files` count and total `bytes`, without reading any data columns."""
        df = self._scan(None if filter_df is None else self._partitions_near(filter_df))
        files_df = df.select(*self.partition_by, "_file", "_bytes").distinct()
        return files_df.groupBy(*self.partition_by).agg(
            F.count("*").alias("files"), F.sum("_bytes").alias("bytes")
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _buckets(self) -> int:
        """The number of site buckets, which is fixed when the table is first written."""
        if not self._folder.exists(BUCKETS_FILE):
            num_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            default = min(MAX_DEFAULT_BUCKETS, max(1, num_tasks // TASKS_PER_BUCKET))
            self._folder.write_text(
                BUCKETS_FILE, self.spark.conf.get(BUCKETS_CONFIG_KEY, str(default))
            )
        return int(self._folder.read_text(BUCKETS_FILE))

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).to(self.schema)

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        if SITE_BUCKET not in self.partition_by:
            return rows
        return rows.withColumn(
            SITE_BUCKET,
            F.pmod(F.xxhash64(F.col("site_id").cast("long")), self._buckets),
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        return rows.hint("rebalance", *self.partition_by).write

    def _sized_writer(self, rows: DataFrame, sizes: DataFrame) -> DataFrameWriter:
        """Build a writer that uses cumulative partition offsets to give each task an equal row range."""
        counts_df = (
            self._with_bucket(sizes)
            .groupBy(*self.partition_by)
            .agg(F.sum("_rows").alias("_rows"))
        )
        partitions = counts_df.collect()
        *offsets, total_rows = accumulate(
            (partition["_rows"] for partition in partitions), initial=0
        )
        num_tasks = estimate_num_tasks(self.spark, total_rows)
        if num_tasks is None:
            return self._writer(rows)
        offsets_df = self.spark.createDataFrame(
            [
                (*partition, offset)
                for partition, offset in zip(partitions, offsets, strict=True)
            ],
            f"{counts_df.schema.toDDL()}, _start bigint",
        )
        position = F.col("_start") + F.pmod(
            F.xxhash64(*self.schema.names), F.col("_rows")
        )
        df = rows.join(F.broadcast(offsets_df), list(self.partition_by), "left")
        return (
            df.repartitionById(
                num_tasks, (position * num_tasks / total_rows).cast("int")
            )
            .select(rows.columns)
            .write
        )

    def _stage(self, rows: DataFrame, sizes: DataFrame | None = None) -> Change:
        """Stage `rows`. Changes left by a crash are finalized afterwards, as `rows` may read from them."""
        change = Change.begin(self._folder)
        rows = self._with_bucket(self._conform(rows))
        writer = (
            self._writer(rows) if sizes is None else self._sized_writer(rows, sizes)
        )
        writer = writer.option(SUCCESS_MARKER_CONFIG_KEY, "false")
        writer.parquet(
            f"{self.path}/{change.path}", partitionBy=list(self.partition_by)
        )
        self._settle(apart_from=change)
        return change

    def _publish(self, change: Change, replaced_partitions: Iterable[str]) -> None:
        change.commit(filter(self._folder.exists, replaced_partitions))
        change.settle()

    def _settle(self, apart_from: Change | None = None) -> None:
        for change in Change.all_of(self._folder):
            if change != apart_from:
                change.settle()

    def _partition_path(self) -> Column:
        """Build each row's Hive-style partition path."""
        values = (
            F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION))
            for name in self.partition_by
        )
        return F.concat_ws(
            "/",
            *(F.concat(F.lit(f"{n}="), v) for n, v in zip(self.partition_by, values)),
        )

    def _subfolders(self, folder: str) -> set[str]:
        return {name for name in self._folder.names(folder) if "=" in name}

    def _partitions_under(self, root: str) -> list[str]:
        paths = self._subfolders(root)
        for _ in self.partition_by[1:]:
            paths = {
                f"{path}/{name}"
                for path in paths
                for name in self._subfolders(f"{root}/{path}")
            }
        return sorted(paths)

    def _partitions_near(self, rows: DataFrame) -> list[str]:
        """Return the partitions that `rows` map to, limited to existing top-level directories."""
        top_dirs = self._subfolders(".").union(
            *(self._subfolders(change.path) for change in self._unsettled())
        )
        if not top_dirs:
            return []
        path = self._partition_path()
        return _collect_distinct_values(
            self._with_bucket(rows).filter(
                F.substring_index(path, "/", 1).isin(top_dirs)
            ),
            path,
        )

    def _unsettled(self) -> list[Change]:
        return [change for change in Change.all_of(self._folder) if change.committed]

    def _scan(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) with file metadata, as of the latest commit."""
        df = self._scan_under(".", partitions)
        for change in self._unsettled():
            current_df = df.filter(~self._partition_path().isin(change.superseded()))
            df = current_df.unionByName(self._scan_under(change.path, partitions))
        return df

    def _scan_under(self, root: str, partitions: Sequence[str] | None) -> DataFrame:
        schema_ddl = self.columns + (
            f", {SITE_BUCKET} int" if SITE_BUCKET in self.partition_by else ""
        )
        top_dirs = self._subfolders(root)
        scan_dirs = (
            top_dirs
            if partitions is None
            else top_dirs & {path.split("/")[0] for path in partitions}
        )
        if not scan_dirs:
            fields = StructType.fromDDL(f"{schema_ddl}, _file string, _bytes bigint")
            null_exprs = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
            )
            return self.spark.sql(f"SELECT {null_exprs} WHERE false")
        base_path = f"{self.path}/{root}".removesuffix("/.")
        paths = (
            [base_path]
            if scan_dirs == top_dirs
            else [f"{base_path}/{name}" for name in sorted(scan_dirs)]
        )
        df = (
            self.spark.read.schema(schema_ddl)
            .option("basePath", base_path)
            .parquet(*paths)
        )
        df = df.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.file_size AS _bytes"
        )
        return (
            df
            if partitions is None
            else df.filter(self._partition_path().isin(partitions))
        )


def _collect_distinct_values(rows: DataFrame, column: Column) -> list[str]:
    return sorted(row[0] for row in rows.select(column).distinct().collect())
