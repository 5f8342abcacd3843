"""Materialization of intermediate DataFrames in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kerf.distributed.paths import TemporaryFolder, generate_unique_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors and return its path.

    It is deleted when the enclosing `short_lived_scratch` block exits, or else on application exit.
    """
    folder = TemporaryFolder(spark, _get_checkpoint_root(spark), f"kerf-{purpose}")
    if (cleanup := _cleanup_stack.get()) is not None:
        cleanup.callback(folder.remove)
    return folder.path


def new_persistent_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint folder for files that must outlive the application."""
    return generate_unique_path(_get_checkpoint_root(spark), f"kerf-{purpose}")


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in a long-running job."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and downstream queries still
    get column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame,
    aggregates: dict[str, Column],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect aggregate metrics over it in the same Spark job."""
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return materialize_fn(rows.observe(observation, *metric_exprs)), observation.get


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerf-"))
    return sc.getCheckpointDir()
