"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from kerf.schema import MACHINE_LOG


def file_stream_reader(
    spark: SparkSession, schema_ddl: str, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of age.

    Copied files keep their modification time, and by default Spark skips those over a week old.
    """
    reader = spark.readStream.schema(schema_ddl).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


def read_log_stream(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream machine log events from a directory of Parquet files."""
    return file_stream_reader(spark, MACHINE_LOG, max_files_per_batch).parquet(path)
