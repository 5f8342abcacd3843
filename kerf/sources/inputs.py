"""Readers for the four input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerf import schema


@dataclass(frozen=True)
class Inputs:
    """Input tables, each stored under `folder` as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    @property
    def machine_log(self) -> DataFrame:
        """The events loaded so far. With `report_date=` subfolders, jobs read only their days."""
        return self._read("machine_log", schema.MACHINE_LOG)

    @property
    def log_files(self) -> DataFrame:
        """Delivered CSV files pending ingestion."""
        return self._read("log_files", schema.LOG_FILES)

    @property
    def site_settings(self) -> DataFrame:
        """Each site's machine list, report days, recipients and last report date."""
        return self._read("site_settings", schema.SITE_SETTINGS)

    @property
    def sync_marks(self) -> DataFrame:
        """Markers written by each site's daily sync."""
        return self._read("sync_marks", schema.SYNC_MARKS)

    def _read(self, table_name: str, schema_ddl: str) -> DataFrame:
        return self.spark.read.schema(schema_ddl).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
