"""Track which days have been reported for each site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf import wording
from kerf.functions.labels import date_label
from kerf.operators.schedule import with_last_report
from kerf.schema import SITE_DAY, SITE_SETTINGS
from kerf.sources.table import SITE_BUCKET, Table

LEDGER_SCHEMA = "site_id bigint, report_date date, attempt int, log_batch bigint"


class ProgressStore:
    """Persists reporting progress under a state directory.

    Attributes:
        ledger: The append-only source of truth, with one row per reported site-day.
        settings: A copy of the site settings with `last_report_date` kept in sync with the ledger.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.ledger = Table(spark, f"{root}/ledger", LEDGER_SCHEMA, (SITE_BUCKET,))
        self.settings = Table(spark, f"{root}/settings", SITE_SETTINGS, (SITE_BUCKET,))

    def last_reported(self) -> DataFrame:
        """Return each site's `last_committed` date and `days_committed` count."""
        return (
            self.ledger.read()
            .groupBy("site_id")
            .agg(
                F.max("report_date").alias("last_committed"),
                F.count("*").alias("days_committed"),
            )
        )

    def advance(self, settings: DataFrame) -> DataFrame:
        """Advance each site's `last_report_date` to its latest ledger date, never moving it backward."""
        if not self.ledger.exists():
            return settings
        last_committed = F.col("last_committed")
        is_stale = F.coalesce(
            F.col("last_report") < last_committed, last_committed.isNotNull()
        )
        new_date_str = F.when(
            is_stale, date_label(last_committed, wording.ISO_DATE_FORMAT)
        )
        return (
            with_last_report(settings)
            .join(self.last_reported(), "site_id", "left")
            .withColumn(
                "last_report_date", F.coalesce(new_date_str, "last_report_date")
            )
            .select(*settings.columns)
        )

    def commit(
        self, days: DataFrame, settings: DataFrame, attempt: int = 1, log_batch: int = 0
    ) -> None:
        """Idempotently record site-days as reported and update the stored settings.

        `log_batch` is the ID of the latest log batch included in the reports.
        """
        entries = days.withColumns(
            {"attempt": F.lit(attempt), "log_batch": F.lit(log_batch)}
        )
        self.ledger.append_new(entries, SITE_DAY)
        self.settings.write_partitions(self.advance(settings))
