"""Streaming deduplication of the log events that sites resend."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.distributed.execution import run_concurrently
from kerf.distributed.scope import KeyScope
from kerf.operators.events import nullify_non_finite, with_report_date
from kerf.schema import EVENT_IDENTITY, SITE_DAY
from kerf.sources.table import Table
from kerf.streaming.base import Journal, StreamJob

RECEIPTS_SCHEMA = "site_id bigint, report_date date, received bigint, batch_id bigint"


class EventDeduplicator(StreamJob):
    """Appends each timestamped event once, no matter how late its duplicates arrive.

    Attributes:
        clean: The distinct events, by day. This table also serves as the deduplication state.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.clean = Journal.at(spark, f"{root}/clean")
        self._receipts = Table(
            spark, f"{root}/receipts", RECEIPTS_SCHEMA, ("batch_id",)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = with_report_date(
            nullify_non_finite(batch_df.filter(F.isnotnull("ts")))
        )
        batch_scope = KeyScope.of(
            events_df.groupBy(*SITE_DAY).agg(F.count("*").alias("received")), SITE_DAY
        )
        existing_df = self.clean.read_inside(batch_scope).filter(
            F.col("batch_id") < batch_id
        )

        # One aggregation deduplicates both within the batch and against stored events, mostly map-side.
        new_events_df = (
            events_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*EVENT_IDENTITY, "report_date")
            .agg(
                F.min("seq").alias("seq"),
                F.min_by("synced_on", "seq").alias("synced_on"),
                F.count("batch_id").alias("stored"),
            )
            .filter(F.col("stored") == 0)
        )
        run_concurrently(
            self.spark,
            [
                partial(self.clean.record, new_events_df, batch_id, batch_scope),
                partial(self._receipts.write_batch, batch_scope.rows, batch_id),
            ],
        )

    def balance(self) -> DataFrame:
        """Return the counts of received rows, distinct events and dropped duplicates per site and day."""
        received_counts_df = (
            self._receipts.read()
            .groupBy(*SITE_DAY)
            .agg(F.sum("received").alias("received"))
        )
        distinct_counts_df = (
            self.clean.read()
            .groupBy(*SITE_DAY)
            .agg(F.count("*").alias("distinct_events"))
        )
        duplicate_count = F.col("received") - F.col("distinct_events")
        return received_counts_df.join(distinct_counts_df, list(SITE_DAY)).withColumn(
            "dropped", duplicate_count
        )
