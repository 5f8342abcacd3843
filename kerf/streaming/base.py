"""Base classes and state storage shared by all streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerf.distributed.scope import KeyScope
from kerf.distributed.scratch import short_lived_scratch
from kerf.operators.events import filter_valid_events
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE_DAY, MACHINE_LOG
from kerf.sources.table import Table

COMPACT_CONFIG_KEY = "spark.kerf.compactEveryBatches"
DEFAULT_COMPACT_EVERY = 8


class Journal(Table):
    """A table that accumulates the rows of every micro-batch, partitioned by date and site bucket."""

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, schema_ddl: str = MACHINE_LOG
    ) -> "Journal":
        """Return a journal with the given schema plus `report_date` and `batch_id` columns."""
        return cls(spark, path, f"{schema_ddl}, report_date date, batch_id bigint")

    def record(self, df: DataFrame, batch_id: int, scope: KeyScope) -> None:
        """Write a batch whose rows all fall within `scope`. A replay overwrites the earlier attempt.

        Small files in the affected partitions are compacted every few batches.
        """
        batch_cols = {"batch_id": F.lit(batch_id).cast("long")}
        batch_scope = replace(
            scope,
            rows=scope.rows.withColumns(batch_cols),
            keys=("batch_id", *scope.keys),
        )
        self.replace(df.withColumns(batch_cols), batch_scope)
        if (batch_id + 1) % int(
            self.spark.conf.get(COMPACT_CONFIG_KEY, str(DEFAULT_COMPACT_EVERY))
        ) == 0:
            self.compact(scope.rows)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark replays the same batch after a failure."""

    def start(
        self, source_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        With a `trigger_interval` such as "1 minute", the query keeps running; otherwise it stops
        after processing all available data.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            source_df.writeStream.foreachBatch(short_lived_scratch()(self.process))
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, source_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(source_df).awaitTermination()


class LiveView(StreamJob):
    """A materialized view in which each batch recomputes the affected keys from their full history.

    One late event can split a stop and renumber the rest of its day, so results are replaced by
    key rather than patched. By default, the keys are machine-days and the journal stores valid events.

    Attributes:
        table: The output table holding the current result.
    """

    keys: tuple[str, ...] = MACHINE_DAY
    journal_columns: str = MACHINE_LOG
    columns: str

    def __init__(
        self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, root)
        self.rules = rules
        self.table = Table(spark, f"{root}/current", self.columns)
        self._journal = Journal.at(spark, f"{root}/journal", self.journal_columns)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to store in the journal for a batch."""
        return filter_valid_events(batch_df, self.rules)

    @abstractmethod
    def derive(self, journal_df: DataFrame) -> DataFrame:
        """Compute the result for a set of keys from all of their journal rows."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = self.prepare(batch_df)
        if affected_scope := KeyScope.touched_by(prepared_df, self.keys):
            self._journal.record(prepared_df, batch_id, affected_scope)
            self.table.replace(
                self.derive(self._journal.read_inside(affected_scope)), affected_scope
            )
