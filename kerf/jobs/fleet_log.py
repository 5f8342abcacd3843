"""The source event log for the daily job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.distributed.execution import run_concurrently
from kerf.distributed.scope import KeyScope
from kerf.distributed.scratch import materialize
from kerf.distributed.skew import LookupTable
from kerf.jobs.intake import FILES_SCHEMA, IncrementalLog, parse_and_validate_files
from kerf.operators.events import restrict_to_days, with_report_date
from kerf.operators.merge import filter_new_events
from kerf.schema import SITE_DAY
from kerf.sources.csv_log import extract_bad_lines, extract_events
from kerf.sources.table import SITE_BUCKET, Table
from kerf.sources.time_formats import TimeFormats

FILE_VERSION_COLUMNS = ["file_id", "fingerprint"]


class FleetLog(IncrementalLog):
    """An event log determined by the currently active files, regardless of ingestion time or order.

    All rows of accepted files are stored with their lineage, and resent events are deduplicated on
    read. For a rejected file, only the validation result and the malformed lines are stored.

    Attributes:
        withdrawals: Tombstones for withdrawn or replaced files, with the batch that invalidated them.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame) -> None:
        super().__init__(spark, root, history, skip_resent=False)
        schema = f"{FILES_SCHEMA}, for_good boolean, loaded_by bigint, batch_id bigint"
        self.withdrawals = Table(spark, f"{root}/withdrawals", schema, (SITE_BUCKET,))

    def read_days(self, days: KeyScope) -> DataFrame:
        """Return deduplicated events for the given site-days, preferring the history, then the earliest file.

        Rows from files carry the `batch_id` that loaded them. The history is scanned only once, and the
        matching rows are materialized, unless no files are loaded and it is already partitioned by day.
        """
        history = restrict_to_days(self._history, days)
        if not self.events.exists():
            if "report_date" not in self._history.columns:
                history = materialize(history)
            return self.events.read().unionByName(history, allowMissingColumns=True)

        def read_file_events() -> tuple[DataFrame, KeyScope]:
            file_events = self._counting(self.events.read_inside(days))
            return file_events, KeyScope.touched_by(file_events, SITE_DAY)

        history, (file_events, file_days) = run_concurrently(
            self.spark, [partial(materialize, history), read_file_events]
        )
        new_events = materialize(
            filter_new_events(file_events, file_days.inside(history))
        )
        return new_events.unionByName(history, allowMissingColumns=True)

    def take_in(
        self, lines: DataFrame, time_format: TimeFormats | str | None = None
    ) -> None:
        """Ingest new files, plus rejected or withdrawn files whose content has changed."""
        self._load(
            self.without_accepted(lines),
            time_format,
            self.withdrawn().filter("for_good"),
        )

    def without_accepted(self, df: DataFrame) -> DataFrame:
        """Filter out deliveries or lines that belong to already accepted files."""
        if not self.last_batch():
            return df
        accepted_ids = LookupTable.of(self.files().filter("accepted").select("file_id"))
        return accepted_ids.join_to(df, "file_id", how="left_anti")

    def replace(
        self, lines: DataFrame, time_format: TimeFormats | str | None = None
    ) -> None:
        """Ingest files, fully replacing any previous versions with the same `file_id`."""
        self._load(lines, time_format, self.withdrawn().filter(F.lit(False)))

    def withdraw(self, files: DataFrame, for_good: bool = True) -> None:
        """Soft-delete the given files from the log by `file_id`.

        If `for_good` is true, later deliveries of these files with the same content are also ignored.
        """
        if tombstones := LookupTable.of(self._ending(files, for_good)):
            self._add_batch({self.withdrawals: tombstones.rows})

    def withdrawn(self) -> DataFrame:
        """Return the validation results of withdrawn or replaced files."""
        return self._finished(self.withdrawals.read())

    def rejected(self) -> DataFrame:
        """Return the validation results of rejected files, which block reporting for their sites."""
        return self.files().filter(~F.col("accepted"))

    def _load(
        self,
        lines: DataFrame,
        time_format: TimeFormats | str | None,
        ignored: DataFrame,
    ) -> None:
        parsed, files = parse_and_validate_files(lines, time_format)
        tombstone_writes = {}
        if self.last_batch():
            known_versions = (
                self.files()
                .select(FILE_VERSION_COLUMNS)
                .union(ignored.select(FILE_VERSION_COLUMNS))
            )
            files = LookupTable.of(
                files.rows.join(known_versions, FILE_VERSION_COLUMNS, "left_anti")
            )
            if files and (
                replaced := LookupTable.of(self._ending(files.rows, for_good=True))
            ):
                tombstone_writes = {self.withdrawals: replaced.rows}
        if not files:
            return
        select_file_ids = partial(files.part, "file_id")
        events = select_file_ids(where="accepted").join_to(
            with_report_date(extract_events(parsed)), "file_id"
        )
        bad_lines = select_file_ids(where="NOT accepted").join_to(
            extract_bad_lines(parsed), "file_id"
        )
        self._add_batch(
            {self.events: events, self.quarantine: bad_lines, self.verdicts: files.rows}
            | tombstone_writes
        )

    def _ending(self, files: DataFrame, for_good: bool) -> DataFrame:
        current_versions = self.files().join(
            files.select("file_id"), "file_id", "left_semi"
        )
        return current_versions.withColumnRenamed("batch_id", "loaded_by").withColumn(
            "for_good", F.lit(for_good)
        )

    def _counting(self, df: DataFrame) -> DataFrame:
        df = super()._counting(df)
        if not self.withdrawals.exists():
            return df
        tombstones = self.withdrawn().select(
            "file_id", F.col("loaded_by").alias("batch_id")
        )
        if "line_no" in df.columns:
            active_rows = LookupTable.of(tombstones).join_to(
                df, *tombstones.columns, how="left_anti"
            )
        else:
            # Validation results have one row per file and batch, so there is no key skew or need for a size check.
            active_rows = df.join(tombstones, tombstones.columns, "left_anti")
        return active_rows.select(*df.columns)
