"""Ingest CSV files into a typed event log partitioned by day."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.distributed.execution import run_concurrently
from kerf.distributed.paths import Folder
from kerf.distributed.scope import KeyScope
from kerf.distributed.scratch import materialize
from kerf.distributed.skew import LookupTable, lookup_join
from kerf.operators.events import restrict_to_days, with_report_date
from kerf.operators.merge import filter_new_events
from kerf.schema import EVENT_FIELDS, SITE_DAY
from kerf.sources.csv_log import (
    apply_date_format,
    extract_bad_lines,
    describe_files,
    extract_events,
    parse_lines,
    validate_files,
)
from kerf.sources.table import SITE_BUCKET, Table
from kerf.sources.time_formats import ISO, TimeFormats

FILE_EVENTS_SCHEMA = (
    "file_id bigint, line_no bigint, site_id bigint, synced_on date, "
    f"{EVENT_FIELDS}, report_date date"
)
QUARANTINE_SCHEMA = "file_id bigint, line_no bigint, site_id bigint, synced_on date, reason string, line string"
FILE_VALIDATION_SCHEMA = (
    "file_id bigint, site_id bigint, synced_on date, file_name string, missing_columns string, "
    "data_lines bigint, events bigint, bad_lines bigint, undated_lines bigint, accepted boolean"
)
FILES_SCHEMA = f"{FILE_VALIDATION_SCHEMA}, first_ts timestamp_ntz, last_ts timestamp_ntz, date_format string, fingerprint bigint"
FILE_DAYS_SCHEMA = "file_id bigint, site_id bigint, synced_on date, report_date date"


class CsvStagingStore:
    """Typed staging tables for CSV files that may still be appended to or corrected.

    Attributes:
        events: All successfully parsed events, partitioned by day.
        quarantine: Malformed lines, partitioned by delivery date.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.events = Table(spark, f"{root}/events", FILE_EVENTS_SCHEMA)
        self.quarantine = Table(
            spark, f"{root}/quarantine", QUARANTINE_SCHEMA, ("synced_on",)
        )
        self._file_days = Table(
            spark, f"{root}/file_days", FILE_DAYS_SCHEMA, (SITE_BUCKET,)
        )

    def stage(self, lines: DataFrame, time_format: str | None = None) -> None:
        """Stage the given files, replacing their previous rows and leaving other files unchanged.

        An index of every date each file has ever covered identifies the partitions to rewrite.
        """
        parsed = materialize(parse_lines(lines, time_format))
        index_columns = self._file_days.schema.names
        file_days = materialize(
            with_report_date(parsed).select(index_columns).distinct()
        )
        self._file_days.append_new(file_days, index_columns)
        file_days = self._file_days.read().join(
            file_days.select("file_id"), "file_id", "left_semi"
        )

        def replace_staged_rows(table: Table, df: DataFrame) -> None:
            keys = ["file_id", "site_id", table.partition_by[0]]
            table.replace(df, KeyScope.touched_by(file_days.dropna(subset=keys), keys))

        run_concurrently(
            self.spark,
            [
                partial(
                    replace_staged_rows,
                    self.events,
                    with_report_date(extract_events(parsed)),
                ),
                partial(
                    replace_staged_rows, self.quarantine, extract_bad_lines(parsed)
                ),
            ],
        )

    def overview(self) -> DataFrame:
        """Summarize the staged events per site-day."""
        source_stats = (
            self.events.read()
            .groupBy(*SITE_DAY, "file_id", "machine")
            .agg(
                F.count("*").alias("events"),
                F.count_if(F.isnotnull("x") & F.isnotnull("y")).alias("positioned"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )
        return source_stats.groupBy(*SITE_DAY).agg(
            F.sum("events").alias("events"),
            F.count_distinct("file_id").alias("files"),
            F.count_distinct("machine").alias("machines"),
            F.sum("positioned").alias("positioned"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )


class IncrementalLog:
    """An append-only event log that ingests whole files exactly once.

    Each ingestion is a numbered batch whose rows become visible on commit. Rows from an interrupted
    batch stay invisible, and its files are ingested again under a new batch ID.

    Args:
        history: Historical events stored externally. They are included in reads but not copied.
        skip_resent: Whether to drop events already present in the log or in an earlier file.

    Attributes:
        events: Events from all batches, partitioned by day.
        quarantine: Malformed lines from all batches.
        verdicts: Validation results, one row per file and batch, whether accepted or rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: DataFrame | None = None,
        skip_resent: bool = True,
    ) -> None:
        self.spark = spark
        self.root = root
        self.events = Table(
            spark,
            f"{root}/events",
            f"seq bigint, {FILE_EVENTS_SCHEMA}, batch_id bigint",
        )
        self.quarantine = Table(
            spark,
            f"{root}/quarantine",
            f"{QUARANTINE_SCHEMA}, batch_id bigint",
            (SITE_BUCKET,),
        )
        self.verdicts = Table(
            spark,
            f"{root}/verdicts",
            f"{FILES_SCHEMA}, batch_id bigint",
            (SITE_BUCKET,),
        )
        self._batches = Folder(spark, f"{root}/batches")
        self._history = history
        self._skip_resent = skip_resent

    def read(self) -> DataFrame:
        """Return the full log, including any historical events."""
        ingested_events = self._counting(self.events.read()).drop("batch_id")
        if self._history is None:
            return ingested_events
        return ingested_events.unionByName(
            with_report_date(self._history), allowMissingColumns=True
        )

    def files(self) -> DataFrame:
        """Return the validation result of each ingested file."""
        return self._counting(self.verdicts.read())

    def bad_lines(self) -> DataFrame:
        """Return the malformed lines of the ingested files."""
        return self._counting(self.quarantine.read())

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or 0 if there is none."""
        return max(map(int, self._batches.names("finished")), default=0)

    def seed(self, log: DataFrame) -> None:
        """Load an existing log as the initial batch. No-op if a batch has already been committed."""
        if not self.last_batch():
            null_lineage = {
                "file_id": F.lit(None).cast("long"),
                "line_no": F.lit(None).cast("long"),
            }
            self._add_batch(
                {self.events: with_report_date(log).withColumns(null_lineage)}
            )

    def take_in(
        self, lines: DataFrame, time_format: TimeFormats | str | None = None
    ) -> None:
        """Ingest new files and quarantine their malformed lines."""
        if self.verdicts.exists():
            lines = lookup_join(
                lines, self.files().select("file_id"), ["file_id"], "left_anti"
            )
        parsed, files = parse_and_validate_files(lines, time_format)
        if not files:
            return
        events = with_report_date(extract_events(parsed))
        if self._skip_resent:
            events = filter_new_events(
                events,
                restrict_to_days(self.read(), KeyScope.touched_by(events, SITE_DAY)),
            )
        self._add_batch(
            {
                self.events: events,
                self.quarantine: extract_bad_lines(parsed),
                self.verdicts: files.rows,
            }
        )

    def compact(self) -> int:
        """Compact the small files created by ingestion and return the number of partitions compacted."""
        tables = (self.events, self.quarantine, self.verdicts)
        return sum(table.compact() for table in tables if table.exists())

    def day_overview(self) -> DataFrame:
        """Summarize stored rows and data `files` per day. Rows with null timestamps form their own group."""
        delivery_stats = (
            self._counting(self.events.read())
            .groupBy("report_date", "site_id", "synced_on")
            .agg(
                F.count("*").alias("rows"),
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"),
            )
        )
        combined_stats = delivery_stats.unionByName(
            self.events.file_sizes(), allowMissingColumns=True
        )
        return combined_stats.groupBy("report_date").agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("site_id").alias("sites"),
            F.count_distinct("synced_on").alias("deliveries"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            F.sum("files").alias("files"),
        )

    def file_overview(self) -> DataFrame:
        """Return the event count, quarantined line count and time range of each ingested file."""
        file_keys = ["file_id", "site_id"]
        events = self.read().filter(F.isnotnull("file_id")).select(*file_keys, "ts")
        lines = events.unionByName(
            self.bad_lines().select(*file_keys), allowMissingColumns=True
        )
        return lines.groupBy(*file_keys).agg(
            F.count("ts").alias("events"),
            F.count_if(F.isnull("ts")).alias("bad_lines"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )

    def balance(self) -> DataFrame:
        """Reconcile pre-existing, added and skipped row counts per site and delivery date."""
        delivery_keys = ["site_id", "synced_on"]
        log_counts = (
            self.read()
            .groupBy(*delivery_keys)
            .agg(
                F.count("file_id").alias("added_rows"), F.count("*").alias("total_rows")
            )
        )
        files_with_events = self.files().filter(F.col("events") > 0)
        source_counts = files_with_events.groupBy(*delivery_keys).agg(
            F.sum("events").alias("offered_rows")
        )
        return (
            log_counts.join(source_counts, delivery_keys, "full")
            .fillna(0, ["added_rows", "total_rows", "offered_rows"])
            .select(
                *delivery_keys,
                (F.col("total_rows") - F.col("added_rows")).alias("stored_rows"),
                "added_rows",
                (F.col("offered_rows") - F.col("added_rows")).alias("skipped_rows"),
                "total_rows",
            )
        )

    def _add_batch(self, writes: Mapping[Table, DataFrame]) -> None:
        batch_id = max(map(int, self._batches.names("started")), default=0) + 1
        self._batches.make(f"started/{batch_id}")

        def append_rows(table: Table, df: DataFrame) -> None:
            seq = F.col("seq") if "seq" in df.columns else F.lit(None).cast("long")
            table.append(df.withColumns({"batch_id": F.lit(batch_id), "seq": seq}))

        run_concurrently(
            self.spark, [partial(append_rows, *write) for write in writes.items()]
        )
        self._batches.make(f"finished/{batch_id}")

    def _finished(self, df: DataFrame) -> DataFrame:
        committed_ids = set(map(int, self._batches.names("finished")))
        latest_id = max(committed_ids, default=0)
        uncommitted_ids = set(range(1, latest_id)) - committed_ids
        return df.filter(
            (F.col("batch_id") <= latest_id) & ~F.col("batch_id").isin(uncommitted_ids)
        )

    def _counting(self, df: DataFrame) -> DataFrame:
        """Filter stored rows to those visible to readers of the log."""
        return self._finished(df)


def parse_and_validate_files(
    lines: DataFrame, time_format: TimeFormats | str | None
) -> tuple[DataFrame, LookupTable]:
    """Parse lines and compute per-file validation results, materializing both.

    Each line is parsed only once: non-ISO files take their timestamps from the materialized parse results.
    """
    formats = TimeFormats.of(time_format)
    parsed = materialize(parse_lines(lines, formats))
    date_format = F.coalesce(formats.declared(), "date_format")
    files = LookupTable.of(
        describe_files(parsed).withColumn("date_format", date_format)
    )
    is_non_iso = formats.is_detected() & (F.coalesce("date_format", F.lit(ISO)) != ISO)
    non_iso_files = files.part("file_id", "date_format", where=is_non_iso)
    if non_iso_files.rows.isEmpty():
        return parsed, files
    non_iso_lines = apply_date_format(non_iso_files.join_to(parsed, "file_id"))
    revalidated_files = non_iso_files.join_to(
        describe_files(non_iso_lines).drop("date_format"), "file_id"
    )
    parsed = apply_date_format(non_iso_files.join_to(parsed, "file_id", how="left"))
    return parsed, LookupTable.of(
        files.rows.filter(~is_non_iso).unionByName(revalidated_files)
    )


def accepted_events(lines: DataFrame, rejections_path: str) -> DataFrame:
    """Return the events of files that pass validation, and record rejected files at `rejections_path`."""
    parsed = materialize(parse_lines(lines))
    rejected_files = materialize(validate_files(parsed).filter(~F.col("accepted")))
    rejections_table = Table(
        lines.sparkSession, rejections_path, FILE_VALIDATION_SCHEMA, ("synced_on",)
    )
    rejections_table.append_new(rejected_files, ["file_id"])
    return lookup_join(
        extract_events(parsed),
        rejected_files.select("file_id"),
        ["file_id"],
        "left_anti",
    )
