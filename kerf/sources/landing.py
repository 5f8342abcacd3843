"""Readers for CSV log files, from a multi-site landing folder or a single site's standalone log.

Files are read in input splits, so a file of any size is processed in parallel.
"""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerf.sources.csv_log import FILE, extract_events, parse_lines, with_layout
from kerf.sources.streams import file_stream_reader

LANDED_PATH_PATTERN = r"/(\d{4}-\d\d-\d\d)/(-?\d+)_(-?\d+)_([^/]*)\z"
BOM_BYTES = len(codecs.BOM_UTF8)
READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
SPLIT_KEY = ("path", "split", "file_bytes")


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder where sync jobs write files as `<sync date>/<site id>_<file id>_<name>`.

    Files must appear atomically, for example by being renamed from a dot-prefixed temporary name.
    Any other name fails the run, so misplaced files are never silently skipped.
    """

    spark: SparkSession
    path: str

    def lines(self) -> DataFrame:
        """Read all files into a lines DataFrame, as defined in `kerf.sources.csv_log`."""
        text_df = self.spark.read.options(**READ_OPTIONS).text(self.path)
        return number_landed_lines(_with_file_metadata(text_df)).unionByName(
            self.lines_of_empty_files()
        )

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the raw text of new files. `number_landed_lines` converts each batch to lines."""
        reader = file_stream_reader(self.spark, "value string", max_files_per_batch)
        return _with_file_metadata(reader.options(**READ_OPTIONS).text(self.path))

    def files(self) -> DataFrame:
        """Return one row per file currently in the folder."""
        return self._all_files(self._listing())

    def lines_of_empty_files(self) -> DataFrame:
        """Return an empty header line per empty file, since Spark's reader emits no rows for them."""
        listing_df = self._listing()
        # Only files that are exactly the size of a byte-order mark (BOM) are opened.
        is_bom_sized = F.col("length") == BOM_BYTES
        non_bom_df = listing_df.filter(
            is_bom_sized & (F.col("content") != codecs.BOM_UTF8)
        )
        non_empty_df = (
            listing_df.filter(~is_bom_sized)
            .unionByName(non_bom_df)
            .select(*_parse_file_identity("path"))
        )
        empty_files_df = self._all_files(listing_df).join(
            non_empty_df, "file_id", "left_anti"
        )
        headers_df = (
            empty_files_df.groupBy("file_id")
            .agg(
                F.min(F.struct(*FILE)).alias("first_copy"),
                F.count("*").alias("deliveries"),
            )
            .select("first_copy.*", "deliveries")
        )
        return with_layout(headers_df.withColumn("header", F.lit(""))).withColumns(
            {"line_no": F.lit(1).cast("long"), "line": F.lit("")}
        )

    def _listing(self) -> DataFrame:
        return (
            self.spark.read.format("binaryFile").options(**READ_OPTIONS).load(self.path)
        )

    def _all_files(self, listing_df: DataFrame) -> DataFrame:
        """List files from Spark's file index inside the JVM, since zero-byte files produce no rows."""
        jvm = self.spark._jvm
        session = self.spark._jsparkSession
        input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            listing_df._jdf.inputFiles()
        )
        paths = session.createDataset(
            input_files, jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return DataFrame(paths.toDF(), self.spark).select(
            *_parse_file_identity("value")
        )


def number_landed_lines(text_df: DataFrame) -> DataFrame:
    """Add line numbers to text read from a landing folder, deduplicating redelivered files."""
    return _number_lines(text_df, _parse_file_identity("path"))


def read_event_log(
    spark: SparkSession, path: str, site_id: int = 1, time_format: str | None = None
) -> DataFrame:
    """Read one site's CSV log (a file, or a directory of arbitrarily named files) as typed events.

    Lines without a timestamp are dropped. Invalid lines are not quarantined: they fail the job
    that reads them, with the file name and line number in the error.
    """
    file_columns = [
        F.xxhash64("path").alias("file_id"),
        F.lit(site_id).cast("long").alias("site_id"),
        F.lit(None).cast("date").alias("synced_on"),
        F.col("path").alias("file_name"),
    ]
    text_df = _with_file_metadata(spark.read.options(**READ_OPTIONS).text(path))
    parsed_df = parse_lines(_number_lines(text_df, file_columns), time_format)
    error_msg = F.format_string(
        "Bad %s in line %d of %s", "reason", "line_no", "file_name"
    )
    kind = F.when(F.col("kind") == "bad", F.raise_error(error_msg)).otherwise(
        F.col("kind")
    )
    return extract_events(parsed_df.withColumn("kind", kind))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_bytes"),
        "value",
    )


def _parse_file_identity(path_col: str) -> list[Column]:
    """Extract the `FILE` columns from the path of a landed file."""
    error_msg = F.format_string(
        "Not named <sync date>/<site id>_<file id>_<name>: %s", path_col
    )
    valid_path = F.when(
        F.col(path_col).rlike(LANDED_PATH_PATTERN), F.col(path_col)
    ).otherwise(F.raise_error(error_msg))
    synced_on, site_id, file_id, file_name = (
        F.regexp_extract(valid_path, LANDED_PATH_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    return [
        file_id.cast("long").alias("file_id"),
        site_id.cast("long").alias("site_id"),
        synced_on.cast("date").alias("synced_on"),
        file_name.alias("file_name"),
    ]


def _number_lines(text_df: DataFrame, file_columns: list[Column]) -> DataFrame:
    """Number lines within each split, offset by the line count of the file's preceding splits.

    The text reader has already stripped any BOM. It preserves file order within a split, which is
    the only ordering `read_order` is used for. The lines and the split metadata reuse the same
    shuffle, so each file is scanned once.
    """
    text_df = text_df.withColumn(
        "read_order", F.monotonically_increasing_id()
    ).repartition(*SPLIT_KEY)
    split_window = Window.partitionBy(*SPLIT_KEY).orderBy("read_order")
    line_no = F.col("earlier_lines") + F.col("place")
    line = _strip_carriage_return(F.col("value"), line_no)
    return (
        text_df.withColumn("place", F.row_number().over(split_window))
        .join(_describe_splits(text_df, file_columns), list(SPLIT_KEY))
        .select(
            *FILE, "deliveries", "layout", line_no.alias("line_no"), line.alias("line")
        )
    )


def _describe_splits(text_df: DataFrame, file_columns: list[Column]) -> DataFrame:
    """Return one metadata row per split of the first copy of each file.

    The `FILE` columns come from that copy. Downstream file filters therefore apply to this small
    result, instead of being pushed down and causing a separate shuffle of the text.
    """
    splits_df = text_df.groupBy(*SPLIT_KEY).agg(
        F.count("*").alias("lines"),
        F.sum(F.octet_length("value") + 1).alias("line_bytes"),
        F.min_by("value", "read_order").alias("first_line"),
    )
    file_id_window = Window.partitionBy("file_id")
    path_window = Window.partitionBy("file_id", "path")
    ordered_window = path_window.orderBy("split")
    # A file with no trailing newline is one byte shorter than expected, with or without a BOM.
    is_unterminated = (
        F.col("file_bytes") - F.sum("line_bytes").over(path_window)
    ).isin(-1, BOM_BYTES - 1)
    metadata_columns = {
        "header": F.first("first_line").over(ordered_window),
        "earlier_lines": F.sum("lines").over(ordered_window) - F.col("lines"),
        "open_line": F.when(is_unterminated, F.sum("lines").over(path_window)),
        "deliveries": F.count_if(F.col("split") == 0).over(file_id_window),
        "first_copy": F.min(F.struct("path", *FILE)).over(file_id_window),
    }
    return (
        splits_df.select("*", *file_columns)
        .withColumns(metadata_columns)
        .filter(F.col("path") == F.col("first_copy.path"))
        .withColumns({name: F.col("first_copy")[name] for name in FILE})
        .withColumn("header", _strip_carriage_return(F.col("header"), F.lit(1)))
        .transform(with_layout)
    )


def _strip_carriage_return(value: Column, line_no: Column) -> Column:
    """Strip the carriage return of a CRLF line ending. Any other carriage return is kept as data."""
    is_crlf = value.endswith("\r") & ~line_no.eqNullSafe(F.col("open_line"))
    return F.when(is_crlf, F.left(value, F.length(value) - 1)).otherwise(value)
