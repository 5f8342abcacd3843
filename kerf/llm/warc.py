"""Write pages to WARC archives and read archives into DataFrames, one file per task at a time."""

import datetime
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerf.distributed.paths import list_names, to_uri
from kerf.llm.arrays import SLICE_BYTES, split_batches
from kerf.llm.frames import Lookup, store, utf8
from kerf.llm.warc_format import WarcRecord, encode_record, read_records
from kerf.sources.named_files import resolve_filesystem, write_named_file

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
HEADER_BYTES = 512
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime.datetime,
    min_revisit_bytes: int = 100,
    file_bytes: int = 32 << 20,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new or empty folder; return the `file` paths.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest id is written
    as a response, and the others as revisits that refer to it. Files hold about `file_bytes` before
    compression and are renamed into place on completion, so a failed task leaves no partial archive.

    Null HTML is written as an empty payload, and a null URL as about:blank. A null id never counts as
    the smallest. Duplicate rows with the smallest id and the same payload are all written as responses
    with the same record id. Other columns are ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    df = pages.select("page_id", "url", utf8("html").alias("payload"))
    size = F.octet_length("payload").cast("long")
    df = df.withColumns({"digest": F.sha2("payload", 256), "size": size})
    payloads = store(
        df.groupBy("digest", "size").agg(
            F.min("page_id").alias("original"), F.count("*").alias("n")
        )
    )
    should_dedupe = (F.col("n") > 1) & (F.col("size") >= min_revisit_bytes)
    stored_bytes = F.col("size") * F.when(should_dedupe, 1).otherwise(
        F.col("n")
    ) + HEADER_BYTES * F.col("n")
    num_files = -(-(payloads.agg(F.sum(stored_bytes)).first()[0] or 1) // file_bytes)

    df = Lookup.of(payloads.where(should_dedupe).select("digest", "original")).join_to(
        df, "digest", how="left"
    )
    original_id = F.when(
        ~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")
    )
    df = df.withColumns(
        {
            "original": original_id,
            "payload": F.when(original_id.isNull(), F.col("payload")),
        }
    )
    date = f"{captured_at.astimezone(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_file, folder_uri=to_uri(spark, folder), date=date)
    return store(
        df.repartition(num_files, "page_id", "digest").mapInArrow(
            write_partition, "file string"
        )
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the *.warc.gz files under a folder, with their paths in a `file` column."""
    listing = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return listing.select(F.col("_metadata.file_path").alias("file"))


def read_archives(files: DataFrame, max_record_bytes: int = 1 << 30) -> DataFrame:
    """Read each `file` into one row per record, with the columns of `RECORD_SCHEMA`.

    Files are streamed regardless of size. Framing and digests are validated; a record that fails
    validation or exceeds `max_record_bytes` is returned with an `error`, and reading continues.
    """
    files = files.select("file").where(F.isnotnull("file"))
    read_partition = partial(_read_files, max_record_bytes=max_record_bytes)
    partitioned_files = files.repartitionByRange(max(1, files.count()), "file")
    return partitioned_files.mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build a record index with all columns except `payload`, plus `payload_bytes` and `refers_to`.

    For a revisit, these are the payload size and page id of the referenced response.
    Both are null if that response is missing from `records`.
    """
    index = store(
        records.withColumn(
            "payload_bytes", F.octet_length("payload").cast("long")
        ).drop("payload")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = index.where(is_revisit).drop("payload_bytes")
    referenced_ids = Lookup.of(
        revisits.select(F.col("refers_to_record").alias("record_id")).distinct()
    )
    responses = referenced_ids.join_to(
        index.where(~is_revisit), "record_id", how="left_semi"
    )
    originals = responses.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.max("payload_bytes").alias("payload_bytes"),
        F.min("page_id").alias("refers_to"),
    )
    resolved = Lookup.of(originals).join_to(revisits, "refers_to_record", how="left")
    return index.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _write_file(
    batches: Iterable[pa.RecordBatch], folder_uri: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload")
    )
    members = (_encode_page_record(date, **page) for page in pages)
    if first_member := next(members, None):
        file_name = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
        write_named_file(folder_uri, file_name, chain([first_member], members))
        yield pa.record_batch({"file": [f"{folder_uri.rstrip('/')}/{file_name}"]})


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes | None,
    digest: str,
    size: int,
    original: int | None,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        id_hash = hashlib.sha256(f"{date} {record_page_id} {digest}".encode()).digest()
        return f"<{uuid.UUID(bytes=id_hash[:16], version=5).urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original is not None:
        headers["WARC-Type"] = "revisit"
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original),
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return encode_record(headers, http_head.encode() + (payload or b""))


def _read_files(
    batches: Iterable[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        file_system, path = resolve_filesystem(uri)
        with io.BufferedReader(
            file_system.open_input_file(path), SLICE_BYTES
        ) as stream:
            for record in read_records(stream, max_record_bytes):
                rows.append(_record_to_row(uri, record))
                buffered_bytes += HEADER_BYTES + len(record.payload or b"")
                if buffered_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(uri: str, record: WarcRecord) -> dict:
    get_header = record.headers.get
    page_id = (
        int(match[0])
        if (match := re.fullmatch("-?[0-9]{1,19}", get_header("page-id", "")))
        else None
    )
    return {
        "file": uri,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to_record": get_header("warc-refers-to"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "page_id": page_id if -(2**63) <= (page_id or 0) < 2**63 else None,
        "payload_digest": get_header("warc-payload-digest"),
        "payload": record.payload,
        "error": record.error,
    }
