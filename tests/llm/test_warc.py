"""Test writing and reading WARC archives. All pages and corrupt records are synthetic."""

import base64
import datetime
import gzip
import hashlib
import io

import pyarrow as pa
import pytest

from kerf.llm import queries, sql, warc
from kerf.llm.warc_format import encode_record, read_records
from tests.llm.corpus import random_text, run_sql, write_table
from tests.support import assert_same_rows, tuples

CAPTURE_TIME = datetime.datetime(2025, 3, 1, tzinfo=datetime.UTC)


def read(archive: bytes, limit: int = 1 << 20) -> list[tuple]:
    return [
        (record.payload if record.error is None else record.error)
        for record in read_records(io.BytesIO(archive), limit)
    ]


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_records_are_length_delimited_and_offsets_point_to_gzip_members():
    blocks = [b"", b"\r\n\r\nWARC/1.1\r\n\r\n", random_text(1, 50_000).encode()]
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    assert read(archive) == blocks
    assert [
        read(archive[record.offset :])[0]
        for record in read_records(io.BytesIO(archive), 1 << 20)
    ] == blocks


def test_reports_corrupt_records_and_continues_reading():
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    valid_member = encode_record({"WARC-Payload-Digest": digest}, b"hello")
    invalid_members = {
        "wrong block digest": replace_in_gzip_member(valid_member, b"hello", b"jello"),
        "wrong payload digest": encode_record(
            {"WARC-Payload-Digest": digest}, b"jello"
        ),
        "wrong content length": replace_in_gzip_member(
            valid_member, b"Length: 5", b"Length: 4"
        ),
        "not a WARC record": gzip.compress(b"hello"),
        "bad gzip member": valid_member[:30] + bytes(20) + valid_member[50:],
        "too large": encode_record({}, bytes(5000)),
    }
    for error, member in invalid_members.items():
        assert read(valid_member + member + valid_member, limit=1000) == [
            b"hello",
            error,
            b"hello",
        ]
    assert read(valid_member + valid_member[:-3]) == [b"hello", "truncated"]


def test_pages_round_trip_through_multiple_files(spark, tmp_path):
    duplicate_html = "é" * 50
    archive_dir = str(tmp_path / "crawl 1")
    rows = [(i, f"https://site.example/{i}", random_text(i, 40)) for i in range(10, 40)]
    rows += [(1, "https://site.example/a b\r\nX: y", duplicate_html)] * 2 + [
        (2, None, duplicate_html),
        (None, "", duplicate_html),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert (
        warc.write_archives(
            pages_df, archive_dir, CAPTURE_TIME, file_bytes=10_000
        ).count()
        == 3
    )
    records_df = warc.read_archives(warc.find_archives(spark, archive_dir))
    assert tuples(records_df, "page_id", "url", "payload", "error") == [
        *[(1, "https://site.example/a%20b%0D%0AX:%20y", duplicate_html.encode(), None)]
        * 2,
        (2, "about:blank", b"", None),
        *((i, url, html.encode(), None) for i, url, html in rows[:30]),
        (None, "about:blank", b"", None),
    ]
    revisits_df = warc.resolve_revisits(records_df).filter("record_type = 'revisit'")
    assert tuples(revisits_df, "page_id", "refers_to", "payload_bytes") == [
        (2, 1, 100),
        (None, 1, 100),
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir, CAPTURE_TIME)


@pytest.mark.parametrize(
    "html",
    [[None, "", "x" * 99, "x" * 100, "ü" * 50, random_text(1, 200_000)] * 3, []],
    ids=["odd", "empty"],
)
def test_query_matches_reference_sql(spark, tmp_path, html):
    ids = pa.array(range(len(html), 0, -1), pa.int64())
    input_dir = write_table(
        tmp_path,
        "pages",
        page_id=ids,
        url=pa.nulls(len(html), pa.string()),
        html=pa.array(html, pa.string()),
    )
    assert_same_rows(
        queries.archived_pages(spark, input_dir), run_sql(input_dir, sql.ARCHIVED_PAGES)
    )
