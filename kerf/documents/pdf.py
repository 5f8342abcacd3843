"""PDF serialization of rendered pages. It runs on the executors and streams one page at a time."""

import re
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, starmap
from operator import itemgetter
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerf.distributed.execution import register_module_by_value
from kerf.sources.named_files import resolve_filesystem, write_named_file

register_module_by_value(__name__)

PAGE_WIDTH, PAGE_HEIGHT = 595, 842
FONTS = {"Plain": "Helvetica", "Bold": "Helvetica-Bold"}

HEADER = b"%PDF-1.4\n"

# The built-in fonts cover Western European text.
ENCODING = "cp1252"
UNPRINTABLE = re.compile(
    f"[^{re.escape(bytes(range(256)).decode(ENCODING, 'ignore'))}]"
)

FILE_COLUMNS = ("site_id", "report_date", "saved_name", "pages")
SAVED_FILES_SCHEMA = (
    "site_id bigint, report_date date, saved_name string, pages bigint, "
    "document_uri string, document_bytes bigint"
)


def compress_page(content: Column) -> Column:
    """Encode and compress a page's commands. Unsupported characters become code points, e.g. <U+2300>."""

    def compress(page: str) -> bytes:
        normalized = unicodedata.normalize("NFC", page)
        printable = UNPRINTABLE.sub(
            lambda match: f"<U+{ord(match[0]):04X}>", normalized
        )
        return zlib.compress(printable.encode(ENCODING))

    @F.arrow_udf("binary")
    def compress_udf(pages: pa.Array) -> pa.Array:
        return pa.array([compress(page.as_py()) for page in pages], pa.binary())

    return compress_udf(content)


def is_pdf(uri: Column) -> Column:
    """Check whether a PDF file exists at a URI; false for null."""

    def pdf_exists(uri: str) -> bool:
        file_system, path = resolve_filesystem(uri)
        if not file_system.get_file_info(path).is_file:
            return False
        with file_system.open_input_file(path) as file:
            return file.read(5) == HEADER[:5]

    @F.arrow_udf("boolean")
    def pdf_exists_udf(uris: pa.Array) -> pa.Array:
        return pa.array(
            [uri is not None and pdf_exists(uri) for uri in uris.to_pylist()],
            pa.bool_(),
        )

    return pdf_exists_udf(uri)


def save_pages(
    batches: Iterator[pd.DataFrame], root_uri: str
) -> Iterator[pd.DataFrame]:
    """Write pages to PDF files and return one `SAVED_FILES_SCHEMA` row per file.

    Input rows hold `FILE_COLUMNS` and the output of `compress_page`, and must be sorted by file and page.
    """

    def write_pdf(file_key: tuple, pages: Iterable[tuple]) -> tuple:
        site_id, day, name, _ = file_key
        path = f"{site_id}/{day}/{name}"
        size_bytes = write_named_file(
            root_uri, path, encode(map(itemgetter(-1), pages))
        )
        return (
            *file_key,
            f"{root_uri.rstrip('/')}/{quote(path, safe='/(),')}",
            size_bytes,
        )

    rows = (
        row for batch in batches for row in batch.itertuples(index=False, name=None)
    )
    saved_files = starmap(write_pdf, groupby(rows, key=lambda row: row[:-1]))
    return (pd.DataFrame(files) for files in batched(saved_files, 1000))


def encode(pages: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the bytes of a PDF file: header, numbered objects, cross-reference table and trailer."""
    yield HEADER
    position, offsets = len(HEADER), {}
    for object_id, body in _generate_objects(pages):
        chunk = b"%d 0 obj\n%b\nendobj\n" % (object_id, body)
        offsets[object_id] = position
        position += len(chunk)
        yield chunk
    xref_size = len(offsets) + 1
    yield b"xref\n0 %d\n0000000000 65535 f \n" % xref_size
    yield b"".join(
        b"%010d 00000 n \n" % offsets[object_id] for object_id in range(1, xref_size)
    )
    yield b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (
        xref_size,
        position,
    )


def _generate_objects(pages: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    yield 1, b"<< /Type /Catalog /Pages 2 0 R >>"
    page_refs = []
    for index, data in enumerate(pages):
        object_id = 3 + 2 * index
        yield object_id, b"<< /Length %d /Filter /FlateDecode >>\nstream\n%b\nendstream" % (
            len(data),
            data,
        )
        yield object_id + 1, b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % object_id
        page_refs.append(f"{object_id + 1} 0 R")
    fonts = " ".join(
        f"/{name} << /Type /Font /Subtype /Type1 /BaseFont /{font} /Encoding /WinAnsiEncoding >>"
        for name, font in FONTS.items()
    )
    page_tree = (
        f"<< /Type /Pages /Count {len(page_refs)} /Kids [{' '.join(page_refs)}] "
        f"/MediaBox [0 0 {PAGE_WIDTH} {PAGE_HEIGHT}] /Resources << /Font << {fonts} >> >> >>"
    )
    yield 2, page_tree.encode()
