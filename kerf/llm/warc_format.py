"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
CHUNK_BYTES = 1 << 14


@dataclass
class WarcRecord:
    """A parsed record, or a read error, at one offset in an archive.

    Attributes:
        offset: Byte offset of the record's gzip member in the file.
        headers: WARC header fields, keyed by lowercase name.
        payload: Record content without the HTTP status line and headers.
        error: Reason the record is invalid, or None if it is valid.
    """

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, omitting headers whose value is None."""
    digest = hashlib.sha256(block).hexdigest()
    framing = {"WARC-Block-Digest": f"sha256:{digest}", "Content-Length": len(block)}
    lines = (
        f"{name}: {value}"
        for name, value in {**headers, **framing}.items()
        if value is not None
    )
    header = "\r\n".join(("WARC/1.1", *lines)).encode()
    return gzip.compress(
        b"".join((header, BLANK_LINE, block, BLANK_LINE)), compresslevel=6, mtime=0
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[WarcRecord]:
    """Stream an archive's records, holding only one in memory at a time.

    A corrupt gzip member yields a record with an error, and reading resumes at the next valid member.
    """
    offset, buffer, is_resyncing = 0, b"", False
    while buffer := buffer or stream.read(CHUNK_BYTES):
        try:
            content, buffer = _inflate(stream, buffer, max_record_bytes)
        except (zlib.error, EOFError) as exc:
            if not is_resyncing:
                yield WarcRecord(
                    offset,
                    error=(
                        "truncated" if isinstance(exc, EOFError) else "bad gzip member"
                    ),
                )
            buffer, is_resyncing = _seek_next_member(stream, offset + 1), True
        else:
            is_resyncing = False
            yield (
                WarcRecord(offset, error="too large")
                if content is None
                else _parse_record(offset, content)
            )
        offset = stream.tell() - len(buffer)


def _inflate(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes | None, bytes]:
    """Decompress the gzip member that starts in `buffer`.

    Return its content (None if it exceeds `max_bytes`) and any bytes read past its end.
    """
    decompressor = zlib.decompressobj(GZIP_WBITS)
    parts = []
    size = 0
    while not decompressor.eof:
        if not (chunk := buffer or stream.read(CHUNK_BYTES)):
            raise EOFError
        part, buffer = decompressor.decompress(chunk), b""
        size += len(part)
        if size <= max_bytes:
            parts.append(part)
    return b"".join(parts) if size <= max_bytes else None, decompressor.unused_data


def _seek_next_member(stream: BinaryIO, offset: int) -> bytes:
    """Scan from `offset` for the next gzip signature and return the buffered bytes starting at it."""
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(CHUNK_BYTES):
        buffer = buffer[1 - len(GZIP_MAGIC) :] + chunk
        if GZIP_MAGIC in buffer:
            return buffer[buffer.index(GZIP_MAGIC) :]
    return b""


def _parse_record(offset: int, content: bytes) -> WarcRecord:
    header, _, body = content.partition(BLANK_LINE)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if not version.startswith("WARC/"):
        return WarcRecord(offset, error="not a WARC record")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    block = body[: -len(BLANK_LINE)]
    trailer = body[-len(BLANK_LINE) :]
    if trailer != BLANK_LINE or headers.get("content-length", "?").lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        return WarcRecord(offset, headers, error="wrong content length")

    is_http = headers.get("content-type", "").startswith("application/http")
    record = WarcRecord(
        offset, headers, block.partition(BLANK_LINE)[2] if is_http else block
    )
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    if not _digest_matches(headers.get("warc-block-digest"), block):
        record.error = "wrong block digest"
    elif has_full_payload and not _digest_matches(
        headers.get("warc-payload-digest"), record.payload
    ):
        record.error = "wrong payload digest"
    return record


def _digest_matches(labelled_digest: str | None, data: bytes) -> bool:
    """Check `data` against an `algorithm:value` digest in hex or base32. A missing digest passes."""
    if labelled_digest is None:
        return True
    algorithm, _, expected = labelled_digest.lower().replace("-", "").partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
