"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, or a record is corrupt or does not match its headers."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record with lowercase header names and the byte range of its gzip member."""

    headers: dict[str, str]
    block: bytes
    offset: int
    length: int


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC digest headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def parse_message(content: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a message into its start line, headers (keyed by lowercase name) and body."""
    head, _, body = content.partition(_BLANK_LINE)
    start_line, *lines = head.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        body,
    )


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip one record, adding its content length and block digest headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    return gzip.compress(
        build_message(_VERSION, all_headers, block + _BLANK_LINE), level, mtime=0
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield validated records from an archive stream."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise CorruptArchiveError(
                    f"The archive ends within the record at byte {offset}"
                )
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"The record at byte {offset} is damaged: {error}"
                ) from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield _parse_record(b"".join(chunks), offset, length)
        offset += length


def _parse_record(content: bytes, offset: int, length: int) -> WarcRecord:
    version, headers, body = parse_message(content)
    block = body.removesuffix(_BLANK_LINE)
    expected_digest = headers.get("warc-block-digest", "")
    if (
        not version.startswith("WARC/")
        or headers.get("content-length") != str(len(block))
        or (expected_digest.startswith("sha1:") and expected_digest != digest(block))
    ):
        raise CorruptArchiveError(
            f"The record at byte {offset} does not match its headers"
        )
    return WarcRecord(headers, block, offset, length)
