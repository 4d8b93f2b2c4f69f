"""Serialize and parse individual WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from io import BufferedReader, BytesIO
from typing import BinaryIO

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BUFFER_BYTES = 1 << 20
# Writers split larger records into segments, so a greater length is treated as corrupt.
_MAX_BLOCK_BYTES = 1 << 30
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)

RESPONSE_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)


class CorruptRecordError(ValueError):
    """Raised when a record or archive is malformed or inconsistent with its headers."""


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for `payload` using chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    encoded_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"".join([RESPONSE_HEAD, *encoded_chunks, b"0", _HEADER_TERMINATOR])


def extract_response_payload(response: bytes) -> bytes:
    """Return the body of an HTTP response, stripping chunk sizes, chunk extensions and trailers."""
    head, separator, body = response.partition(_HEADER_TERMINATOR)
    if not separator:
        raise CorruptRecordError("unfinished HTTP head")
    if not _CHUNKED_ENCODING_PATTERN.search(head):
        return body
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        offset = end + 2
    raise CorruptRecordError("broken chunk framing")


def build_gzip_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        b"".join([head, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]), 1, mtime=0
    )


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    if not 0 <= length <= _MAX_BLOCK_BYTES:
        raise ValueError("no block can have this length")
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BUFFER_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def iter_records(archive: bytes | BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) for each record in a WARC file, with header names lowercased.

    Streams are read one record at a time.
    """
    source = BytesIO(archive) if isinstance(archive, bytes) else archive
    stream = BufferedReader(source, _READ_BUFFER_BYTES)
    if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    try:
        while version := stream.readline(_READ_BUFFER_BYTES):
            if not version.startswith(b"WARC/"):
                raise ValueError("no WARC version line")
            headers, name = {}, None
            while (
                line := stream.readline(_READ_BUFFER_BYTES)
                .decode(errors="replace")
                .rstrip("\r\n")
            ):
                if line[0] in " \t":
                    headers[name] += f" {line.strip()}"
                else:
                    name, value = line.split(":", 1)
                    headers[name := name.lower()] = value.strip()
            block = _read_block(stream, int(headers["content-length"]))
            if stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
                raise ValueError("the block is not as long as declared")
            yield headers, block
    except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptRecordError("unreadable archive") from error
