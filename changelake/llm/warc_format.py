"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 20
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_START_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*|\r?)\n")
_CHUNK_END_PATTERN = re.compile(rb"\r?\n")


class FramingError(ValueError):
    """Raised when a WARC record or HTTP message does not match its declared framing."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise FramingError("a record must start with its version")
        fields = _read_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            raise FramingError("a record must state its length")
        yield fields, _read_block(stream, int(fields["content-length"]))


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields: dict[str, str] = {}
    name = None
    while line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip():
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.lstrip()}".lstrip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.lstrip()
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so that a corrupt length can't allocate more memory than the archive's size."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise FramingError("the archive ends inside a record")
    return b"".join(chunks)


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTTP response with chunked transfer encoding, or only its headers if ``payload`` is None."""
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return headers
    chunks = [
        *(
            payload[start : start + chunk_bytes]
            for start in range(0, len(payload), chunk_bytes)
        ),
        b"",
    ]
    return headers + b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)


def parse_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked encoding and dropping chunk extensions and trailers."""
    separator = _BLANK_LINE_PATTERN.search(message)
    if not separator:
        raise FramingError("the message ends inside its head")
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, separator.start()):
        return message[separator.end() :]
    chunks, offset = [], separator.end()
    while chunk_header := _CHUNK_START_PATTERN.match(message, offset):
        size = int(chunk_header[1], 16)
        if size == 0:
            return b"".join(chunks)
        terminator = _CHUNK_END_PATTERN.match(
            message, min(chunk_header.end() + size, len(message))
        )
        if not terminator:
            break
        chunks.append(message[chunk_header.end() : terminator.start()])
        offset = terminator.end()
    raise FramingError("the chunks don't have the sizes that they state")
