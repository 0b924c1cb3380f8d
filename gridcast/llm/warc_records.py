"""Serialize and parse WARC 1.1 records (ISO 28500): headers, a blank line and a content block."""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")


def base32_sha1(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that identifies a payload in WARC files."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO, source: str) -> Iterator[dict]:
    """Parse an uncompressed WARC stream into rows matching ``RECORD_SCHEMA``.

    ``head`` is the HTTP header of a message, or the whole block for ``application/warc-fields``.
    The payload size and digest are computed from the data rather than read from the headers.
    """
    while version := stream.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"{source} has no record where one should start: {version[:40]!r}"
            )
        fields = _read_fields(stream)
        length = int(fields.get("content-length", [-1])[0])
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(
                f"{source} is cut off, or has a record without Content-Length"
            )
        yield _record_to_row(fields, block)


def _read_fields(stream: BinaryIO) -> dict[str, list[str]]:
    fields, values = defaultdict(list), [""]
    while line := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = fields[name.lower()]
            values.append(value.strip())
    return fields


def _record_to_row(fields: Mapping[str, list[str]], block: bytes) -> dict:
    headers = {name: values[0] for name, values in fields.items()}
    content_type = headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        separator = _BLANK_LINE_PATTERN.search(block)
        head = block[: separator.start()]
        payload = block[separator.end() :]
    elif content_type.startswith("application/warc-fields"):
        head, payload = block, b""
    else:
        head, payload = b"", block
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "refers_to": headers.get("warc-refers-to"),
        "head": head.decode("utf-8", "replace"),
        "payload_bytes": len(payload),
        "payload_digest": base32_sha1(payload),
        "payload": payload,
    }
