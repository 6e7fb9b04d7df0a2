"""Parse and serialise individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 20
_RECORD_END = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated WARC record."""


class Record(NamedTuple):
    head: bytes
    """The raw header: version line, fields and trailing blank line."""
    fields: dict[str, str]
    """Header values keyed by lowercase field name."""
    block: bytes

    def __bytes__(self) -> bytes:
        return self.head + self.block + _RECORD_END


def format_head(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        format_head("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _RECORD_END
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase name, joining folded lines."""
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, holding one in memory at a time.

    Records are delimited by Content-Length, so a payload can safely look like a record itself.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"Expected a record but found {line[:40]!r}")
        lines = [line]
        while lines[-1].rstrip(b"\r\n"):
            lines.append(stream.readline(_MAX_LINE_BYTES))
        header = b"".join(lines)
        fields = parse_fields(header)
        length = fields.get("content-length", "")
        if not lines[-1] or not re.fullmatch("[0-9]{1,40}", length):
            raise CorruptArchiveError("A record's head is cut off or states no length")
        yield Record(header, fields, _read_exactly(stream, int(length)))


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes, in chunks so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise CorruptArchiveError(f"A record lacks its last {length} bytes")
    return b"".join(chunks)
