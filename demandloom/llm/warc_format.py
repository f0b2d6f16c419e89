"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

END_OF_RECORD = b"\r\n\r\n"

_MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when the next WARC record in a stream is malformed or truncated."""


@dataclass(frozen=True)
class RecordHeader:
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: Mapping[str, str]


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a complete record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + END_OF_RECORD
    )


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record's header, stopping at its content block. Return None at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        continue
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"A record begins with {line[:20]!r}.")
    raw = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
        raw += line
        if not line or len(raw) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("A record's head does not end.")
    fields = parse_fields(raw)
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("A record does not state its length.")
    return RecordHeader(bytes(raw), fields)


def read_block(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield the content block in chunks. It is read by Content-Length, so it may contain record-like data."""
    remaining = int(header.fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError(f"A record lacks its last {remaining} bytes.")
        remaining -= len(chunk)
        yield chunk


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields that follow the first line of a WARC or HTTP header, lowercasing their names."""
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in pairs
        if colon
    }
