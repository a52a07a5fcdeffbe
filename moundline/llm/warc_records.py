"""Parsing of WARC (ISO 28500) streams into records and header fields."""

from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

LINE_END = "\r\n"
RECORD_END = LINE_END * 2

_VERSION_PREFIX = b"WARC/"
_MAX_VERSION_LINE_BYTES = 32


class Record(NamedTuple):
    """A WARC record: its raw header, its fields keyed by lowercase name, and its content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record as it is stored in an archive."""
        return self.header + self.block + RECORD_END.encode()

    def content(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP header fields (empty if the block is not an HTTP message) and the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(RECORD_END.encode())
        return _parse_header_fields(header), payload


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream, raising `ValueError` on a malformed record.

    Blocks are read by their declared Content-Length, so a payload may itself look like a record.
    """
    while version := stream.readline(_MAX_VERSION_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(_VERSION_PREFIX):
            raise ValueError(f"expected a WARC record, found {version!r}")
        lines = [version]
        while lines[-1] not in (b"\r\n", b"\n"):
            lines.append(stream.readline())
            if not lines[-1]:
                raise ValueError("the archive ends inside a record's header")
        header = b"".join(lines)
        fields = _parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError("the archive ends inside a record's block")
        yield Record(header, fields, block)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line, joining folded lines and repeated fields."""
    fields, name = {}, ""
    for line in header.decode(errors="replace").split("\n")[1:]:
        if line.startswith((" ", "\t")) and name:
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, value = (part.strip(" \t\r") for part in line.split(":", 1))
            name = name.lower()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
