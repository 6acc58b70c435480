"""Parse and serialise WARC 1.1 records (ISO 28500): version line, named fields, content block."""

import base64
import hashlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# Standard profile URI for a revisit whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 2**24


class Record(NamedTuple):
    """A WARC record: raw header (``head``), ``fields`` keyed by lowercase name, and content block."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    @classmethod
    def of(cls, fields: dict[str, object], block: bytes) -> "Record":
        """Build a record, omitting fields set to ``None``. Fields must not contain line breaks."""
        headers = {**fields, "Content-Length": len(block)}
        lines = (
            f"{name}: {value}" for name, value in headers.items() if value is not None
        )
        return cls("\r\n".join(["WARC/1.1", *lines]).encode() + _TERMINATOR, {}, block)

    def to_bytes(self) -> bytes:
        return self.head + self.block + _TERMINATOR

    def http_parts(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. A non-HTTP block is treated entirely as payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(_TERMINATOR)
        return _parse_fields(header), payload


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1, as written after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream. Raises ``ValueError`` on malformed input."""
    while line := stream.readline(_READ_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("A record does not begin with a WARC version line.")
        lines = [line]
        while (line := stream.readline()) not in (b"\r\n", b"\n"):
            if not line:
                raise ValueError("A record's fields do not end.")
            lines.append(line)
        header = b"".join(lines)
        fields = _parse_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A record does not state its length.")
        yield Record(
            header + line, fields, _read_exactly(stream, int(fields["content-length"]))
        )


def _read_exactly(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read exactly ``n_bytes``, in chunks so a corrupt length cannot over-allocate memory."""
    chunks = []
    while n_bytes:
        chunks.append(stream.read(min(n_bytes, _READ_BYTES)))
        if not chunks[-1]:
            raise ValueError("A record's block is cut short.")
        n_bytes -= len(chunks[-1])
    return b"".join(chunks)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding indented continuation lines."""
    text = header.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, colon, value in pairs if colon}
