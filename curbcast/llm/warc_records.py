"""Serialise and parse WARC 1.1 (ISO 28500) records, each compressed as a gzip member."""

import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# Standard profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_VERSION, _END = "WARC/1.1", b"\r\n\r\n"


def digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def record_id(*key_parts: object) -> str:
    """Derive a record id from ``key_parts`` that is stable across machines and runs."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def target_uri(url: str | None) -> str:
    """Make a URL header-safe by percent-encoding spaces, line breaks and non-ASCII characters."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def build_http_header(payload_bytes: int) -> bytes:
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _format_header("HTTP/1.1 200 OK", fields)


def build_compressed_record(fields: dict[str, object], block: bytes) -> bytes:
    """Build a gzipped record, omitting null fields and adding the block's length and digest."""
    fields = fields | {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    return gzip.compress(
        _format_header(_VERSION, fields) + block + _END, compresslevel=6, mtime=0
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and block from a decompressed stream; raise if corrupt."""
    while version := stream.readline():
        if version.rstrip() != _VERSION.encode():
            raise ValueError(f"expected a record, found {version[:40]!r}")
        fields = read_fields(stream)
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(len(_END)) != _END
            or digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield fields, block


def read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse ``Name: value`` header lines up to the next empty line."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name] = value.strip()
    return fields


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _END
