"""Serialize and parse WARC 1.1 (ISO 28500) HTTP response and revisit records."""

import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"

_CHUNK_BYTES = 1 << 20
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


class WarcRecord(NamedTuple):
    """A streamed record: its raw header, header fields keyed by lowercase name, and content block in chunks."""

    header: bytes
    fields: dict[str, str]
    block: Iterator[bytes]


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit of page `original`, which keeps the HTTP header but omits the payload."""
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        payload if original is None else b""
    )
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _derive_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if original is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE_URI
        fields |= {
            "WARC-Refers-To": _derive_record_id(original, digest),
            "Refers-To-Page-ID": original,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + RECORD_END


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a decompressed archive. Each block must be consumed before reading the next record."""
    while line := stream.readline(_CHUNK_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {line[:40]!r}."
            )
        header_lines = [line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        fields = parse_header_fields(b"".join(header_lines))
        if not header_lines[-1] or not fields.get("content-length", "").isdigit():
            raise ValueError("A WARC header is cut off or has no Content-Length.")
        yield WarcRecord(
            b"".join(header_lines),
            fields,
            _read_chunks(stream, int(fields["content-length"])),
        )


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    pairs = (
        line.decode(errors="replace").partition(":")
        for line in header.splitlines()[1:]
        if line
    )
    return {name.lower(): value.strip() for name, _, value in pairs}


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        chunk = stream.read(min(length, _CHUNK_BYTES))
        if not chunk:
            raise ValueError("A WARC record is shorter than its Content-Length.")
        length -= len(chunk)
        yield chunk


def _derive_record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record ID, so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"
