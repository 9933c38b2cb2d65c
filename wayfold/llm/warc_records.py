"""Encode and decode WARC 1.1 response and revisit records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 2**14


class Capture(NamedTuple):
    """The id, fetch time and URL of a page. ``date`` and ``url`` must be valid header values."""

    page_id: int | None
    date: str
    url: str


class Record(NamedTuple):
    """A decoded record. The size and digest describe the full payload, even for revisits, which omit it."""

    page_id: int | None
    date: str
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def encode_record(
    capture: Capture, payload: bytes, revisit_target: Capture | None
) -> bytes:
    """Encode a response record, or a revisit record if given a ``revisit_target`` with the same payload."""
    digest = _digest(payload)
    block = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    warc_headers = {
        "WARC-Type": "revisit" if revisit_target else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
    }
    if revisit_target:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(revisit_target, digest),
            "WARC-Refers-To-Date": revisit_target.date,
            "WARC-Refers-To-Target-URI": revisit_target.url,
            "Refers-To-Page-ID": revisit_target.page_id,
        }
    else:
        block += payload
    warc_headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        level=3,
        wbits=_GZIP_WBITS,
    )


def read_records(archive: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield the offset, compressed size and contents of each record. Raise an error if the archive is corrupt."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        size = 0
        while not decompressor.eof:
            chunk = buffer or archive.read(_READ_BYTES)
            if not chunk:
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            parts.append(decompressor.decompress(chunk))
            buffer = decompressor.unused_data
            size += len(chunk) - len(buffer)
        yield offset, size, _decode_record(b"".join(parts))
        offset += size


def _decode_record(raw: bytes) -> Record:
    warc_headers, body = _parse_headers(raw)
    http_headers, payload = _parse_headers(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    metadata = (
        page_id,
        warc_headers["WARC-Date"],
        warc_headers["WARC-Target-URI"],
        warc_headers["WARC-Type"],
        refers_to,
    )
    return Record(
        *metadata,
        int(http_headers["Content-Length"]),
        digest,
        payload if is_response else None,
    )


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(raw: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = raw.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(capture: Capture, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, [*capture, digest]))).urn}>"
