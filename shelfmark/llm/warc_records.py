"""Serialize and parse WARC 1.1 records. Each is gzipped separately to allow random access by offset."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

RESPONSE = "response"
REVISIT = "revisit"
WARCINFO = "warcinfo"
UNKNOWN_URL = "about:blank"

# Values defined by the WARC specification.
_VERSION = "WARC/1.1"
_END = b"\r\n\r\n"
_HTTP_RESPONSE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP = zlib.MAX_WBITS | 16
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A parsed page record. A revisit has no ``payload``, but reports the original payload's size and digest."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: shelfmark\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        WARCINFO, _record_id(file_name, date), date, headers, block
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: tuple[int, str | None] | None,
) -> bytes:
    """Build a response record, or a revisit if ``original`` gives the (id, URL) of a page with the same payload."""
    digest = _digest(payload)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    record_id = _record_id(page_id, _encode_target_uri(url), digest, date)
    headers = {
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": _HTTP_RESPONSE,
    }
    if original is None:
        return _serialize_record(
            RESPONSE, record_id, date, headers, http_headers.encode() + _END + payload
        )
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": _record_id(
            original[0], _encode_target_uri(original[1]), digest, date
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original[1]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original[0],
    }
    return _serialize_record(
        REVISIT, record_id, date, headers, http_headers.encode() + _END
    )


def members(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each gzip member in a byte stream."""
    decompressor = zlib.decompressobj(_GZIP)
    parts = []
    start = 0
    position = 0
    for chunk in chunks:
        position += len(chunk)
        while chunk:
            parts.append(decompressor.decompress(chunk))
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield start, b"".join(parts)
                decompressor = zlib.decompressobj(_GZIP)
                parts = []
                start = position - len(chunk)
    if parts:
        raise ValueError(f"the record at offset {start} is cut short")


def parse_record(content: bytes) -> Record | None:
    """Parse an uncompressed record, verifying its length and digests. Return None for non-page record types."""
    headers, body = _split_headers(content)
    block = body[: int(headers["Content-Length"])]
    if body[len(block) :] != _END or _digest(block) != headers["WARC-Block-Digest"]:
        raise ValueError(
            f"{headers['WARC-Record-ID']} does not match its length or digest"
        )
    if headers["WARC-Type"] not in (RESPONSE, REVISIT):
        return None
    http_headers, payload = _split_headers(block)
    is_response = headers["WARC-Type"] == RESPONSE
    digest = headers["WARC-Payload-Digest"]
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"{headers['WARC-Record-ID']} does not match its payload digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        page_id,
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        refers_to,
        int(http_headers["Content-Length"]),
        base64.b32decode(digest.removeprefix("sha1:")).hex(),
        payload if is_response else None,
    )


def _serialize_record(
    record_type: str,
    record_id: str,
    date: str,
    headers: Mapping[str, object],
    block: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _END, block, _END]), wbits=_GZIP
    )


def _split_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = content.partition(_END)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: f"%{ord(match[0]):02X}", url or UNKNOWN_URL)
