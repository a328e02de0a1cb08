"""Build individual WARC 1.1 records (ISO 28500) with generated headers, and parse them."""

from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class CorruptArchiveError(ValueError):
    """Raised when a record is malformed, is truncated or fails digest verification."""


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 used in WARC digest headers, without the ``sha1:`` prefix."""
    return b32encode(sha1(content).digest()).decode()


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: Mapping | None,
) -> bytes:
    """Build a response record, or a revisit if given the ``original``'s ``page_id`` and ``url``."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = b"HTTP/1.1 200 OK\r\n" + _serialize_fields(http_headers) + b"\r\n"
    payload_digest = digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, payload_digest, bool(original)),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], payload_digest, False
        ),
        "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(headers | revisit_headers, http_head)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers,
        _serialize_fields({"software": "mansard", "format": "WARC File Format 1.1"}),
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of an uncompressed stream, verifying their digests."""
    for headers, block in _read_records(stream):
        if headers["warc-type"] not in ("response", "revisit"):
            continue
        http_head, _, payload = block.partition(_BLANK_LINE)
        is_response = headers["warc-type"] == "response"
        payload_digest = headers["warc-payload-digest"].removeprefix("sha1:")
        if is_response and digest(payload) != payload_digest:
            raise CorruptArchiveError(
                f"wrong payload digest in {headers['warc-record-id']}"
            )
        yield {
            "page_id": _parse_optional_int(headers.get("page-id")),
            "url": headers["warc-target-uri"],
            "record_type": headers["warc-type"],
            "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
            "payload_bytes": int(
                _parse_fields(http_head.splitlines()[1:])["content-length"]
            ),
            "payload_digest": payload_digest,
            "payload": payload if is_response else None,
        }


def _read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if version != _VERSION:
            raise CorruptArchiveError(f"expected a record, found {version[:40]!r}")
        headers = _parse_fields(
            list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        )
        block = stream.read(int(headers.get("content-length", 0)))
        digest_matches = headers.get("warc-block-digest") == f"sha1:{digest(block)}"
        if not digest_matches or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise CorruptArchiveError(
                f"damaged block in {headers.get('warc-record-id')}"
            )
        yield headers, block


def _serialize_record(headers: dict, block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    return b"".join(
        [
            _VERSION,
            _serialize_fields(headers | block_headers),
            b"\r\n",
            block,
            _BLANK_LINE,
        ]
    )


def _serialize_fields(fields: Mapping) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    fields = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, ascii(key_parts)).urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII so the URL is valid in a header."""
    return quote(url, safe=punctuation) if url else "about:blank"


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
