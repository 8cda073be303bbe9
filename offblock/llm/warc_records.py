"""WARC 1.1 response and revisit records, each stored as a separate gzip member to allow byte-range reads."""

from __future__ import annotations

import gzip
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile for a revisit whose payload digest matches that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


class WarcRecord(NamedTuple):
    """A record's WARC header fields and HTTP response body."""

    fields: dict[str, str]
    payload: bytes

    @property
    def page_id(self) -> int | None:
        return int(self.fields["Page-ID"]) if "Page-ID" in self.fields else None


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit without the payload if ``original`` gives a ``page_id`` and ``url``."""
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = page_id
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest, date
        )
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = headers if original else headers + payload
    record = (
        _format_headers("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def parse_record(gzip_member: bytes) -> WarcRecord:
    """Decompress and parse one record. Raises an error if it is corrupt or truncated."""
    header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", 0))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("the bytes are not one complete WARC record")
    return WarcRecord(fields, body[:length].partition(_BLANK_LINE)[2])


def _format_headers(first_line: str, fields: dict) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL as printable ASCII to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"
