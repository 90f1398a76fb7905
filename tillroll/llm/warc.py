"""Serialization and parsing of individual WARC 1.1 records (ISO 28500).

Two extension fields store the page id and, for a duplicate, the id of the original page.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Mapping
from urllib.parse import quote

from tillroll.llm.zips import ArchiveError

RESPONSE, REVISIT = "response", "revisit"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, refers_to_record string, "
    "payload_bytes long, payload_digest string, intact boolean, payload binary"
)

_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_MISSING_URL_URI = "urn:tillroll:no-url"
_HEADER_TERMINATOR = b"\r\n\r\n"
_UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in the URL to prevent header injection."""
    return (
        _MISSING_URL_URI
        if url is None
        else _UNSAFE_URI_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)
    )


def _record_id(date: str, page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:tillroll:{date}:{page_id}:{digest}').urn}>"


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def format_record(page: Mapping, digest: str, date: str) -> bytes:
    """Serialize a page as a response record or, if ``refers_to`` is set, a revisit record with only the HTTP headers."""
    payload = page["payload"]
    original_page_id = page["refers_to"]
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": RESPONSE if original_page_id is None else REVISIT,
        "WARC-Record-ID": _record_id(date, page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original_page_id is None:
        block += payload
    else:
        fields["WARC-Profile"] = _REVISIT_PROFILE_URI
        fields["WARC-Refers-To"] = _record_id(date, original_page_id, digest)
        fields["Refers-To-Page-ID"] = original_page_id
    return (
        _format_headers("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR
    )


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields after the first line, keyed by lowercase name, and the remaining bytes."""
    header, _, body = data.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None


def parse_record(data: bytes) -> tuple:
    """Parse one decompressed record into a tuple matching ``RECORD_SCHEMA``."""
    fields, body = _parse_headers(data)
    content_length = _parse_int(fields.get("content-length"))
    if (
        not data.startswith(b"WARC/")
        or content_length is None
        or content_length > len(body)
    ):
        raise ArchiveError("An index entry does not point at a whole WARC record.")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_headers(body[:content_length])
        if is_http
        else ({}, body[:content_length])
    )
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = expected_digest if algorithm == "sha1" else None
    if fields.get("warc-type") == REVISIT:
        payload_fields = (
            _parse_int(http_headers.get("content-length")),
            expected_digest,
            None,
            None,
        )
    else:
        digest = payload_digest(payload)
        payload_fields = (
            len(payload),
            digest,
            None if expected_digest is None else digest == expected_digest,
            payload,
        )
    url = fields.get("warc-target-uri")
    return (
        _parse_int(fields.get("page-id")),
        None if url == _MISSING_URL_URI else url,
        fields.get("warc-type"),
        fields.get("warc-record-id"),
        _parse_int(fields.get("refers-to-page-id")),
        fields.get("warc-refers-to"),
        *payload_fields,
    )
