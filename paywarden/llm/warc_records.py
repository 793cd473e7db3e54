"""Encode and decode WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import hashlib
import string
import uuid
from urllib.parse import quote

_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters for use in a header value."""
    return quote(url or "about:blank", string.punctuation)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def encode_record(page: dict, date: str) -> bytes:
    """Encode a page as a response record, or as a revisit record if ``refers_to`` is set."""
    is_revisit = page["refers_to"] is not None
    digest = page["payload_digest"]
    block = (
        _HTTP_HEADER_TEMPLATE.format(page["payload_bytes"]).encode()
        + _HEADER_TERMINATOR
    )
    block += b"" if is_revisit else page["payload"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["refers_to"], digest) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR
    )


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = record.partition(_HEADER_TERMINATOR)
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(headers["Content-Length"]) :] != _HEADER_TERMINATOR
    ):
        raise ValueError("not a whole WARC record")
    return (
        headers,
        body.removesuffix(_HEADER_TERMINATOR).partition(_HEADER_TERMINATOR)[2],
    )


def _get_page_id(headers: dict[str, str]) -> int | None:
    return int(headers["Page-ID"]) if "Page-ID" in headers else None


def decode_record(record: bytes, response: bytes | None) -> dict:
    """Decode a record into a page, taking the payload from ``response`` if it is a revisit.

    Raises ``ValueError`` if the payload does not match the digest in the record's headers.
    """
    headers, payload = _parse_record(record)
    response_headers, payload = _parse_record(response) if response else ({}, payload)
    digest = hashlib.sha1(payload, usedforsecurity=False).digest()
    if base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")) != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    return {
        "page_id": _get_page_id(headers),
        "record_type": headers["WARC-Type"],
        "refers_to": _get_page_id(response_headers),
        "payload_digest": digest.hex(),
        "payload": payload,
    }
