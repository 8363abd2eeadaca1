"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import string
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
# The standard profile for a revisit record whose payload is identical to that of an earlier response.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Placeholder for a missing URL, since the standard requires a target URI.
UNKNOWN_URL = "urn:x-page:unknown"


class Page(NamedTuple):
    """A page to write. If set, `refers_to` and `refers_to_url` identify the page that stores the same payload."""

    page_id: int | None
    url: str | None
    payload: bytes
    refers_to: int | None
    refers_to_url: str | None


class Record(NamedTuple):
    """A parsed page record. A revisit has no `payload`, but carries the original payload's size and hex SHA-1."""

    page_id: int | None
    url: str | None
    record_id: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def _digest(content: bytes) -> str:
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode everything except visible ASCII, so that the URL can't break a header."""
    return quote(url, safe=string.punctuation) if url else UNKNOWN_URL


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _serialize_record(
    record_type: str,
    record_id: str,
    date: str,
    fields: Mapping[str, object],
    block: bytes,
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }
    fields |= {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([VERSION_LINE, header.encode(), BLANK_LINE, block, BLANK_LINE])


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: trackloom\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        "warcinfo", _record_id(file_name, date), date, fields, block
    )


def build_page_record(page: Page, date: str, duplicate_index: int) -> bytes:
    """Build a response or revisit. `duplicate_index` counts earlier identical pages to keep record ids unique."""
    digest = _digest(page.payload)
    target_uri = _encode_target_uri(page.url)
    record_id = _record_id(page.page_id, target_uri, digest, date, duplicate_index)
    fields = {
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": digest,
        "X-Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page.payload)
    )
    if page.refers_to is None:
        return _serialize_record(
            "response", record_id, date, fields, http_header + BLANK_LINE + page.payload
        )
    fields |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(
            page.refers_to, _encode_target_uri(page.refers_to_url), digest, date, 0
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(page.refers_to_url),
        "WARC-Refers-To-Date": date,
        "X-Refers-To-Page-ID": page.refers_to,
    }
    return _serialize_record(
        "revisit", record_id, date, fields, http_header + BLANK_LINE
    )


def _parse_page_record(fields: Mapping[str, str], block: bytes) -> Record:
    http_header, _, payload = block.partition(BLANK_LINE)
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"]
    target_uri = fields["WARC-Target-URI"]
    if record_type == "response" and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    page_id, refers_to = (
        int(fields[key]) if key in fields else None
        for key in ("X-Page-ID", "X-Refers-To-Page-ID")
    )
    return Record(
        page_id=page_id,
        url=None if target_uri == UNKNOWN_URL else target_uri,
        record_id=fields["WARC-Record-ID"],
        record_type=record_type,
        refers_to=refers_to,
        payload_bytes=(
            len(payload)
            if record_type == "response"
            else int(http_header.rpartition(b"Content-Length: ")[2])
        ),
        payload_digest=b32decode(digest.removeprefix("sha1:")).hex(),
        payload=payload if record_type == "response" else None,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield response and revisit records from an uncompressed stream. Raise `ValueError` on a corrupt record."""
    while version := stream.readline():
        if version != VERSION_LINE:
            raise ValueError(f"a WARC record can't begin with {version[:40]!r}")
        fields = dict(
            line.split(": ", 1)
            for line in iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
        )
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE or _digest(block) != fields.get(
            "WARC-Block-Digest"
        ):
            raise ValueError(
                f"the record {fields.get('WARC-Record-ID')} is cut off or doesn't match its digest"
            )
        if fields["WARC-Type"] in ("response", "revisit"):
            yield _parse_page_record(fields, block)
