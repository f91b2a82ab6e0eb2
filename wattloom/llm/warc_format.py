"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

DIGEST_LABEL = "sha256:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def format_record(capture: Mapping) -> bytes:
    """Serialize a capture as a response, or as a revisit if it has an `original` or no payload."""
    original = capture["original"]
    is_revisit = original is not None or capture["payload"] is None
    block = (
        capture["http_head"] + _BLANK_LINE + (b"" if is_revisit else capture["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(capture, capture["digest"]),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": capture["digest"],
        "WARC-Block-Digest": DIGEST_LABEL + hashlib.sha256(block).hexdigest(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        fields |= {
            "WARC-Refers-To": _make_record_id(original, capture["digest"]),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_records(archive: bytes) -> Iterator[dict]:
    """Yield response and revisit records from a plain or gzipped WARC; raise if it is corrupt."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        fields = _read_header_fields(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut off")
        record_type = fields.get("warc-type")
        page_id = fields.get("warc-page-id")
        if record_type in ("response", "revisit"):
            http_head, _, payload = block.partition(_BLANK_LINE)
            yield {
                "page_id": None if page_id is None else int(page_id),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "record_type": record_type,
                "stated_digest": fields.get("warc-payload-digest"),
                "http_head": http_head,
                "payload": payload if record_type == "response" else None,
            }


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.partition(b":")
        fields[name.lower().decode(errors="replace")] = value.strip().decode(
            errors="replace"
        )
    return fields


def _escape_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so a URL cannot terminate its header line."""
    return (
        _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _make_record_id(capture: Mapping, digest: str) -> str:
    """Build a deterministic UUID so a revisit can reference a response written by another task."""
    name = repr((capture["page_id"], capture["url"], capture["date"], digest))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
