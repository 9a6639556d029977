"""Formatting and parsing of WARC 1.1 records (ISO 28500), one gzip member each, and URL keys for the index."""

import gzip
import re
import string
import uuid
import zlib
from collections.abc import Mapping
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"

_URL = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def target_uri(url: str | None) -> str:
    """Return a header-safe URL, with whitespace, control and non-ASCII characters percent-encoded."""
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def url_key(url: str | None) -> str:
    """Return a SURT-style key that sorts a domain's pages together, e.g. ``com,example,blog)/path?a=1&b=2``.

    The key is lowercased and its query parameters are sorted. The scheme, user info, ``www.``, default port and
    fragment are dropped.
    """
    scheme, host, port, path, query = _URL.fullmatch(target_uri(url).lower()).groups()
    labels = host.removeprefix("www.").rstrip(".").split(".")
    host_key = host if labels[-1].isdigit() else ",".join(reversed(labels))
    if port and port != _DEFAULT_PORTS.get(scheme):
        host_key += f":{port}"
    return f"{host_key}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def record_id(*key_parts: object) -> str:
    """Derive a deterministic id from ``key_parts``, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def format_record(
    fields: Mapping[str, object], block: bytes, compression: int
) -> bytes:
    """Serialise and compress a record, omitting null header fields."""
    head = _format_head("WARC/1.1", {**fields, "Content-Length": len(block)})
    return gzip.compress(head + block + b"\r\n\r\n", compression, mtime=0)


def parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its header fields and content block."""
    start_line, fields, body = parse_message(zlib.decompress(gzip_member, wbits=31))
    length = int(fields.get("Content-Length", 0))
    if not start_line.startswith("WARC/") or body[length:] != b"\r\n\r\n":
        raise ValueError("not a whole WARC record")
    return fields, body[:length]


def format_http_head(payload_bytes: int) -> bytes:
    """Build the status line and headers of a 200 OK response with an HTML body."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _format_head("HTTP/1.1 200 OK", fields)


def parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its start line, header fields and body."""
    head, _, body = message.partition(b"\r\n\r\n")
    start_line, *header_lines = head.decode().split("\r\n")
    return start_line, dict(line.split(": ", 1) for line in header_lines), body


def _format_head(start_line: str, fields: Mapping[str, object]) -> bytes:
    header_lines = [
        f"{name}: {value}" for name, value in fields.items() if value is not None
    ]
    return "\r\n".join([start_line, *header_lines, "", ""]).encode()
