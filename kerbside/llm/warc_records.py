"""Build and parse WARC 1.1 records and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH = re.compile(r"(?:[a-z]+://)?(?:www\.)?([^/?#]*)([^#]*)")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode characters that are unsafe in a header; return ``about:blank`` for no URL."""
    return (
        _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def build_record(
    page_id: int | None,
    uri: str,
    date: str,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    """Build a WARC record as a single gzip member.

    If ``refers_to`` gives the ID of a page with the same payload, build a revisit record instead
    of a response record.
    """

    def format_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id} {digest}').urn}>"

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    block = _HTTP_HEADER % len(payload) + _BLANK_LINE
    if refers_to is None:
        block += payload
    else:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = format_record_id(refers_to)
        headers["WARC-Refers-To-Page-ID"] = refers_to
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]), 3, _GZIP_WBITS
    )


def parse_record(raw_record: bytes) -> dict:
    """Parse a record's headers and payload, raising ``ValueError`` on a SHA-1 digest mismatch."""
    record = (
        zlib.decompress(raw_record, _GZIP_WBITS)
        if raw_record.startswith(_GZIP_MAGIC)
        else raw_record
    )
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    header_parts = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in header_parts}
    if not version.startswith("WARC/") or len(body) < int(headers["content-length"]):
        raise ValueError("the indexed bytes are not a whole WARC record")
    payload = body[: int(headers["content-length"])]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]

    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers["warc-type"] == "revisit":
        payload = None
    else:
        expected, digest = digest, sha1_base32(payload)
        if (
            algorithm == "sha1"
            and len(expected) == len(digest)
            and expected.upper() != digest
        ):
            raise ValueError(
                f"the payload of {headers['warc-record-id']} fails its digest"
            )

    def parse_page_id(name: str) -> int | None:
        return (
            int(headers[name])
            if re.fullmatch(r"-?[0-9]+", headers.get(name, ""))
            else None
        )

    return {
        "page_id": parse_page_id("warc-page-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": parse_page_id("warc-refers-to-page-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }


def index_line(uri: str, date: str, **entry) -> str:
    """Format a CDXJ line: URL key, timestamp and JSON entry.

    The key reverses the host so that URLs from the same site sort together.
    """
    host, path = _HOST_AND_PATH.match(uri.lower()).groups()
    url_key = f"{','.join(reversed(host.split('.')))}){path or '/'}"
    return (
        f"{url_key} {re.sub(r'[^0-9]', '', date)} {json.dumps({'url': uri, **entry})}\n"
    )


def parse_index(
    chunks: Iterable[bytes], gzipped: bool
) -> Iterator[tuple[str, int, int]]:
    """Yield the archive filename, offset and length of each entry in a CDXJ index."""

    def iter_lines() -> Iterator[bytes]:
        remainder = b""
        for chunk in _gunzip(chunks) if gzipped else chunks:
            *complete_lines, remainder = (remainder + chunk).split(b"\n")
            yield from complete_lines
        yield remainder

    for line in iter_lines():
        if line.strip() and not line.startswith(b"!meta "):
            entry = json.loads(line.split(b" ", 2)[2])
            yield entry["filename"], int(entry["offset"]), int(entry["length"])


def _gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
