"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"

# Makes zlib use the gzip format, with no timestamp or file name in the header.
_GZIP_WBITS = 31


class Capture(NamedTuple):
    """The unique key of a record. ``repeat`` counts preceding rows with the same URL, page id and digest."""

    url: str | None
    page_id: int | None
    sha1: bytes
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return _record_id(ascii(tuple(self)))

    @property
    def target(self) -> str:
        """The URL with spaces and control characters percent-encoded so it is safe to use in a header."""
        return re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            self.url or _PLACEHOLDER_URL,
        )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _digest(data: bytes) -> str:
    return _format_digest(hashlib.sha1(data).digest())


def _encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _fields(header_bytes: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:])


def _compress_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    header_bytes = _encode_headers(
        "WARC/1.1",
        {**headers, "WARC-Block-Digest": _digest(block), "Content-Length": len(block)},
    )
    return zlib.compress(
        header_bytes + block + _BLANK_LINE, compression_level, _GZIP_WBITS
    )


def build_warcinfo_record(label: str, date: str, compression_level: int) -> bytes:
    """Build the warcinfo record that starts a file. ``label`` must be unique per file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(label),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        headers,
        b"software: fleetwatt\r\nformat: WARC File Format 1.1\r\n",
        compression_level,
    )


def build_page_record(
    capture: Capture,
    payload: bytes,
    original: Capture | None,
    date: str,
    compression_level: int,
) -> bytes:
    """Build a response record or, if ``original`` is given, a revisit record with only the HTTP headers."""
    block = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": _format_digest(capture.sha1),
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _compress_record(headers, block + payload, compression_level)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _compress_record(headers | revisit_headers, block, compression_level)


def _iter_gzip_members(
    file: BinaryIO, chunk_size: int = 1 << 14
) -> Iterator[tuple[int, bytes]]:
    """Yield the byte offset and decompressed content of each gzip member."""
    position, buffer = 0, file.read(chunk_size)
    while buffer:
        offset = position
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if not buffer:
                raise ValueError(f"The record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            position += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or file.read(chunk_size)
        yield offset, b"".join(chunks)


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def read_records(file: BinaryIO) -> Iterator[dict]:
    """Yield a file's response and revisit records. Raises ``ValueError`` on a length or digest mismatch."""
    for offset, record in _iter_gzip_members(file):
        header_bytes, _, body = record.partition(_BLANK_LINE)
        headers = _fields(header_bytes)
        block = body[: int(headers["Content-Length"])]
        http_header_bytes, _, payload = block.partition(_BLANK_LINE)
        record_type = headers["WARC-Type"]
        if (
            body[len(block) :] != _BLANK_LINE
            or _digest(block) != headers["WARC-Block-Digest"]
            or (
                record_type == RESPONSE
                and _digest(payload) != headers["WARC-Payload-Digest"]
            )
        ):
            raise ValueError(f"The record at byte {offset} is damaged")
        if record_type in (RESPONSE, REVISIT):
            yield {
                "page_id": _parse_optional_int(headers.get("Page-ID")),
                "url": (
                    None
                    if headers["WARC-Target-URI"] == _PLACEHOLDER_URL
                    else headers["WARC-Target-URI"]
                ),
                "payload_bytes": (
                    len(payload)
                    if record_type == RESPONSE
                    else int(_fields(http_header_bytes)["Content-Length"])
                ),
                "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                "record_type": record_type,
                "refers_to": _parse_optional_int(headers.get("Refers-To-Page-ID")),
                "record_id": headers["WARC-Record-ID"],
                "refers_to_record": headers.get("WARC-Refers-To"),
                "offset": offset,
                "payload": payload if record_type == RESPONSE else None,
            }
