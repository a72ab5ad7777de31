"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping

BLANK_LINE = b"\r\n\r\n"
CHUNK_BYTES = 4096
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + BLANK_LINE
)

_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class MalformedRecordError(ValueError):
    """Raised when the input has invalid WARC or HTTP framing."""


def record_id(name: str) -> str:
    """Derive a deterministic record ID from ``name``, so that a retried task writes the same ID."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def digest(content: bytes) -> str:
    """Return the SHA-1 digest as uppercase base32."""
    return encode_base32(hashlib.sha1(content).digest())


def encode_base32(content: bytes) -> str:
    return base64.b32encode(content).decode()


def build_http_response(payload: bytes) -> bytes:
    chunks = [
        payload[offset : offset + CHUNK_BYTES]
        for offset in range(0, len(payload), CHUNK_BYTES)
    ]
    return HTTP_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(response: bytes) -> bytes:
    """Return the response body with any chunked transfer encoding removed.

    Content encoding is preserved because payload digests are computed over the encoded content.
    """
    raw_headers, separator, body = response.partition(BLANK_LINE)
    if not separator or not raw_headers.startswith(b"HTTP/"):
        raise MalformedRecordError("no HTTP response")
    is_chunked = (
        _fields(raw_headers).get("transfer-encoding", "").lower().endswith("chunked")
    )
    return decode_chunked(body) if is_chunked else body


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body up to the terminating zero-length chunk, ignoring extensions and trailers."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, offset):
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        end = size_line.end() + size
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_line.end() : end])
        offset = end + 2
    raise MalformedRecordError("broken chunk framing")


def format_segmented_records(
    headers: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuation records if the block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield format_record(headers, block)
        return
    origin_id = headers["WARC-Record-ID"]
    yield format_record({**headers, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, offset in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}#{segment_number}"),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(
            continuation_headers, block[offset : offset + segment_bytes]
        )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def gzip_member(record: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
    return compressor.compress(record) + compressor.flush()


def parse_records(stream: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in one file's byte stream. Header names are lowercased.

    Blocks are delimited by ``Content-Length``, so they may contain arbitrary bytes, including other records.
    """
    buffer, headers = bytearray(), None
    for fragment in stream:
        buffer += fragment
        while buffer:
            if headers is None:
                if not b"WARC/".startswith(buffer[:5]):
                    raise MalformedRecordError("no WARC header")
                if (end := buffer.find(BLANK_LINE)) < 0:
                    break
                headers = _fields(buffer[:end])
                if not headers.get("content-length", "").isdecimal():
                    raise MalformedRecordError("no content length")
            elif len(buffer) < (end := int(headers["content-length"])) + len(
                BLANK_LINE
            ):
                break
            elif buffer.startswith(BLANK_LINE, end):
                yield headers, bytes(buffer[:end])
                headers = None
            else:
                raise MalformedRecordError("wrong content length")
            del buffer[: end + len(BLANK_LINE)]
    if buffer or headers:
        raise MalformedRecordError("file ends inside a record")


def _fields(raw_headers: bytes | bytearray) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines."""
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    parts = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    return {name.lower(): value.strip(" \t") for name, _, value in parts}
