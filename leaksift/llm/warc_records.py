"""Encode and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

BLANK_LINE = b"\r\n\r\n"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + BLANK_LINE
)
# Maximum size of a single Spark value.
MAX_RECORD_BYTES = 2**31 - 1

_VERSION_LINE = re.compile(rb"WARC/[0-9]{1,2}\.[0-9]{1,2}\r\n")
_HEADER = re.compile(BLANK_LINE + _VERSION_LINE.pattern)
_RECORD_END = re.compile(rb"[\r\n]{4,}")
_NOT_LINE_END = re.compile(rb"[^\r\n]")
# Enough lookahead for one record's terminator and the next record's version line.
_MARGIN_BYTES = 64
_CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ ([0-9]{3})")

Fields = dict[str, str]


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, or return None if it is malformed. Extensions and trailers are skipped."""
    chunks, offset = [], 0
    while header := _CHUNK_HEAD.match(body, offset):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        offset = header.end() + size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[header.end() : offset - 2])
    return None


def encode_segments(
    fields: Fields, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuation records if the block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield encode_record(fields, block)
        return
    origin = fields["WARC-Record-ID"]
    yield encode_record(fields | {"WARC-Segment-Number": "1"}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin}{number}').urn}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin,
            "WARC-Segment-Number": str(number),
        }
        if start + segment_bytes >= len(block):
            continuation["WARC-Segment-Total-Length"] = str(len(block))
        yield encode_record(continuation, block[start : start + segment_bytes])


def encode_record(fields: Fields, block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def parse_records(
    chunks: Iterator[bytes], max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple[Fields, bytes | None]]:
    """Yield ``(fields, block)`` for each record of an archive streamed in chunks of any size.

    The block is None if the declared length does not end at a record boundary or exceeds ``max_bytes``. Parsing
    then resynchronizes at the next header, so records spanned by an incorrect length are not lost. A run of
    bytes that is not a record yields ``({}, None)``.
    """
    buffer = _LookaheadBuffer(chunks)
    is_resyncing = False
    while buffer.skip_to(_NOT_LINE_END):
        if not buffer.starts(_VERSION_LINE):
            if not is_resyncing:
                yield {}, None
            is_resyncing = True
            if not buffer.skip_to(_VERSION_LINE):
                return
        fields = parse_fields(buffer.take_until(BLANK_LINE))
        length = parse_count(fields.get("content-length"))
        # Skip content inside a corrupt record that only looks like a header.
        if is_resyncing and "warc-record-id" not in fields:
            continue
        is_resyncing = (
            length is None or length > max_bytes or not buffer.ends_record_at(length)
        )
        yield fields, None if is_resyncing else buffer.take(length)


def parse_fields(header: bytes) -> Fields:
    """Parse the header fields after the first line, lowercasing names and unfolding continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def parse_http(block: bytes) -> tuple[int | None, bytes, bytes | None]:
    """Return an HTTP message's status, raw body and payload. The payload is None if :func:`decode_chunked` fails."""
    header, _, body = block.partition(BLANK_LINE)
    status = _STATUS_LINE.match(header)
    is_chunked = (
        parse_fields(header).get("transfer-encoding", "").lower().endswith("chunked")
    )
    return (
        status and int(status[1]),
        body,
        decode_chunked(body) if is_chunked and body else body,
    )


def parse_count(text: str | None) -> int | None:
    """Parse a header value as a non-negative integer, or return None if it is missing or invalid."""
    return int(text) if text and re.fullmatch(r"[0-9]{1,18}", text) else None


class _LookaheadBuffer:
    """A buffer over a byte stream that reads chunks only on demand."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks, self._held = chunks, bytearray()

    def starts(self, pattern: re.Pattern) -> bool:
        self._fill(_MARGIN_BYTES)
        return bool(pattern.match(self._held))

    def skip_to(self, pattern: re.Pattern) -> bool:
        """Discard the bytes before the first match of a short pattern. Return False if there is no match."""
        while not (match := pattern.search(self._held)):
            del self._held[:-_MARGIN_BYTES]
            if not self._fill(len(self._held) + 1):
                return False
        del self._held[: match.start()]
        return True

    def take(self, n_bytes: int) -> bytes:
        data = bytes(self._held[:n_bytes])
        del self._held[:n_bytes]
        return data

    def take_until(self, separator: bytes) -> bytes:
        search_start = 0
        while (end := self._held.find(separator, search_start)) < 0:
            search_start = max(len(self._held) - len(separator), 0)
            if not self._fill(len(self._held) + 1):
                return self.take(len(self._held))
        return self.take(end + len(separator))[:end]

    def ends_record_at(self, length: int) -> bool:
        """Check for a record terminator at ``length``. If non-header data follows, the block must contain no header."""
        self._fill(length + _MARGIN_BYTES)
        if length > len(self._held) or not (
            terminator := _RECORD_END.match(self._held, length)
        ):
            return False
        is_last = terminator.end() == len(self._held)
        return (
            is_last
            or bool(_VERSION_LINE.match(self._held, terminator.end()))
            or not _HEADER.search(self._held, 0, length)
        )

    def _fill(self, n_bytes: int) -> bool:
        while (
            len(self._held) < n_bytes
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return len(self._held) >= n_bytes
