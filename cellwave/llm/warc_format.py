"""Read and write individual WARC records (ISO 28500) and parse the HTTP responses they contain."""

import base64
import codecs
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
RECORD_DELIMITER = RECORD_END + b"WARC/"
_WARC_VERSION_PATTERN = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")
_HTTP_STATUS_PATTERN = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})\b")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_READ_BYTES = 2**24
# A decompressed body larger than this would not fit in a row.
_MAX_INFLATED_BYTES = 2**28


class Message(NamedTuple):
    """A WARC or HTTP message: ordered header ``fields``, including duplicates, and a ``body``."""

    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of header ``name`` (case-insensitive), or None if absent."""
        name = name.lower()
        return next((value for key, value in self.fields if key.lower() == name), None)


class _ChunkStream(io.RawIOBase):
    """A readable stream over archive chunks that buffers one chunk at a time."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = (
            RECORD_DELIMITER + chunk if i else chunk for i, chunk in enumerate(chunks)
        )
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._current.readinto(buffer)):
            if (chunk := next(self._pieces, None)) is None:
                break
            self._current = io.BytesIO(chunk)
        return bytes_read


def read_records(archive: bytes) -> Iterator[Message | str]:
    """Yield each record of a plain or gzipped archive, or an error message if it is malformed.

    After a malformed record, parsing resumes at the next WARC version line.
    """
    stream = io.BytesIO(archive)
    return _iter_records(
        gzip.GzipFile(fileobj=stream) if archive.startswith(b"\x1f\x8b") else stream
    )


def read_records_from_chunks(chunks: Iterable[bytes]) -> Iterator[Message | str]:
    """Like ``read_records``, for an archive split on every ``RECORD_DELIMITER``, even in a body."""
    return _iter_records(io.BufferedReader(_ChunkStream(chunks)))


def serialize_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty headers and adding ``Content-Length``."""
    all_headers = {**headers, "Content-Length": str(len(block))}
    lines = [
        f"{name}: {' '.join(value.split())}"
        for name, value in all_headers.items()
        if value
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + RECORD_END


def compute_digest(content: bytes) -> str:
    """Compute a digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def verify_digest(digest: str | None, content: bytes) -> bool | None:
    """Verify a hex or base32 digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, expected = (digest or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return expected == actual.hex() or (
        expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")
    )


def parse_http_response(block: bytes) -> tuple[int, Message]:
    """Return the status code and message, or raise ``ValueError`` if not an HTTP response."""
    stream = io.BytesIO(block)
    if not (status_match := _HTTP_STATUS_PATTERN.match(stream.readline())):
        raise ValueError("the block is not an HTTP response")
    return int(status_match[1]), Message(_read_headers(stream), stream.read())


def get_payload(response: Message) -> bytes:
    """Return the body with any chunked transfer encoding removed.

    Some crawlers dechunk the body but keep the header, in which case it is returned as is.
    """
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    stream, chunks = io.BytesIO(response.body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,8}) *(?:;.*)?\r?\n", stream.readline()
    ):
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return b"".join(chunks) if chunks else response.body


def decode_payload(response: Message) -> str:
    """Decompress the payload and decode it using the charset from its BOM, header or meta tag."""
    content = _inflate(
        get_payload(response), (response.get("Content-Encoding") or "").lower()
    )
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", errors="replace")
    content_type = (response.get("Content-Type") or "").encode()
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        content[:1024]
    )
    if charset_match and not content.startswith(codecs.BOM_UTF8):
        try:
            charset = codecs.lookup(charset_match[1].decode()).name
            return content.decode(
                "cp1252" if charset in ("ascii", "iso8859-1") else charset, "replace"
            )
        except (LookupError, UnicodeError):
            pass
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return content.decode("cp1252", errors="replace")


def _inflate(content: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not content:
        return content
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"the content encoding {encoding} is not supported")
    for with_header in (True, False):
        decompressor = zlib.decompressobj(
            32 + zlib.MAX_WBITS if with_header else -zlib.MAX_WBITS
        )
        try:
            decompressed = decompressor.decompress(content, _MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    raise ValueError("the compressed body is damaged or too large")


def _iter_records(stream: BinaryIO) -> Iterator[Message | str]:
    resyncing = terminator_missing = False
    try:
        for line in stream:
            terminator_missing = False
            if _WARC_VERSION_PATTERN.fullmatch(line):
                record = _read_record(stream)
                resyncing = isinstance(record, str)
                terminator_missing = not resyncing
                yield record
            elif line.strip() and not resyncing:
                resyncing = True
                yield "there are bytes outside any record"
        if terminator_missing:
            yield "the archive is cut off"
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield "the compressed data is damaged"


def _read_record(stream: BinaryIO) -> Message | str:
    headers = _read_headers(stream)
    length = Message(headers, b"").get("Content-Length") or ""
    if not re.fullmatch("[0-9]{1,18}", length):
        return "a record has no length"
    chunks, remaining = [], int(length)
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return "a record is cut off" if remaining else Message(headers, b"".join(chunks))


def _read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    headers = []
    while raw_line := stream.readline().rstrip(b"\r\n"):
        try:
            line = raw_line.decode()
        except UnicodeDecodeError:
            line = raw_line.decode("latin-1")
        if line[0] in " \t" and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers
