"""Sequential parsers for WARC record framing and HTTP payload encodings."""

import codecs
import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

# Maximum decompressed size. Larger payloads are reported as unreadable because they would not fit in task memory.
MAX_PAYLOAD_BYTES = 2**28

# Content encodings that zlib does not support, mapped to their Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}

# Browsers decode these charsets as Windows-1252, and page authors rely on that behaviour.
_WINDOWS_1252_ALIASES = ("ascii", "iso8859-1")

_CONTENT_LENGTH_RE = re.compile(
    rb"\AWARC/.*?\ncontent-length:[ \t]*([0-9]{1,10})\s", re.I | re.S
)
_CHUNK_SIZE_RE = re.compile(rb"\s*([0-9a-fA-F]{1,15})\s*(?:;|$)")
_CHARSET_RE = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)


class JoinedFile(io.RawIOBase):
    """A read-only stream over `separator.join(chunks)` that buffers one chunk at a time."""

    def __init__(self, chunks: Iterator[bytes], separator: bytes):
        self._pieces, self._separator = chunks, separator
        self._current = io.BytesIO(next(chunks, b""))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (size := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(self._separator + chunk)
        return size


def split_records(file: io.BufferedReader) -> Iterator[bytes | None]:
    """Yield the records of a plain or gzipped WARC file, including any non-record lines between them.

    Yields None if the remainder of the file is corrupt.
    """
    stream = gzip.open(file) if file.peek(2).startswith(b"\x1f\x8b") else file
    header_lines = []
    try:
        for line in stream:
            if line.startswith(b"WARC/") and header_lines:
                yield b"".join(header_lines)
                header_lines = []
            if line.strip():
                header_lines.append(line)
            elif header_lines:
                header, header_lines = b"".join([*header_lines, line]), []
                yield (
                    header + stream.read(int(length[1]))
                    if (length := _CONTENT_LENGTH_RE.match(header))
                    else header
                )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
    if header_lines:
        yield b"".join(header_lines)


def unchunked(body: bytes) -> bytes:
    """Decode an HTTP body that uses chunked transfer encoding."""
    stream, chunks = io.BytesIO(body), []
    while size_match := _CHUNK_SIZE_RE.match(stream.readline()):
        if not (chunk_size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(chunk_size))
        stream.readline()
    raise ValueError("the chunks of the payload are damaged")


def decode_payload(
    payload: bytes, content_encoding: str | None, content_type: str
) -> str:
    """Decompress a payload and decode it using its declared charset, falling back to UTF-8."""
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        payload = _inflate(payload)
    elif content_encoding in _ARROW_CODECS:
        payload = _decompress(payload, _ARROW_CODECS[content_encoding])
    elif content_encoding not in (None, "identity"):
        raise ValueError(f"unknown content encoding {content_encoding}")
    try:
        text = payload.decode(_detect_charset(payload, content_type), "replace")
    except (LookupError, ValueError):
        text = payload.decode(errors="replace")
    # Some codecs can produce unpaired surrogates, which cannot be stored in a string column.
    return text.encode(errors="replace").decode("utf-8-sig")


def _detect_charset(payload: bytes, content_type: str) -> str:
    """Detect the charset from the byte order mark, the content type or the start of the payload, in that order."""
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16"
    charset_match = _CHARSET_RE.search(content_type.encode()) or _CHARSET_RE.search(
        payload, 0, 1024
    )
    if not charset_match or payload.startswith(codecs.BOM_UTF8):
        return "utf-8"
    charset = codecs.lookup(charset_match[1].decode()).name
    return "cp1252" if charset in _WINDOWS_1252_ALIASES else charset


def _decompress(compressed: bytes, codec: str) -> bytes:
    stream = pa.input_stream(pa.py_buffer(compressed), compression=codec)
    payload = bytearray()
    try:
        while chunk := stream.read(io.DEFAULT_BUFFER_SIZE):
            payload += chunk
            if len(payload) > MAX_PAYLOAD_BYTES:
                raise ValueError("the compressed payload is too large")
    except OSError as error:
        raise ValueError("the compressed payload is damaged") from error
    return bytes(payload)


def _inflate(compressed: bytes) -> bytes:
    # Adding 32 to wbits makes zlib accept both gzip and zlib headers.
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 32)
    try:
        payload = decompressor.decompress(compressed, MAX_PAYLOAD_BYTES)
    except zlib.error as error:
        raise ValueError("the compressed payload is damaged") from error
    if not decompressor.eof:
        raise ValueError("the compressed payload is cut off or too large")
    return payload
