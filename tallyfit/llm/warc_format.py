"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_VERSION, _GZIP_MAGIC = b"WARC/", b"\x1f\x8b\x08"
_READ_BYTES, _PIECE_BYTES = 2**14, 2**18
_CHUNKED_HEADER = re.compile(rb"transfer-encoding:.*chunked\s*", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


class WarcRecord(NamedTuple):
    """A raw WARC record as read from a file, with lowercased header names."""

    headers: dict[str, str]
    block: bytes
    status: str


class HttpFramingError(Exception):
    """Raised when an HTTP message has unterminated headers or malformed chunks."""


def digest_payload(
    chunks: Iterable[bytes], max_bytes: int = 0
) -> tuple[str, int, bytes | None]:
    """Return a payload's base32 SHA-1, its size, and its bytes (None if over ``max_bytes``)."""
    digest = hashlib.sha1()
    size = 0
    buffered_chunks = []
    for chunk in chunks:
        digest.update(chunk)
        if (size := size + len(chunk)) <= max_bytes:
            buffered_chunks.append(chunk)
    payload = b"".join(buffered_chunks) if size <= max_bytes else None
    return base64.b32encode(digest.digest()).decode(), size, payload


def compress_record(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as a single gzip member, omitting headers whose value is None."""
    lines = ["WARC/1.1"]
    for name, value in {**headers, "Content-Length": len(block)}.items():
        if value is not None:
            lines.append(
                f"{name}: {_UNSAFE_IN_HEADER.sub(lambda m: quote(m[0]), str(value))}"
            )
    header_bytes = "\r\n".join(lines).encode()
    return zlib.compress(
        b"%s\r\n\r\n%s\r\n\r\n" % (header_bytes, block), level, wbits=31
    )


def records(
    file: BinaryIO, start: int = 0, end: float = math.inf
) -> Iterator[WarcRecord]:
    """Yield the records whose gzip members begin in the byte range ``[start, end)``.

    For an uncompressed file, all records belong to the first range. Unparseable bytes are reported
    as ``unreadable``, and reading resumes at the next version line or valid member. A record cut
    off by the end of the file is reported as ``truncated``.
    """
    prefix = _read_at(file, 0, _READ_BYTES)
    if not prefix.startswith(_GZIP_MAGIC) and (
        _VERSION in prefix or _find_next_member(file, 0) is None
    ):
        file.seek(0)
        yield from () if start else _parse_records(chunks_to_stream(read_chunks(file)))
        return
    reader = _GzipMemberReader(
        file, _find_next_member(file, start) if start else 0, end
    )
    while reader.at is not None and reader.at < end:
        yield from _parse_records(chunks_to_stream(reader.inflated()))


def chunks_to_stream(chunks: Iterable[bytes]) -> BinaryIO:
    """Wrap byte chunks in a readable stream that consumes them lazily."""
    return io.BufferedReader(_ChunkReader(chunks), _READ_BYTES)


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = filter(None, chunks)
        self._left = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._left = self._left or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(self._left))
        buffer[:size], self._left = self._left[:size], self._left[size:]
        return size


@dataclass
class _GzipMemberReader:
    """Sequential gzip member reader. ``at`` is the next member's offset, or None if exhausted."""

    file: BinaryIO
    at: int | None
    end: float

    def inflated(self) -> Iterator[bytes]:
        """Yield decompressed bytes up to the first record that starts at or after ``end``.

        On a truncated or corrupt member, skip to the next valid one and re-raise the error.
        """
        while self.at is not None and (
            self.at < self.end or not _has_record(self.file, self.at)
        ):
            try:
                yield from self._member()
            except (EOFError, zlib.error):
                self.at = _find_next_member(self.file, self.at + 1)
                raise

    def _member(self) -> Iterator[bytes]:
        """Decompress one member, buffering the last chunk until the checksum is verified."""
        decompressor = zlib.decompressobj(31)
        position = self.at
        buffer = b""
        while not decompressor.eof:
            compressed = decompressor.unconsumed_tail or _read_at(
                self.file, position, _READ_BYTES
            )
            if not compressed and position == self.at:
                self.at = None
                return
            if len(buffer) > 2 * _PIECE_BYTES:
                yield buffer[:_PIECE_BYTES]
                buffer = buffer[_PIECE_BYTES:]
            chunk = decompressor.decompress(compressed, _PIECE_BYTES)
            if not (compressed or chunk or decompressor.eof):
                yield buffer
                raise EOFError
            unconsumed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            buffer = buffer + chunk
            position = position + len(compressed) - len(unconsumed)
        self.at = position
        yield buffer


def _read_at(file: BinaryIO, position: int, size: int) -> bytes:
    file.seek(position)
    return file.read(size)


def _has_record(file: BinaryIO, position: int) -> bool:
    """Return whether a gzip member beginning with a WARC record starts at ``position``."""
    try:
        compressed = _read_at(file, position, _READ_BYTES)
        return zlib.decompressobj(31).decompress(compressed, len(_VERSION)) == _VERSION
    except zlib.error:
        return False


def _find_next_member(file: BinaryIO, position: int) -> int | None:
    """Return the first offset at or after ``position`` satisfying :func:`_has_record`, or None."""
    while len(compressed := _read_at(file, position, _READ_BYTES)) >= len(_GZIP_MAGIC):
        for match in re.finditer(_GZIP_MAGIC, compressed):
            if _has_record(file, position + match.start()):
                return position + match.start()
        position += len(compressed) - len(_GZIP_MAGIC) + 1
    return None


def _parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    headers, is_resyncing = {}, False
    try:
        for line in stream:
            headers = _parse_headers(stream) if line.startswith(_VERSION) else {}
            length = parse_header_int(headers.get("content-length"))
            if length is not None:
                block = b"".join(read_chunks(stream, length))
                yield WarcRecord(
                    headers, block, "ok" if len(block) == length else "truncated"
                )
                headers, is_resyncing = {}, False
            elif line.strip() and not is_resyncing:
                yield WarcRecord(headers, b"", "unreadable")
                is_resyncing = True
    except EOFError:
        yield WarcRecord(headers, b"", "truncated")
    except zlib.error:
        yield WarcRecord(headers, b"", "unreadable")


def parse_header_int(value: str | None) -> int | None:
    """Parse an integer header, returning None if it is missing, invalid or too long for a bigint."""
    return int(value) if value and value.isdecimal() and len(value) <= 18 else None


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload using chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    header_bytes = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    body = b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"%sTransfer-Encoding: chunked\r\n\r\n%s0\r\n\r\n" % (header_bytes, body)


def iter_http_payload(message: BinaryIO) -> Iterator[bytes]:
    """Stream the body of an HTTP message, decoding chunked transfer encoding if present."""
    is_chunked = False
    while (line := message.readline(_PIECE_BYTES)) not in (b"\r\n", b"\n"):
        if not line:
            raise HttpFramingError
        is_chunked |= bool(_CHUNKED_HEADER.fullmatch(line))
    if not is_chunked:
        yield from read_chunks(message)
        return
    while size_match := _CHUNK_SIZE.fullmatch(message.readline(_PIECE_BYTES)):
        if not int(size_match[1], 16):
            return
        yield from read_chunks(message, int(size_match[1], 16))
        if message.read(2) != b"\r\n":
            break
    raise HttpFramingError


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def read_chunks(stream: BinaryIO, length: float = math.inf) -> Iterator[bytes]:
    """Yield up to ``length`` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    while length and (chunk := stream.read(min(length, _PIECE_BYTES))):
        length -= len(chunk)
        yield chunk
