"""Streaming WARC parser that splits a file into records and resumes at the next valid record after corruption."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import BinaryIO

_RECORD_START = re.compile(rb"WARC/\d\.\d\d?\r\n")
_MAX_RECORD_START_BYTES = len(b"WARC/0.18\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*0*(\d+)[ \t]*\r\n", re.IGNORECASE
)
_BLANK_LINE = b"\r\n\r\n"
# A header ends at a blank line or, if truncated, at the start of the next header.
_HEADER_END = re.compile(rb"\r\n(?:\r\n|(?=%s))" % _RECORD_START.pattern)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 1 << 14
# Larger records are buffered only after a second reader verifies their end, so a bad length cannot exhaust memory.
TRUSTED_RECORD_BYTES = 64 << 20


@dataclass(frozen=True)
class CorruptSegment:
    reason: str


Chunks = Iterator[bytes | CorruptSegment]


def iter_records(
    open_file: Callable[[], BinaryIO], is_gzip: bool
) -> Iterator[bytes | CorruptSegment]:
    """Yield valid records in order, and one ``CorruptSegment`` per run of invalid data. Blank lines are skipped."""

    def read_chunks() -> Chunks:
        with open_file() as stream:
            yield from (
                _decompress_members(stream)
                if is_gzip
                else iter(partial(stream.read, _CHUNK_BYTES), b"")
            )

    splitter = _RecordSplitter(read_chunks)
    in_corrupt_segment = False
    for chunk in chain(read_chunks(), [None]):
        for item in splitter.feed(chunk):
            if not (in_corrupt_segment and isinstance(item, CorruptSegment)):
                yield item
            in_corrupt_segment = isinstance(item, CorruptSegment)


class _RecordSplitter:
    """Incremental parser that buffers unparsed bytes from ``_offset`` until ``_awaited`` bytes are available."""

    def __init__(self, read_chunks: Callable[[], Chunks]):
        self._read_chunks = read_chunks
        self._held = bytearray()
        self._offset = 0
        self._awaited = 0

    def feed(
        self, chunk: bytes | CorruptSegment | None
    ) -> Iterator[bytes | CorruptSegment]:
        """Consume ``chunk`` and yield any completed records and corrupt segments.

        A ``CorruptSegment`` or None (end of file) flushes the buffer, so records never span either.
        """
        has_more = isinstance(chunk, bytes)
        self._held += chunk if has_more else b""
        while self._held and (len(self._held) >= self._awaited or not has_more):
            size, error = self._next_piece(has_more)
            self._awaited = size if size > len(self._held) else 0
            if not self._awaited and (segment := self._take(size)).strip():
                yield CorruptSegment(error) if error else segment
        if isinstance(chunk, CorruptSegment):
            yield chunk

    def _take(self, size: int) -> bytes:
        segment, self._offset = bytes(self._held[:size]), self._offset + size
        del self._held[:size]
        return segment

    def _next_piece(self, has_more: bool) -> tuple[int, str | None]:
        """Return ``(size, None)`` for the next record, or ``(size, error)`` for bytes to skip.

        A size larger than the buffer means that more input is needed.
        """
        buffer = self._held
        if not (start := _RECORD_START.match(buffer)):
            if next_start := _RECORD_START.search(buffer):
                size = next_start.start()
            else:
                size = (
                    max(len(buffer) - _MAX_RECORD_START_BYTES, 0) or len(buffer) + 1
                    if has_more
                    else len(buffer)
                )
            return size, "no WARC header where a record should start"
        header_end = _HEADER_END.search(buffer)
        if not header_end and has_more:
            return 2 * len(buffer), None
        length = (
            header_end
            and header_end[0] == _BLANK_LINE
            and _CONTENT_LENGTH.search(buffer, 0, header_end.end())
        )
        if not length:
            return start.end(), "a WARC header is cut off or has no length"
        size = header_end.end() + int(length[1]) + len(_BLANK_LINE)
        if size > len(buffer):
            is_valid = has_more and (
                size <= TRUSTED_RECORD_BYTES or self._ends_ahead(self._offset + size)
            )
        else:
            is_valid = buffer.endswith(_BLANK_LINE, 0, size)
        return (
            (size, None)
            if is_valid
            else (start.end(), "a record does not end where its length says")
        )

    def _ends_ahead(self, end: int) -> bool:
        tail = b""
        with closing(self._read_chunks()) as chunks:
            for chunk in (chunk for chunk in chunks if isinstance(chunk, bytes)):
                tail, end = (tail + chunk[:end])[-len(_BLANK_LINE) :], end - len(chunk)
                if end <= 0:
                    return tail == _BLANK_LINE
        return False


def _decompress_members(stream: BinaryIO) -> Chunks:
    """Decompress all gzip members. After a corrupt member, scan for the next from one byte past its start."""
    pending = stream.read(_CHUNK_BYTES)
    while pending:
        start = stream.tell() - len(pending)
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        try:
            while pending and not decompressor.eof:
                yield decompressor.decompress(pending)
                pending = decompressor.unused_data or stream.read(_CHUNK_BYTES)
            if not decompressor.eof:
                raise zlib.error("a gzip member is cut off")
        except zlib.error as error:
            yield CorruptSegment(str(error))
            pending = _seek_next_member(stream, start + 1)


def _seek_next_member(stream: BinaryIO, place: int) -> bytes:
    stream.seek(place)
    window = b""
    while chunk := stream.read(_CHUNK_BYTES):
        window = window[-len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in window:
            return window[window.index(_GZIP_MAGIC) :]
    return b""
