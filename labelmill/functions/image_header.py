"""Read JPEG and PNG dimensions from the file header without decoding pixel data."""

from __future__ import annotations

import io
import struct
from typing import BinaryIO

# The PNG signature, followed by the length and type of the IHDR chunk, which must come first.
_PNG_PREFIX = b"\x89PNG\r\n\x1a\n\x00\x00\x00\rIHDR"
PNG_HEADER_BYTES = 33

JPEG_START = b"\xff\xd8"
_JPEG_FRAME_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_JPEG_MARKERS_WITHOUT_LENGTH = frozenset({0x01, *range(0xD0, 0xD9)})
_JPEG_END_MARKER = 0xD9
_JPEG_SCAN_MARKER = 0xDA
# Bytes needed to read a frame segment's marker, length, precision, height and width.
_JPEG_FRAME_BYTES = 9


def parse_image_size(content: bytes) -> tuple[int, int] | None:
    """Return (width, height) in pixels, or None for an unsupported format or a truncated header."""
    return read_image_size(io.BytesIO(content))


def read_image_size(image: BinaryIO) -> tuple[int, int] | None:
    """Like ``parse_image_size``, but for an open file. Reads a few bytes per segment, regardless of header size."""
    size, header = None, image.read(PNG_HEADER_BYTES)
    if header.startswith(_PNG_PREFIX) and len(header) == PNG_HEADER_BYTES:
        size = struct.unpack_from(">ii", header, len(_PNG_PREFIX))
    elif header.startswith(JPEG_START):
        size = _read_jpeg_size(image)
    return size if size and min(size) > 0 else None


def _read_jpeg_size(image: BinaryIO) -> tuple[int, int] | None:
    """Seek through the segments up to the start-of-scan marker, skipping any thumbnails embedded in them."""
    size = None
    offset = len(JPEG_START)
    file_size = image.seek(0, io.SEEK_END)
    while offset + 1 < file_size:
        image.seek(offset)
        header = image.read(_JPEG_FRAME_BYTES)
        if len(header) < 2 or header[0] != 0xFF:
            break
        marker = header[1]
        if marker == _JPEG_SCAN_MARKER:
            return size
        if marker == 0xFF:
            offset += 1
        elif marker in _JPEG_MARKERS_WITHOUT_LENGTH:
            offset += 2
        elif marker == _JPEG_END_MARKER or len(header) < 4:
            break
        else:
            if marker in _JPEG_FRAME_MARKERS and len(header) == _JPEG_FRAME_BYTES:
                height, width = struct.unpack_from(">HH", header, 5)
                size = width, height
            offset += 2 + struct.unpack_from(">H", header, 2)[0]
    return None
