"""Column expressions that derive image and hOCR file paths from a scan's URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_FOLDER = "images/"
HOCR_FOLDER = "hocr/"


def file_name(url: Column | str) -> Column:
    """Return the part after the last slash, without URL-decoding it or stripping the query string."""
    return F.substring_index(url, "/", -1)


def file_stem(name: Column | str) -> Column:
    """Return the part before the first dot, so ``a.b.jpg`` and ``a.jpg`` have the same stem."""
    return F.substring_index(name, ".", 1)


def hocr_path(name: Column | str) -> Column:
    """Return the OCR output path for an image file name."""
    return F.concat(F.lit(HOCR_FOLDER), file_stem(name), F.lit(".hocr"))


def image_path(name: Column | str) -> Column:
    """Return the storage path for an image file name."""
    return F.concat(F.lit(IMAGE_FOLDER), name)


def image_name(path: str) -> Column:
    """Return the image file name (the inverse of ``image_path``), or null for a path outside the image folder."""
    return F.when(
        F.col(path).startswith(IMAGE_FOLDER),
        F.substr(path, F.lit(len(IMAGE_FOLDER) + 1)),
    )
