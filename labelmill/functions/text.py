"""Text helpers shared by labelling and name matching. Trimming only removes leading and trailing spaces (U+0020)."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Spurious symbols that OCR inserts into collector names.
NOISE_CHARACTERS = "®©_=~}¥-<>§|*¢+)"

_COMBINING_MARKS = range(0x0300, 0x0370)


def token(text: Column | str) -> Column:
    """Trim and lower-case a word for comparison."""
    return F.lower(F.trim(text))


def is_word(text: Column | str) -> Column:
    """Check whether the trimmed text has more than one character; anything shorter is usually OCR noise."""
    return F.char_length(F.trim(text)) > 1


def has_multiple_bytes(text: Column | str) -> Column:
    """Check whether the untrimmed text has more than one UTF-8 byte: true for ``é``, false for ``a``."""
    return F.octet_length(text) > 1


def text_length(text: Column | str) -> Column:
    """Return the length of the trimmed text in UTF-8 bytes."""
    return F.octet_length(F.trim(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def strip_noise(text: Column | str) -> Column:
    """Remove OCR noise characters from the text."""
    return F.translate(text, NOISE_CHARACTERS, "")


def normalise_name(name: Column | str) -> Column:
    """Normalise a name for scoring: replace punctuation with spaces, trim and lower-case."""
    return token(F.regexp_replace(name, r"[^\p{L}\p{N}_]", " "))


def normalise_ocr_text(text: Column | str) -> Column:
    """Remove OCR noise characters, then normalise the text as a name for scoring."""
    return normalise_name(strip_noise(text))


def strip_accents(texts: Column | str) -> Column:
    """Decompose each string in an array and drop combining marks: ``ñ`` becomes ``n``, ``ß`` is unchanged.

    Spark has no Unicode normalisation, and its accent-insensitive collations also equate ``ß`` with ``ss``.
    """
    return F.arrow_udf(_strip_accents, ArrayType(StringType()))(texts)


def _strip_accents(lists: pa.Array) -> pa.Array:
    """Strip accents from an Arrow list array, processing only the distinct non-ASCII strings in Python."""
    texts = lists.values
    translation_table = dict.fromkeys(_COMBINING_MARKS)
    non_ascii = pc.unique(texts.filter(pc.invert(pc.string_is_ascii(texts))))
    replacements = [
        unicodedata.normalize("NFD", text).translate(translation_table)
        for text in non_ascii.to_pylist()
    ]
    stripped = pc.coalesce(
        pa.array(replacements, texts.type).take(pc.index_in(texts, non_ascii)), texts
    )
    return pa.ListArray.from_arrays(lists.offsets, stripped)
