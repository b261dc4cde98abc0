"""Parse hOCR documents, assigning each word to its enclosing line and area.

Tracking nesting requires a stack, which Spark's string functions cannot maintain in linear time, so this
step runs in Python on Arrow batches. Parsing is lenient, as in a browser: attribute quoting, case and order
do not matter, unmatched end tags are ignored and unclosed elements are closed at the end of the document.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelmill.schemas import BOX_EDGES, HOCR_LEVELS

# HTML elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

HOCR_CLASSES = frozenset({"ocr_page", "ocr_carea", "ocr_line", "ocrx_word"})

_NAME = r"[a-zA-Z][^\s/>]*+"
_VALUE = r"""(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""

# Matches one markup token and the text after it. Comments, scripts and declarations are not captured.
TOKEN = re.compile(
    rf"""(?:<(?:
            /({_NAME})[^>]*+>?                                      # an end tag
          | [sS](?i:cript\b.*?(?:</script\s*>|\Z)|tyle\b.*?(?:</style\s*>|\Z))
          | ({_NAME})                                               # a start tag, then its attributes
            (?:[\s/]*+(?:[cC](?i:lass)\s*+=\s*+({_VALUE})
                       | [iI][dD]\s*+=\s*+({_VALUE})
                       | [tT](?i:itle)\s*+=\s*+({_VALUE})
                       | [^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE}|)))*
            [\s/]*?(/>|>|\Z)                                        # empty if the file is cut off here
          | !--.*?(?:-->|\Z)
          | [!?/][^>]*+>?
        )|)
        (<(?![a-zA-Z!?/])[^<]*+|[^<]*+)                            # text, which may start with a lone <
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)

FOUR_NUMBERS_PATTERN = r"^\s*(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:\s+|$)){4}"


def parse_boxes(titles: pa.Array) -> dict[str, pa.Array]:
    """Parse the four ``bbox`` coordinates from each title. All are null unless all four are decimal numbers."""
    padded_titles = pc.binary_join_element_wise(titles, "bbox ", ";")
    after_bbox = pc.list_element(
        pc.split_pattern(padded_titles, "bbox ", max_splits=1), 1
    )
    bbox = pc.list_element(pc.split_pattern(after_bbox, ";", max_splits=1), 0)
    valid_bbox = pc.if_else(
        pc.match_substring_regex(bbox, FOUR_NUMBERS_PATTERN),
        pc.ascii_ltrim_whitespace(bbox),
        None,
    )
    coords = pc.ascii_split_whitespace(valid_bbox)
    return {
        edge: pc.list_element(coords, i).cast(pa.float64())
        for i, edge in enumerate(BOX_EDGES)
    }


def _decode_attributes(attributes: list[str]) -> pa.Array:
    """Unquote attribute values and decode their HTML entities. Missing attributes become null."""
    unquoted = (
        value[1:-1] if value.startswith(("'", '"')) else value or None
        for value in attributes
    )
    return pa.array(
        [unescape(value) if value and "&" in value else value for value in unquoted],
        pa.string(),
    )


class HocrBatchBuilder:
    """Accumulates the pages and words of a batch of hOCR documents in columnar form."""

    def __init__(self) -> None:
        self._roles: dict[str, frozenset[str]] = {}
        self._ids: list[str] = []
        self._titles: list[str] = []
        self._texts: list[str] = []
        self._words: list[tuple[int, int, int]] = []
        self._pages: list[int] = []
        self._word_offsets = [0]
        self._page_offsets = [0]
        self._skipped: list[int] = []

    def add(self, document: str) -> None:
        """Parse one document into the batch. Elements are identified by their index in ``_ids``, in document order."""
        texts, word_rows, n_skipped = self._texts, [], 0
        # Parallel stacks: the tag name of each open element, and the scope to restore when it closes.
        tag_stack: list[str] = []
        scope_stack: list[tuple] = []
        # Current scope: the open areas, the open (area, line) pairs and the open words.
        areas = lines = words = ()
        for (
            end_tag,
            start_tag,
            classes,
            element_id,
            title,
            terminator,
            text,
        ) in TOKEN.findall(document):
            if end_tag:
                end_tag = end_tag.lower()
                if tag_stack and (tag_stack[-1] == end_tag or end_tag in tag_stack):
                    while tag_stack.pop() != end_tag:
                        scope_stack.pop()
                    areas, lines, words = scope_stack.pop()
            elif terminator:
                parent_scope = areas, lines, words
                roles = self._roles.get(classes)
                if roles is None:
                    roles = self._roles[classes] = HOCR_CLASSES.intersection(
                        unescape(classes.strip("'\"")).split()
                    )
                if roles:
                    element_index = len(texts)
                    self._ids.append(element_id)
                    self._titles.append(title)
                    texts.append("")
                    if "ocrx_word" in roles:
                        word_rows += [
                            (area, line, element_index) for area, line in lines
                        ]
                        n_skipped += not lines
                        words += (element_index,)
                    if "ocr_line" in roles:
                        lines += tuple((area, element_index) for area in areas)
                    if "ocr_carea" in roles:
                        areas += (element_index,)
                    if "ocr_page" in roles:
                        self._pages.append(element_index)
                start_tag = start_tag.lower()
                if terminator == "/>" or start_tag in VOID_ELEMENTS:
                    areas, lines, words = parent_scope
                else:
                    tag_stack.append(start_tag)
                    scope_stack.append(parent_scope)
            for word in words:
                texts[word] += unescape(text)
        self._words += sorted(word_rows)
        self._word_offsets.append(len(self._words))
        self._page_offsets.append(len(self._pages))
        self._skipped.append(n_skipped)

    def columns(self) -> dict[str, pa.Array]:
        """Return the ``words``, ``pages`` and ``n_skipped`` Arrow arrays, each with one entry per document."""
        ids = _decode_attributes(self._ids)
        boxes = parse_boxes(_decode_attributes(self._titles))
        indexes = dict(
            zip(
                HOCR_LEVELS,
                np.array(self._words, np.int32).reshape(-1, len(HOCR_LEVELS)).T,
            )
        )
        words = {f"{level}_id": ids.take(indexes[level]) for level in HOCR_LEVELS}
        words["text"] = pa.array(self._texts, pa.string()).take(indexes["word"])
        words |= {
            f"{level}_{edge}": boxes[edge].take(indexes[level])
            for level in HOCR_LEVELS
            for edge in BOX_EDGES
        }
        page_indexes = np.array(self._pages, np.int32)
        pages = {
            name: values.take(page_indexes)
            for name, values in {"page_id": ids, **boxes}.items()
        }
        return {
            "words": _build_struct_lists(self._word_offsets, words),
            "pages": _build_struct_lists(self._page_offsets, pages),
            "n_skipped": pa.array(self._skipped, pa.int64()),
        }


def _build_struct_lists(offsets: list[int], fields: dict[str, pa.Array]) -> pa.Array:
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
