"""Native column expression equivalent to ``markup.HocrBatchBuilder`` that needs no Python on the executors.

The document is tokenized with the same regex. An ``aggregate`` over the tokens maintains the stack of open elements and
records the start and end token index of each page, area, line and word. An element is nested in another if it starts
within that element's span. Spark copies arrays on every append, so the cost per document is quadratic in its word count.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.functions.markup import (
    FOUR_NUMBERS_PATTERN,
    HOCR_CLASSES,
    TOKEN,
    VOID_ELEMENTS,
)
from labelmill.schemas import BOX_EDGES, HOCR_LEVELS

# Java regex uses \z for end of input, and recurses once per attribute unless the attribute quantifier is possessive.
_TOKEN = "(?xs)" + TOKEN.pattern.replace(r"\Z", r"\z").replace("|)))*", "|)))*+")
_TOKEN_GROUPS = ("closed", "opened", "classes", "id", "title", "tag_end", "text")
_EMPTY_PARSER_STATE = """struct(CAST(array() AS array<struct<name: string, start: int, has_role: boolean>>) AS open,
                         CAST(array() AS array<struct<start: int, end: int>>) AS ended)"""

_LAST_CODE_POINT = 0x10FFFF
_SURROGATES = (0xD800, 0xDFFF)
# Numeric character references that HTML or Java's decoder may not map to their literal code point.
_SPECIAL_CODE_POINTS = (
    *range(0xA0),
    *range(0xFDD0, 0xFDF0),
    0xFEFF,
    *(plane << 16 | offset for plane in range(17) for offset in (0xFFFE, 0xFFFF)),
)


def parse_hocr_document(document: Column) -> Column:
    """Parse hOCR into a struct of ``words``, ``pages`` and ``n_skipped``. A null document is treated as empty."""
    text = F.coalesce(document, F.lit(""))
    groups = (
        F.regexp_extract_all(text, F.lit(_TOKEN), i).alias(name)
        for i, name in enumerate(_TOKEN_GROUPS, start=1)
    )
    return _evaluate_once(
        _evaluate_once(F.arrays_zip(*groups), _parse_elements), _arranged
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of where or how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_elements(tokens: Column) -> Column:
    """Return the elements that may have an hOCR role, in document order, with ``start`` and ``end`` token indexes."""

    def close_elements(state: Column, depth: Column, index: Column) -> Column:
        with_role = F.filter(
            F.slice(state.open, 1, depth), lambda element: element.has_role
        )
        spans = F.transform(
            with_role,
            lambda element: F.struct(element.start.alias("start"), index.alias("end")),
        )
        still_open = F.slice(state.open, depth + 1, F.size(state.open))
        return F.struct(
            still_open.alias("open"), F.concat(state.ended, spans).alias("ended")
        )

    def process_token(state: Column, index: Column) -> Column:
        token = tokens[index]
        name = F.lower(token.opened)
        has_role = token.classes != ""
        element = F.struct(
            name.alias("name"), index.alias("start"), has_role.alias("has_role")
        )
        pushed_state = F.struct(
            F.concat(F.array(element), state.open).alias("open"),
            state.ended.alias("ended"),
        )
        depth = F.array_position(state.open["name"], F.lower(token.closed)).cast("int")
        is_self_closing = (token.tag_end == "/>") | name.isin(*sorted(VOID_ELEMENTS))
        return (
            F.when(token.closed != "", close_elements(state, depth, index))
            .when(token.tag_end == "", state)
            .when(is_self_closing, close_elements(pushed_state, F.lit(1), index))
            .otherwise(pushed_state)
        )

    def build_element(span: Column) -> Column:
        token = tokens[span.start]
        text_parts = F.slice(tokens, span.start + 1, span.end - span.start)["text"]
        attributes = F.array(
            F.btrim(token.classes, F.lit("'\"")),
            _unquote(token.id),
            _unquote(token.title),
        )

        def build_struct(values: Column) -> Column:
            roles = F.array_intersect(
                F.split(values[0], r"(?U)[\s\x1c-\x1f]+"), F.lit(sorted(HOCR_CLASSES))
            )
            text = F.array_join(F.slice(values, 4, F.size(values)), "")
            fields = {
                "start": span.start,
                "end": span.end,
                "roles": roles,
                "id": values[1],
                "box": _parse_bbox(values[2]),
            }
            return F.struct(
                *(value.alias(name) for name, value in fields.items()),
                text.alias("text"),
            )

        may_be_word = token.classes.contains("ocrx_word") | token.classes.contains("&")
        raw_values = F.when(may_be_word, F.concat(attributes, text_parts)).otherwise(
            attributes
        )
        return _evaluate_once(F.transform(raw_values, _unescape_entities), build_struct)

    indexes = F.transform(tokens, lambda _, index: index)
    spans = F.aggregate(
        indexes,
        F.expr(_EMPTY_PARSER_STATE),
        process_token,
        lambda acc: close_elements(acc, F.size(acc.open), F.size(tokens)),
    )
    return F.transform(F.sort_array(spans.ended), build_element)


def _arranged(elements: Column) -> Column:
    def find_descendants(parent: Column, candidates: Column, role: str) -> Column:
        descendants = F.filter(
            candidates,
            lambda element: (element.start > parent.start)
            & (element.start < parent.end),
        )
        return _filter_by_role(descendants, role)

    def build_word_row(area: Column, line: Column, word: Column) -> Column:
        by_level = dict(zip(HOCR_LEVELS, (area, line, word)))
        ids = (element.id.alias(f"{level}_id") for level, element in by_level.items())
        edges = (
            by_level[level].box[i].alias(f"{level}_{edge}")
            for level in HOCR_LEVELS
            for i, edge in enumerate(BOX_EDGES)
        )
        return F.struct(
            word.start.alias("start"),
            F.struct(*ids, word.text.alias("text"), *edges).alias("row"),
        )

    def build_area_rows(area: Column) -> Column:
        def build_line_rows(line: Column) -> Column:
            return F.transform(
                find_descendants(line, elements, "ocrx_word"),
                lambda word: build_word_row(area, line, word),
            )

        return F.flatten(
            F.transform(find_descendants(area, elements, "ocr_line"), build_line_rows)
        )

    def build_page_row(page: Column) -> Column:
        return F.struct(
            page.id.alias("page_id"),
            *(page.box[i].alias(edge) for i, edge in enumerate(BOX_EDGES)),
        )

    def build_result(word_rows: Column) -> Column:
        n_skipped = F.size(_filter_by_role(elements, "ocrx_word")) - F.size(
            F.array_distinct(word_rows.start)
        )
        pages = F.transform(_filter_by_role(elements, "ocr_page"), build_page_row)
        return F.struct(
            word_rows.row.alias("words"),
            pages.alias("pages"),
            n_skipped.cast("long").alias("n_skipped"),
        )

    return _evaluate_once(
        F.flatten(F.transform(_filter_by_role(elements, "ocr_carea"), build_area_rows)),
        build_result,
    )


def _filter_by_role(elements: Column, role: str) -> Column:
    return F.filter(elements, lambda element: F.array_contains(element.roles, role))


def _unquote(value: Column) -> Column:
    unquoted = F.substring(value, 2, F.char_length(value) - 2)
    return F.when(value.startswith("'") | value.startswith('"'), unquoted).when(
        value != "", value
    )


def _parse_bbox(title: Column) -> Column:
    """Parse the four ``bbox`` coordinates from a title. Return null unless all four are decimal numbers."""

    def parse_coords(bbox: Column) -> Column:
        coords = F.slice(
            F.regexp_extract_all(bbox, F.lit(r"\S+"), 0), 1, len(BOX_EDGES)
        )
        return F.when(
            bbox.rlike(FOUR_NUMBERS_PATTERN.replace("$", r"\z")),
            coords.cast("array<double>"),
        )

    return _evaluate_once(F.regexp_extract(title, "bbox ([^;]*)", 1), parse_coords)


def _unescape_entities(text: Column) -> Column:
    """Decode HTML entities as browsers do, including named entities that may omit the semicolon."""
    named_entities = F.from_json(F.lit(json.dumps(html5)), "map<string, string>")
    special_chars = {
        code_point: unescape(f"&#{code_point};") for code_point in _SPECIAL_CODE_POINTS
    }
    numeric_overrides = F.from_json(
        F.lit(json.dumps(special_chars)), "map<string, string>"
    )

    def decode_code_point(code_point: Column) -> Column:
        is_valid = (code_point <= _LAST_CODE_POINT) & ~code_point.between(*_SURROGATES)
        literal_char = F.when(
            is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
        )
        return F.coalesce(
            numeric_overrides[code_point.cast("string")], literal_char, F.lit("�")
        )

    def decode_part(part: Column) -> Column:
        """Decode the leading entity, if any. ``part`` may contain an ampersand only as its first character."""
        decimal_pattern, hex_pattern = r"^&#0*(\d+);?", r"^&#[xX]0*(\p{XDigit}+);?"
        hex_digits = F.left(F.regexp_extract(part, hex_pattern, 1), F.lit(8))
        code_point = F.when(hex_digits != "", F.conv(hex_digits, 16, 10)).otherwise(
            F.regexp_extract(part, decimal_pattern, 1)
        )
        remainder = F.regexp_replace(part, f"{decimal_pattern}|{hex_pattern}", "")
        name = F.regexp_extract(part, r"^&([^\t\n\f <&#;]{1,32};?)", 1)
        match_lengths = F.filter(
            F.sequence(F.lit(0), F.char_length(name)),
            lambda n: named_entities[F.left(name, n)].isNotNull(),
        )
        decoded_named = _evaluate_once(
            F.array_max(match_lengths),
            lambda n: F.concat(named_entities[F.left(name, n)], F.substr(part, n + 2)),
        )
        decoded_numeric = F.concat(
            _evaluate_once(code_point.try_cast("long"), decode_code_point), remainder
        )
        return F.when(remainder != part, decoded_numeric).otherwise(
            F.coalesce(decoded_named, part)
        )

    return F.when(
        text.contains("&"),
        F.array_join(F.transform(F.split(text, "(?=&)"), decode_part), ""),
    ).otherwise(text)
