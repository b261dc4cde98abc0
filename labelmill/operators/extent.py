"""Compute the bounding box (extent) of a record's text, and scale word positions relative to it.

Scans differ in size and cropping. Normalising positions to the text extent makes them comparable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.text import is_word
from labelmill.operators.hocr import explode_words
from labelmill.operators.partitioning import salted_join
from labelmill.operators.relational import with_columns_evaluated_once
from labelmill.schemas import BOX_COLUMNS, CORNER_COLUMNS, HOCR_LEVELS, SCALED_COLUMNS

# An extent is the minimum of the left and top edges and the maximum of the right and bottom edges.
_BOUND_AGGREGATES = {
    column: "min" if column in CORNER_COLUMNS else "max" for column in BOX_COLUMNS
}
EXTENT_COLUMNS = tuple(f"{agg}_{column}" for column, agg in _BOUND_AGGREGATES.items())

ABOVE_ORIGIN = " AND ".join(f"{corner} > min_{corner}" for corner in CORNER_COLUMNS)
IN_UNIT_RANGE = " AND ".join(
    f"{column} >= 0 AND {column} <= 1" for column in SCALED_COLUMNS
)


@dataclass(frozen=True)
class ExtentRules:
    """SQL predicates that select the words contributing to an extent. Sizes are in pixels; nulls never pass.

    OCR misreads shadows along a scan's edge as text, which would stretch the extent to the full page.
    """

    margin: int = 10
    min_page: int = 100

    def has_page(self) -> str:
        return f"x > {self.min_page} AND y > {self.min_page}"

    def clear_of_margin(self, prefix: str = "") -> str:
        return " AND ".join(
            f"{prefix}{level}_{axis}0 > {self.margin} AND {prefix}{level}_{axis}1 < {axis} - {self.margin}L"
            for level in HOCR_LEVELS
            for axis in "xy"
        )


def filter_extent_words(
    words: DataFrame, rules: ExtentRules = ExtentRules()
) -> DataFrame:
    """Return the words that contribute to an extent."""
    return words.filter(f"{rules.has_page()} AND {rules.clear_of_margin()}").filter(
        is_word("text")
    )


def compute_text_extents(
    words: DataFrame, rules: ExtentRules = ExtentRules()
) -> DataFrame:
    """Compute the area, line and word bounds for each record key, ignoring OCR noise and the page margin."""
    bounds = (
        f"{agg}({column}) AS {agg}_{column}"
        for column, agg in _BOUND_AGGREGATES.items()
    )
    return filter_extent_words(words, rules).groupBy("occid").agg(*map(F.expr, bounds))


def merge_extents(extents: DataFrame) -> DataFrame:
    """Merge the ``extents`` of each record key into a single enclosing extent."""
    bounds = (
        f"{agg}({agg}_{column}) AS {agg}_{column}"
        for column, agg in _BOUND_AGGREGATES.items()
    )
    return extents.groupBy("occid").agg(*map(F.expr, bounds))


def extent_exclusion_report(
    words: DataFrame, rules: ExtentRules = ExtentRules()
) -> DataFrame:
    """Count each scan's rows by the first ``compute_text_extents`` rule that they fail."""
    outcome = (
        F.when(F.expr(f"({rules.has_page()}) IS NOT TRUE"), "no_page")
        .when(F.expr(f"({rules.clear_of_margin()}) IS NOT TRUE"), "in_margin")
        .when(is_word("text"), "kept")
        .otherwise("short")
    )
    counts = (
        f"count_if(fate = '{name}') AS n_{name}"
        for name in ("no_page", "in_margin", "short", "kept")
    )
    per_scan = words.withColumn("fate", outcome).groupBy("occid", "filename")
    return per_scan.agg(F.expr("count(*) AS n_rows"), *map(F.expr, counts))


def with_scaled_corners(words: DataFrame) -> DataFrame:
    """Add the six scaled columns to words joined with their extent. Zero width or height gives null on that axis."""
    dims = [corner.removesuffix("0") for corner in CORNER_COLUMNS]
    scaled = {
        f"scaled_{dim}0": f"try_divide({dim}0 - min_{dim}0, max_{dim}1 - min_{dim}0)"
        for dim in dims
    }
    return with_columns_evaluated_once(words, scaled)


def words_within_extent(words: DataFrame, extents: DataFrame) -> DataFrame:
    """Return the words, labelled or not, that lie within their record's extent, with their scaled corners."""
    scaled = with_scaled_corners(
        salted_join(words.filter(is_word("text")), extents, ["occid"], like=words)
    )
    return scaled.filter(IN_UNIT_RANGE).selectExpr(*words.columns, *SCALED_COLUMNS)


def file_words_within_extent(
    documents: DataFrame, rules: ExtentRules = ExtentRules()
) -> DataFrame:
    """Like ``words_within_extent``, but for parsed hOCR files, treating each valid file as a separate record.

    The page size comes from the first page. The extent is computed within each file's row to avoid a shuffle.
    """
    predicate = f"{rules.clear_of_margin('word.')} AND char_length(trim(word.text)) > 1"
    bounds = (
        f"array_{agg}(counted.{column}) AS {agg}_{column}"
        for column, agg in _BOUND_AGGREGATES.items()
    )
    with_extent = (
        documents.filter("status = 'ok'")
        .selectExpr("path", "words", "get(pages, 0) AS page")
        .selectExpr("path", "words", "page.x1 - page.x0 AS x", "page.y1 - page.y0 AS y")
        .filter(rules.has_page())
        .selectExpr("path", "words", f"filter(words, word -> {predicate}) AS counted")
        .selectExpr("path", "words", *bounds)
    )
    words = explode_words(with_extent, "path", *EXTENT_COLUMNS).filter(is_word("text"))
    scaled = with_scaled_corners(words).filter(IN_UNIT_RANGE)
    return scaled.selectExpr("path", "position", "word_id", "text", *SCALED_COLUMNS)
