"""Assemble words into lines, collector strings and full label texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.filenames import file_name
from labelmill.operators.partitioning import salted_join
from labelmill.operators.relational import update_from

LINE_KEY = ("occid", "filename", "area_id", "line_id")
LINE_WORD_COLUMNS = ("id", *LINE_KEY, "word_id", "word_x0", "text")

COLLECTOR_FIELD = "recordedby"


def assemble_lines(
    words: DataFrame, apart_by: Sequence[str] = (), highest: Sequence[str] = ()
) -> DataFrame:
    """Return one row per line, with its non-blank words joined left to right, their count and their minimum id.

    Rows are deduplicated on ``word_id``, keeping the first. This happens before lines are collected,
    so a scan that was stored many times does not create a large group. ``apart_by`` lists additional
    grouping columns, and ``highest`` lists columns to aggregate with ``max``.
    """
    group_keys = [*LINE_KEY, *apart_by]
    max_exprs = [F.max(name).alias(name) for name in highest]
    non_blank = words.withColumn("text", F.trim("text")).filter("text <> ''")
    deduplicated = non_blank.groupBy(*group_keys, "word_id").agg(
        F.expr("min(struct(id, word_x0, text)) AS word"), *max_exprs
    )
    sorted_words_sql = "sort_array(collect_list(struct(word.word_x0 IS NULL, word.word_x0, word.id, word.text)))"
    return deduplicated.groupBy(*group_keys).agg(
        F.expr(f"array_join({sorted_words_sql}.text, ' ') AS line_text"),
        F.expr("count(*) AS n_words"),
        F.expr("min(word.id) AS first_id"),
        *max_exprs,
    )


def collector_strings(words: DataFrame, label_column: str = "label") -> DataFrame:
    """Concatenate the words labelled as the collector's name on each line, in the input schema for name matching.

    ``label_column`` is ``label`` for weak labels and ``prediction`` for classifier output.
    """
    lines = assemble_lines(words.filter(F.col(label_column) == COLLECTOR_FIELD))
    return lines.selectExpr(*LINE_KEY, "line_text AS array_to_string", "n_words")


def fill_label_texts(
    raw_labels: DataFrame, images: DataFrame, words: DataFrame
) -> DataFrame:
    """Backfill missing texts in ``raw_labels`` from each scan's lines, and flag the updated rows as ``filled``."""
    scan_keys = ["occid", "filename"]
    sorted_lines_sql = "sort_array(collect_list(struct(first_id, line_text))).line_text"
    texts = assemble_lines(words.dropna(subset=scan_keys)).groupBy(*scan_keys)
    texts = texts.agg(F.array_join(F.expr(sorted_lines_sql), "\n").alias("rawstr"))
    scans = images.select("imgid", "occid", file_name("originalurl").alias("filename"))
    scans_without_text = scans.join(
        raw_labels.filter("rawstr IS NULL"), "imgid", "left_semi"
    )
    updates = salted_join(scans_without_text, texts, scan_keys, like=scans).select(
        "imgid", "rawstr"
    )
    return (
        update_from(raw_labels, updates, "imgid")
        .drop("matched")
        .withColumnRenamed("changed", "filled")
    )
