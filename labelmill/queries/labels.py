"""Queries that label words from the catalogue, report on those labels, and reassemble words into lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labelmill.operators import label_reports, labels, lines
from labelmill.queries.inputs import (
    read_catalogue_and_words,
    materialize,
    create_working_copy,
)
from labelmill.schemas import FIELD_VERSIONS, LABEL_FIELDS
from labelmill.sources.stores import Folder


def word_field_matches(
    spark: SparkSession, folder: str, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Join each word to its record's candidate rows and return the fields that contain the word."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    return materialize(
        "word_field_matches",
        labels.field_matches(words, catalogue.candidate_rows(fields), fields),
    )


def word_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each word a weak label if exactly one field of its record contains it."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    return materialize(
        "word_labels", labels.weak_labels(words, catalogue.candidate_rows(LABEL_FIELDS))
    )


def word_labels_accent_blind(spark: SparkSession, folder: str) -> DataFrame:
    """Return accent-insensitive weak labels alongside the strict ones, since OCR often drops accents."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    return labels.accent_insensitive_labels(
        words, catalogue.candidate_rows(LABEL_FIELDS)
    )


def word_labels_all_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign weak labels from all 16 catalogue fields, matching any of each field's four versions."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    records = catalogue.candidate_rows(labels.field_columns(FIELD_VERSIONS))
    labelled_words = labels.label_words(
        words.select("id", "occid", "text"), records, FIELD_VERSIONS
    )
    return labelled_words.selectExpr(
        "id", "occid", "text", "label", "bit_count(matches) AS n_fields"
    )


def field_match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per label field, how often OCR recovers the catalogue value and how often that yields a label."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    return label_reports.field_coverage(words, catalogue.candidate_values(LABEL_FIELDS))


def field_match_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report pairs of fields that match the same words, leaving those words ambiguous and unlabelled."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    return label_reports.field_conflicts(
        words, catalogue.candidate_values(LABEL_FIELDS)
    )


def frequent_unlabelled_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent unlabelled words, typically form boilerplate, ambiguous values and OCR errors."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    return label_reports.top_unlabelled_tokens(
        words, catalogue.candidate_values(LABEL_FIELDS)
    )


def scan_record_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Score the agreement between each scan and its record, to detect scans linked to the wrong record."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    return label_reports.scan_agreement(words, catalogue.candidate_values(LABEL_FIELDS))


def approx_label_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct words and records per weak label."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    return label_reports.estimate_vocabulary(
        words, catalogue.counted_candidate_values(LABEL_FIELDS)
    )


def line_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Reassemble the OCR words into lines of text."""
    return lines.assemble_lines(Folder(spark, folder).read("ocr_words"))


def fill_raw_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each missing raw label text from the OCR words of its scan."""
    source = Folder(spark, folder)
    raw_labels = create_working_copy(source, "rawlabels")
    filled_labels = lines.fill_label_texts(
        raw_labels.read(), *source.read_all("images", "ocr_words")
    )
    return raw_labels.rewrite(filled_labels)


def collector_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate the words labelled as collector into one string per line and write them to ``name_queries``."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    records = catalogue.candidate_values(LABEL_FIELDS)
    labelled_words = labels.label_words(
        words.selectExpr(*lines.LINE_WORD_COLUMNS), records
    )
    return materialize("name_queries", lines.collector_strings(labelled_words))
