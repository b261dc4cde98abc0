"""Helpers for comparing incrementally maintained tables with a full rebuild in DuckDB."""

from __future__ import annotations

from labelmill.queries.catalogue_sql import CANDIDATE_RECORDS
from labelmill.queries.features_sql import SCALED_FEATURES, TEXT_EXTENTS
from labelmill.queries.labels_sql import FIELD_MATCHES_SQL, WORD_LABELS
from labelmill.sources.stores import Folder
from tests.helpers import assert_same_rows, collect_rows, run_sql

DERIVED_TABLES = {
    "candidate_records": CANDIDATE_RECORDS,
    "word_field_matches": FIELD_MATCHES_SQL,
    "word_labels": WORD_LABELS,
    "text_extent": TEXT_EXTENTS,
    "word_features": SCALED_FEATURES,
}


def assert_equals_rebuild(output: Folder, folder: str, **overrides: list[dict]) -> None:
    """Assert that the derived tables in ``output`` match a rebuild from its word table and the catalogue in ``folder``."""
    words = collect_rows(output.read("ocr_words"))
    assert len({row["id"] for row in words}) == len(words)
    for name, sql in DERIVED_TABLES.items():
        actual_df = output.spark.read.parquet(output.table(name).path)
        assert_same_rows(actual_df, run_sql(folder, sql, ocr_words=words, **overrides))


def derived_files(output: Folder) -> set[str]:
    return {file for name in DERIVED_TABLES for file in output.read(name).inputFiles()}
