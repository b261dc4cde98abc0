"""Compare every query that is fully expressible in SQL against its DuckDB reference result."""

import pytest

from labelmill.queries import (
    catalogue,
    catalogue_sql,
    features,
    features_sql,
    labels,
    labels_sql,
    names,
    names_sql,
    scans,
    scans_sql,
)
from tests.helpers import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    catalogue.set_up_catalogue: catalogue_sql.DELIVERY_INVENTORY,
    catalogue.append_occurrences: catalogue_sql.DELIVERED_RECORDS,
    catalogue.merge_delivery: catalogue_sql.MERGED_RECORDS,
    catalogue.refresh_image_urls: catalogue_sql.REFRESHED_IMAGE_URLS,
    catalogue.fill_label_fields: catalogue_sql.FILLED_LABEL_FIELDS,
    catalogue.candidate_records: catalogue_sql.CANDIDATE_RECORDS,
    catalogue.pending_records: catalogue_sql.PENDING_RECORDS,
    catalogue.copy_word_table: catalogue_sql.ALL_WORDS,
    catalogue.digitisation_status: catalogue_sql.RECORD_STAGES,
    catalogue.catalogue_link_audit: catalogue_sql.BROKEN_LINKS,
    catalogue.file_name_collisions: catalogue_sql.FILE_NAME_COLLISIONS,
    scans.remove_double_reads: scans_sql.DEDUPLICATED_WORDS,
    labels.word_field_matches: labels_sql.FIELD_MATCHES_SQL,
    labels.word_labels: labels_sql.WORD_LABELS,
    labels.word_labels_accent_blind: labels_sql.ACCENT_BLIND_LABELS,
    labels.word_labels_all_versions: labels_sql.ALL_VERSION_LABELS,
    labels.field_match_coverage: labels_sql.FIELD_COVERAGE,
    labels.field_match_conflicts: labels_sql.FIELD_CONFLICTS,
    labels.frequent_unlabelled_words: labels_sql.FREQUENT_UNLABELLED_TOKENS,
    labels.scan_record_agreement: labels_sql.SCAN_AGREEMENT,
    labels.line_texts: labels_sql.LINE_TEXTS,
    labels.fill_raw_labels: labels_sql.FILLED_RAW_LABELS,
    labels.collector_lines: labels_sql.COLLECTOR_LINES,
    features.labelling_funnel: features_sql.LABELLING_FUNNEL,
    features.text_extent: features_sql.TEXT_EXTENTS,
    features.margin_losses: features_sql.MARGIN_EXCLUSIONS,
    features.scaled_word_features: features_sql.SCALED_FEATURES,
    features.colocated_word_features: features_sql.SCALED_FEATURES,
    features.classifier_rows: features_sql.CLASSIFIER_ROWS,
    features.feature_vectors: features_sql.FEATURE_VECTORS,
    features.cv_folds: features_sql.CONTIGUOUS_FOLDS,
    features.feature_summary: features_sql.FEATURE_SUMMARY,
    features.label_position_grid: features_sql.LABEL_POSITION_GRID,
    names.unique_collectors: names_sql.UNIQUE_COLLECTORS,
    names.collector_catalogue_gaps: names_sql.CATALOGUE_GAPS,
    names.collector_guess_accuracy: names_sql.GUESS_ACCURACY,
}

parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_reference_sql(spark, tables, query):
    expected = run_sql(tables, QUERIES_WITH_SQL[query])
    assert expected
    assert_same_rows(query(spark, tables), expected)


@parametrize_queries
def test_query_matches_reference_sql_with_salted_and_shuffle_joins(
    spark, tiny_tables, as_if_large, query
):
    assert_same_rows(
        query(spark, tiny_tables), run_sql(tiny_tables, QUERIES_WITH_SQL[query])
    )


@parametrize_queries
def test_query_matches_reference_sql_on_empty_tables(spark, empty_tables, query):
    assert_same_rows(
        query(spark, empty_tables), run_sql(empty_tables, QUERIES_WITH_SQL[query])
    )
