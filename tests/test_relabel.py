"""Tests for incrementally refreshing labels and features after record corrections."""

from collections import Counter

import pytest

from labelmill.plans.catalogue import read_catalogue
from labelmill.plans.digitise import Digitisation
from labelmill.plans.refresh import refresh_features
from labelmill.queries.features import relabel_changed_records
from labelmill.queries.features_sql import SCALED_FEATURES
from labelmill.queries.labels_sql import WORD_LABELS
from labelmill.queries.names import match_collectors
from labelmill.schemas import STATUS_WORD
from labelmill.sources.stores import Folder, ParameterError
from tests import brute_force
from tests.helpers import (
    Crash,
    assert_same_rows,
    make_catalogue_rows,
    crash_after_publishing,
    crash_before_publishing,
    lookup,
    collect_rows,
    run_sql,
    stored_rows,
    make_word,
    write_tables,
)
from tests.rebuild import assert_equals_rebuild, derived_files


def corrected_records(spark, folder: str) -> list[dict]:
    matches = collect_rows(
        match_collectors(spark, folder).dropna(subset=["occid", "score"])
    )
    best_match_by_occid = {
        match["occid"]: match["recordedby"]
        for match in reversed(sorted(matches, key=brute_force.best_first))
    }

    def resolve_collector(row: dict) -> str | None:
        current_name = row["recordedby"]
        return (
            current_name
            if (current_name or "").strip(" ")
            else best_match_by_occid.get(row["occid"], current_name)
        )

    return [
        row | {"recordedby": resolve_collector(row)}
        for row in stored_rows(folder, "occurrences")
    ]


def test_relabelling_matches_full_rebuild_after_crash_and_retry(spark, tables, output):
    records = corrected_records(spark, tables)
    words = brute_force.digitised_words(tables)
    corrected_keys = {
        new["occid"]
        for old, new in zip(stored_rows(tables, "occurrences"), records)
        if old != new
    }
    keys_with_new_words = {
        row["occid"]
        for row in words
        if row["id"] < 0 and row["processed"] == STATUS_WORD
    }

    def count_labels(sql: str, **table_overrides) -> Counter:
        return Counter(
            (row["occid"], row["label"])
            for row in run_sql(tables, sql, **table_overrides)
        )

    counts = {
        "n_before": count_labels(WORD_LABELS),
        "n_after": count_labels(WORD_LABELS, occurrences=records, ocr_words=words),
        "n_features": count_labels(
            SCALED_FEATURES, occurrences=records, ocr_words=words
        ),
    }
    expected = [
        {"occid": key, "label": label}
        | {name: label_counts[key, label] for name, label_counts in counts.items()}
        | {
            "is_corrected": key in corrected_keys,
            "has_new_words": key in keys_with_new_words,
        }
        for key, label in counts["n_before"] + counts["n_after"]
    ]
    assert corrected_keys and keys_with_new_words

    with crash_after_publishing(
        "word_labels.parquet/_pending/corrections"
    ), pytest.raises(Crash):
        relabel_changed_records(spark, tables, output.root)
    assert_same_rows(relabel_changed_records(spark, tables, output.root), expected)
    assert_equals_rebuild(output, tables, occurrences=records)


def test_relabelling_empty_tables(spark, empty_tables):
    assert relabel_changed_records(spark, empty_tables).isEmpty()


def test_refresh_recomputes_only_corrected_added_removed_or_on_hold_records(
    spark, tmp_path, output
):
    keys = ("same", "corrected", "removed", "held", "added")
    words = [make_word(2 * n, "Flora", occid=key) for n, key in enumerate(keys)]
    words += [
        make_word(2 * n + 1, "Rosaceae", (90, 90, 400, 300) * 3, occid=key)
        for n, key in enumerate(keys)
    ]
    unchanged, corrected, removed, on_hold, added = (
        {"occid": key, "family": "Rosaceae"} for key in keys
    )
    updated_records = [
        unchanged,
        corrected | {"county": "Rosaceae"},
        on_hold | {"processingstatus": "unprocessed"},
        added,
    ]
    initial_dir = write_tables(
        tmp_path / "first",
        ocr_words=words,
        **make_catalogue_rows([unchanged, corrected, removed, on_hold])
    )
    updated_dir = write_tables(
        tmp_path / "second", **make_catalogue_rows(updated_records)
    )
    Digitisation(Folder(spark, initial_dir), output).run()

    inputs = read_catalogue(Folder(spark, updated_dir), "hocr_files", "image_files")
    with crash_before_publishing("candidate_records.parquet/_pending"), pytest.raises(
        Crash
    ):
        refresh_features(output, *inputs, run="monday")
    with pytest.raises(ParameterError, match="monday"):
        refresh_features(output, *inputs, run="tuesday")
    report_df = refresh_features(output, *inputs, run="monday")
    assert lookup(report_df, "occid", "n_after") == {
        "corrected": 0,
        "removed": 0,
        "held": 0,
        "added": 1,
    }
    assert_equals_rebuild(output, updated_dir)

    files_before = derived_files(output)
    assert refresh_features(output, *inputs, run="tuesday").isEmpty()
    assert derived_files(output) == files_before
