"""Tests for ingestion into the word table and its downstream jobs."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from labelmill.operators.extent import compute_text_extents
from labelmill.operators.features import word_features
from labelmill.plans.catalogue import read_catalogue
from labelmill.plans.digitise import STAGES, Digitisation
from labelmill.plans.refresh import refresh_features
from labelmill.queries import features, scans
from labelmill.queries.catalogue_sql import PENDING_RECORDS
from labelmill.queries.features_sql import SCALED_FEATURES, TEXT_EXTENTS
from labelmill.schemas import FIELD_VERSIONS, SCALED_COLUMNS, TABLES, WORD_COLUMN_WIDTHS
from labelmill.sources.stores import Folder, ParameterError
from tests import brute_force
from tests.helpers import (
    Crash,
    assert_new_ids,
    assert_same_rows,
    make_catalogue,
    crash_before_publishing,
    make_df,
    select_columns,
    make_png,
    collect_rows,
    run_sql,
    stored_rows,
    drop_columns,
    make_word,
    write_tables,
)


def test_ingest_adds_words_or_one_marker_per_pending_scan(spark, tables):
    added = collect_rows(scans.ingest_pending_scans(spark, tables))
    assert_same_rows(drop_columns(added, "id"), brute_force.ingested_rows(tables))
    assert_new_ids(added, tables)


def test_resumed_ingest_writes_each_record_exactly_once(spark, tables):
    added = brute_force.ingested_rows(tables)
    status_counts = Counter(
        (row["occid"], row["processed"])
        for row in stored_rows(tables, "ocr_words") + added
    )
    added_counts, total_counts = (
        Counter(row["occid"] for row in rows)
        for rows in (added, stored_rows(tables, "ocr_words") + added)
    )
    expected = [
        {
            "occid": key,
            "n_words": status_counts[key, 2],
            "n_markers": status_counts[key, 1],
            "n_added": added_counts[key],
            "n_ids": count,
        }
        for key, count in total_counts.items()
    ]
    assert_same_rows(scans.resume_ingest(spark, tables), expected)


def test_retries_failed_records(spark, tables):
    existing = stored_rows(tables, "ocr_words")
    statuses_by_occid = defaultdict(list)
    for row in existing:
        statuses_by_occid[row["occid"]].append(row["processed"])
    failed = {
        key: len(statuses)
        for key, statuses in statuses_by_occid.items()
        if key is not None and set(statuses) == {1}
    }
    failed_records = [
        row for row in stored_rows(tables, "occurrences") if row["occid"] in failed
    ]
    other_words = [row for row in existing if row["occid"] not in failed]
    pending = {
        row["occid"]: row
        for row in run_sql(
            tables, PENDING_RECORDS, occurrences=failed_records, ocr_words=other_words
        )
    }
    documents = brute_force.load_documents(tables)
    expected = []
    for key, n_markers in failed.items():
        outcome = (
            brute_force.ingest_status(pending[key], documents)
            if key in pending
            else "not_candidate"
        )
        n_words = (
            len(brute_force.parse_words(documents[pending[key]["hocr_path"]]))
            if outcome == "ok"
            else 0
        )
        counts = {"n_words": n_words, "n_markers": 0 if n_words else n_markers}
        expected.append(
            {
                "occid": key,
                "filename": pending.get(key, {}).get("filename"),
                "outcome": outcome,
            }
            | counts
        )
    assert {"ok", "no_file"} <= {row["outcome"] for row in expected}
    assert_same_rows(scans.retry_failed_scans(spark, tables), expected)


def test_reports_values_exceeding_column_width_in_pending_scans(spark, tables):
    lengths_by_group = defaultdict(list)
    for row in brute_force.ingested_rows(tables):
        for name, width in WORD_COLUMN_WIDTHS.items():
            if len(row[name] or "") > width:
                lengths_by_group[row["occid"], name, width].append(len(row[name]))
    expected = [
        {
            "occid": key,
            "column_name": name,
            "width": width,
            "n_rows": len(lengths),
            "max_length": max(lengths),
        }
        for (key, name, width), lengths in lengths_by_group.items()
    ]
    assert_same_rows(scans.overlong_values(spark, tables), expected)


def traced_features(folder: str) -> list[dict]:
    words = brute_force.digitised_words(folder)
    words_by_id = {row["id"]: row | {"is_new": row["id"] < 0} for row in words}
    scaled = [
        words_by_id[row["id"]] | row
        for row in run_sql(folder, SCALED_FEATURES, ocr_words=words)
    ]
    return select_columns(
        scaled,
        "occid",
        "filename",
        "word_id",
        "text",
        "is_new",
        "label",
        *SCALED_COLUMNS,
    )


def test_digitise_and_label_matches_brute_force(spark, tables):
    assert_same_rows(
        features.digitise_and_label(spark, tables), traced_features(tables)
    )


def test_digitisation_job_resumes_after_each_stage(spark, tiny_tables, output):
    for stage in STAGES:
        job = Digitisation(Folder(spark, tiny_tables), Folder(spark, output.root)).run(
            until=stage
        )
        assert output.exists("word_features") == (stage == STAGES[-1])
    assert_same_rows(job.traced_features(), traced_features(tiny_tables))


def test_refresh_reports_changed_records(spark, tables):
    words = brute_force.digitised_words(tables)
    reasons = {
        old["occid"]: "page_size"
        for old, new in zip(stored_rows(tables, "ocr_words"), words)
        if old != new
    }
    reasons |= {
        row["occid"]: "new_words"
        for row in words
        if row["id"] < 0 and row["processed"] == 2
    }
    counts_before = Counter(row["occid"] for row in run_sql(tables, SCALED_FEATURES))
    counts_after = Counter(
        row["occid"] for row in run_sql(tables, SCALED_FEATURES, ocr_words=words)
    )
    extent_occids = {
        row["occid"] for row in run_sql(tables, TEXT_EXTENTS, ocr_words=words)
    }
    expected = [
        {
            "occid": key,
            "reason": reason,
            "n_before": counts_before[key],
            "n_after": counts_after[key],
            "has_extent": key in extent_occids,
        }
        for key, reason in reasons.items()
        if key is not None
    ]
    assert_same_rows(features.refresh_changed_features(spark, tables), expected)


def test_refresh_matches_full_rebuild_after_crash_and_rerun(spark, tiny_tables, output):
    catalogue, words_df, *file_dfs = read_catalogue(
        Folder(spark, tiny_tables), "ocr_words", "hocr_files", "image_files"
    )
    output.create_all(
        ocr_words=words_df,
        text_extent=features.text_extent(spark, tiny_tables),
        word_features=features.scaled_word_features(spark, tiny_tables),
    )
    with crash_before_publishing("word_features.parquet/_pending"), pytest.raises(
        Crash
    ):
        refresh_features(output, catalogue, *file_dfs, run="monday")
    assert refresh_features(output, catalogue, *file_dfs, run="monday").count() > 0
    assert refresh_features(output, catalogue, *file_dfs, run="tuesday").count() == 0

    expected_words = brute_force.digitised_words(tiny_tables)
    assert_same_rows(
        output.read("ocr_words").drop("id"), drop_columns(expected_words, "id")
    )
    assert_same_rows(
        output.read("text_extent"),
        run_sql(tiny_tables, TEXT_EXTENTS, ocr_words=expected_words),
    )
    expected_features = run_sql(tiny_tables, SCALED_FEATURES, ocr_words=expected_words)
    assert_same_rows(
        output.read("word_features").drop("id"), drop_columns(expected_features, "id")
    )


def test_refresh_applies_late_scans_new_images_and_corrections_exactly_once(
    spark, tiny_tables, tmp_path
):
    old_snapshot = {name: stored_rows(tiny_tables, name) for name in TABLES}
    late_occids = {row["occid"] for row in run_sql(tiny_tables, PENDING_RECORDS)}
    old_snapshot["images"] = [
        row for row in old_snapshot["images"] if row["occid"] not in late_occids
    ]
    old_snapshot["occurrences"] = [
        row | ({} if n % 3 else {"family": None})
        for n, row in enumerate(old_snapshot["occurrences"])
    ]
    stale_image = {
        "content": make_png(200, 200),
        "modified": datetime(2001, 1, 1, tzinfo=UTC),
    }
    old_snapshot["image_files"] = [
        row | ({} if n % 4 else stale_image)
        for n, row in enumerate(old_snapshot["image_files"])
    ]
    incremental = Folder(spark, f"{tmp_path}/kept")
    rebuilt = Folder(spark, f"{tmp_path}/rebuilt")
    Digitisation(
        Folder(spark, write_tables(tmp_path / "earlier", **old_snapshot)), incremental
    ).run()
    Digitisation(Folder(spark, tiny_tables), rebuilt).run()

    inputs = read_catalogue(Folder(spark, tiny_tables), "hocr_files", "image_files")
    reasons = {
        row.reason
        for row in refresh_features(incremental, *inputs, run="monday").collect()
    }
    assert reasons == {"new_words", "page_size", "record_changed"}
    for name in (
        name.removesuffix(".parquet")
        for name in rebuilt.names()
        if name.endswith(".parquet")
    ):
        assert_same_rows(
            spark.read.parquet(incremental.table(name).path).drop("id"),
            rebuilt.read(name).drop("id"),
        )

    word_files = set(incremental.read("ocr_words").inputFiles())
    assert refresh_features(incremental, *inputs, run="tuesday").isEmpty()
    assert incremental.subfolder("refresh-tuesday").read("measured_images").isEmpty()
    assert word_files <= set(incremental.read("ocr_words").inputFiles())
    with pytest.raises(ParameterError):
        refresh_features(incremental, *inputs, run="wednesday", fields=FIELD_VERSIONS)
    with pytest.raises(ParameterError):
        Digitisation(Folder(spark, tiny_tables), incremental, FIELD_VERSIONS)


def test_refresh_deletes_rows_that_no_longer_qualify(spark, output):
    catalogue = make_catalogue(spark, [{"occid": "d1", "family": "Rosaceae"}])
    existing = [
        make_word(1, "Flora"),
        make_word(2, "Rosaceae", (90, 90, 400, 300) * 3),
        make_word(3, "Flora", occid=None),
    ]
    words_df = make_df(spark, "ocr_words", existing)
    output.create_all(
        ocr_words=words_df,
        text_extent=compute_text_extents(words_df),
        word_features=word_features(words_df, catalogue),
    )
    small_image_df = make_df(
        spark, "image_files", [{"path": "images/d1.jpg", "content": make_png(50, 50)}]
    )
    (report,) = refresh_features(
        output,
        catalogue,
        make_df(spark, "hocr_files", []),
        small_image_df,
        run="monday",
    ).collect()
    assert tuple(report) == ("d1", "page_size", 1, 0, False)
    assert (
        output.read("text_extent").isEmpty() and output.read("word_features").isEmpty()
    )
