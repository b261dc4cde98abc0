"""Groups of equal texts. The texts are made up for the tests."""

import pytest

from labelmill.llm import exact_dedup, queries, queries_sql
from labelmill.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.helpers import assert_same_rows, lookup
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    edge_case_documents,
)


def brute_force(texts: dict) -> list[dict]:
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    return [
        {
            "doc_id": doc_id,
            "keep_id": max(ids),
            "group_size": len(ids),
            "kept": doc_id == max(ids),
        }
        for ids in groups.values()
        for doc_id in ids
    ]


def test_query_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.exact_duplicates(spark, tables),
        run_corpus_sql(tables, queries_sql.EXACT_DUPLICATE_GROUPS),
    )


@pytest.mark.parametrize("prefix_chars", [2, 256])
def test_duplicates_require_full_text_match_ignoring_ascii_case(
    spark, as_if_large, prefix_chars
):
    texts = [
        "Tree",
        "tREE",
        "trek",
        "tree ",
        "Été",
        "été",
        "éTé",
        "İ",
        "i̇",
        LONG_TEXT + "a",
        LONG_TEXT + "b",
    ]
    texts_by_id = dict(enumerate(texts + ["a hot text"] * 300))
    assert_same_rows(
        exact_duplicate_groups(documents(spark, texts_by_id.items()), prefix_chars),
        brute_force(texts_by_id),
    )


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark, monkeypatch):
    captured, original = {}, exact_dedup.scratch_table
    monkeypatch.setattr(
        exact_dedup,
        "scratch_table",
        lambda df, name: captured.setdefault(name, original(df, name)),
    )
    exact_duplicate_groups(
        documents(spark, enumerate(["abc1", "abc2", "xyz1", "abc12"])), prefix_chars=3
    )
    assert {row.doc_id for row in captured["digests"].collect()} == {0, 1}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = edge_case_documents(spark)
    expected = brute_force(EDGE_CASE_TEXTS)
    assert_same_rows(exact_duplicate_groups(docs_df), expected)
    result_df = drop_exact_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert lookup(result_df, "doc_id", "text") == {
        row["keep_id"]: EDGE_CASE_TEXTS[row["keep_id"]] for row in expected
    }


def test_handles_empty_input(spark):
    assert exact_duplicate_groups(documents(spark, [])).isEmpty()
