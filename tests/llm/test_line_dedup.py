"""Lines that repeat across documents. The texts are made up for the tests."""

import random

from labelmill.llm import line_dedup, queries, queries_sql
from labelmill.llm.documents import WHITESPACE
from labelmill.llm.line_dedup import drop_repeated_lines, compute_keep_bitmaps
from tests.helpers import assert_same_rows, lookup, collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    max_partition_fraction,
    edge_case_documents,
    executed_plan,
)


def brute_force(texts: dict) -> dict:
    first_doc_ids, deduplicated = {}, {}
    for doc_id, text in sorted(texts.items()):
        keyed = [
            (line, line.strip(WHITESPACE).encode().lower().decode())
            for line in (text or "").split("\n")
        ]
        retained = [
            line
            for line, key in keyed
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        deduplicated[doc_id] = None if text is None else "\n".join(retained)
    return deduplicated


def test_query_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.repeated_lines(spark, tables),
        run_corpus_sql(tables, queries_sql.RETAINED_LINES),
    )


def test_bitmaps_run_length_encode_retained_lines(spark):
    menu = "Home | About us"
    docs_df = documents(
        spark,
        [
            (1, f"{menu}\n{menu}"),
            (2, f"own\n {menu.upper()}\r\n{menu}\nshort\n"),
            (3, menu),
        ],
    )
    bitmaps_df = compute_keep_bitmaps(docs_df)
    actual = {
        row.doc_id: (row.n_lines, row.n_dropped, list(map(tuple, row.keep)))
        for row in bitmaps_df.collect()
    }
    assert actual == {1: (2, 0, [(0, 2)]), 2: (5, 2, [(0, 1), (3, 2)]), 3: (1, 1, [])}
    assert "rangepartitioning" in executed_plan(
        bitmaps_df
    ) and "text" not in executed_plan(bitmaps_df)


def test_matches_brute_force_for_common_and_rare_lines(spark, as_if_large):
    rng = random.Random(1)
    pool = [
        "ninechars",
        "ten  chars",
        "\tTEN  CHARS\v",
        " ten  chars",
        "Émile était",
        "émile était",
        "𝔞" * 9,
        "",
    ]
    pool += ["a line in most documents"] * 200 + [
        f"a rare line {n}" for n in range(400)
    ]
    texts = {
        doc_id: "\n".join(rng.choices(pool, k=rng.randint(1, 9)))
        for doc_id in rng.sample(range(9000), 900)
    }
    assert lookup(
        drop_repeated_lines(documents(spark, texts.items())), "doc_id", "text"
    ) == brute_force(texts)


def test_line_in_every_document_does_not_skew_partitions(spark, as_if_large):
    hash_expr = "unhex(md5(string(id % 2 * id))) AS hash"
    lines_df = spark.range(6000).selectExpr(
        "id DIV 2 AS doc_id", "id % 2 AS position", hash_expr
    )
    duplicates_df = line_dedup._find_duplicate_lines(lines_df)
    assert duplicates_df.count() == 2999 and max_partition_fraction(duplicates_df) < 0.4


def test_handles_documents_with_many_lines(spark):
    texts = {
        step: "\n".join(f"line number {n}" for n in range(0, 100_000, 3 - step))
        for step in (1, 2)
    }
    assert lookup(
        drop_repeated_lines(documents(spark, texts.items())), "doc_id", "text"
    ) == brute_force(texts)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = edge_case_documents(spark)
    cleaned_rows = collect_rows(drop_repeated_lines(docs_df))
    assert lookup(cleaned_rows, "doc_id", "text") == brute_force(EDGE_CASE_TEXTS)
    assert all(
        list(row) == docs_df.columns and row["keep"] == "extra" for row in cleaned_rows
    )
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in cleaned_rows
    )


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
