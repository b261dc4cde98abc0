"""Merkle fingerprints of documents. The texts and their edits are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from labelmill.llm import merkle
from labelmill.llm.merkle import (
    find_changed_documents,
    compare_documents_in_runs,
    compare_trees,
    fingerprint_documents,
    merkle_tree,
)
from labelmill.llm.neighbours import descending_runs
from labelmill.llm.queries import read_table
from labelmill.session import scratch_table, create_local_df
from tests.helpers import lookup, settings, stored_rows
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    max_partition_fraction,
    edge_case_documents,
    random_text,
)


def compare_text_pairs(spark, pairs) -> list:
    pairs_df = create_local_df(spark, pairs, "old string, new string")
    return [
        row[0]
        for row in pairs_df.select(
            compare_trees(merkle_tree("old"), merkle_tree("new"))
        ).collect()
    ]


def test_roots_match_if_and_only_if_texts_match(spark, tables):
    roots = lookup(
        fingerprint_documents(read_table(spark, tables, "documents")).drop("tree"),
        "doc_id",
        "fingerprint",
    )
    pairs = {
        (row["text"] or "", roots[row["doc_id"]])
        for row in stored_rows(tables, "documents")
    }
    assert len(pairs) == len(dict(pairs)) == len(set(roots.values())) < len(roots)


def test_fingerprint_is_sensitive_to_every_character_and_position(spark):
    texts = [
        "",
        " ",
        "\n",
        "\n\n",
        "a",
        "a\n",
        "A",
        "a. b.",
        "a.  b.",
        "b. a.",
        "a.\nb.",
        "a.\n\nb.",
        "\0a",
        "a\r\n",
    ]
    actual = fingerprint_documents(documents(spark, enumerate(texts)))
    assert actual.select("fingerprint").distinct().count() == len(texts)


def test_tree_diff_locates_edits(spark):
    old = f"{LONG_TEXT}.\nFirst. Sécond 🌵 one. Third.\n\n{random_text(1, 500)}"
    new = "A new opening.\n" + old.replace("Sécond 🌵 one. ", "Another! ")
    ((similarity, removed, added),) = compare_text_pairs(spark, [(old, new)])
    assert [old[start:end] for start, end in removed] == ["Sécond 🌵 one. "]
    assert [new[start:end] for start, end in added] == ["A new opening.\n", "Another! "]
    assert 0.999 < similarity < 1


def test_inserted_paragraph_changes_at_most_one_section():
    def get_section_digests(text: str) -> set[bytes]:
        level = merkle._build_tree(text)[2][0]
        return {
            digest for digest, _, _ in merkle._unpack_nodes(level, [(0, len(level))])
        }

    text = random_text(2, 20_000)
    assert (
        len(get_section_digests(text)) > 40
        and len(get_section_digests(text) - get_section_digests("Inserted.\n" + text))
        <= 1
    )


def test_similarity_is_fraction_of_text_in_shared_sentences(spark):
    rng = random.Random(6)
    sentences = [
        f"Sentence {'x' * n}.{separator}"
        for n in range(6)
        for separator in (" ", "\n", "\n\n")
    ]
    pairs = [
        [rng.choices(sentences, k=rng.randint(1, 30)) for _ in "ab"] for _ in range(200)
    ]
    actual = compare_text_pairs(
        spark, [("".join(old), "".join(new)) for old, new in pairs]
    )
    for (old, new), row in zip(pairs, actual, strict=True):
        shared = "".join((Counter(old) & Counter(new)).elements())
        assert row.likeness == pytest.approx(2 * len(shared) / len("".join(old + new)))


def test_diffs_corpus_versions_using_only_fingerprints(spark):
    before = [
        *EDGE_CASE_ROWS,
        (10, "Stays. Goes."),
        (11, "Withdrawn."),
        (12, None),
        (13, None),
    ]
    after = [
        *EDGE_CASE_ROWS,
        (10, "Stays. Comes!"),
        (12, ""),
        (13, "Filled."),
        (14, "Fresh."),
        (None, "No id."),
    ]
    old, new = (
        scratch_table(fingerprint_documents(documents(spark, rows)), "trees")
        for rows in (before, after)
    )
    assert sorted(
        find_changed_documents(
            old, new.selectExpr("*", "0 AS change", "0 AS old")
        ).collect()
    ) == [
        (10, "edited", pytest.approx(14 / 25), [(7, 12)], [(7, 13)]),
        (11, "gone", None, None, None),
        (13, "edited", 0, [], [(0, 7)]),
        (14, "new", None, None, None),
    ]
    assert [
        row.change for row in find_changed_documents(old, new.limit(0)).collect()
    ] == ["gone"] * 11


def test_null_text_is_treated_as_empty(spark):
    assert [
        row.likeness
        for row in compare_text_pairs(
            spark, [(None, ""), (None, "text"), ("text", "text")]
        )
    ] == [1, 0, 1]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    actual = fingerprint_documents(edge_case_documents(spark)).collect()
    assert [(row.doc_id, row.tree.n_chars) for row in actual] == [
        (doc_id, len(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert len({row.fingerprint for row in actual}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )


def test_handles_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def expected_root(text: str) -> str:
    def split_into_chunks(items, is_boundary) -> list[list]:
        chunks = [[]]
        for item in items:
            chunks[-1].append(item)
            chunks += [[]] * is_boundary(chunks[-1])
        return [chunk for chunk in chunks if chunk]

    def hash_branch(children) -> bytes:
        return hashlib.sha256(b"\1" + b"".join(children)).digest()

    def is_clause_boundary(words: list[str]) -> bool:
        return zlib.crc32(words[-1].encode()) % 8 == 0 or len("".join(words)) > 256

    def hash_paragraph(paragraph: str) -> bytes:
        leaves = []
        for sentence in re.findall(r"(?s)[^.!?。]*[.!?。]+\s*|.+", paragraph):
            clauses = split_into_chunks(
                re.findall(r"\S{1,24}\s*|\s+", sentence), is_clause_boundary
            )
            leaves += map("".join, clauses) if len(sentence) > 256 else [sentence]
        return hash_branch(
            hashlib.sha256(b"\0" + leaf.encode()).digest() for leaf in leaves
        )

    paragraphs = [
        (paragraph, hash_paragraph(paragraph))
        for paragraph in re.split(r"(?<=\n)(?=[^\n])", text)
        if paragraph
    ]
    sections = split_into_chunks(
        paragraphs,
        lambda chunk: chunk[-1][0].endswith("\n\n") or chunk[-1][1][-1] % 8 == 0,
    )
    return hash_branch(
        hash_branch(digest for _, digest in section) for section in sections
    ).hex()


def test_roots_match_reference_implementation(spark, tiny_tables):
    actual = fingerprint_documents(read_table(spark, tiny_tables, "documents")).drop(
        "tree"
    )
    expected = {
        row["doc_id"]: expected_root(row["text"])
        for row in stored_rows(tiny_tables, "documents")
    }
    assert lookup(actual, "doc_id", "fingerprint") == expected


def test_locates_edits_in_texts_without_punctuation_or_spaces(spark):
    unpunctuated = re.sub(r"[.,]\s", " ", random_text(5, 600))
    texts = [unpunctuated, "spam " * 600, unpunctuated.replace(" ", "")]
    pairs = [
        (text, text[: len(text) * 2 // 3] + "x" * (len(text) // 3)) for text in texts
    ] + [(unpunctuated, f"new {unpunctuated}")]
    similarities = [row.likeness for row in compare_text_pairs(spark, pairs)]
    assert (
        all(0.55 < similarity <= 2 / 3 + 0.001 for similarity in similarities[:3])
        and similarities[3] > 0.9
    )


def test_compares_adjacent_documents_with_sparse_ids_in_balanced_partitions(
    spark, as_if_large
):
    texts = {
        n**7 - 5000: f"{random_text(n // 3, 20)}. Own part {n}." for n in range(300)
    }
    runs = descending_runs(documents(spark, texts.items()))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = sorted(
            compare_documents_in_runs(
                runs.selectExpr("*", "next_text AS edited")
            ).collect()
        )
    ordered_texts = list(texts.values())
    pairs = list(zip(ordered_texts, ordered_texts[-1:] + ordered_texts[:-1]))
    assert [row.next_text for row in actual] == [
        next_text for _, next_text in pairs
    ] and max_partition_fraction(runs) < 0.25
    similarities = [row.likeness for row in compare_text_pairs(spark, pairs)]
    assert (
        [row.near_edited for row in actual]
        == [row.near_next for row in actual]
        == similarities
    )


def test_comparison_in_runs_handles_edge_case_rows(spark):
    runs = descending_runs(edge_case_documents(spark))
    actual = compare_documents_in_runs(
        runs.selectExpr("doc_id", "text", "string(NULL) AS edited")
    )
    assert lookup(actual, "doc_id", "fingerprint") == {
        n: expected_root(text or "") for n, text in EDGE_CASE_TEXTS.items()
    }
