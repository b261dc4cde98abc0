"""SimHash fingerprints and their groups, against all pairs. The texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash

from labelmill.llm import byte_index, queries
from labelmill.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    near_duplicate_groups,
)
from labelmill.session import create_local_df
from tests.helpers import lookup, collect_rows, stored_rows
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    random_text,
)


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force(fingerprints: dict, max_distance: int = 4) -> dict:
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return connected_components(fingerprints, pairs)


def test_query_matches_brute_force(spark, tables):
    fingerprints = {
        row["doc_id"]: simhash(row["text"]) for row in stored_rows(tables, "documents")
    }
    actual = collect_rows(queries.near_duplicates(spark, tables))
    assert lookup(actual, "doc_id", "fingerprint") == {
        doc_id: f"{value:016x}" for doc_id, value in fingerprints.items()
    }
    assert lookup(actual, "doc_id", "component_id") == brute_force(fingerprints)


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_reference_for_short_repetitive_and_long_texts(spark, size):
    texts = [
        "one",
        "One  TWO\vthree",
        "a b c d",
        "a b c d e",
        "la " * 50,
        "É é \x1c x",
        LONG_TEXT,
        "x" * 600_000,
    ]
    actual = lookup(
        compute_fingerprints(documents(spark, enumerate(texts)), size),
        "doc_id",
        "fingerprint",
    )
    assert [actual[n] % 2**64 for n in range(len(texts))] == [
        simhash(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "short_list", "block"),
    [(4, 10**6, 1024), (4, 1, 4), (3, 30, 16), (7, 64, 40), (0, 64, 1024)],
)
def test_components_match_brute_force_at_any_index_depth_and_with_long_posting_lists(
    spark, monkeypatch, max_distance, short_list, block
):
    monkeypatch.setattr(byte_index, "SHORT_LIST", short_list)
    monkeypatch.setattr(byte_index, "BLOCK_POSTINGS", block)
    rng = random.Random(max_distance)
    values = {rng.getrandbits(20) << 30 for _ in range(150)}
    for _ in range(250):
        # Flip each bit in a different byte to minimize the number of matching bytes.
        changed_bytes = rng.sample(range(8), max_distance + rng.randint(0, 1))
        values |= {
            base := rng.getrandbits(64),
            base ^ sum(1 << (8 * byte + rng.randrange(8)) for byte in changed_bytes),
        }
    fingerprints = dict(enumerate(values))
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    nodes = create_local_df(spark, signed_rows, "node long, fingerprint long")
    edges = byte_index.find_near_duplicate_edges(nodes, max_distance).collect()
    assert connected_components(fingerprints, edges) == brute_force(
        fingerprints, max_distance
    )


def test_keeps_one_document_per_group_of_exact_and_near_duplicates(spark, as_if_large):
    original = random_text(1, 4000)
    texts = (
        [original] * 100
        + [f"{original} note{n}" for n in range(100)]
        + [random_text(n, 200) for n in range(2, 30)]
    )
    expected = set(
        brute_force({n: simhash(text) for n, text in enumerate(texts)}).values()
    )
    assert {
        row.doc_id
        for row in drop_near_duplicates(documents(spark, enumerate(texts))).collect()
    } == expected
    assert expected == {0, *range(200, 228)}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    expected = brute_force(
        {doc_id: simhash(text) for doc_id, text in EDGE_CASE_TEXTS.items()}
    )
    assert deduplicated_df.columns == docs.columns and expected[5] == 3
    assert lookup(deduplicated_df, "doc_id", "text") == {
        doc_id: EDGE_CASE_TEXTS[doc_id] for doc_id in expected.values()
    }


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_rejects_max_distance_too_large_to_guarantee_matching_byte(spark):
    with pytest.raises(ValueError, match="guarantee"):
        byte_index.find_near_duplicate_edges(spark.range(0), 8)
