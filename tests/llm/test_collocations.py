"""Tests for collocation mining (against brute-force counts) and quotient filters. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelmill.llm import collocations, phrase_counts, queries
from labelmill.llm.collocations import CollocationRules, mine_collocations
from labelmill.llm.quotient_filter import (
    KeyCounts,
    KeyLayout,
    decode_varints,
    encode_varints,
)
from labelmill.session import create_local_df
from tests.helpers import assert_same_rows, stored_rows
from tests.helpers import settings as spark_settings
from tests.llm.helpers import EDGE_CASE_ROWS, documents, edge_case_documents


def brute_force(
    rows: list[tuple], rules: CollocationRules = CollocationRules()
) -> list[dict]:
    """Compute the expected collocations from (text, lang) tuples in plain Python."""
    counts_by_lang = defaultdict(Counter)
    for text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for size in range(1, rules.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    results = []
    for lang, freq in counts_by_lang.items():
        candidates = [
            phrase
            for phrase, a in freq.items()
            if len(phrase) > 1 and a >= rules.min_count
        ]
        fragments = {
            inner
            for phrase in candidates
            for start in range(len(phrase))
            for end in range(start + 2, len(phrase) + 1)
            if (inner := phrase[start:end]) != phrase
            and 100 * freq[phrase] >= rules.fragment_percent * freq[inner]
        }
        scored, n = [], sum(a for phrase, a in freq.items() if len(phrase) == 1)
        for phrase in set(candidates) - fragments:
            a, splits = freq[phrase], [
                (freq[phrase[:i]], freq[phrase[i:]]) for i in range(1, len(phrase))
            ]
            score, _, (left, right) = min(
                (10**6 * a * a // (s[0] * s[1]), i, s) for i, s in enumerate(splits)
            )
            scored.append(
                {
                    "phrase": b" ".join(phrase).decode(),
                    "a": a,
                    "l": left,
                    "r": right,
                    "n": n,
                    "score": score,
                }
            )
        scored.sort(key=lambda row: (-row["score"], -row["a"], row["phrase"].encode()))
        results += [
            {"lang": lang, "rank": rank} | row
            for rank, row in enumerate(scored[: rules.top], start=1)
        ]
    return results


@settings(deadline=None, max_examples=150)
@given(
    st.data(),
    st.integers(2, 5),
    st.sampled_from([3, 7, 21, 22, 32, 40]),
    st.integers(0, 3),
)
def test_merged_filters_preserve_ngram_counts(data, n_words, id_bits, range_bits):
    word_ids = st.sampled_from([1, 2, 2**id_bits - 1]) | st.integers(1, 2**id_bits - 1)
    shards = data.draw(
        st.lists(
            st.lists(st.tuples(*[word_ids] * n_words), min_size=1),
            min_size=1,
            max_size=3,
        )
    )
    layout = KeyLayout(n_words, id_bits)
    shard_counts = [
        layout.count(np.array(shard * 2 + shard[:1] * 200, np.uint64).T)
        for shard in shards
    ]
    filters = [
        encoded
        for key_counts in shard_counts
        for encoded in layout.to_filters(key_counts, range_bits)
    ]
    merged = KeyCounts.merged(
        [layout.from_filter(encoded, range_bits) for encoded in filters]
    )
    actual = list(
        zip(map(tuple, layout.word_ids(merged).T.tolist()), merged.counts.tolist())
    )
    assert sorted(actual) == sorted(
        Counter(
            gram for shard in shards for gram in shard * 2 + shard[:1] * 200
        ).items()
    )


def test_filters_are_smaller_than_raw_keys_and_evenly_loaded():
    ids = np.random.default_rng(0).integers(1, 1 << 16, (3, 200_000), np.uint64)
    ids[0] = 1
    layout = KeyLayout(3, 16)
    filters = list(layout.to_filters(layout.count(ids), 4))
    n_bytes = sum(
        len(value)
        for encoded in filters
        for value in encoded.values()
        if isinstance(value, bytes)
    )
    assert n_bytes < 4.5 * 200_000
    assert max(encoded["size"] for encoded in filters) < 1.1 * 200_000 / 16


def test_varints_of_any_size_round_trip():
    values = np.array([0, 127, 128, 2**40, 2**63 - 1, 5])
    assert (
        decode_varints(encode_varints(values), len(values)).tolist() == values.tolist()
    )


def test_query_matches_brute_force(spark, clean_tables):
    rows = [
        (row["text"], row["lang"]) for row in stored_rows(clean_tables, "documents")
    ]
    assert_same_rows(queries.collocations(spark, clean_tables), brute_force(rows))


def test_merges_many_shards_in_multiple_rounds(spark, monkeypatch, as_if_large):
    for name, value in {
        "SHARD_BYTES": 500,
        "KEYS_PER_MERGE": 300,
        "BITS_PER_ROUND": 2,
    }.items():
        monkeypatch.setattr(phrase_counts, name, value)
    monkeypatch.setattr(collocations, "_SLICES_PER_HEAT", 3)
    rng = random.Random(4)
    snippets = [
        "the ",
        "the ",
        "Of\t",
        "ñu ",
        "🌵 ",
        "ｚ ",
        "new york city ",
        "a b c d ",
        "x, ",
        "y.\n",
        "new ",
    ]
    rows = [
        ("".join(rng.choices(snippets, k=40)), rng.choice(["en", "", "und", None]))
        for _ in range(150)
    ]
    rules = CollocationRules(max_words=4, min_count=3, top=60)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        result_df = mine_collocations(
            documents(spark, [(0, *row) for row in rows]), rules
        )
        assert_same_rows(result_df, brute_force(rows, rules))


def test_score_is_exact_when_products_exceed_64_bits(spark, monkeypatch):
    a = 10**15 - 1
    left = 3 * 10**15 + 7
    right = 10**15
    words = [(1, "en", "a", left), (2, "en", "b", right)]
    counts = phrase_counts.PhraseCounts(
        create_local_df(spark, words, "word_id long, lang string, word string, f long"),
        create_local_df(spark, [(0, [1, 2], a)], "id long, ids array<long>, f long"),
        create_local_df(spark, [("en", left + right)], "lang string, n long"),
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    assert mine_collocations(documents(spark, [])).first().score == 10**6 * a * a // (
        left * right
    )


def test_handles_edge_case_rows(spark):
    rules = CollocationRules(min_count=2, top=50)
    expected = brute_force([(text, None) for _, text in EDGE_CASE_ROWS], rules)
    assert_same_rows(mine_collocations(edge_case_documents(spark), rules), expected)


@pytest.mark.parametrize("texts", [[], [None, "", " .", "too rare"]])
def test_returns_no_rows_without_candidates(spark, texts):
    assert mine_collocations(documents(spark, enumerate(texts))).isEmpty()
