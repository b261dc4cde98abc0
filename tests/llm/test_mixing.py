"""Mixing sources to target weights. The texts are made up for the tests."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from hypothesis import given
from hypothesis import strategies as st

from labelmill.llm import queries
from labelmill.llm.mixing import Recipe, mix_documents, plan_mix, sainte_lague
from tests.helpers import assert_same_rows, lookup, collect_rows, settings, stored_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    max_partition_fraction,
    edge_case_documents,
)


def redistributed_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in uncapped
                if targets[name] > 2 * sizes[name]
            }
        ):
            return targets | capped
        capped |= newly_capped


@pytest.fixture
def corpus(spark):
    sources = ["hot" if n % 3 else "Rare" if n % 30 else None for n in range(3000)]
    return documents(
        spark,
        [(n, "word " * (n % 90), None, source) for n, source in enumerate(sources)],
    )


@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=8).filter(any),
    st.integers(0, 120),
)
def test_sainte_lague_matches_sequential_seat_allocation(votes, seats):
    allocation = [0] * len(votes)
    for _ in range(seats):
        allocation[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocation[party] + 1),
            )
        ] += 1
    assert sainte_lague(votes, seats) == allocation


def test_query_samples_each_source_within_one_block_of_target(spark, tables):
    actual = collect_rows(queries.source_mix(spark, tables))
    sizes = Counter()
    sampled_words = Counter()
    word_counts = {
        row["doc_id"]: len((row["text"] or "").encode().split())
        for row in stored_rows(tables, "documents")
    }
    assert lookup(actual, "doc_id", "size") == word_counts
    for row in actual:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = redistributed_targets(sizes)
    assert sampled_words == pytest.approx(targets, abs=queries.TRAINING_MIX.block_words)
    for row in actual:
        assert (
            0 <= row["taken"] <= 2 * row["size"]
            and row["source_size"] == sizes[row["source"]]
        )
        assert row["target"] == pytest.approx(targets[row["source"]])


def test_skewed_source_spans_partitions_and_few_documents_are_partially_sampled(
    corpus, as_if_large
):
    plan = plan_mix(corpus, Recipe({"hot": 1, "Rare": 1}, budget=0.5, block_words=10))
    sampled_words = dict(plan.groupBy("source").sum("taken").collect())
    assert (
        sampled_words[None] == 0
        and sampled_words["hot"] % 10 == 0
        and abs(sampled_words["hot"] - sampled_words["Rare"]) <= 10
    )
    assert max_partition_fraction(plan.filter("source = 'hot' AND taken >= 0")) < 0.4
    assert plan.filter("size > 0 AND taken % size > 0").count() < 60


def test_mix_depends_on_seed_but_not_partitioning(spark, corpus):
    baseline = collect_rows(plan_mix(corpus, Recipe((3, 1))))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(plan_mix(corpus.repartition(5), Recipe((3, 1))), baseline)
    assert lookup(
        plan_mix(corpus, Recipe((3, 1), seed=1)), "doc_id", "taken"
    ) != lookup(baseline, "doc_id", "taken")


def test_mixed_documents_match_plan(corpus):
    plan = plan_mix(corpus, queries.TRAINING_MIX).filter("size > 0").collect()
    copies = Counter(
        row.doc_id for row in mix_documents(corpus, queries.TRAINING_MIX).collect()
    )
    assert copies == Counter(
        {row.doc_id: int(row.taken / row["size"] + 0.5) for row in plan}
    )


def test_handles_edge_case_rows_and_column_name_collisions_when_budget_exceeds_caps(
    spark,
):
    docs = edge_case_documents(spark)
    mixed = mix_documents(docs, Recipe((1,), budget=5, block_words=1))
    non_blank_rows = [
        (doc_id, text)
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if text and text.strip()
    ]
    assert mixed.columns == docs.columns
    assert sorted((row.doc_id, row.text) for row in mixed.collect()) == sorted(
        non_blank_rows * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_documents(spark, rows):
    assert [
        row.taken for row in plan_mix(documents(spark, rows), Recipe((1,))).collect()
    ] == [0] * len(rows)


def test_sampled_word_counts_match_circular_scan_of_shard(spark):
    sizes = {doc_id: doc_id * 7 % 23 for doc_id in range(60)}
    docs = documents(
        spark, [(doc_id, "word " * size, "en", "web") for doc_id, size in sizes.items()]
    )
    hashes = docs.selectExpr(
        "xxhash64('order 0', doc_id)", "doc_id", "xxhash64('start 0', 0L) AS start"
    ).collect()
    word_doc_ids = [
        row.doc_id for row in sorted(hashes) for _ in range(sizes[row.doc_id])
    ]
    start = hashes[0].start % -(-len(word_doc_ids) // 16) * 16
    quota = round(1.5 * len(word_doc_ids) / 16) * 16
    expected = Counter(
        word_doc_ids[position % len(word_doc_ids)]
        for position in range(start, start + quota)
    )
    assert lookup(plan_mix(docs, Recipe([1], budget=1.5)), "doc_id", "taken") == {
        n: expected[n] for n in sizes
    }
