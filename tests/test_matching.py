"""Matching OCR strings to collectors. The names and their misreadings are made up for the tests."""

import functools
import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelmill.functions import similarity
from labelmill.functions.letter_index import LetterIndex
from labelmill.functions.text import strip_noise
from labelmill.operators import matching, minhash, name_blocks
from labelmill.operators.matching import NameMatcher
from labelmill.operators.name_prefixes import THRESHOLDS, PrefixIndex
from labelmill.plans.collectors import fill_in_collectors
from labelmill.queries import names
from labelmill.session import create_local_df
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_df,
    lookup,
    select_columns,
    collect_rows,
    stored_rows,
    write_tables,
)

COLLECTORS = [
    "H. García",
    "J. Rzedowski",
    "R. Torres C.",
    "A. Campos V.",
    "E. Martínez S.",
    "H. Garcia",
    "H. Garcia",
]


def make_catalogue_entries(collectors) -> list[dict]:
    return [
        {"id": collector_id, "recordedby": name}
        for collector_id, name in enumerate(collectors)
    ]


def make_name_queries_df(spark, *texts):
    return make_df(
        spark,
        "name_queries",
        [{"occid": "d1", "array_to_string": text} for text in texts],
    )


@functools.cache
def ranked(folder: str, text: str | None) -> list[dict]:
    return brute_force.ranked_matches(text, choices(folder))


@functools.cache
def choices(folder: str) -> list[dict]:
    return brute_force.build_choices(stored_rows(folder, "name_catalogue"))


def expected_matches(folder: str) -> list[dict]:
    no_match = [dict.fromkeys(matching.MATCH_COLUMNS)]
    return [
        row
        | {"clean_text": brute_force.clean_text(text)}
        | (ranked(folder, text) or no_match)[0]
        for row in stored_rows(folder, "name_queries")
        for text in [row["array_to_string"]]
    ]


_TEXTS = st.text("ab cñ𝔩", min_size=1, max_size=70)


@settings(max_examples=200, deadline=None, database=None)
@given(
    _TEXTS,
    st.lists(_TEXTS, min_size=1, max_size=8),
    st.sampled_from(similarity.SCORERS),
    st.integers(1, 100),
)
def test_pruned_search_matches_brute_force(text, block, scorer, cutoff):
    scores = [
        (index, brute_force.score(scorer, text, name))
        for index, name in enumerate(block)
    ]
    expected = sorted(
        (pair for pair in scores if pair[1] >= cutoff), key=lambda pair: -pair[1]
    )[:3]
    assert (
        similarity.BitParallelNameBlock(block).best(text, scorer, cutoff, top=3)
        == expected
    )


def test_scores_round_half_to_even_and_cutoff_is_inclusive():
    assert similarity.ratio_score("abcdefgh", "aijklmno") == 12
    assert similarity.ratio_score("abcdefgh", "abclmnop") == 38
    block = similarity.BitParallelNameBlock(["r  torres c", "a  campos v"])
    assert block.best("h  garcia", "ratio", 40, top=2) == [(0, 40)]
    assert block.best("h  garcia", "subsequence", 40, top=2) == [(0, 40), (1, 40)]


def test_strip_noise_removes_only_noise_symbols(spark):
    assert (
        make_name_queries_df(spark, "A®©_=~}¥-<>§|*¢+)(B{")
        .select(strip_noise("array_to_string"))
        .first()[0]
        == "A(B{"
    )


@pytest.mark.parametrize(
    ("scorer", "scores"), [("ratio", [89, 96, 74, 69]), ("edit", [89, 92, 64, 46])]
)
def test_names_with_ocr_errors_match_correct_collector(spark, scorer, scores):
    texts = [
        "H. Garc¢ia",
        "J Rzedowsk|i",
        "©T0rres C.)",
        "Martinez E. S.",
        "zzzz",
        "###",
        "",
        None,
    ]
    matcher = NameMatcher(
        make_df(spark, "name_catalogue", make_catalogue_entries(COLLECTORS)), scorer
    )
    matches = collect_rows(matcher.match(make_name_queries_df(spark, *texts)))
    assert lookup(matches, "array_to_string", "collector_id") == dict(
        zip(texts, [0, 1, 2, 4] + [None] * 4)
    )
    assert lookup(matches, "array_to_string", "score") == dict(
        zip(texts, scores + [None] * 4)
    )


@pytest.mark.parametrize("names_per_block", [100, 1])
def test_ties_are_broken_by_smallest_id_then_name(spark, monkeypatch, names_per_block):
    monkeypatch.setattr(matching, "MAX_BROADCAST_NAMES", names_per_block)
    monkeypatch.setattr(name_blocks, "NAMES_PER_BLOCK", names_per_block)
    tied_entries = [
        (None, "ANA SOTO"),
        (7, "ana soto"),
        (7, "Ana Soto"),
        (8, "Ana-Soto"),
        (1, None),
        (2, ""),
    ]
    matcher = NameMatcher(
        make_df(
            spark,
            "name_catalogue",
            [{"id": n, "recordedby": name} for n, name in tied_entries],
        )
    )
    shortlist_df = matcher.shortlist(make_name_queries_df(spark, "Ana Soto"), top=5)
    assert lookup(shortlist_df, "rank", "recordedby") == {
        1: "Ana Soto",
        2: "ana soto",
        3: "Ana-Soto",
        4: "ANA SOTO",
    }


@pytest.mark.parametrize("scorer", similarity.SCORERS)
def test_matches_are_unchanged_when_catalogue_exceeds_broadcast_limit(
    spark, monkeypatch, as_if_large, scorer
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_NAMES", 10)
    monkeypatch.setattr(name_blocks, "NAMES_PER_BLOCK", 3)
    monkeypatch.setattr(matching, "SPELLINGS_PER_BLOCK", 10)
    rng = random.Random(1)
    catalogue, texts = (
        ["".join(rng.choices("abcdeñ ", k=rng.randint(1, 30))) for _ in range(80)]
        for _ in range(2)
    )
    texts += [texts[0]] * 50 + [None] * 30
    # Each of these strings is equidistant from two names that fall into different blocks.
    texts += [f"{name}x" for name in catalogue[:20]]
    catalogue += [
        f"{name}{suffix}" for name in catalogue[:20] for suffix in ("xa", "xb")
    ]
    del catalogue[:20]
    matcher = NameMatcher(
        make_df(spark, "name_catalogue", make_catalogue_entries(catalogue)), scorer, 50
    )
    match_choices = brute_force.build_choices(make_catalogue_entries(catalogue))
    expected = [
        {"array_to_string": text}
        | brute_force.best_match(text, match_choices, scorer, 50)
        for text in texts
    ]
    assert_same_rows(
        matcher.match(make_name_queries_df(spark, *texts)).drop("occid", "clean_text"),
        expected,
    )
    shortlist_rows = collect_rows(
        matcher.shortlist(make_name_queries_df(spark, *texts))
    )
    monkeypatch.undo()
    single_block_matcher = NameMatcher(
        make_df(spark, "name_catalogue", make_catalogue_entries(catalogue)), scorer, 50
    )
    assert_same_rows(
        shortlist_rows,
        single_block_matcher.shortlist(make_name_queries_df(spark, *texts)),
    )


def test_match_collectors_matches_brute_force(spark, tables):
    assert_same_rows(names.match_collectors(spark, tables), expected_matches(tables))


@pytest.mark.parametrize(
    ("query", "scorer"),
    [
        (names.match_by_edit_distance, "edit"),
        (names.match_by_common_subsequence, "subsequence"),
    ],
)
def test_edit_and_subsequence_scorers_match_brute_force(
    spark, tiny_tables, query, scorer
):
    expected = [
        row
        | brute_force.best_match(row["array_to_string"], choices(tiny_tables), scorer)
        for row in stored_rows(tiny_tables, "name_queries")
    ]
    assert_same_rows(query(spark, tiny_tables), expected)


def test_shortlist_returns_top_three_matches(spark, tables):
    counts = Counter(
        row["array_to_string"] for row in stored_rows(tables, "name_queries")
    )
    expected = [
        {"array_to_string": text, "rank": rank} | match | {"n_rows": count}
        for text, count in counts.items()
        for rank, match in enumerate(ranked(tables, text)[:3], start=1)
    ]
    assert_same_rows(names.match_shortlist(spark, tables), expected)


def test_approximate_matches_have_exact_scores_and_high_recall(spark, tables):
    matches = collect_rows(names.approx_collector_matches(spark, tables))
    texts = [row["array_to_string"] for row in stored_rows(tables, "name_queries")]
    assert lookup(matches, "array_to_string", "n_rows") == Counter(
        text for text in texts if text is not None
    )
    n_high_scoring = n_missed = 0
    for row in matches:
        candidates = ranked(tables, row["array_to_string"])
        assert (
            row["score"] is None
            or select_columns([row], *matching.MATCH_COLUMNS)[0] in candidates
        )
        if candidates and candidates[0]["score"] >= 80:
            n_high_scoring = n_high_scoring + 1
            n_missed = n_missed + (row["score"] != candidates[0]["score"])
    assert n_high_scoring > 100 and n_missed <= math.ceil(0.05 * n_high_scoring)


def test_skewed_signatures_are_salted_without_losing_candidates(spark, as_if_large):
    similar_entries = make_catalogue_entries(
        f"{initial}. Hernández Rodríguez" for initial in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    )
    texts = ["Hernández Rodríguez", "F. Hernandez Rodríguez", "zzzz"]
    matches_df = minhash.approximate_matches(
        make_name_queries_df(spark, *texts),
        make_df(spark, "name_catalogue", similar_entries),
    )
    match_choices = brute_force.build_choices(similar_entries)
    assert_same_rows(
        matches_df,
        [
            {"array_to_string": t, "n_rows": 1}
            | brute_force.best_match(t, match_choices)
            for t in texts
        ],
    )


@pytest.fixture(scope="module")
def large_catalogue(spark, tiny_tables):
    """Return 30,000 names built from catalogue tokens, 300 queries with simulated OCR errors, and their best matches."""
    rng = random.Random(2)
    known_names = [
        brute_force.normalise_text(row["recordedby"])
        for row in stored_rows(tiny_tables, "name_catalogue")
    ]
    tokens = [
        token
        for name in known_names
        if name
        for token in name.split()
        if token.isalpha()
    ]
    collectors = sorted(
        {" ".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(32_000)}
    )[-30_000:]
    texts = {
        "".join(c if rng.random() > 0.06 else rng.choice("aeilnr") for c in name)
        for name in collectors[::100]
    }
    full_block = similarity.BitParallelNameBlock(collectors)
    best_matches = {text: full_block.best(text, "ratio", 1, 1)[0] for text in texts}
    return (
        make_df(spark, "name_catalogue", make_catalogue_entries(collectors)),
        make_name_queries_df(spark, *texts),
        best_matches,
    )


def test_minhash_has_high_recall_with_few_candidate_pairs_on_large_catalogue(
    large_catalogue,
):
    catalogue_df, queries_df, best_matches = large_catalogue
    actual_scores = lookup(
        minhash.approximate_matches(queries_df, catalogue_df),
        "array_to_string",
        "score",
    )
    miss_flags = [
        actual_scores[text] != score
        for text, (_, score) in best_matches.items()
        if score >= 80
    ]
    assert len(miss_flags) > 250 and sum(miss_flags) <= 0.05 * len(miss_flags)
    pairs_df = minhash.candidate_pairs(
        queries_df.selectExpr("array_to_string AS spelling"),
        matching.build_match_choices(catalogue_df),
    )
    assert pairs_df.count() < 0.025 * len(best_matches) * catalogue_df.count()


def test_high_scoring_queries_prune_most_blocks_of_large_catalogue(
    large_catalogue, monkeypatch
):
    monkeypatch.setattr(name_blocks, "NAMES_PER_BLOCK", 100)
    catalogue_df, queries_df, best_matches = large_catalogue
    matcher = NameMatcher(catalogue_df)
    assert {
        row.array_to_string: (row.collector_id, row.score)
        for row in matcher.match(queries_df).collect()
    } == best_matches
    high_scoring_df = queries_df.filter(
        queries_df.array_to_string.isin(
            [text for text, (_, score) in best_matches.items() if score >= 90]
        )
    )
    candidate_blocks_df = matcher._choices.visits(
        high_scoring_df.selectExpr("array_to_string AS spelling"),
        "ratio",
        matching.DEFAULT_CUTOFF,
        1,
    )
    assert (
        candidate_blocks_df.count()
        < 0.15 * high_scoring_df.count() * matcher._choices.n_blocks
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abcñ", min_size=1, max_size=12), min_size=2),
    st.integers(1, 90),
    st.integers(1, 3),
)
def test_letter_index_matches_brute_force(texts, cutoff, top):
    text, known_names = texts[0], texts[1:] * 7
    for scorer, score_fn in similarity.SCORE_FUNCTIONS.items():
        ranking = sorted(
            (-score_fn(text, name), index) for index, name in enumerate(known_names)
        )
        expected = [
            (index, -neg_score)
            for neg_score, index in ranking[:top]
            if -neg_score >= cutoff
        ]
        assert (
            LetterIndex(known_names, small_block=0).best(text, scorer, cutoff, top)
            == expected
        )


def test_prefix_index_returns_all_pairs_at_or_above_threshold(spark):
    rng = random.Random(8)

    def add_ocr_noise(text: str) -> str:
        return "".join(
            rng.choices([letter, "", letter + rng.choice("añ🌵")], [30, 1, 1])[0]
            for letter in text
        )

    base_names = [
        "".join(rng.choices("abcdeñ 🌵", k=rng.randint(1, 45))) for _ in range(25)
    ]
    known_names, texts = (
        {add_ocr_noise(base_name) for base_name in base_names for _ in range(8)} - {""}
        for _ in range(2)
    )
    scores = {
        (text, name): similarity.subsequence_score(text, name)
        for text in texts
        for name in known_names
    }
    index = PrefixIndex(create_local_df(spark, zip(known_names), "name string"))
    for threshold in THRESHOLDS:
        spellings_df = create_local_df(spark, zip(texts), "spelling string")
        candidate_pairs = set(
            map(tuple, index.candidates(spellings_df, threshold).collect())
        )
        assert {
            pair for pair, score in scores.items() if score >= threshold
        } <= candidate_pairs
        assert sum(scores[pair] < 70 for pair in candidate_pairs) < 0.01 * len(scores)


def test_matcher_is_exact_and_scores_few_pairs_on_large_catalogue(
    spark, clean_tables, large_catalogue
):
    catalogue_df = large_catalogue[0]
    raw_texts = (
        row["array_to_string"] for row in stored_rows(clean_tables, "name_queries")
    )
    texts = {
        brute_force.normalise_text(brute_force.clean_text(text)) for text in raw_texts
    }
    full_block = similarity.BitParallelNameBlock(
        [row.recordedby for row in sorted(catalogue_df.collect())]
    )
    matcher = NameMatcher(catalogue_df)
    matches = matcher.match(make_name_queries_df(spark, *texts)).collect()
    actual = {
        row.array_to_string: (row.collector_id, row.score)
        for row in matches
        if row.score
    }
    assert actual == {
        text: best
        for text in texts
        for best in full_block.best(text, "ratio", matching.DEFAULT_CUTOFF, 1)
    }
    assert 0 < matcher.pairs_scored.value < 0.1 * len(texts) * 30_000


def test_precision_and_recall_at_each_cutoff(spark, tables):
    ground_truth = defaultdict(set)
    for record in stored_rows(tables, "occurrences"):
        if record["occid"] is not None and (
            name := brute_force.normalise_text(record["recordedby"])
        ):
            ground_truth[record["occid"]].add(name)
    evaluated_rows = [
        row for row in expected_matches(tables) if row["occid"] in ground_truth
    ]
    expected = []
    for cutoff in range(40, 101, 10):
        matched_rows = [row for row in evaluated_rows if (row["score"] or 0) >= cutoff]
        n_correct = sum(
            brute_force.normalise_text(row["recordedby"]) in ground_truth[row["occid"]]
            for row in matched_rows
        )
        counts = {
            "cutoff": cutoff,
            "n_checked": len(evaluated_rows),
            "n_matched": len(matched_rows),
            "n_right": n_correct,
        }
        expected.append(
            counts
            | {
                "precision": n_correct / len(matched_rows),
                "recall": n_correct / len(evaluated_rows),
            }
        )
    assert_same_rows(names.match_cutoff_report(spark, tables), expected)


def test_missing_collectors_are_filled_with_best_match(spark, tables):
    matched_rows = [
        row
        for row in expected_matches(tables)
        if row["score"] and row["occid"] is not None
    ]
    best_match_by_occid = {}
    for row in sorted(matched_rows, key=brute_force.best_first):
        best_match_by_occid.setdefault(row["occid"], row)
    expected = [
        record
        | {"collector_id": None, "score": None}
        | (
            {}
            if (record["recordedby"] or "").strip(" ")
            else best_match_by_occid.get(record["occid"], {})
        )
        for record in stored_rows(tables, "occurrences")
    ]
    columns = ("occid", "catalognumber", "recordedby", "collector_id", "score")
    assert_same_rows(
        names.fill_missing_collectors(spark, tables), select_columns(expected, *columns)
    )


def test_fill_in_collectors_preserves_other_columns_respects_cutoff_and_is_idempotent(
    spark, output
):
    records = [
        {"occid": "d1", "recordedby": name, "family": "Rosaceae"}
        for name in ("  ", "Typed")
    ]
    output.create("occurrences", make_df(spark, "occurrences", records))
    catalogue_df = make_df(spark, "name_catalogue", make_catalogue_entries(COLLECTORS))
    for cutoff, name, score in [
        (97, "  ", None),
        (96, "J. Rzedowski", 96),
        (96, "J. Rzedowski", None),
    ]:
        updated_df = fill_in_collectors(
            output.table("occurrences"),
            make_name_queries_df(spark, "J Rzedowski"),
            catalogue_df,
            cutoff,
        )
        assert lookup(updated_df, "recordedby", "score") == {name: score, "Typed": None}
    expected = [records[0] | {"recordedby": "J. Rzedowski"}, records[1]]
    assert_same_rows(
        output.read("occurrences"), make_df(spark, "occurrences", expected)
    )


def test_empty_catalogue_returns_no_matches(spark, tmp_path):
    folder = write_tables(tmp_path, name_queries=[{"array_to_string": "Ana Soto"}])
    for query in (names.match_collectors, names.approx_collector_matches):
        assert lookup(query(spark, folder), "array_to_string", "score") == {
            "Ana Soto": None
        }
