"""Rules and the n-gram model for URLs. All addresses and their labels are made up for the tests."""

import math
import random

import pytest

from labelmill.llm import url_filter
from labelmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    drop_blocked_urls,
    classify_urls,
    train_url_model,
)
from labelmill.session import create_local_df
from tests.helpers import assert_same_rows, lookup
from tests.llm.helpers import executed_plan, with_clashing_columns

PAGES = "page_id bigint, url string"
LABELLED = "url string, blocked boolean"
BLOCK_ALL_MODEL = UrlModel((0.0,), 5.0)
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "a.org", "/"),
    UrlRule(BLOCK, "org", "/b/"),
]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/Ä?x=/#": (
            "www.example.com",
            "/en/Ä",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://myexample.com/en/1#top": ("myexample.com", "/en/1", "com/", ALLOW),
        "http://example.com?to=http://b.com/": ("example.com", "", None, BLOCK),
        "://É.telecom/\n": ("É.telecom", "/\n", None, BLOCK),
        "ftp://a.org/b/": ("a.org", "/b/", "org/b/", BLOCK),
        "example.com/en/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    classified_df = classify_urls(
        create_local_df(spark, enumerate(cases), PAGES), RULES, BLOCK_ALL_MODEL
    )
    assert [tuple(row[1:5]) for row in sorted(classified_df.collect())] == list(
        cases.values()
    )


def test_model_classifies_held_out_urls_without_python_udf_or_shuffle(spark):
    rng = random.Random(3)

    def make_url(blocked: bool) -> str:
        noise = "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=5))
        word = rng.choice(
            ["casino", "pills", "jackpot"]
            if blocked
            else ["museum", "garden", "school"]
        )
        return rng.choice(
            [
                f"https://{noise}{word}.example/{rng.randrange(999)}",
                f"http://{noise}.example/{word}",
            ]
        )

    model = train_url_model(
        create_local_df(
            spark, [(make_url(n % 2 == 0), n % 2 == 0) for n in range(200)], LABELLED
        )
    )
    held_out_df = create_local_df(
        spark, [(n, make_url(n % 2 == 0)) for n in range(300)], PAGES
    )
    classified_df = classify_urls(
        held_out_df.union(spark.range(0).selectExpr("id", "''")), [], model
    )
    verdicts = lookup(classified_df, "page_id", "verdict")
    assert sum(verdicts[n] == (ALLOW if n % 2 else BLOCK) for n in range(300)) >= 294
    assert not any(
        node in executed_plan(classified_df) for node in ("Python", "Arrow", "Exchange")
    )


@pytest.mark.parametrize(
    ("labelled", "verdict"),
    [
        ([], ALLOW),
        ([("http://a", True), (None, False), ("http://b", None)], BLOCK),
        ([("http://a", False)] * 2, ALLOW),
    ],
)
def test_handles_empty_or_single_class_training_data(spark, labelled, verdict):
    model = train_url_model(create_local_df(spark, labelled, LABELLED))
    assert (
        classify_urls(create_local_df(spark, [(1, "http://c/d")], PAGES), [], model)
        .first()
        .verdict
        == verdict
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "http://a.com/"),
        (1, "http://a.com/" + "é" * 200_000),
        (2, None),
        (2, None),
    ]
    classified_df = classify_urls(
        with_clashing_columns(create_local_df(spark, rows, PAGES)),
        RULES,
        UrlModel((-1.0,), 0.0),
    )
    assert [
        (row.page_id, len(row.path), row.rule) for row in classified_df.collect()
    ] == [
        (None, 1, "com/"),
        (1, 200_001, "com/"),
        (2, 0, None),
        (2, 0, None),
    ]


def test_drops_only_blocked_pages(spark):
    rows = [
        (None, "http://a.com/"),
        (1, "http://a.com/en/1"),
        (2, None),
        (3, "http://b.com/x"),
        (3, "http://b.com/x"),
    ]
    pages = with_clashing_columns(create_local_df(spark, rows, PAGES))
    allowed_df = drop_blocked_urls(
        pages,
        [UrlRule.named(ALLOW, "com"), UrlRule.named(BLOCK, "A.com/en/")],
        BLOCK_ALL_MODEL,
    )
    assert allowed_df.columns == pages.columns and [
        row.page_id for row in allowed_df.collect()
    ] == [None, 3, 3]


def test_handles_empty_input(spark):
    assert classify_urls(
        create_local_df(spark, [], PAGES), RULES, BLOCK_ALL_MODEL
    ).isEmpty()


def test_score_matches_sigmoid_of_summed_ngram_weights(spark):
    rng = random.Random(5)
    model = UrlModel(tuple(rng.uniform(-0.3, 0.3) for _ in range(64)), 0.2)
    parts = {"host": "^a.éxample.org$", "path": "^/$"}
    ngrams = [
        (name, list(part[start : start + size]))
        for name, part in parts.items()
        for size in (3, 4, 5)
        for start in range(max(len(part) - size + 1, 1))
    ]
    hashes_df = create_local_df(
        spark, ngrams, "name string, gram array<string>"
    ).selectExpr("hash(xxhash64(name, gram))")
    logit = model.bias + sum(
        model.weights[value % 64] for (value,) in hashes_df.collect()
    )
    classified_df = classify_urls(
        create_local_df(spark, [(1, "http://A.éxample.org/?q")], PAGES), [], model
    )
    assert classified_df.first().block_score == pytest.approx(
        1 / (1 + math.exp(-logit))
    )


def test_large_rule_table_matches_equivalent_rule_list(spark, as_if_large):
    rng = random.Random(6)
    hosts = [
        "example.com",
        "www.example.com",
        "a.org",
        "x.a.org",
        "org",
        "",
        "s7.example",
        "m.s12.example",
        "hot.net",
    ]
    paths = ["", "/", "/en/", "/en/1", "/b/", "/b", "/u/77/x", "/u/7"]
    pages = create_local_df(
        spark,
        [(n, f"http://{rng.choice(hosts)}{rng.choice(paths)}") for n in range(400)],
        PAGES,
    )
    generated_rules_df = spark.range(100_000).selectExpr(
        "if(id % 2 = 0, 'S' || id || '.example', 'hot.net/u/' || id)", "'block'"
    )
    rule_rows = [(rule.name, rule.verdict) for rule in RULES * 2] + [
        (None, BLOCK),
        ("org", "perhaps"),
        ("org", None),
    ]
    rules_df = create_local_df(spark, rule_rows, "rule string, verdict string").union(
        generated_rules_df
    )
    rule_list = [
        *RULES,
        *(
            UrlRule.named(BLOCK, name)
            for name in ("s12.example", "hot.net/u/7", "hot.net/u/77")
        ),
    ]
    classified_df = classify_urls(pages, rules_df, UrlModel((0.0,), -5.0))
    assert_same_rows(
        classified_df, classify_urls(pages, rule_list, UrlModel((0.0,), -5.0))
    )
    assert not any(
        node in executed_plan(classified_df)
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_cross_validation_measures_accuracy_on_held_out_hosts(spark):
    rng = random.Random(7)
    sites = [
        ("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=9)), n % 2 == 0)
        for n in range(60)
    ]

    def compute_accuracy(blocked_suffix: str) -> float:
        rows = [
            (f"http://{site}{blocked_suffix * blocked}.example/{n}", blocked)
            for site, blocked in sites
            for n in range(3)
        ]
        return url_filter.cross_validate_by_host(
            create_local_df(spark, rows, LABELLED), folds=2
        )

    assert compute_accuracy("") < 0.7 and compute_accuracy("casino") > 0.95
