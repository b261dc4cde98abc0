"""Tests for word labelling, text extents and line assembly, using a hand-built specimen label."""

import math
import random
import unicodedata
from collections import defaultdict

import pytest

from labelmill.operators import extent, features, label_reports, labels, lines
from labelmill.queries.features import approx_feature_quartiles
from labelmill.queries.features_sql import CLASSIFIER_ROWS
from labelmill.queries.inputs import read_catalogue_and_words
from labelmill.queries.labels import approx_label_vocabulary
from labelmill.queries.labels_sql import WORD_LABELS
from labelmill.schemas import FIELD_VERSIONS, LABEL_FIELDS, SCALED_COLUMNS
from tests.helpers import (
    assert_same_rows,
    make_catalogue,
    make_df,
    lookup,
    collect_rows,
    run_sql,
    stored_rows,
    make_word,
)

RECORD = {
    "occid": "d1",
    "family": "Rosaceae",
    "country": "MEXICO",
    "stateprovince": "Estado de Mexico",
    "recordnumber": "No. 12",
    "lifestage": "",
}
FIRST_BOXES = (20, 20, 500, 400, 30, 30, 400, 60, 30, 30, 100, 60)
WORDS = [
    make_word(1, "ROSACEAE", FIRST_BOXES),
    make_word(2, "Mexico", (*FIRST_BOXES[:8], 120, 32, 200, 58)),
    make_word(3, " 12 ", (30, 420, 500, 700, 40, 430, 300, 460, 40, 430, 90, 460)),
    make_word(4, "12", (5, *FIRST_BOXES[1:])),
    make_word(5, "é", FIRST_BOXES),
    make_word(6, "  ", FIRST_BOXES),
    make_word(7, "a", FIRST_BOXES),
    {"id": 8, "occid": "d1", "processed": 1},
    make_word(9, "R%", FIRST_BOXES),
]


@pytest.fixture
def words(spark):
    return make_df(spark, "ocr_words", WORDS)


@pytest.fixture
def records(spark):
    return make_df(spark, "occurrences", [RECORD])


def make_words_df(spark, *texts: str):
    return make_df(
        spark,
        "ocr_words",
        [make_word(word_id, text) for word_id, text in enumerate(texts)],
    )


def test_field_matches_use_byte_length_and_blank_words_match_any_value(words, records):
    matches = collect_rows(
        labels.field_matches(words, records, ["family", "lifestage"])
    )
    assert lookup(matches, "id", "in_family") == dict.fromkeys([2, 3, 4, 5, 9]) | {
        1: "Rosaceae",
        6: "Rosaceae",
    }
    assert [row["id"] for row in matches if row["in_lifestage"] == ""] == [6]


def test_label_requires_exactly_one_matching_field(words, records):
    expected = {1: "family", 2: None, 3: "recordnumber", 4: "recordnumber", 9: None}
    assert lookup(labels.weak_labels(words, records), "id", "label") == expected
    assert (
        lookup(
            labels.labels_from_matches(labels.field_matches(words, records)),
            "id",
            "label",
        )
        == expected
    )


def test_accent_insensitive_matching_adds_and_removes_labels(spark):
    field_values = {
        "recordedby": unicodedata.normalize("NFD", "Muñoz Weiß"),
        "country": "Perú",
        "county": "Peru Alto",
    }
    labels_df = labels.accent_insensitive_labels(
        make_words_df(spark, "MUÑOZ", "weiss", "Perú", "́́"),
        make_df(spark, "occurrences", [{"occid": "d1"} | field_values]),
    )
    assert [row[3:] for row in sorted(labels_df.collect())] == [
        ("recordedby", None),
        (None, None),
        (None, "country"),
        (None, None),
    ]


def test_field_versions_count_as_one_match_and_matches_do_not_span_versions(spark):
    record = {
        "occid": "d1",
        "habitat_wk_o": "Bosque",
        "habitat_bkp": "bosque seco",
        "life_stage_pda": "seco",
    }
    words_df = make_words_df(
        spark, "bosque", "seco", "quebos", "que bos", "quexbos", "queXbos"
    )
    records_df = make_df(spark, "occurrences", [record])
    labels_df = labels.weak_labels(words_df, records_df, FIELD_VERSIONS)
    matches_df = labels.field_matches(words_df, records_df, FIELD_VERSIONS)
    assert_same_rows(labels.labels_from_matches(matches_df, FIELD_VERSIONS), labels_df)
    assert lookup(labels_df, "id", "label") == {0: "habitat"} | dict.fromkeys(
        range(1, 6)
    )


def test_scan_with_no_matching_words_is_flagged_as_suspect(spark, records):
    unrelated_words = [
        make_word(100 + n, text, filename="other.jpg")
        for n, text in enumerate(["Asteraceae", "Guatemala", "12"])
    ]
    report_df = label_reports.scan_agreement(
        make_df(spark, "ocr_words", WORDS + unrelated_words), records, min_words=2
    )
    actual = sorted(row[1:] for row in report_df.collect())
    assert actual == [
        ("d1.jpg", 2, 4, 3, 0.75, False),
        ("other.jpg", 2, 4, 0, 0.0, True),
    ]


def test_scan_agreement_flags_mislinked_scans_but_not_correctly_linked_ones(
    spark, clean_tables
):
    catalogue, words_df = read_catalogue_and_words(spark, clean_tables)
    records_df = catalogue.candidate_values(LABEL_FIELDS)
    baseline_report = label_reports.scan_agreement(words_df, records_df).collect()
    keys = sorted({row.occid for row in baseline_report})
    random.Random(1).shuffle(keys)
    wrong_key_map = dict(zip(keys, keys[1:] + keys[:1]))
    mislinked_words = [
        row | {"occid": wrong_key_map.get(row["occid"])}
        for row in stored_rows(clean_tables, "ocr_words")
    ]
    mislinked_report = label_reports.scan_agreement(
        make_df(spark, "ocr_words", mislinked_words), records_df
    ).collect()
    assert sum(row.is_suspect for row in baseline_report) < 0.03 * len(baseline_report)
    assert sum(row.is_suspect for row in mislinked_report) > 0.9 * len(mislinked_report)


def test_text_extent_and_scaled_coordinates(spark, words):
    (bounds,) = extent.compute_text_extents(words).collect()
    assert tuple(bounds) == ("d1", 20, 20, 500, 700, 30, 30, 400, 460, 30, 30, 200, 460)
    (row,) = features.filter_usable_rows(
        features.word_features(words, make_catalogue(spark, [RECORD] * 2))
    ).collect()
    assert tuple(row)[:4] == (3, "d1", 2, "recordnumber")
    assert [row[name] for name in SCALED_COLUMNS] == [
        10 / 480,
        400 / 680,
        10 / 370,
        400 / 430,
        10 / 170,
        400 / 430,
    ]


def test_extent_rules_are_configurable(words):
    assert (
        extent.compute_text_extents(words, extent.ExtentRules(margin=4))
        .first()
        .min_area_x0
        == 5
    )
    assert extent.compute_text_extents(
        words, extent.ExtentRules(min_page=800)
    ).isEmpty()


def test_zero_width_extent_scales_to_null_and_is_filtered_out(spark):
    word_rows = [
        make_word(1, "Flora", (20, 20, 20, 400) * 3),
        make_word(2, "Rosaceae", (30, 30, 999, 400) * 3),
    ]
    scaled_df = features.word_features(
        make_df(spark, "ocr_words", word_rows), make_catalogue(spark, [RECORD])
    )
    assert lookup(scaled_df, "id", "scaled_word_x0") == {2: None}
    assert features.filter_usable_rows(scaled_df).isEmpty()


def test_train_test_split_depends_on_share_and_seed_but_not_partitioning(spark):
    df = spark.range(5000)
    split_df = features.assign_train_test_split(df, share=0.1, seed=7)
    assert_same_rows(
        features.assign_train_test_split(df.repartition(3), share=0.1, seed=7), split_df
    )
    assert 400 < split_df.filter("is_train").count() < 600
    assert (
        split_df.filter("is_train")
        .join(features.assign_train_test_split(df, 0.1).filter("is_train"), "id")
        .count()
        < 100
    )


def test_assemble_lines_orders_words_left_to_right_and_deduplicates(spark):
    word_rows = [
        make_word(1, "Soto ", word_x0=90.0),
        make_word(2, "Ana", word_x0=10.0),
        make_word(3, "Anna", word_id="w2"),
        make_word(4, "y", word_x0=None),
        make_word(0, " "),
    ]
    (line,) = lines.assemble_lines(make_df(spark, "ocr_words", word_rows)).collect()
    assert (line.line_text, line.n_words, line.first_id) == ("Ana Soto y", 3, 1)


def test_approx_vocabulary_counts_are_within_tolerance(spark, tables):
    count_exprs = """count(*) AS n_rows, count(DISTINCT lower(trim(text, ' '))) AS n_tokens,
                count(DISTINCT occid) AS n_records"""
    exact = run_sql(
        tables, f"SELECT label, {count_exprs} FROM ({WORD_LABELS}) GROUP BY label"
    )
    estimated = collect_rows(approx_label_vocabulary(spark, tables))
    assert lookup(estimated, "label", "n_rows") == lookup(exact, "label", "n_rows")
    for name in ("n_tokens", "n_records"):
        assert lookup(estimated, "label", name) == pytest.approx(
            lookup(exact, "label", name), rel=0.02
        )


def test_approx_quartiles_are_within_tolerance(spark, clean_tables):
    values = defaultdict(list)
    for row in run_sql(clean_tables, CLASSIFIER_ROWS):
        for name in SCALED_COLUMNS:
            values[row["label"], name].append(row[name])
    for row in collect_rows(approx_feature_quartiles(spark, clean_tables)):
        sorted_values = sorted(values.pop((row["label"], row["feature"])))
        n = row["n"]
        assert (n, row["min"], row["max"]) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert (
                row[name]
                in sorted_values[
                    max(math.floor((quantile - 0.01) * n) - 1, 0) : math.ceil(
                        (quantile + 0.01) * n
                    )
                    + 1
                ]
            )
    assert not values
