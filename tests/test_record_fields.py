"""Tests for filling blank fields from their versions and finding collectors with no unique catalogue entry."""

import pytest

from labelmill.cli import main
from labelmill.operators.collectors import find_catalogue_gaps
from labelmill.operators.versions import fill_from_versions
from tests.helpers import assert_same_rows, make_df, lookup

RECORDS = [
    {
        "occid": "first",
        "family": " ",
        "family_wk": "",
        "family_wk_o": " Rosaceae",
        "family_pda": "ROSACEAE ",
    },
    {
        "occid": "typed",
        "family": "Poaceae",
        "family_wk": "Fabaceae",
        "family_bkp": "Rosaceae",
    },
    {"occid": "blank", "family": "  ", "family_wk": " "},
    {"occid": "tab", "family": "\t", "family_wk": "Rosaceae"},
    {
        "occid": "accents",
        "recordedby_bkp": "Núñez",
        "recorded_by_pda": "Nunez",
        "life_stage_pda": "adult",
    },
]


def test_fills_blank_fields_from_first_non_blank_version_and_counts_conflicts(spark):
    filled_df = fill_from_versions(make_df(spark, "occurrences", RECORDS))
    assert sorted(
        map(
            tuple,
            filled_df.select(
                "occid", "family", "recordedby", "n_filled", "n_disputed"
            ).collect(),
        )
    ) == [
        ("accents", None, "Núñez", 2, 1),
        ("blank", "  ", None, 0, 0),
        ("first", " Rosaceae", None, 1, 0),
        ("tab", "\t", None, 0, 0),
        ("typed", "Poaceae", None, 0, 1),
    ]
    refilled_df = fill_from_versions(spark.createDataFrame(filled_df.toArrow()))
    assert_same_rows(refilled_df.drop("n_filled"), filled_df.drop("n_filled"))
    assert set(lookup(refilled_df, "occid", "n_filled").values()) == {0}


def test_fill_fields_updates_in_place_using_given_version_order(spark, output):
    output.create("occurrences", make_df(spark, "occurrences", RECORDS[-1:]))
    main(["fill-fields", output.root, "--order", "pda", "bkp"])
    expected_df = make_df(
        spark,
        "occurrences",
        [RECORDS[-1] | {"recordedby": "Nunez", "lifestage": "adult"}],
    )
    assert_same_rows(output.read("occurrences"), expected_df)
    with pytest.raises(ValueError, match="order"):
        fill_from_versions(expected_df, ["newest"])


def test_catalogue_gaps_are_names_without_unique_entry(spark):
    catalogue_names = [
        "Ana Soto",
        "Ana Soto",
        "ANA SOTO",
        "L. Paz",
        "L. Paz",
        None,
        "-",
    ]
    record_collectors = [
        ("1", "ana soto"),
        ("2", "l. paz"),
        ("2", "l. paz"),
        ("2", "L, Paz"),
        (None, "Aña Soto"),
        ("3", "?"),
    ]
    gaps_df = find_catalogue_gaps(
        make_df(
            spark,
            "occurrences",
            [{"occid": key, "recordedby": name} for key, name in record_collectors],
        ),
        make_df(
            spark, "name_catalogue", [{"recordedby": name} for name in catalogue_names]
        ),
    )
    assert sorted(map(tuple, gaps_df.collect())) == [
        ("aña soto", "absent", 0, 0, "Aña Soto"),
        ("l  paz", "repeated", 2, 1, "L, Paz"),
    ]
