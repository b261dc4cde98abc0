"""Tests for loading and maintaining the catalogue and downloading its scans."""

from pathlib import Path

import pytest

from labelmill.operators.catalogue import Catalogue, refresh_addresses
from labelmill.plans import acquire
from labelmill.plans.catalogue import IntegrityError, hand_over, register_scans, set_up
from labelmill.queries.catalogue import append_images
from labelmill.queries.catalogue_sql import DELIVERY_INVENTORY
from labelmill.schemas import WORDS
from labelmill.sources.stores import Folder
from tests.helpers import (
    Crash,
    assert_same_rows,
    crash_before_publishing,
    make_df,
    lookup,
    collect_rows,
    run_sql,
    stored_rows,
    drop_columns,
)


def test_set_up_creates_an_empty_word_table_and_refuses_to_overwrite(
    spark, tiny_tables, output
):
    source = Folder(spark, tiny_tables)
    set_up(source, output)
    words_df = Folder(spark, output.root).read("ocr_words")
    names = output.names()
    assert words_df.schema == WORDS and words_df.isEmpty()
    for job in (set_up, hand_over):
        with pytest.raises(FileExistsError):
            job(source, output)
    assert output.names() == names


def test_append_images_assigns_sequential_ids_and_urls_by_key(spark, tables):
    added = collect_rows(append_images(spark, tables))
    max_id = max(
        row["imgid"]
        for name in ("images", "rawlabels")
        for row in stored_rows(tables, name)
    )
    assert sorted(row["imgid"] - max_id for row in added) == list(
        range(1, len(added) + 1)
    )
    expected = [
        {
            "occid": entry["occid"],
            "originalurl": entry["originalurl"],
            "url": None,
            "rawstr": None,
        }
        for entry in run_sql(tables, DELIVERY_INVENTORY)
        for _ in range(entry["n_images"])
    ]
    assert_same_rows(drop_columns(added, "imgid"), expected)


def test_register_scans_recovers_from_partial_write_without_duplicates(spark, output):
    output.create_all(
        images=make_df(spark, "images", []), rawlabels=make_df(spark, "rawlabels", [])
    )
    delivery_df = make_df(spark, "source_images", [{"id_biodiversity_work": 7}] * 2)
    tables = output.table("images"), output.table("rawlabels")
    with crash_before_publishing("rawlabels"), pytest.raises(Crash):
        register_scans(delivery_df, *tables, "spring")
    assert lookup(register_scans(delivery_df, *tables, "spring"), "imgid", "occid") == {
        1: "7",
        2: "7",
    }

    tables[1].append(make_df(spark, "rawlabels", [{"imgid": 2}]))
    with pytest.raises(IntegrityError, match="imgid 2"):
        register_scans(delivery_df, *tables, "summer")


def test_url_refresh_joins_on_exact_key_and_can_set_null(spark):
    existing = [
        {"imgid": n, "occid": key, "originalurl": "old"}
        for n, key in enumerate(["7", "07", "8", None])
    ]
    updates = [(7, "b"), (7, "a"), (7, None), (8, None), (None, "c")]
    delivery_df = make_df(
        spark,
        "source_images",
        [{"id_biodiversity_work": k, "source_bkp": url} for k, url in updates],
    )
    refreshed_df = refresh_addresses(make_df(spark, "images", existing), delivery_df)
    assert lookup(refreshed_df, "occid", "originalurl") == {
        "7": "a",
        "07": "old",
        "8": None,
        None: "old",
    }
    assert (
        refresh_addresses(refreshed_df.drop("matched", "changed"), delivery_df)
        .filter("changed")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("use_web_copy", "urls"), [(False, [None, "a", None]), (True, ["b", "a", "a"])]
)
def test_candidates_filter_records_and_select_urls(spark, use_web_copy, urls):
    statuses = [None, "Unprocessed", "processed", "unprocessed"]
    url_pairs = [(None, "b"), ("a", None), ("a", "a"), ("a", "b")]
    records = [
        {"occid": str(n), "processingstatus": status}
        for n, status in enumerate(statuses)
    ]
    scans = [
        {"imgid": n, "occid": str(n), "originalurl": a, "url": b}
        for n, (a, b) in enumerate(url_pairs)
    ]
    tables = (
        make_df(spark, "occurrences", records),
        make_df(spark, "images", scans),
        make_df(spark, "rawlabels", scans),
    )
    assert lookup(Catalogue(*tables).candidates(use_web_copy), "occid", "url") == dict(
        zip("012", urls)
    )


def test_download_rejects_non_http_urls():
    with pytest.raises(ValueError, match="not a web address"):
        acquire.download(Path(__file__).as_uri())


def test_run_tesseract_requires_executable_and_pipes_image_to_stdin(
    tmp_path, monkeypatch
):
    monkeypatch.setenv("PATH", str(tmp_path))
    with pytest.raises(RuntimeError, match="not installed"):
        acquire.run_tesseract(b"pixels")
    # Stub executable that echoes its arguments and stdin.
    (tmp_path / "tesseract").write_text('#!/bin/sh\nread image; echo "$@" "$image"\n')
    (tmp_path / "tesseract").chmod(0o755)
    assert acquire.run_tesseract(b"pixels\n") == b"stdin stdout hocr pixels\n"
