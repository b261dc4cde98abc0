"""Tests for rescans and deliveries that replace or upsert existing rows by key."""

from collections import Counter, defaultdict

import pytest

from labelmill.cli import main
from labelmill.queries.scans import replace_rescanned_words
from labelmill.schemas import STATUS_MARKER, STATUS_WORD, WORDS
from labelmill.sources.layouts import Partitioned
from labelmill.sources.stores import Folder
from tests import brute_force
from tests.helpers import (
    Crash,
    assert_same_rows,
    crash_after_publishing,
    make_df,
    make_hocr_document,
    lookup,
    select_columns,
    make_png,
    stored_rows,
    make_word,
    write_tables,
)


def rescanned_words(folder: str) -> list[dict]:
    words_by_scan, rows = defaultdict(list), []
    for row in stored_rows(folder, "ocr_words"):
        is_scan_word = row["processed"] == STATUS_WORD and None not in (
            row["occid"],
            row["filename"],
        )
        (words_by_scan[row["occid"], row["filename"]] if is_scan_word else rows).append(
            row | {"old_id": row["id"]}
        )
    paths = {scan: f"hocr/{scan[1].split('.')[0]}.hocr" for scan in words_by_scan}
    documents = brute_force.load_documents(folder)
    sizes = brute_force.image_sizes(folder)
    scans_per_path = Counter(paths.values())
    for scan, old_words in words_by_scan.items():
        document = documents.get(paths[scan], "")
        if (
            scans_per_path[paths[scan]] > 1
            or brute_force.verdict(document)["status"] != "ok"
        ):
            rows += old_words
            continue
        non_null = {
            name: [row[name] for row in old_words if row[name] is not None]
            for name in ("catalognumber", "x", "y")
        }
        x, y = sizes.get(scan[1]) or (
            max(non_null[axis], default=None) for axis in "xy"
        )
        overrides = {
            "old_id": None,
            "catalognumber": min(non_null["catalognumber"], default=None),
            "x": x,
            "y": y,
        }
        rows += [
            old_words[0] | word | overrides
            for word in brute_force.parse_words(document)
        ]
    return select_columns(rows, "old_id", *WORDS.names[1:])


def test_rescans_replace_existing_words(spark, tables):
    expected = rescanned_words(tables)
    assert any(row["old_id"] is None for row in expected)
    assert_same_rows(replace_rescanned_words(spark, tables), expected)


def test_replace_rescanned_words_handles_empty_input(spark, empty_tables):
    assert replace_rescanned_words(spark, empty_tables).isEmpty()


def test_replace_rescans_resumes_after_crash_and_rewrites_one_partition(
    spark, tmp_path, output
):
    scans = [
        ("a", "a.jpg"),
        ("a", "a.jpg"),
        ("a", "a2.jpg"),
        ("b", "b.jpg"),
        ("c", "both.jpg"),
        ("d", "both.png"),
    ]
    existing = [
        make_word(n, "old", occid=key, filename=name)
        for n, (key, name) in enumerate(scans)
    ]
    existing.append(
        {"id": 9, "occid": "a", "filename": "a.jpg", "processed": STATUS_MARKER}
    )
    layout = Partitioned(key="occid", bounds=("a", "b"))
    files_before = set(
        output.create(
            "ocr_words", make_df(spark, "ocr_words", existing), layout
        ).inputFiles()
    )
    documents = {
        "a": make_hocr_document("new"),
        "b": "",
        "both": make_hocr_document("whose"),
        "stranger": make_hocr_document("no"),
    }
    folder = write_tables(
        tmp_path / "scans",
        hocr_files=[
            {"path": f"hocr/{stem}.hocr", "hocr": document}
            for stem, document in documents.items()
        ],
        image_files=[{"path": "images/a.jpg", "content": make_png(30, 20)}],
    )
    command = ["replace-rescans", folder, output.root, f"{tmp_path}/reports", "june"]
    with crash_after_publishing("/june.part-"), pytest.raises(Crash):
        main(command)
    main(command)

    words_df = output.read("ocr_words")
    assert lookup(words_df, "id", "x") == {
        2: 1000,
        3: 1000,
        4: 1000,
        5: 1000,
        9: None,
        10: 30,
    }
    assert (
        len(files_before) == 3 and len(files_before - set(words_df.inputFiles())) == 1
    )
    unused = lookup(
        Folder(spark, f"{tmp_path}/reports/june").read("unused_files"), "path", "reason"
    )
    assert unused == {
        "hocr/b.hocr": "no_words",
        "hocr/both.hocr": "shared_by_several_scans",
    }


def test_merge_delivery_is_idempotent_and_quarantines_conflicts_and_null_keys(
    spark, tmp_path, output
):
    existing = [
        {"occid": key, "family_wk": "Old", "family": "Typed"}
        for key in ("1", "1", "2", None)
    ]
    output.create("occurrences", make_df(spark, "occurrences", existing))
    incoming = [
        (1, None),
        (1, None),
        (2, "This"),
        (2, "this"),
        (3, "New"),
        (None, "Lost"),
    ]
    rows = [
        {"id_biodiversity_work": key, "family_wk": family} for key, family in incoming
    ]
    folder = write_tables(tmp_path / "in", source_records=rows)

    def run_merge(run_id: str) -> set[str]:
        main(["merge-delivery", folder, output.root, f"{tmp_path}/reports", run_id])
        return set(output.read("occurrences").inputFiles())

    assert run_merge("spring") == run_merge("again")
    expected = (
        [{"occid": "1", "family": "Typed"}] * 2
        + existing[2:]
        + [{"occid": "3", "family_wk": "New"}]
    )
    assert_same_rows(
        output.read("occurrences"), make_df(spark, "occurrences", expected)
    )
    reasons = lookup(
        Folder(spark, f"{tmp_path}/reports/spring").read("quarantine"),
        "family_wk",
        "reason",
    )
    assert reasons == {"This": "conflict", "this": "conflict", "Lost": "null_key"}
