"""End-to-end CLI tests in which each job reads the output of the previous one."""

import shutil

import pytest

from labelmill.cli import main
from labelmill.queries.catalogue import pending_records
from labelmill.sources.stores import Folder
from tests.helpers import assert_same_rows, make_hocr_document, lookup, stored_rows


def test_pipeline_trains_model_from_scans_and_classifies_incoming_files(
    spark, tiny_tables, tmp_path, capsys
):
    words_dir, model_dir, incoming_dir, predictions_dir = (
        str(tmp_path / name) for name in ("words", "model", "hocr", "watched")
    )
    main(["digitise", tiny_tables, words_dir])
    main(["train", words_dir, model_dir, "--grid", "quick", "--without", "family"])
    stdout = capsys.readouterr().out
    assert "recordedby" in stdout and "family" not in stdout

    main(["collectors", tiny_tables, words_dir, "--saved-model", model_dir])
    with pytest.raises(SystemExit, match="another folder"):
        main(
            [
                "collectors",
                tiny_tables,
                words_dir,
                "--saved-model",
                model_dir,
                "--cutoff",
                "90",
            ]
        )
    main(["match", words_dir, tiny_tables, words_dir, "--scorer", "edit"])
    queries_df, matches_df = Folder(spark, words_dir).read_all(
        "name_queries", "collector_matches"
    )
    assert_same_rows(matches_df.select(*queries_df.columns), queries_df)

    (tmp_path / "hocr").mkdir()
    (tmp_path / "hocr" / "new.hocr").write_text(make_hocr_document("Ana", "Soto"))
    main(["watch", incoming_dir, model_dir, predictions_dir])
    predictions = lookup(
        Folder(spark, predictions_dir).read("word_predictions"), "text", "prediction"
    )
    assert set(predictions) == {"Ana", "Soto"} and all(predictions.values())


def test_catalogue_folder_is_updated_in_place(spark, tiny_tables, tmp_path):
    for name in ("occurrences", "images", "rawlabels", "ocr_words", "hocr_files"):
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(f"{tiny_tables}/{name}.parquet", tmp_path / f"{name}.parquet")
    folder = str(tmp_path)
    pending_record = (
        pending_records(spark, folder)
        .filter("filename <> '' AND NOT name_taken")
        .first()
    )
    (tmp_path / "hocr").mkdir()
    (tmp_path / pending_record.hocr_path).write_text(make_hocr_document("Watched"))
    for _ in range(2):
        main(["watch-ingest", f"{folder}/hocr", folder, "sunday"])
    ingested_df = Folder(spark, folder).read("ocr_words").filter("text = 'Watched'")
    assert [row.occid for row in ingested_df.collect()] == [pending_record.occid]

    main(["deliver", tiny_tables, folder, "spring"])
    main(["ingest", folder, "monday", "--batches", "2"])
    expected_count = len(stored_rows(tiny_tables, "source_records")) + len(
        stored_rows(tiny_tables, "occurrences")
    )
    assert Folder(spark, folder).read("occurrences").count() == expected_count
    assert pending_records(spark, folder).isEmpty()


def test_query_command_writes_table_named_after_query(spark, tiny_tables, output):
    main(["query", "collector_guess_accuracy", tiny_tables, "--into", output.root])
    assert output.read("collector_guess_accuracy").count() == 5
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", tiny_tables])
