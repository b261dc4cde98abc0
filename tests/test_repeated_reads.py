"""Incremental jobs avoid redundant reads of the tables they maintain."""

from unittest import mock

import pytest
from labelmill.operators.relational import conform_to_schema
from labelmill.plans import digitise
from labelmill.schemas import WORDS
from labelmill.session import create_local_df
from labelmill.sources import table as tables
from labelmill.sources.layouts import FLAT, Partitioned
from labelmill.sources.stores import Folder
from tests.helpers import assert_same_rows, input_file_paths

RANGE_LAYOUT = Partitioned(key="occid", bounds=("a", "b"))
parametrize_layouts = pytest.mark.parametrize(
    "layout", [FLAT, RANGE_LAYOUT], ids=["flat", "ranges"]
)


def spy_on(module, name: str):
    return mock.patch.object(module, name, wraps=getattr(module, name))


def count_calls_on_files(files: set, spy: mock.Mock) -> int:
    """Count the calls to a ``spy_on`` mock whose first argument is a DataFrame that reads any of ``files``."""
    return sum(
        bool(files & input_file_paths(call.args[0])) for call in spy.call_args_list
    )


def make_words_df(spark, *rows):
    return conform_to_schema(
        create_local_df(spark, rows, "id bigint, occid string, filename string"), WORDS
    )


def test_digitisation_job_reads_words_once_for_queueing_and_id_assignment(
    spark, output, tiny_tables
):
    rows = [
        (7, "a", "a.jpg"),
        (7, "a", "a.jpg"),
        (2, "a", "a.jpg"),
        (9, None, "b.jpg"),
        (4, "a", None),
        (None, "", ""),
    ]
    word_files = input_file_paths(
        output.create("ocr_words", make_words_df(spark, *rows))
    )

    with mock.patch.object(digitise, "store_pending_scans") as mock_store:
        digitise.Digitisation(Folder(spark, tiny_tables), output).run(until="words")
    known_scans_df = mock_store.call_args.args[-1]
    assert not word_files & input_file_paths(known_scans_df)
    assert_same_rows(
        known_scans_df,
        make_words_df(spark, *set(rows) - {(2, "a", "a.jpg")}).select(
            "occid", "filename", "id"
        ),
    )
