"""Reading hOCR documents. All markup here, sound or broken, is made up for the tests."""

from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelmill.functions.markup import HocrBatchBuilder, parse_boxes
from labelmill.operators import hocr
from labelmill.queries import scans
from labelmill.sources.stores import Folder
from tests import brute_force, helpers
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_hocr_document,
    lookup,
    select_columns,
)

PAGE = """<div class='ocr_page' id='page_1' title='image "a;b.jpg"; bbox 5 0 1005 800'>
<div class='ocr_carea' id='block_1_1' title='bbox 10 20 300 400'><p class='ocr_par'>
  <span class='ocr_line' id='line_1_1' title='bbox 11 21 200 40; baseline 0 -5'>
    <span class='ocrx_word' id='word_1_1' title='bbox 12 22 50 39'><strong>ROSACEAE</strong></span><br>
    <span class='checked ocrx_word' id='word_1_2' title='bbox 60 22 90 39'>A&amp;B</span></span>
  <!-- <span class='ocr_line'><span class='ocrx_word' id='word_1_8'>gone</span></span> -->
  <span class='ocr_header' id='line_1_2'><span class='ocrx_word' id='word_1_3'>head</span></span></p></div>
<DIV TITLE="bbox 10 500 300 600" ID=block_1_2 CLASS="ocr_carea">
  <span title="bbox 11 501 200 540" id="line_1_3" class="ocr_line" lang="a>b">
    <span title="bbox 12 502 50.5 539" id="word_1_4" class="ocrx_word"> <em>la</em>go&amp;lt;</span></span></DIV>
<span class='ocr_line' id='stray'><span class='ocrx_word' id='word_1_9'>stray</span></span></div>"""


def parse_outline(document: str) -> dict:
    builder = HocrBatchBuilder()
    builder.add(document)
    return {name: column[0].as_py() for name, column in builder.columns().items()}


def test_parses_only_words_nested_in_a_line_and_an_area():
    parsed = parse_outline(PAGE)
    assert [tuple(word.values()) for word in parsed["words"]] == [
        (
            "block_1_1",
            "line_1_1",
            "word_1_1",
            "ROSACEAE",
            10,
            20,
            300,
            400,
            11,
            21,
            200,
            40,
            12,
            22,
            50,
            39,
        ),
        (
            "block_1_1",
            "line_1_1",
            "word_1_2",
            "A&B",
            10,
            20,
            300,
            400,
            11,
            21,
            200,
            40,
            60,
            22,
            90,
            39,
        ),
        (
            "block_1_2",
            "line_1_3",
            "word_1_4",
            " lago&lt;",
            10,
            500,
            300,
            600,
            11,
            501,
            200,
            540,
            12,
            502,
            50.5,
            539,
        ),
    ]
    assert parsed["n_skipped"] == 2
    assert parsed["pages"] == [
        {"page_id": "page_1", "x0": 5, "y0": 0, "x1": 1005, "y1": 800}
    ]


@pytest.mark.parametrize(
    ("title", "box"),
    [
        ("bbox 1 2 3 4", [1, 2, 3, 4]),
        ("x_wconf 9; bbox  -1\t2.5\n.5 4 5; baseline 0 0", [-1, 2.5, 0.5, 4]),
        ("bbox 1 2 3; 4", None),
        ("bbox 1 2 3; bbox 1 2 3 4", None),
        ("bbox 1 l7O 3 4", None),
        ("bbox 1 2 3 4px", None),
        ("bbox 1 2 nan inf", None),
        ("baseline 1 2 3 4", None),
        (None, None),
    ],
)
def test_parse_boxes_returns_all_coordinates_or_all_nulls(title, box):
    coords = parse_boxes(pa.array([title], pa.string()))
    assert [coord[0].as_py() for coord in coords.values()] == (box or [None] * 4)


@pytest.mark.parametrize(
    "tail", ["", "<!-- never closed <b>x", "<span class='ocrx_word' title='bbox 1"]
)
def test_truncated_document_is_partially_parsed(tail):
    truncated = make_hocr_document("uno", "dos").partition("dos")[0] + "do" + tail
    assert [word["text"] for word in parse_outline(truncated)["words"]] == ["uno", "do"]


def test_ignores_scripts_and_attributes_resembling_word_class():
    inner_html = "a<script>'<i class=ocrx_word>'</script><i data-class='ocrx_word' title=\"class='ocrx_word'\">b</i> < c"
    parsed = parse_outline(make_hocr_document(inner_html))
    assert ([word["text"] for word in parsed["words"]], parsed["n_skipped"]) == (
        ["ab < c"],
        0,
    )


_OPENING_TAGS = st.builds(
    "<{} class='{}' id='e{}' title='bbox 1 2 3 {}'{}>".format,
    st.sampled_from(["div", "span", "p"]),
    st.sampled_from(
        [
            "ocr_carea",
            "ocr_line",
            "ocrx_word",
            "ocr_line ocrx_word",
            "ocr_carea ocr_line",
            "ocr_lines",
        ]
    ),
    st.integers(0, 999),
    st.sampled_from(["4", "", "x"]),
    st.sampled_from(["", "", "", "/"]),
)
_OTHER_FRAGMENTS = st.sampled_from(
    [*"</div> </span> </p> <br> <b> </b> <!--<p>--> año &#233; &lt;".split(), " "]
)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.one_of(_OPENING_TAGS, _OTHER_FRAGMENTS), max_size=40).map("".join))
def test_arbitrary_nesting_matches_tree_parser(document):
    parsed = parse_outline(document)
    assert parsed["words"] == brute_force.parse_words(document)
    assert parsed["n_skipped"] == brute_force.verdict(document)["n_skipped"]


def test_words_pages_and_file_checks_match_brute_force(spark, tables):
    documents = brute_force.load_documents(tables).items()
    words = [
        {"path": path, "position": position} | word
        for path, document in documents
        for position, word in enumerate(brute_force.parse_words(document), start=1)
    ]
    pages = [
        {"path": path} | page
        for path, document in documents
        for page in brute_force.parse_pages(document)
    ]
    file_checks = [
        {"path": path} | brute_force.verdict(document) for path, document in documents
    ]
    assert_same_rows(scans.hocr_words(spark, tables), words)
    assert_same_rows(scans.hocr_page_sizes(spark, tables), pages)
    assert_same_rows(scans.hocr_file_check(spark, tables), file_checks)


def test_words_missing_id_or_bbox_are_reported_as_incomplete(spark):
    document = (
        make_hocr_document("one", "two", "three")
        .replace(" id='w0'", "")
        .replace("bbox 70 20", "bbox 70")
    )
    words_df = hocr.explode_words(
        hocr.parse_files(
            make_df(spark, "hocr_files", [{"path": "a", "hocr": document}])
        )
    )
    assert_same_rows(
        select_columns(hocr.find_incomplete_words(words_df), "text"),
        [{"text": "one"}, {"text": "two"}],
    )


def test_reads_raw_hocr_folder_as_table(spark, tmp_path):
    (tmp_path / "hocr").mkdir()
    (tmp_path / "hocr" / "a b+%20ñ.hocr").write_text(make_hocr_document("río"), "utf-8")
    (tmp_path / "hocr" / "latin.hocr").write_text(make_hocr_document("río"), "latin-1")
    (tmp_path / "hocr" / "empty +%20.hocr").touch()
    parsed_df = hocr.parse_files(Folder(spark, str(tmp_path)).read("hocr_files"))
    statuses = {
        "hocr/a b+%20ñ.hocr": "ok",
        "hocr/latin.hocr": "ok",
        "hocr/empty +%20.hocr": "no_words",
    }
    assert lookup(parsed_df, "path", "status") == statuses
    assert set(
        lookup(hocr.explode_words(parsed_df, "path"), "path", "text").values()
    ) == {"río", "r�o"}


def test_daily_report_uses_utc_regardless_of_session_time_zone(spark):
    files = [
        {
            "path": "a",
            "hocr": make_hocr_document("uno"),
            "modified": datetime(2021, 3, 1, 23, 30, tzinfo=UTC),
        }
    ]
    with helpers.settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        (row,) = hocr.daily_ingestion_report(
            hocr.parse_files(make_df(spark, "hocr_files", files), "modified")
        ).collect()
    assert tuple(row) == (date(2021, 3, 1), 1, 1, 0, 0, 1)
