"""Parity tests for the column-expression and Python hOCR parsers. The malformed markup is synthetic."""

import random

from labelmill.operators import hocr
from labelmill.queries.scans import hocr_words, hocr_words_in_jvm
from labelmill.session import create_local_df
from tests.helpers import assert_same_rows, collect_rows

HOCR_FRAGMENTS = (
    *(
        "<div class='ocr_page' id=p title='bbox 0 0 9 9'>",
        '<DIV ID="a&amp;" CLASS="x ocr_carea" title="bbox 1 2 3 4">',
    ),
    *(
        "<p class='ocr_line' id='' title='x 1; bbox 1. .2 +3 -4 5'>",
        "<p class='ocr_carea ocr_line' title='bbox 1 2'>",
    ),
    *(
        "<span class=ocrx_word id=w title='bbox 5 6 7 8;'>",
        "<span class='ocrx&#95;word'>",
        "<i class='ocrx_word'/>",
    ),
    *(
        "</div>",
        "</P>",
        "</span >",
        "</b>",
        "<b>",
        "<br>",
        "<!-- <p> -->",
        "<script>a<p></script>",
        "<?x?>",
        "< ",
        "é",
    ),
    *(
        "&lt;",
        "&ampx",
        "&notit;",
        "&nope;",
        "&#65",
        "&#x1F335;",
        "&#150;",
        "&#xD800;",
        "&#99999999999999999999;",
        "&",
    ),
)


def test_jvm_parser_matches_python_parser_without_python_udfs(spark, tables):
    words_df = hocr_words_in_jvm(spark, tables)
    assert not any(
        node in words_df._jdf.queryExecution().executedPlan().toString()
        for node in ("Python", "MapIn")
    )
    assert_same_rows(words_df, hocr_words(spark, tables))


def test_jvm_parser_matches_python_parser_on_malformed_documents(spark):
    rng = random.Random(9)
    documents = [
        "".join([*HOCR_FRAGMENTS[:3], *rng.choices(HOCR_FRAGMENTS, k=30)])
        for _ in range(200)
    ]
    documents += [None, "", documents[0][:75], "<a " + "attribute " * 20_000]
    documents_df = create_local_df(
        spark, enumerate(documents), "number int, hocr string"
    )
    expected = collect_rows(hocr.parse_documents(documents_df))
    assert (
        collect_rows(hocr.parse_documents_in_jvm(documents_df)) == expected
        and sum(row["n_words"] for row in expected) > 300
    )
