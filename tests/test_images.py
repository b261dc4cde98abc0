"""Image sizes, and how they reach the stored words. The broken files are made up for the tests."""

import pytest

from labelmill.functions.image_header import parse_image_size
from labelmill.queries import scans
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_jpeg,
    select_columns,
    make_png,
    stored_rows,
)


@pytest.mark.parametrize(
    ("content", "size"),
    [
        pytest.param(make_png(30, 20), (30, 20), id="png"),
        pytest.param(make_png(30, 20)[:45], (30, 20), id="png cut in its pixels"),
        pytest.param(make_png(30, 20)[:22], None, id="png cut in its header"),
        pytest.param(make_jpeg(300, 200), (300, 200), id="jpeg"),
        pytest.param(
            make_jpeg(300, 200, frame_marker=0xC2), (300, 200), id="progressive"
        ),
        pytest.param(
            make_jpeg(300, 200, thumbnail=make_jpeg(16, 12)), (300, 200), id="thumbnail"
        ),
        pytest.param(
            make_jpeg(300, 200).replace(b"\xff\xc0", b"\xff\xff\xc0"),
            (300, 200),
            id="fill bytes",
        ),
        pytest.param(
            make_jpeg(300, 200)[:-20], (300, 200), id="jpeg cut in its pixels"
        ),
        pytest.param(make_jpeg(300, 0), None, id="no height"),
        pytest.param(b"<html>No such scan</html>", None, id="error page"),
        pytest.param(b"", None, id="empty"),
    ],
)
def test_parses_image_size_from_header(content, size):
    assert parse_image_size(content) == size


def test_truncated_jpeg_never_returns_thumbnail_size():
    content = make_jpeg(300, 200, thumbnail=make_jpeg(16, 12))
    assert {parse_image_size(content[:length]) for length in range(len(content))} == {
        None,
        (300, 200),
    }


def test_image_sizes_and_unreadable_images_match_brute_force(spark, tables):
    sizes = brute_force.image_sizes(tables)
    unreadable = [
        file
        for file in stored_rows(tables, "image_files")
        if file["path"][7:] not in sizes
    ]
    assert_same_rows(
        scans.image_sizes(spark, tables),
        [{"filename": n, "x": x, "y": y} for n, (x, y) in sizes.items()],
    )
    assert_same_rows(
        scans.unreadable_images(spark, tables), select_columns(unreadable, "path")
    )


def test_update_page_sizes_applies_scan_size_to_all_words(spark, tables):
    before = stored_rows(tables, "ocr_words")
    after = [
        new | {"changed": new != old}
        for old, new in zip(before, brute_force.with_page_sizes(before, tables))
    ]
    expected = select_columns(after, "id", "occid", "filename", "x", "y", "changed")
    assert_same_rows(scans.update_page_sizes(spark, tables), expected)
