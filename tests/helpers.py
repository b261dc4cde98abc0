"""Test data builders and DataFrame assertion helpers."""

from __future__ import annotations

import contextlib
import functools
import math
import struct
import time
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from labelmill.operators.catalogue import Catalogue
from labelmill.schemas import BOX_COLUMNS, TABLES, STATUS_WORD
from labelmill.sources.filesystem import FileSystem


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


class Crash(Exception):
    """Raised to simulate a process crash at a specific point."""


def _crash_on_rename(path_substring: str, published: bool):
    original_rename = FileSystem.rename

    def crashing_rename(files: FileSystem, source: str, target: str) -> None:
        if published or path_substring not in target:
            original_rename(files, source, target)
        if path_substring in target:
            raise Crash(target)

    return mock.patch.object(FileSystem, "rename", crashing_rename)


def crash_before_publishing(path_substring: str):
    """Return a context that crashes a job after it writes a matching path's files, but before it publishes them."""
    return _crash_on_rename(path_substring, published=False)


def crash_after_publishing(path_substring: str):
    """Return a context that crashes a job after it publishes a matching path, but before it records the commit."""
    return _crash_on_rename(path_substring, published=True)


def input_file_paths(df) -> set[Path]:
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


@contextlib.contextmanager
def unreadable(files: set[Path]):
    """Temporarily overwrite the files with zeros so that any job reading them fails."""
    contents = {path: path.read_bytes() for path in files}
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        assert path.exists()
        path.write_bytes(content)


def move_into(folder: Path, files: Mapping[str, bytes]) -> None:
    """Write each file into ``folder`` atomically by renaming a temporary file."""
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / "on its way").write_bytes(content)
        (folder / "on its way").rename(folder / path)


def wait_until(
    query: StreamingQuery, condition: Callable[[], bool], timeout_seconds: float = 600
) -> None:
    """Poll ``condition`` after empty micro-batches of a running query until it returns True."""
    deadline = time.monotonic() + timeout_seconds
    last_checked_batch = query.lastProgress and query.lastProgress.batchId
    while time.monotonic() < deadline and not query.awaitTermination(0.2):
        progress = query.lastProgress
        if (
            progress
            and progress.batchId > (last_checked_batch or -1) + 1
            and not progress.numInputRows
        ):
            if condition():
                return
            last_checked_batch = progress.batchId
    raise AssertionError("the stream never got there")


@functools.cache
def stored_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, sql: str, **overrides: list[dict]) -> list[dict]:
    """Run a DuckDB query over the tables in ``folder``; ``overrides`` supplies replacement rows by table name."""
    with duckdb.connect() as connection:
        for name in TABLES:
            if name in overrides:
                connection.register(name, _arrow_table(name, overrides[name]))
            elif Path(f"{folder}/{name}.parquet").exists():
                connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def make_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named table, filling missing columns with null."""
    return spark.createDataFrame(_arrow_table(name, rows), TABLES[name])


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every table in ``TABLES`` to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            _arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def select_columns(rows: DataFrame | Iterable[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in collect_rows(rows)]


def drop_columns(rows: DataFrame | Iterable[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in collect_rows(rows)
    ]


def lookup(rows: DataFrame | Iterable[dict], key: str, value: str) -> dict:
    collected_rows = collect_rows(rows)
    values_by_key = {row[key]: row[value] for row in collected_rows}
    assert len(values_by_key) == len(collected_rows), f"{key} is not unique"
    return values_by_key


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that columns (in order) and rows (in any order, counting duplicates) match, with float tolerance."""

    def nulls_first_key(values: Iterable) -> list[tuple]:
        return [
            (
                value is not None,
                nulls_first_key(value) if isinstance(value, list) else value,
            )
            for value in values
        ]

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: nulls_first_key(row.values()))

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(collect_rows(actual))
    expected = sort_rows(collect_rows(expected))
    for got, want in zip(actual, expected):
        assert list(got) == list(want), f"columns {list(got)} instead of {list(want)}"
        assert got == want or all(
            map(values_match, got.values(), want.values())
        ), f"{got} instead of {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_new_ids(rows: list[dict], folder: str) -> None:
    """Assert that the ids are consecutive and start right after the maximum stored ``ocr_words`` id."""
    next_id = max(row["id"] for row in stored_rows(folder, "ocr_words")) + 1
    assert sorted(row["id"] for row in rows) == list(
        range(next_id, next_id + len(rows))
    )


def make_word(
    row_id: int,
    text: str | None,
    boxes: Sequence[float] = (20, 20, 500, 400) * 3,
    **overrides,
) -> dict:
    """Build a word row for record ``d1`` on a 1000x800 page; ``boxes`` holds the area, line and word bounding boxes."""
    scan = {
        "occid": "d1",
        "filename": "d1.jpg",
        "processed": STATUS_WORD,
        "x": 1000,
        "y": 800,
    }
    ids = {"area_id": "a1", "line_id": "l1", "word_id": f"w{row_id}"}
    return {
        "id": row_id,
        **scan,
        **ids,
        "text": text,
        **dict(zip(BOX_COLUMNS, boxes)),
        **overrides,
    }


def make_catalogue_rows(
    records: Sequence[dict], urls: Mapping[str, str | None] | None = None
) -> dict:
    """Build the three catalogue tables with one released scan per key; its URL comes from ``urls`` or the key."""
    keys = dict.fromkeys(record["occid"] for record in records)
    scans = [
        {
            "imgid": n,
            "occid": key,
            "originalurl": (urls or {}).get(key, f"https://scans.example/{key}.jpg"),
        }
        for n, key in enumerate(keys, start=1)
    ]
    return {
        "occurrences": records,
        "images": scans,
        "rawlabels": select_columns(scans, "imgid"),
    }


def make_catalogue(
    spark: SparkSession, records: Sequence[dict], urls: Mapping | None = None
) -> Catalogue:
    return Catalogue(
        *(
            make_df(spark, name, rows)
            for name, rows in make_catalogue_rows(records, urls).items()
        )
    )


def make_hocr_document(*texts: str) -> str:
    """Build an hOCR page with a single area and line containing the given words."""
    words = "".join(
        f"<span class='ocrx_word' id='w{n}' title='bbox {20 + 50 * n} 20 {60 + 50 * n} 40'>{text}</span>"
        for n, text in enumerate(texts)
    )
    return (
        "<div class='ocr_page' id='p' title='bbox 0 0 1000 800'>"
        "<div class='ocr_carea' id='a' title='bbox 20 20 900 400'>"
        f"<span class='ocr_line' id='l' title='bbox 20 20 900 40'>{words}</span></div></div>"
    )


def make_png(width: int, height: int) -> bytes:
    def make_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    header = make_chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0))
    pixels = make_chunk(b"IDAT", zlib.compress(bytes((width + 1) * height)))
    return b"\x89PNG\r\n\x1a\n" + header + pixels + make_chunk(b"IEND", b"")


def make_jpeg(
    width: int, height: int, frame_marker: int = 0xC0, thumbnail: bytes = b""
) -> bytes:
    """Build the segments of a JPEG, with placeholder bytes instead of pixel data."""

    def make_segment(marker: int, data: bytes) -> bytes:
        return struct.pack(">BBH", 0xFF, marker, len(data) + 2) + data

    frame_header = make_segment(
        frame_marker, struct.pack(">BHHB", 8, height, width, 1) + b"\x01\x11\x00"
    )
    tables = make_segment(0xE1, b"Exif\0\0" + thumbnail) + make_segment(0xC4, bytes(17))
    return (
        b"\xff\xd8"
        + tables
        + frame_header
        + make_segment(0xDA, bytes(6))
        + bytes(40)
        + b"\xff\xd9"
    )
