"""Python tasks hold a few megabytes at a time, however large their input. All files are made up for the tests."""

import gc
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from labelmill.operators import hocr
from labelmill.operators.extent import compute_text_extents
from labelmill.sources.stores import Folder
from labelmill.streaming.jobs import track_extents
from tests.helpers import (
    assert_same_rows,
    make_catalogue_rows,
    make_df,
    make_hocr_document,
    make_jpeg,
    settings,
    make_word,
    write_tables,
)

NUM_FILES = 300
FILE_BYTES = 50_000
MAX_BYTES = 3 << 20


@pytest.fixture
def scans(spark, tmp_path) -> Folder:
    """Write 15 MB each of hOCR files and images, which compress so well that a single task reads them all."""
    document = f"{make_hocr_document('uno')}<!--{' ' * FILE_BYTES}-->"
    image = make_jpeg(30, 20, thumbnail=bytes(FILE_BYTES))
    documents = [
        {"path": f"hocr/d{n}.hocr", "hocr": document} for n in range(NUM_FILES)
    ]
    images = [{"path": f"images/d{n}.jpg", "content": image} for n in range(NUM_FILES)]
    return Folder(
        spark,
        write_tables(tmp_path / "scans", hocr_files=documents, image_files=images),
    )


@pytest.fixture
def small_workers(spark, monkeypatch):
    """Use Spark's default Arrow batch size without repartitioning input, and fail on batches over ``MAX_BYTES``."""
    original_arrow_udf = F.arrow_udf
    max_bytes = MAX_BYTES

    def with_batch_size_check(func):
        def wrapper(values):
            if values.get_total_buffer_size() > max_bytes:
                raise MemoryError(f"a batch of {values.get_total_buffer_size()} bytes")
            return func(values)

        wrapper.__annotations__ = {"values": pa.Array, "return": pa.Array}
        return wrapper

    monkeypatch.setattr("labelmill.operators.partitioning._MIN_BYTES_PER_CORE", 0)
    monkeypatch.setattr(hocr, "_outline", with_batch_size_check(hocr._outline))
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: original_arrow_udf(return_type)(
            with_batch_size_check(func)
        ),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        yield


@pytest.mark.parametrize(
    ("idle_seconds", "n_again"), [(3600, 3000), (0.001, 1)], ids=["unchanged", "idle"]
)
def test_group_state_does_not_accumulate_in_worker_memory(
    spark, tmp_path, output, monkeypatch, idle_seconds, n_again
):
    original_apply = GroupedData.applyInPandasWithState

    def apply_with_memory_check(grouped_data, func, *args):
        def wrapper(key, pdf_iter, state):
            if (
                key[0].endswith("000")
                and (
                    num_frames := sum(
                        type(obj) is pd.DataFrame for obj in gc.get_objects()
                    )
                )
                > 2500
            ):
                raise MemoryError(f"{num_frames} frames are held")
            yield from func(key, pdf_iter, state)

        return original_apply(grouped_data, wrapper, *args)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", apply_with_memory_check)
    source_table = Folder(spark, f"{tmp_path}/source").table("ocr_words")
    extents_table = output.table("text_extent")
    words = [make_word(n, "Flora", occid=f"d{n}0") for n in range(3000)]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        for batch in (words, words[:n_again]):
            source_table.append(make_df(spark, "ocr_words", batch).coalesce(1))
            stream_df = spark.readStream.load(
                source_table.path, "parquet", source_table.schema
            )
            track_extents(
                stream_df,
                extents_table,
                f"{output.root}/progress",
                idle_seconds=idle_seconds,
            )
    assert extents_table.read().count() == len(words)
    assert_same_rows(extents_table.read(), compute_text_extents(source_table.read()))


@pytest.fixture
def arrivals(tmp_path) -> str:
    """Write tables with an hOCR document and an image for each of five records, one of which is already processed."""
    occids = [f"d{n}" for n in range(5)]
    return write_tables(
        tmp_path / "arrivals",
        ocr_words=[make_word(1, "uno")],
        hocr_files=[
            {"path": f"hocr/{occid}.hocr", "hocr": make_hocr_document("uno")}
            for occid in occids
        ],
        image_files=[
            {"path": f"images/{occid}.jpg", "content": make_jpeg(30, 20)}
            for occid in occids
        ],
        **make_catalogue_rows([{"occid": occid} for occid in occids]),
    )
