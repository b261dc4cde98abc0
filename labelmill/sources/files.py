"""Read folders of hOCR files and scanned images as DataFrames with one row per file.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, which cameras do
produce. Tasks therefore list and read these folders directly through Arrow's file systems.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType

from labelmill.functions.filenames import HOCR_FOLDER, IMAGE_FOLDER
from labelmill.functions.image_header import read_image_size
from labelmill.operators.partitioning import get_shuffle_partitions
from labelmill.session import scratch_table
from labelmill.sources.filesystem import FileSystem, TaskFolder

# Each task scans all file names to find its shard, so more partitions would cost more than they save.
MAX_LISTING_PARTITIONS = 64
BYTES_PER_BATCH = 16 << 20

_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "modified": pa.timestamp("us", "UTC"), "length": pa.int64()}
)
_IMAGE_SIZE_TYPE = pa.struct({"x": pa.int32(), "y": pa.int32()})
_NAMES_PER_BATCH = 10_000

_Value = TypeVar("_Value")


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI that tasks use to access ``folder``, which must exist."""
    filesystem = FileSystem(spark, folder)
    if not filesystem.exists(folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    return filesystem.uri(folder)


def num_listing_partitions(spark: SparkSession) -> int:
    """Return the number of tasks that a folder listing is sharded across."""
    return min(spark.sparkContext.defaultParallelism, MAX_LISTING_PARTITIONS)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the ``name``, ``modified`` and ``length`` of each file directly in ``folder``."""
    uri = folder_uri(spark, folder)
    num_shards = num_listing_partitions(spark)

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_shards = (shard for batch in batches for shard in batch["id"].to_pylist())
        rows = (
            file._asdict()
            for shard in task_shards
            for file in TaskFolder(uri).files(shard, num_shards)
        )
        while chunk := list(islice(rows, _NAMES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)

    shards_df = spark.range(num_shards, numPartitions=num_shards)
    return scratch_table(
        shards_df.mapInArrow(list_batches, from_arrow_schema(_LISTING_SCHEMA)), "files"
    )


def read_hocr_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in the ``hocr_files`` schema. ``hocr`` is null for missing or unreadable files."""
    hocr_col = decode_utf8(_lazy_content_column(folder_uri(spark, folder))).alias(
        "hocr"
    )
    return _listed(spark, folder, HOCR_FOLDER).select("path", "modified", hocr_col)


def read_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with the ``image_files`` columns plus width ``x`` and height ``y``.

    Dimensions are read by seeking through the header, so no pixel data is read unless ``content`` is used.
    """
    uri = folder_uri(spark, folder)

    @F.arrow_udf("x int, y int")
    def measure_files(names: pa.Array) -> pa.Array:
        files = TaskFolder(uri)
        return pa.array(
            [_read_or_none(measure_file, files, name) for name in names.to_pylist()],
            _IMAGE_SIZE_TYPE,
        )

    images_df = _listed(spark, folder, IMAGE_FOLDER).withColumn(
        "size", measure_files("name")
    )
    return images_df.select(
        "path",
        "modified",
        _lazy_content_column(uri).alias("content"),
        "size.x",
        "size.y",
    )


def measure_file(files: TaskFolder, name: str) -> tuple[int, int] | tuple[None, None]:
    with files.open(name) as image:
        return read_image_size(image) or (None, None)


def decode_utf8(content: Column) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def _listed(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    files_df = list_files(spark, folder)
    return files_df.repartition(get_shuffle_partitions(files_df), "name").withColumn(
        "path", F.concat(F.lit(prefix), "name")
    )


def _lazy_content_column(uri: str) -> Column:
    """Return a column of file contents, read only if used and after any filter on ``path`` or ``modified``."""

    @F.arrow_udf(BinaryType())
    def read_files(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        files = TaskFolder(uri)
        for names, lengths in batches:
            chunk_ids = np.cumsum(lengths.to_numpy()) // BYTES_PER_BATCH
            for chunk in np.split(
                names.to_numpy(False), np.flatnonzero(np.diff(chunk_ids)) + 1
            ):
                yield pa.array(
                    [_read_or_none(TaskFolder.read, files, name) for name in chunk],
                    pa.binary(),
                )

    return read_files("name", "length")


def _read_or_none(
    read_fn: Callable[[TaskFolder, str], _Value], files: TaskFolder, name: str
) -> _Value | None:
    try:
        return read_fn(files, name)
    except (FileNotFoundError, PermissionError):
        return None
