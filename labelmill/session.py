"""Spark session setup and helpers for storing intermediate results in the shared folder."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelmill.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings only affect performance, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Processing a text batch takes many times its size in memory, so Spark's 64 MB default is too large for small executors.
MAX_BATCH_BYTES = 2 << 20

_registered_sources: WeakKeyDictionary[SparkSession, set[type[DataSource]]] = (
    WeakKeyDictionary()
)
_scratch_folder_override: ContextVar[str | None] = ContextVar(
    "passing_folder", default=None
)


def build_session(
    name: str = "labelmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``MAX_BATCH_BYTES``."""
    if spark._jconf.arrowMaxBytesPerBatch() > MAX_BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_SETTING, str(MAX_BATCH_BYTES))


@functools.cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="labelmill-")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{_scratch_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block when it succeeds. Results must be persisted elsewhere."""
    parent = _scratch_folder(spark)
    with FileSystem(spark, parent).passing_folder(parent) as folder:
        token = _scratch_folder_override.set(folder)
        try:
            yield
        finally:
            _scratch_folder_override.reset(token)


def _scratch_folder(spark: SparkSession) -> str:
    return _scratch_folder_override.get() or f"{shared_folder(spark)}/labelmill"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def scratch_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet. Unlike ``checkpoint``, this gives column pruning and accurate size statistics."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid launching Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads so that their Spark jobs share the executors."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def open_stream(
    spark: SparkSession, source: type[DataSource], schema: StructType, **options: str
) -> DataFrame:
    """Return a streaming DataFrame for a Python data source, registering the source if needed."""
    if source not in (registered := _registered_sources.setdefault(spark, set())):
        spark.dataSource.register(source)
        registered.add(source)
    # Spark resolves Python data sources through the active session, which is only set on the main thread.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    return spark.readStream.load(format=source.name(), schema=schema, **options)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a built-in Spark setting. Streams started in the block keep the override."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
