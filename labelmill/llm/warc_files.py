"""Read and write WARC files for interoperability with crawlers and other archive tools."""

from __future__ import annotations

import gzip
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from labelmill.llm.batches import Batches, map_batches
from labelmill.llm.warc_records import CorruptSegment, iter_records
from labelmill.operators.partitioning import get_shuffle_partitions
from labelmill.session import MAX_BATCH_BYTES
from labelmill.sources.files import list_files
from labelmill.sources.filesystem import FileSystem, TaskFolder

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "record": pa.binary(),
        "error": pa.string(),
    }
)


def write_warc_files(records: DataFrame, folder: str) -> int:
    """Write the non-null ``record`` values to a new ``folder`` and return the number written.

    Each non-empty partition produces one ``.warc.gz`` file, with one gzip member per record. The folder
    is committed atomically, and a retried task overwrites only its own file.
    """
    fs = FileSystem(records.sparkSession, folder)
    with fs.new_folder(folder) as staging_dir:
        write_partition = partial(_write_partition_file, folder_uri=fs.uri(staging_dir))
        counts = map_batches(
            records.select("record").dropna(), write_partition, "written bigint"
        )
        return counts.agg(F.sum("written")).first()[0] or 0


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files into rows of ``file``, zero-based ``position`` and raw ``record`` bytes.

    Files are streamed, so only individual records need to fit in memory, regardless of file size. A corrupt or
    truncated segment produces one row with an ``error`` instead of a record, and reading resumes at the next valid
    record or gzip member. Blank lines between records are skipped.
    """
    uri = FileSystem(spark, folder).uri(folder)

    def read_batches(batches: Batches) -> Batches:
        task_folder = TaskFolder(uri)
        rows = []
        buffered_bytes = 0
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            for position, item in enumerate(
                iter_records(partial(task_folder.open, name), name.endswith(".gz"))
            ):
                record, error = (
                    (None, item.reason)
                    if isinstance(item, CorruptSegment)
                    else (item, None)
                )
                rows.append(
                    {
                        "file": name,
                        "position": position,
                        "record": record,
                        "error": error,
                    }
                )
                buffered_bytes += len(record or error)
                if buffered_bytes >= MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    names = (
        list_files(spark, folder)
        .select("name")
        .where(F.col("name").rlike(r"\.warc(\.gz)?$"))
    )
    return map_batches(
        names.repartition(get_shuffle_partitions(names)),
        read_batches,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _write_partition_file(batches: Batches, folder_uri: str) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    with TaskFolder(folder_uri).writing(
        f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    ) as file:
        for batch in chain([first_batch], batches):
            file.write(
                b"".join(
                    gzip.compress(record, 6, mtime=0)
                    for record in batch["record"].to_pylist()
                )
            )
            yield pa.record_batch({"written": [len(batch)]})
