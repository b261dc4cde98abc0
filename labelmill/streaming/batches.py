"""Streaming sources for tables and folders, and an exactly-once micro-batch sink for tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from labelmill.operators.images import measure_images
from labelmill.schemas import TABLES
from labelmill.session import passing_scratch, setting
from labelmill.sources.live_folder import watch_hocr_folder, watch_image_folder
from labelmill.sources.live_table import watch_table
from labelmill.sources.stores import Folder
from labelmill.sources.table import Table

# Disabled because state timeouts would otherwise trigger endless no-data micro-batches, so a stream never catches up.
_EMPTY_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"


def stream_table(
    source: Folder, name: str, output: Folder, columns: Sequence[str] | None = None
) -> DataFrame:
    """Stream the existing and new rows of a declared table without copying data. See ``live_table``."""
    schema = StructType(
        [TABLES[name][column] for column in columns or TABLES[name].names]
    )
    return watch_table(source.table(name), schema, f"{output.root}/ledgers/{name}")


def stream_hocr_files(
    source: Folder,
    output: Folder,
    interval_seconds: float | None = None,
    rereads: bool = False,
) -> DataFrame:
    """Stream the ``hocr_files`` table in ``source``, falling back to ``watch_hocr_folder`` on its ``hocr`` subfolder."""
    if _is_table(source, "hocr_files", output):
        return stream_table(source, "hocr_files", output)
    return watch_hocr_folder(
        f"{source.root}/hocr", output, interval_seconds, rereads=rereads
    )


def stream_image_sizes(
    source: Folder, output: Folder, interval_seconds: float | None = None
) -> DataFrame:
    """Stream ``measure_images`` results for the ``image_files`` table in ``source``, or else its ``images`` subfolder."""
    if _is_table(source, "image_files", output):
        return measure_images(stream_table(source, "image_files", output))
    return watch_image_folder(f"{source.root}/images", output, interval_seconds)


def write_batches(
    stream: DataFrame,
    target: Table,
    checkpoint_path: str,
    write_fn: Callable[[DataFrame, str], object],
    interval_seconds: float | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_fn(batch_df, tag)`` for each micro-batch not yet committed to ``target``.

    ``write_fn`` must finish by committing to ``target`` under that tag. Spark may replay the last batch after a
    restart, and the tag makes the write idempotent. The query is checkpointed at ``checkpoint_path``.
    If ``interval_seconds`` is set, return the running query with that trigger interval. Otherwise, process all
    available data and return the stopped query. Scratch tables created by ``write_fn`` last only for that batch.
    """
    # The query ID is stable across restarts and distinguishes this stream's batches from those of other streams.
    query_id: Future[str] = Future()

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}-{query_id.result()}"
        is_stateful = mode != "append"
        if not target.has(tag):
            if interval_seconds is None or is_stateful or not batch_df.isEmpty():
                with passing_scratch(target.spark):
                    write_fn(batch_df, tag)
        elif is_stateful:
            # A stateful query commits its state only when the batch is consumed, so run it through a no-op sink.
            batch_df.write.format("noop").mode("append").save()

    target.recover()
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch_once)
    )
    with setting(stream.sparkSession, _EMPTY_BATCHES_SETTING, "false"):
        query = writer.trigger(
            processingTime=f"{round(1000 * (interval_seconds or 0))} milliseconds"
        ).start()
    query_id.set_result(query.id)
    if interval_seconds is None:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query


def materialize_batch(df: DataFrame, target: Table) -> DataFrame:
    """Write a micro-batch result to a scratch table so that it can be reused without rereading the source."""
    return Folder.scratch(target.spark, "batch").create("rows", df)


def _is_table(source: Folder, name: str, output: Folder) -> bool:
    is_table = source.exists(name)
    output.pin_parameters(name, source="table" if is_table else "folder")
    return is_table
