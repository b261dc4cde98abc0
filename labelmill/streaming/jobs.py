"""Streaming jobs. Each takes a stream, a target table and a checkpoint path.

Every job can be restarted without losing or duplicating rows, even if its source table is resent in full.
Late data is never dropped. See ``write_batches`` for ``interval_seconds`` and the returned query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelmill.learning.svm import KernelClassifier
from labelmill.operators import extent, hocr, images
from labelmill.operators.ingest import read_arrived_scans, still_unread
from labelmill.operators.labels import weak_labels
from labelmill.operators.matching import NameMatcher
from labelmill.operators.partitioning import repartition_per_core
from labelmill.plans.ingest import WordWriter, store_page_sizes
from labelmill.session import setting
from labelmill.sources.layouts import MIN_PARTS, Bucketed
from labelmill.sources.live_table import is_resent
from labelmill.sources.summaries import summarize_scans
from labelmill.sources.table import Table
from labelmill.streaming.batches import materialize_batch, write_batches
from labelmill.streaming.extent_state import (
    IDLE_SECONDS,
    RECORDS_PER_BATCH,
    stream_extent_updates,
)

_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _append_batches(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    target: Table,
    checkpoint_path: str,
    interval_seconds: float | None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, tag: str) -> None:
        result_df = transform(batch_df.drop("resent"))
        target.append(
            (
                result_df.exceptAll(target.read())
                if target.exists() and is_resent(batch_df)
                else result_df
            ),
            tag,
        )

    return write_batches(stream, target, checkpoint_path, write_batch, interval_seconds)


def store_words(
    hocr_files: DataFrame,
    queue: DataFrame,
    words: Table,
    checkpoint_path: str,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Append the words of each queued record when its hOCR file arrives. ``queue`` must be materialized."""
    writer = WordWriter(words, summarize_scans(words))

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        pending_df = (
            materialize_batch(still_unread(queue, summarize_scans(words)), words)
            if is_resent(batch_df)
            else queue
        )
        writer.append(read_arrived_scans(pending_df, batch_df, streamed=True), tag)

    return write_batches(
        hocr_files, words, checkpoint_path, write_batch, interval_seconds
    )


def label_words(
    words: DataFrame,
    candidates: DataFrame,
    labels: Table,
    checkpoint_path: str,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Append weak labels for incoming words. ``candidates`` should be materialized."""
    return _append_batches(
        words,
        lambda batch_df: weak_labels(batch_df, candidates),
        labels,
        checkpoint_path,
        interval_seconds,
    )


def match_strings(
    strings: DataFrame,
    matcher: NameMatcher,
    matches: Table,
    checkpoint_path: str,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Append each incoming string with its best match in the catalogue."""
    return _append_batches(
        strings, matcher.match, matches, checkpoint_path, interval_seconds
    )


def classify_files(
    hocr_files: DataFrame,
    model: KernelClassifier,
    predictions: Table,
    checkpoint_path: str,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Append the predicted field of every word with a usable position, using only its hOCR file."""

    def classify_batch(batch_df: DataFrame) -> DataFrame:
        return model.classify(
            extent.file_words_within_extent(
                hocr.parse_files(repartition_per_core(batch_df, "path"))
            )
        )

    return _append_batches(
        hocr_files, classify_batch, predictions, checkpoint_path, interval_seconds
    )


def track_extents(
    words: DataFrame,
    extents: Table,
    checkpoint_path: str,
    interval_seconds: float | None = None,
    idle_seconds: float = IDLE_SECONDS,
    num_buckets: int = MIN_PARTS,
) -> StreamingQuery:
    """Expand each record's stored extent to cover its incoming words, however late they arrive.

    State is kept only for records that received a word within ``idle_seconds``, and avoids writes for words that do
    not expand their extent. A new table has ``num_buckets`` buckets, and a batch touches only those for its keys.
    """
    extent_updates = stream_extent_updates(words, idle_seconds)
    extents.start_empty(
        extent_updates.schema, Bucketed(key="occid", buckets=num_buckets)
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        updates_df = materialize_batch(batch_df, extents)
        extents.merge(
            updates_df.select("occid"),
            lambda existing_df: extent.merge_extents(
                existing_df.unionByName(updates_df)
            ),
            tag,
        )

    with setting(words.sparkSession, _BATCH_ROWS_SETTING, str(RECORDS_PER_BATCH)):
        return write_batches(
            extent_updates,
            extents,
            checkpoint_path,
            write_batch,
            interval_seconds,
            mode="update",
        )


def apply_page_sizes(
    image_files: DataFrame,
    words: Table,
    unreadable: Table,
    checkpoint_path: str,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Set the page size on the words of each incoming image, and record unreadable files.

    A batch rewrites only the word table files in which a size changes. If the table is partitioned or bucketed by
    ``filename`` or ``occid``, it reads only the partitions that contain its scans.
    """

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        sizes_df = materialize_batch(images.measure_images(batch_df), words)
        if not unreadable.has(tag):
            unreadable.replace(
                "path", images.unreadable_paths(sizes_df), deleting=sizes_df, tag=tag
            )
        store_page_sizes(words, images.readable_sizes(sizes_df), tag)

    return write_batches(
        image_files, words, checkpoint_path, write_batch, interval_seconds
    )


def track_intake(
    hocr_files: DataFrame,
    daily_counts: Table,
    checkpoint_path: str,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain daily file and word counts. Totals accumulate in the table, so the stream is stateless."""

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        counts_df = hocr.daily_ingestion_report(
            hocr.parse_files(
                repartition_per_core(batch_df, "path"), "modified", with_words=False
            )
        )
        if daily_counts.exists() and not is_resent(batch_df):
            sum_exprs = (F.sum(name).alias(name) for name in counts_df.columns[1:])
            counts_df = (
                counts_df.unionByName(daily_counts.read())
                .groupBy("day")
                .agg(*sum_exprs)
            )
        daily_counts.replace("day", counts_df, tag=tag)

    return write_batches(
        hocr_files, daily_counts, checkpoint_path, write_batch, interval_seconds
    )
