"""Removes lines that are duplicated across documents, such as menus, licences and quoted passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.llm.documents import (
    WHITESPACE,
    ascii_lower,
    evaluate_once,
    one_row_per_id,
    null_to_empty,
    left_join_sparse,
)
from labelmill.operators.partitioning import (
    get_shuffle_partitions,
    repartition_if_small,
)
from labelmill.session import scratch_table

MIN_LINE_CHARS = 10

_HASH_BYTES = 16
# Number of lines sampled per partition to detect hot keys.
_SAMPLES_PER_PARTITION = 100
# A line hash is a hot key if its rows would fill a tenth of a partition.
_HOT_KEYS_PER_PARTITION = 10


def compute_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the ``keep`` bitmap for every document (``doc_id``, ``text``).

    Lines are compared after trimming ASCII whitespace and ASCII lower-casing. A line of at least ``min_chars``
    characters is kept only in the smallest ``doc_id`` that contains it, including any repeats within that document;
    shorter lines are always kept. ``keep`` is run-length encoded as the zero-based ``start`` and the ``length`` of
    each run of kept lines. Only hashes are shuffled. Use ``apply_keep_bitmap`` to apply the result.

    Null or empty text counts as one empty line, and texts are never truncated. Missing and duplicate
    ids are resolved by ``one_row_per_id``. Empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    lines = scratch_table(
        _hash_lines(one_row_per_id(docs.select("doc_id", "text")), min_chars), "lines"
    )
    line_counts = lines.groupBy("doc_id").agg(F.count("*").alias("n_lines"))
    duplicate_lines = _find_duplicate_lines(lines.filter("hash IS NOT NULL"))
    dropped_by_doc = duplicate_lines.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("position")).alias("dropped")
    )
    dropped_positions = F.coalesce("dropped", F.array())
    return line_counts.join(dropped_by_doc, "doc_id", "left").select(
        "doc_id",
        "n_lines",
        F.size(dropped_positions).cast("long").alias("n_dropped"),
        _runs_between_dropped_lines(
            dropped_positions, F.col("n_lines").cast("int")
        ).alias("keep"),
    )


def apply_keep_bitmap(text: Column | str, keep: Column | str) -> Column:
    """Return ``text`` with only the lines marked in the ``keep`` bitmap. Null input returns null."""

    def slice_runs(lines: Column) -> Column:
        return F.transform(
            keep, lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )

    return F.array_join(F.flatten(evaluate_once(F.split(text, "\n"), slice_runs)), "\n")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Remove duplicate lines from ``text`` using ``compute_keep_bitmaps``, and update ``n_chars`` if present.

    A document whose lines are all dropped is kept with empty text. Other columns pass through unchanged.
    Documents with no dropped lines bypass the join with the bitmaps; see ``left_join_sparse``.
    """
    docs = one_row_per_id(docs)
    bitmaps = scratch_table(
        compute_keep_bitmaps(docs, min_chars)
        .filter("n_dropped > 0")
        .select("doc_id", "keep"),
        "bitmaps",
    )
    text = F.when(
        F.col("keep").isNotNull(), apply_keep_bitmap("doc.text", "keep")
    ).otherwise(F.col("doc.text"))
    docs_with_bitmaps = left_join_sparse(docs, bitmaps)
    cleaned = docs_with_bitmaps.select(
        F.col("doc").withField("text", text).alias("doc")
    ).select("doc.*")
    return (
        cleaned.withColumn("n_chars", F.char_length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc_id``, ``position`` and ``hash`` for every line; the hash is null if the line is too short to drop."""
    exploded_lines = F.posexplode(F.split(null_to_empty("text"), "\n")).alias(
        "position", "line"
    )
    lines = repartition_if_small(docs, "doc_id").select("doc_id", exploded_lines)
    stripped = F.btrim("line", F.lit(WHITESPACE))
    line_hash = F.substring(F.unhex(F.sha2(ascii_lower(stripped), 256)), 1, _HASH_BYTES)
    return lines.select(
        "doc_id",
        "position",
        F.when(F.char_length(stripped) >= min_chars, line_hash).alias("hash"),
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that also occur in a document with a smaller id.

    Hashes are range-partitioned and sorted by document and position, so each window starts with the first
    occurrence. A hot key would skew its partition. Its occurrences after a known ``witness`` document cannot be
    the first, so they are salted by document id, which lets range partitioning split them across partitions.
    """
    lines_with_witness = lines.join(F.broadcast(_find_hot_keys(lines)), "hash", "left")
    salted_lines = lines_with_witness.withColumn(
        "late_doc", F.when(F.col("doc_id") > F.col("witness"), F.col("doc_id"))
    )
    window = Window.partitionBy("hash", "late_doc").orderBy("doc_id", "position")
    first_doc = F.first("doc_id").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lines_with_first_doc = salted_lines.repartitionByRange(
        "hash", "late_doc"
    ).withColumn("first_doc", first_doc)
    return lines_with_first_doc.filter(
        "late_doc IS NOT NULL OR doc_id > first_doc"
    ).select("doc_id", "position")


def _find_hot_keys(lines: DataFrame) -> DataFrame:
    """Return the most frequent hashes, at most a few per partition, with their smallest sampled ``doc_id`` as ``witness``.

    Which hashes are selected affects performance only, never the deduplication result.
    """
    n_partitions = get_shuffle_partitions(lines)
    sample_modulus = lines.count() // (n_partitions * _SAMPLES_PER_PARTITION) + 1
    sampled_lines = lines.filter(
        F.pmod(F.xxhash64("doc_id", "position"), sample_modulus) == 0
    )
    hash_counts = sampled_lines.groupBy("hash").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("witness")
    )
    hot_keys = hash_counts.filter(
        F.col("n") >= _SAMPLES_PER_PARTITION // _HOT_KEYS_PER_PARTITION
    )
    return (
        hot_keys.orderBy(F.desc("n"), "hash")
        .limit(n_partitions * _HOT_KEYS_PER_PARTITION)
        .drop("n")
    )


def _runs_between_dropped_lines(dropped_positions: Column, n_lines: Column) -> Column:
    def build_run(prev_dropped: Column, next_dropped: Column) -> Column:
        return F.struct(
            (prev_dropped + 1).alias("start"),
            (next_dropped - prev_dropped - 1).alias("length"),
        )

    runs = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        build_run,
    )
    return F.filter(runs, lambda run: run["length"] > 0)
