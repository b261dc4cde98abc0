"""Shared document helpers for id handling, word splitting and case normalisation."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.operators.grouping import (
    BLOOM_ADDRESS_BITS,
    flag_likely_members,
    unique_column_name,
)
from labelmill.session import scratch_table

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# With more keys than bits, the Bloom filter saves too little shuffling to justify a second scan.
_MAX_SIEVED = 64 << BLOOM_ADDRESS_BITS


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def sanitise_utf8(text: Column | str) -> Column:
    """Apply ``null_to_empty`` and replace invalid UTF-8, which Spark tolerates but Python rejects, with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A to Z only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, preventing Spark from re-evaluating ``value`` for every array element."""
    return F.transform(F.array(value), func)[0]


def one_row_per_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Deduplicate ``rows`` by ``key`` so that each id identifies exactly one row.

    Rows with a null id are dropped. Among rows with the same id, whether identical or conflicting, the one with
    the greatest ``content`` is kept, and the other columns break ties. Detecting duplicates reads only the id
    column, and rows with a unique id are rarely shuffled.
    """
    non_null = rows.filter(F.col(key).isNotNull())
    duplicate_ids = (
        non_null.select(key).groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_ids.isEmpty():
        return non_null
    flag_col = unique_column_name(rows, "may_repeat")
    group_col = unique_column_name(rows, "group")
    row = F.struct("*")
    flagged = flag_likely_members(
        non_null, scratch_table(duplicate_ids, "ids"), [key], flag_col
    )
    unique, candidates = (
        flagged.filter(F.col(flag_col) == value).drop(flag_col)
        for value in (False, True)
    )
    max_row = F.max_by(row, F.struct(content, F.to_json(row))).alias("row")
    deduped = candidates.groupBy(F.col(key).alias(group_col)).agg(max_row)
    # Take the id from the grouping key, so column pruning can skip the text when only ids are needed.
    return unique.union(
        deduped.select(group_col, "row.*")
        .withColumn(key, F.col(group_col))
        .drop(group_col)
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``."""
    # Materialise the ids so Spark knows their size and can broadcast a small set instead of shuffling the text.
    ids = scratch_table(excluded.select("doc_id"), "unwanted")
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full row as a ``doc`` struct, to avoid column name collisions in joins."""
    return docs.select("doc_id", F.struct("*").alias("doc"))


def left_join_sparse(docs: DataFrame, sparse_df: DataFrame) -> DataFrame:
    """Left join ``wrap_in_struct(docs)`` to ``sparse_df`` on ``doc_id``.

    Only matching documents and a few Bloom filter false positives are shuffled; the rest bypass the join and get
    nulls. ``sparse_df`` must have at most one row per ``doc_id``, and should be materialised.
    """
    if sparse_df.count() > _MAX_SIEVED:
        return wrap_in_struct(docs).join(
            sparse_df.hint("shuffle_hash"), "doc_id", "left"
        )
    flagged = flag_likely_members(
        wrap_in_struct(docs), sparse_df, ["doc_id"], "may_differ"
    )
    unmatched, candidates = (
        flagged.filter(F.col("may_differ") == value).drop("may_differ")
        for value in (False, True)
    )
    null_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in sparse_df.drop("doc_id").schema
    }
    return candidates.join(sparse_df.hint("shuffle_hash"), "doc_id", "left").union(
        unmatched.withColumns(null_cols)
    )
