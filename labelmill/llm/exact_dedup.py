"""Exact deduplication that narrows candidates in stages: by length, then prefix hash, then full-text hash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.llm.documents import (
    ascii_lower,
    one_row_per_id,
    null_to_empty,
    exclude_documents,
)
from labelmill.operators.grouping import flag_likely_members, with_group_aggregates
from labelmill.session import scratch_table

PREFIX_CHARS = 256

_LENGTH_KEYS = ("n_bytes",)
_LENGTH_AND_PREFIX_KEYS = ("n_bytes", "prefix_hash")


def text_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 digest of the normalised text, used for the final equality check."""
    return F.sha2(ascii_lower(null_to_empty(text)), 256)


def exact_duplicate_groups(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document (``doc_id``, ``text``).

    Texts are duplicates if they are identical after ASCII lower-casing; the largest id in each group is kept.
    A text is lower-cased and hashed in full only if another has the same length and first ``prefix_chars``
    characters, so ``prefix_chars`` affects performance but never the result. The texts are not shuffled.

    Null text is treated as empty, and texts are never truncated. Missing and duplicate ids
    are resolved by ``one_row_per_id``. Empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    keyed_docs = one_row_per_id(
        docs.select("doc_id", null_to_empty("text").alias("text"))
    ).withColumns(
        {
            "n_bytes": F.octet_length("text"),
            "prefix_hash": F.xxhash64(ascii_lower(F.left("text", F.lit(prefix_chars)))),
        }
    )
    doc_keys = scratch_table(keyed_docs.drop("text"), "outlines")
    length_matches = _filter_duplicate_candidates(doc_keys, doc_keys, _LENGTH_KEYS)
    prefix_matches = _filter_duplicate_candidates(
        keyed_docs, length_matches, _LENGTH_AND_PREFIX_KEYS
    )
    digests = scratch_table(
        prefix_matches.select("doc_id", F.unhex(text_digest("text")).alias("digest")),
        "digests",
    )
    groups = with_group_aggregates(
        digests,
        ["digest"],
        "doc_id",
        keep_id=(F.max, "doc_id"),
        group_size=(F.sum, F.lit(1)),
    )
    return (
        doc_keys.join(groups.filter("group_size > 1"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
        )
        .withColumn("kept", F.col("doc_id") == F.col("keep_id"))
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate ``docs`` using ``exact_duplicate_groups``, preserving all columns."""
    docs = one_row_per_id(docs)
    return exclude_documents(
        docs, exact_duplicate_groups(docs, prefix_chars).filter("NOT kept")
    )


def _filter_duplicate_candidates(
    df: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to keys that are duplicated in ``candidates``. A few harmless false positives may remain."""
    duplicate_keys = candidates.groupBy(*keys).count().filter("count > 1")
    return (
        flag_likely_members(df, duplicate_keys, keys, "survives")
        .filter("survives")
        .drop("survives")
    )
