"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.llm.batches import Batches, map_batches
from labelmill.llm.byte_index import find_near_duplicate_edges
from labelmill.llm.documents import one_row_per_id, null_to_empty, exclude_documents
from labelmill.operators.components import connected_components
from labelmill.operators.partitioning import salted_join, repartition_if_small
from labelmill.session import scratch_table

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

_HASH_SEED = 42
# Long texts are processed in chunks of about this size, each ending on a word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each document (``doc_id``, ``text``).

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the smallest id in
    the connected component. The search finds every edge. Identical fingerprints are deduplicated before it runs.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Texts are never truncated.
    Null and duplicate ids are resolved by ``one_row_per_id``. Empty input returns no rows.
    Other columns are ignored, regardless of name.
    """
    fingerprints = scratch_table(
        compute_fingerprints(
            one_row_per_id(docs.select("doc_id", "text")), shingle_words
        ),
        "simhashes",
    )
    nodes = scratch_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "simhashes",
    )
    roots = connected_components(find_near_duplicate_edges(nodes, max_distance))
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    joined = salted_join(
        fingerprints.withColumnRenamed("doc_id", "id"), components, ["fingerprint"]
    )
    return joined.select(F.col("id").alias("doc_id"), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``near_duplicate_groups``, with all its columns."""
    docs = one_row_per_id(docs)
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_documents(docs, groups.filter("doc_id <> component_id"))


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            values = [
                _simhash(text, shingle_words) for text in batch["utf8"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": pa.array(values, pa.int64())}
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("utf8")
    )
    return map_batches(
        repartition_if_small(texts, "doc_id"),
        fingerprint_batches,
        "doc_id bigint, fingerprint bigint",
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of ``size`` words, one iterator per chunk. A text with fewer words is a single shingle.

    On bytes, ``lower`` and ``split`` only recognise ASCII letters and whitespace.
    """
    words: list[bytes] = []
    found_any = False
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, found_any = words[len(words) - size + 1 :], True
    if words and not found_any:
        yield iter([b" ".join(words)])
