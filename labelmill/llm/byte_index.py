"""Finds near-duplicate 64-bit fingerprints using an inverted index keyed by byte position and value.

d differing bits affect at most d of the 8 bytes, so a pair within Hamming distance d is guaranteed to match
in at least 8 - d byte positions. Candidate pairs from the same posting list are first filtered on their number
of matching bytes, then verified by Hamming distance.

A single-byte posting list holds about 1/256 of all fingerprints. However, a near-duplicate pair also matches in
k of its first d + k bytes, for any k up to 8 - d, so lists can be intersected k at a time without missing a pair
(Wang, Li and Feng, 2012). The depth k is the smallest that keeps lists short; it does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.llm.batches import Batches, map_batches, rebatch_by_group
from labelmill.operators.components import EDGE_SCHEMA, contract_edges
from labelmill.operators.partitioning import salted_join, repartition_if_small
from labelmill.session import scratch_table

_FINGERPRINT_BYTES = 8
# The index depth is increased while the average number of comparisons per posting exceeds this.
SHORT_LIST = 64
# Posting lists over twice this length are split into blocks, and each pair of blocks becomes one work unit.
BLOCK_POSTINGS = 1024


def find_near_duplicate_edges(nodes_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all pairs within ``max_distance`` bits.

    ``nodes_df`` must be a materialized table with one ``node`` per distinct ``fingerprint``. Pairs are never
    materialized as rows: each task reduces its verified pairs to a spanning forest.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"only distances from 0 to {_FINGERPRINT_BYTES - 1} guarantee a shared byte, not {max_distance}"
        )

    def find_partition_edges(batches: Batches) -> Batches:
        unit_batches = rebatch_by_group(batches, ["unit"])
        return contract_edges(
            pairs
            for postings in unit_batches
            for pairs in _find_verified_pairs(postings, max_distance)
        )

    work_units_df = (
        _assign_work_units(*_build_inverted_index(nodes_df, max_distance))
        .repartition("unit")
        .sortWithinPartitions("unit")
    )
    return map_batches(work_units_df, find_partition_edges, EDGE_SCHEMA).distinct()


def _build_inverted_index(
    nodes_df: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the postings (``list``, ``id``, ``fingerprint``) at a suitable depth, and each long list's ``length``."""
    num_nodes = nodes_df.count()
    max_depth = _FINGERPRINT_BYTES - max_distance
    depth = next(
        (
            depth
            for depth in range(1, max_depth)
            if num_nodes <= SHORT_LIST * 256**depth
        ),
        max_depth,
    )
    while True:
        postings_df = _postings(
            repartition_if_small(nodes_df, "node"), max_distance, depth
        )
        list_lengths_df = postings_df.groupBy("list").agg(F.count("*").alias("length"))
        long_lists_df = scratch_table(
            list_lengths_df.filter(F.col("length") > SHORT_LIST), "lists"
        )
        comparison_budget = (
            SHORT_LIST * num_nodes * math.comb(max_distance + depth, depth)
        )
        if (
            depth == max_depth
            or (long_lists_df.agg(F.sum(F.pow("length", 2))).first()[0] or 0)
            <= comparison_budget
        ):
            return postings_df, long_lists_df
        depth += 1


def _postings(nodes_df: DataFrame, max_distance: int, depth: int) -> DataFrame:
    masks = [
        int.from_bytes(
            bytes(
                0xFF * (position in positions) for position in range(_FINGERPRINT_BYTES)
            ),
            "little",
            signed=True,
        )
        for positions in combinations(range(max_distance + depth), depth)
    ]
    exploded_df = nodes_df.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<bigint>"))
    )
    # Hash collisions are harmless: the colliding posting lists are just searched together.
    list_id = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return exploded_df.select(
        list_id.alias("list"), F.col("node").alias("id"), "fingerprint"
    )


def _assign_work_units(postings_df: DataFrame, long_lists_df: DataFrame) -> DataFrame:
    """Assign postings to work units of up to about two blocks, so any two from the same list share a ``unit``."""
    skewed_lists_df = long_lists_df.filter(F.col("length") > 2 * BLOCK_POSTINGS)
    joined_df = salted_join(postings_df, skewed_lists_df, ["list"], "left")
    num_blocks = F.coalesce(F.ceil(F.col("length") / BLOCK_POSTINGS), F.lit(2))
    block_id = F.pmod(F.xxhash64("id"), num_blocks)
    other_block_id = F.pmod(block_id + F.col("step"), num_blocks)
    unit_id = F.xxhash64(
        "list", F.least(block_id, other_block_id), F.greatest(block_id, other_block_id)
    )
    replicated_df = joined_df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), num_blocks - 1))
    )
    return replicated_df.select(unit_id.alias("unit"), "id", "fingerprint")


def _find_verified_pairs(
    postings: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the near-duplicate pairs within each work unit, vectorized across units one row offset at a time."""
    unit_ids = postings["unit"].to_numpy()
    node_ids = postings["id"].to_numpy()
    fingerprints = postings["fingerprint"].to_numpy().view(np.uint64)
    unit_ends = np.searchsorted(unit_ids, unit_ids, side="right")
    left_idx = np.arange(len(unit_ids))
    for offset in count(1):
        left_idx = left_idx[left_idx + offset < unit_ends[left_idx]]
        if not len(left_idx):
            return
        diff_bits = fingerprints[left_idx] ^ fingerprints[left_idx + offset]
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        is_candidate = matching_bytes >= _FINGERPRINT_BYTES - max_distance
        verified_idx = left_idx[is_candidate][
            np.bitwise_count(diff_bits[is_candidate]) <= max_distance
        ]
        if len(verified_idx):
            yield np.stack([node_ids[verified_idx], node_ids[verified_idx + offset]])
