"""Partition a large catalogue into blocks and route each spelling only to those that could contain its best match.

Scoring a few similar names first gives each spelling a lower bound on its final score. Blocks group names
by length and letter counts, which gives an upper bound on the score of any name in a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from labelmill.functions.signatures import minhash_signatures
from labelmill.functions.similarity import similarity
from labelmill.operators.partitioning import salted_join
from labelmill.operators.relational import add_row_numbers
from labelmill.session import scratch_table

NAMES_PER_BLOCK = 4_000
# The block size grows to stay within this count, which limits the broadcast table of per-block min/max statistics.
MAX_BLOCKS = 100_000

# Letters are bucketed by code point into this many classes for counting.
_NUM_LETTER_CLASSES = 8
# Large signatures find very similar names; small ones provide a fallback when there are none.
_CANDIDATE_SIGNATURE_SIZES = (3, 4, 4, 5, 5, 6, 8, 12) * 4


class BlockedNames:
    """A catalogue partitioned into ``n_blocks`` blocks. ``rows`` holds the choices with their ``block`` id."""

    def __init__(self, choices: DataFrame):
        with_letter_counts = scratch_table(
            choices.withColumn("profile", _letter_count_column("name")), "names"
        )
        numbered, n_names = add_row_numbers(
            with_letter_counts, "place", start=0, order_by=["profile", "name"]
        )
        block_size = max(NAMES_PER_BLOCK, math.ceil(n_names / MAX_BLOCKS))
        blocked = numbered.withColumn("block", F.expr(f"int(place DIV {block_size})"))
        self.rows = blocked.drop("place", "profile")
        self.n_blocks = math.ceil(n_names / block_size)

        min_max_exprs = (
            agg_fn(F.col("profile")[n])
            for agg_fn in (F.min, F.max)
            for n in range(1 + _NUM_LETTER_CLASSES)
        )
        block_stats = (
            blocked.groupBy("block")
            .agg(F.array(*min_max_exprs).alias("ends"))
            .toArrow()
            .sort_by("block")
        )
        self._outlines = choices.sparkSession.sparkContext.broadcast(
            np.stack(block_stats["ends"].to_numpy())
        )
        name_per_key = (
            _with_blocking_keys(self.rows.select("name"), "name")
            .groupBy("clue")
            .agg(F.min("name").alias("name"))
        )
        self._guesses = scratch_table(name_per_key, "guesses")

    def visits(
        self,
        spellings: DataFrame,
        scorer: str,
        cutoff: int,
        top: int,
        pair_counter: Accumulator | None = None,
    ) -> DataFrame:
        """Return one row per ``spelling`` and ``block`` that could contain or tie its ``top`` matches.

        ``floor`` is the minimum score that a name must reach to be one of those matches.
        """
        candidates = (
            salted_join(
                _with_blocking_keys(spellings, "spelling"), self._guesses, ["clue"]
            )
            .drop("clue")
            .distinct()
        )
        scored = candidates.withColumn(
            "score", similarity("spelling", "name", scorer, pair_counter)
        ).groupBy("spelling")
        kth_best_scores = scored.agg(
            F.get(F.sort_array(F.collect_list("score"), asc=False), top - 1).alias(
                "score"
            )
        )
        min_scores = spellings.join(kth_best_scores, "spelling", "left").withColumn(
            "score", F.greatest("score", F.lit(cutoff))
        )
        block_stats = self._outlines

        def find_candidate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lowest, highest = np.hsplit(block_stats.value, 2)
            chunk_size = max(1, MAX_BLOCKS // len(lowest))
            for chunk in (
                batch.slice(start, chunk_size)
                for batch in batches
                for start in range(0, len(batch), chunk_size)
            ):
                queries = zip(
                    chunk["spelling"].to_pylist(),
                    chunk["score"].to_pylist(),
                    strict=True,
                )
                blocks = [
                    np.flatnonzero(
                        _score_upper_bounds(_letter_counts(text), lowest, highest)
                        >= min_score
                    )
                    for text, min_score in queries
                ]
                yield chunk.append_column(
                    "blocks", pa.array(blocks, pa.list_(pa.int32()))
                )

        with_blocks = min_scores.mapInArrow(
            find_candidate_blocks, "spelling string, score int, blocks array<int>"
        )
        return with_blocks.selectExpr(
            "spelling", "score AS floor", "explode(blocks) AS block"
        )


def _with_blocking_keys(df: DataFrame, text: str) -> DataFrame:
    return df.withColumn(
        "clue",
        F.explode(
            F.array_append(
                minhash_signatures(text, _CANDIDATE_SIGNATURE_SIZES), F.xxhash64(text)
            )
        ),
    )


def _letter_counts(text: str) -> np.ndarray:
    """Return the length of ``text`` followed by its letter count for each class."""
    classes = np.frombuffer(text.encode("utf-32-le"), np.uint32) % _NUM_LETTER_CLASSES
    return np.append(len(text), np.bincount(classes, minlength=_NUM_LETTER_CLASSES))


def _letter_count_column(text: str) -> Column:
    def count_letters(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_letter_counts(value) for value in texts.to_pylist()], pa.list_(pa.int32())
        )

    return F.arrow_udf(count_letters, ArrayType(IntegerType()))(text)


def _score_upper_bounds(
    counts: np.ndarray, lowest: np.ndarray, highest: np.ndarray
) -> np.ndarray:
    """Return each block's score upper bound, valid for any scorer since letters missing from one side cannot match."""
    matchable = counts[0] - np.maximum(counts - highest, 0)[:, 1:].sum(axis=1)
    surplus = np.maximum(lowest - counts, 0)[:, 1:].sum(axis=1)
    best_length = np.clip(matchable + surplus, lowest[:, 0], highest[:, 0])
    return np.rint(
        200 * np.minimum(matchable, best_length - surplus) / (counts[0] + best_length)
    )
