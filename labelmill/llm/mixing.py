"""Mixes sources to target weights by apportioning fixed-size blocks of words with the Sainte-Laguë method."""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, islice, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.llm.documents import (
    WORD_PATTERN,
    one_row_per_id,
    null_to_empty,
    left_join_sparse,
)
from labelmill.operators.partitioning import repartition_if_small
from labelmill.session import scratch_table, create_local_df

# These two limits bound the source and shard tables, which are computed on the driver and broadcast.
MAX_SOURCES = 100_000
_MAX_FULL_SHARDS = 100_000
_MIN_DOCS_PER_SHARD = 128


@dataclass(frozen=True)
class Recipe:
    """Configuration for a weighted mix of sources.

    ``weights`` maps sources to weights; unlisted sources get weight 0. If it is a sequence, it is cycled
    over the sources in code point order, nulls last. The total word budget is ``budget`` times the corpus
    word count, and each source is capped at ``max_repeats`` times its own word count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 2
    block_words: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_repeats) < 0
            or self.block_words < 1
        ):
            raise ValueError(
                "a recipe needs weights, no negative number, and blocks of at least one word"
            )

    def weights_of(self, sources: Sequence[str | None]) -> list[Fraction]:
        if isinstance(self.weights, Mapping):
            return [Fraction(self.weights.get(source, 0)) for source in sources]
        return [
            Fraction(weight) for weight in islice(cycle(self.weights), len(sources))
        ]


@dataclass(frozen=True)
class _SourceAllocation:
    name: str | None
    size: int
    target: Fraction
    blocks: int
    shards: range


def plan_mix(docs: DataFrame, config: Recipe) -> DataFrame:
    """Compute how many words to sample from each document (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, its ``size`` in words, ``source_size``, the source's ``target``, ``taken`` (including repeats),
    ``first_word`` and ``source``. The sampled words begin at ``first_word`` and wrap around to the document's start.

    Blocks are apportioned to sources by target, then to each source's shards by size. Each shard arranges its
    documents in a ring in seeded random order and samples its quota of blocks from a seeded starting block.
    The sampled blocks are contiguous, so at most two documents per shard are split. The result depends on
    ids, sizes and the seed, but not on partitioning.

    Null or blank text has size 0, and text is never truncated. A null source is treated as a separate source. Null
    and duplicate ids are handled by ``one_row_per_id``. Empty input returns no rows.
    Other columns are ignored regardless of name.
    """
    spark = docs.sparkSession
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    deduplicated = repartition_if_small(
        one_row_per_id(docs.select("doc_id", "text", F.col("source").cast("string"))),
        "doc_id",
    )
    doc_sizes = scratch_table(
        deduplicated.select("doc_id", "source", word_count.alias("size")), "sizes"
    )

    sources = _apportion_sources(doc_sizes, config)
    source_rows = [
        (s.name, s.size, float(s.target), s.shards.start, len(s.shards))
        for s in sources
    ]
    source_lookup = create_local_df(
        spark,
        source_rows,
        "name string, source_size long, target double, first long, n_shards long",
    )
    sharded = doc_sizes.join(
        F.broadcast(source_lookup), F.col("source").eqNullSafe(F.col("name"))
    ).withColumn(
        "shard",
        F.col("first")
        + F.pmod(_seeded_hash("shard", config, "doc_id"), F.col("n_shards")),
    )

    shard_sizes = dict(sharded.groupBy("shard").agg(F.sum("size")).collect())
    quotas = []
    for source in sources:
        word_counts = [shard_sizes.get(shard, 0) for shard in source.shards]
        quotas += zip(
            source.shards,
            word_counts,
            sainte_lague(word_counts, source.blocks),
            strict=True,
        )
    shard_lookup = create_local_df(
        spark, quotas, "shard long, shard_size long, quota long"
    )
    selected = _select_blocks(sharded.join(F.broadcast(shard_lookup), "shard"), config)
    return selected.select(
        "doc_id", "size", "source_size", "target", "taken", "first_word", "source"
    )


def mix_documents(docs: DataFrame, config: Recipe) -> DataFrame:
    """Build the mix by emitting each row of ``docs``, unchanged, as many times as ``plan_mix`` samples it.

    Partially sampled documents are rounded to the nearest number of whole copies; documents with no words are dropped.
    Most documents use their source's default copy count and bypass the join with the plan.
    """
    docs = one_row_per_id(docs)
    copy_counts = plan_mix(docs, config).selectExpr(
        "doc_id",
        "source",
        "coalesce(int(round(try_divide(taken, size))), 0) AS copies",
        "coalesce(int(round(try_divide(target, source_size))), 0) AS usual",
    )
    plan = scratch_table(copy_counts, "copies")
    source_defaults = F.broadcast(plan.select("source", "usual").distinct())
    with_overrides = left_join_sparse(
        docs, plan.filter("copies <> usual").select("doc_id", "copies")
    )
    with_defaults = with_overrides.join(
        source_defaults, F.col("doc.source").cast("string").eqNullSafe(F.col("source"))
    )
    return with_defaults.select(
        "doc", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", "usual")))
    ).select("doc.*")


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap among the shares still below theirs."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for index in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        shares[index] = min(
            Fraction(caps[index]), total * weights[index] / remaining_weight
        )
        total = total - shares[index]
        remaining_weight = remaining_weight - weights[index]
    return shares


def sainte_lague(votes: Sequence[Fraction | int], seats: int) -> list[int]:
    """Assign each seat to the party with the highest quotient votes / (2 * seats won + 1); the first party wins ties."""
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    # Start from the rounded shares of slightly fewer seats, a state that seat-by-seat allocation would reach anyway.
    seats_won = [
        math.floor(
            Fraction(party_votes) * max(0, seats - len(votes)) / total + Fraction(1, 2)
        )
        for party_votes in votes
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * seats_won[party] + 1), party

    heap = sorted(map(make_heap_entry, range(len(votes))))
    for _ in range(seats - sum(seats_won)):
        party = heap[0][1]
        seats_won[party] += 1
        heapq.heapreplace(heap, make_heap_entry(party))
    return seats_won


def _apportion_sources(doc_sizes: DataFrame, config: Recipe) -> list[_SourceAllocation]:
    source_stats = doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*"))
    rows = source_stats.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"over {MAX_SOURCES} sources; weigh groups of them instead")
    if not rows:
        return []
    names, word_counts, doc_counts = zip(*rows)
    caps = [config.max_repeats * word_count for word_count in word_counts]
    targets = allocate_capped_shares(
        Fraction(config.budget) * sum(word_counts), config.weights_of(names), caps
    )
    blocks = sainte_lague(targets, round(sum(targets) / config.block_words))
    docs_per_shard = max(_MIN_DOCS_PER_SHARD, sum(doc_counts) / _MAX_FULL_SHARDS)
    shard_offsets = accumulate(
        (math.ceil(count / docs_per_shard) for count in doc_counts), initial=0
    )
    return list(
        map(
            _SourceAllocation,
            names,
            word_counts,
            targets,
            blocks,
            (range(*bounds) for bounds in pairwise(shard_offsets)),
        )
    )


def _select_blocks(docs: DataFrame, config: Recipe) -> DataFrame:
    """Add ``taken`` and ``first_word``, which describe each document's overlap with its shard's sampled block range."""
    size = F.col("size")
    ring_size = F.greatest("shard_size", F.lit(1))
    shard_window = Window.partitionBy("shard").orderBy(
        _seeded_hash("order", config, "doc_id"), "doc_id"
    )
    doc_offset = (
        F.sum(size).over(
            shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - size
    )
    start = (
        F.pmod(
            _seeded_hash("start", config, "shard"),
            F.ceil(ring_size / config.block_words),
        )
        * config.block_words
    )
    end = start + F.least(
        F.col("quota") * config.block_words, F.col("shard_size") * config.max_repeats
    )

    def count_words_before(position: Column) -> Column:
        partial_cycle_words = F.greatest(
            F.lit(0), F.least(size, position % ring_size - F.col("before"))
        )
        return F.call_function("div", position, ring_size) * size + partial_cycle_words

    relative_start = start - F.col("before")
    first_word = F.when(relative_start.between(0, size - 1), relative_start).otherwise(
        0
    )
    with_offsets = docs.withColumn("before", doc_offset)
    return with_offsets.withColumns(
        {
            "taken": count_words_before(end) - count_words_before(start),
            "first_word": first_word,
        }
    )


def _seeded_hash(salt: str, config: Recipe, key: str) -> Column:
    return F.xxhash64(F.lit(f"{salt} {config.seed}"), key)
