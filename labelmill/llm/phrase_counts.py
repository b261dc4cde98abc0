"""Computes exact per-language word and phrase counts for a corpus using counting quotient filters.

1. The texts are scanned once. Each *shard* is dictionary-encoded as its distinct words and a stream of local codes.
2. The dictionaries are aggregated. Words frequent enough to appear in a frequent phrase get global ids, which are
   joined back to the shards; the vocabulary is never collected to the driver.
3. Each shard counts its n-grams of word ids into filters, one per key range.
4. Filters for the same range are merged in rounds, each covering more shards and a narrower range. All merges are
   roughly the same size, regardless of corpus size or phrase frequency skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from labelmill.llm.batches import Batches, map_batches
from labelmill.llm.documents import null_to_empty
from labelmill.llm.quotient_filter import (
    FILTER_SCHEMA,
    KeyCounts,
    KeyLayout,
    decode_varints,
    encode_varints,
)
from labelmill.llm.words import Words
from labelmill.operators.partitioning import (
    salted_join,
    get_shuffle_partitions,
    repartition_if_small,
)
from labelmill.operators.relational import add_row_numbers
from labelmill.session import scratch_table, run_concurrently

UNKNOWN_LANGUAGE = "und"

# Target shard size. A shard is flushed after the batch that reaches this threshold.
SHARD_BYTES = 12 << 20
# Approximate upper bound on the number of keys per merge.
KEYS_PER_MERGE = 1 << 20
# Each round narrows the key ranges by at most this many bits, so filters stay large enough to be space-efficient.
BITS_PER_ROUND = 8

# Phrases never span these delimiters.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_SEPARATORS = b" \t" + _PHRASE_DELIMITERS
# Sentinel for a phrase boundary or a rare word in a stream of local codes or word ids.
_GAP_ID = 0

# Each shard has one row per distinct word with its local code (``number``), plus one row with a ``stream`` of ``n`` codes.
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "number": pa.int32(),
        "lang": pa.string(),
        "word": pa.binary(),
        "n": pa.int64(),
        "stream": pa.binary(),
    }
)
_FILTER_SCHEMA = pa.schema(
    [("n_words", pa.int64()), ("pool", pa.int64()), *FILTER_SCHEMA]
)
_PHRASE_SCHEMA = pa.schema({"ids": pa.list_(pa.int64()), "f": pa.int64()})


class PhraseCounts(NamedTuple):
    """Count tables. ``words`` has ``word_id``, ``lang``, ``word`` and frequency ``f``, with one id per word and language.

    ``phrases`` has a unique ``id``, its word ``ids`` and ``f``. ``totals`` has ``lang`` and its total word count ``n``.
    """

    words: DataFrame
    phrases: DataFrame
    totals: DataFrame


def count_phrases(docs: DataFrame, max_words: int, min_count: int) -> PhraseCounts:
    """Count words and phrases of up to ``max_words`` seen at least ``min_count`` times in ``docs`` (``text``, ``lang``)."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    texts = repartition_if_small(
        docs.select(lang, null_to_empty("text").cast("binary").alias("text")), "text"
    )
    encode = partial(_encode_shards, shard_bytes=SHARD_BYTES)
    shards = scratch_table(
        map_batches(texts, encode, from_arrow_schema(_SHARD_SCHEMA)), "shards"
    )
    entries = shards.where("number IS NOT NULL")
    streams = shards.where("number IS NULL")

    frequent_words = (
        entries.groupBy("word", "lang")
        .agg(F.sum("n").alias("f"))
        .where(F.col("f") >= min_count)
    )
    (words_with_ids, n_ids), (n_tokens,) = run_concurrently(
        docs.sparkSession,
        lambda: add_row_numbers(frequent_words, "word_id", start=_GAP_ID + 1),
        streams.agg(F.sum("n")).first,
    )
    words = scratch_table(words_with_ids, "vocabulary")
    shard_vocabularies = salted_join(
        entries.select("word", "lang", "shard", "number"), words, ["word", "lang"]
    )

    n_merges = max(
        (n_tokens or 0) // KEYS_PER_MERGE,
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    total_bits = (n_merges - 1).bit_length()
    range_bits = [*range(BITS_PER_ROUND, total_bits, BITS_PER_ROUND), total_bits]
    layouts = {
        n_words: KeyLayout(n_words, max(n_ids.bit_length(), total_bits))
        for n_words in range(2, max_words + 1)
    }

    def count_shard(stream: pa.Table, vocabulary: pa.Table) -> pa.Table:
        return _build_shard_filters(
            stream.to_pylist()[0], vocabulary, list(layouts.values()), range_bits[0]
        )

    def group_by_shard(df: DataFrame, *columns: str) -> GroupedData:
        projected = df.select("shard", *columns).toDF("shard", *columns)
        return projected.repartition(get_shuffle_partitions(docs), "shard").groupBy(
            "shard"
        )

    cogrouped = group_by_shard(streams, "n", "stream").cogroup(
        group_by_shard(shard_vocabularies, "number", "word_id")
    )
    filters = cogrouped.applyInArrow(count_shard, from_arrow_schema(_FILTER_SCHEMA))
    phrases = _merge_filters(
        filters.withColumn("pool", F.xxhash64("pool")), layouts, range_bits, min_count
    )
    return PhraseCounts(
        words.withColumn("word", F.col("word").cast("string")),
        scratch_table(
            phrases.withColumn("id", F.monotonically_increasing_id()), "phrases"
        ),
        entries.groupBy("lang").agg(F.sum("n").alias("n")),
    )


def _merge_filters(
    filters: DataFrame,
    layouts: dict[int, KeyLayout],
    range_bits: Sequence[int],
    min_count: int,
) -> DataFrame:
    """Merge ``filters`` recursively and return the frequent phrases.

    The input key ranges have ``range_bits[0]`` bits; the remaining entries apply to later rounds. Each merge combines
    one key range from one *pool* of shards. Every round reduces the number of pools, and the final round has only one.
    """
    current_bits = range_bits[0]
    remaining_bits = range_bits[1:]
    pooled = filters.withColumn(
        "pool", F.pmod("pool", F.lit(1 << range_bits[-1] - current_bits))
    )
    group_keys = "key_range", "n_words", "pool"
    groups = pooled.repartition(get_shuffle_partitions(filters), *group_keys).groupBy(
        *group_keys
    )

    def merge_group(group: pa.Table) -> tuple[KeyLayout, KeyCounts]:
        layout = layouts[group["n_words"][0].as_py()]
        return layout, KeyCounts.merged(
            [
                layout.from_filter(filter_row, current_bits)
                for filter_row in group.to_pylist()
            ]
        )

    def merge_into_narrower_filters(group: pa.Table) -> pa.Table:
        return _build_filter_rows(
            *merge_group(group), remaining_bits[0], group["pool"][0].as_py()
        )

    def merge_into_phrases(group: pa.Table) -> pa.Table:
        layout, key_counts = merge_group(group)
        frequent = key_counts.take(key_counts.counts >= min_count)
        ids = pa.FixedSizeListArray.from_arrays(
            layout.word_ids(frequent).T.astype(np.int64).ravel(), layout.n_words
        )
        return pa.table({"ids": ids, "f": frequent.counts}).cast(_PHRASE_SCHEMA)

    if not remaining_bits:
        return groups.applyInArrow(
            merge_into_phrases, from_arrow_schema(_PHRASE_SCHEMA)
        )
    return _merge_filters(
        groups.applyInArrow(merge_into_narrower_filters, filters.schema),
        layouts,
        remaining_bits,
        min_count,
    )


def _encode_shards(batches: Batches, shard_bytes: int) -> Batches:
    for shard_index, shard_batches in enumerate(
        _group_into_shards(batches, shard_bytes)
    ):
        yield from _encode_shard(
            shard_batches, TaskContext.get().partitionId() << 32 | shard_index
        )


def _group_into_shards(
    batches: Batches, shard_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= shard_bytes:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _encode_shard(batches: Sequence[pa.RecordBatch], shard: int) -> Batches:
    """Encode a shard as ``_SHARD_SCHEMA`` rows. Frequent words get the lowest codes, which have the shortest varints."""
    values, phrase_starts, doc_lengths = [], [], []
    for batch in batches:
        words = Words.of(batch["text"], _SEPARATORS)
        values.append(words.values)
        phrase_starts.append(words.openers(_PHRASE_DELIMITERS))
        doc_lengths.append(np.diff(words.bounds))
    encoded_words = pa.concat_arrays(values).dictionary_encode()
    encoded_langs = pa.concat_arrays(
        [batch["lang"] for batch in batches]
    ).dictionary_encode()
    lang_indices = np.repeat(
        encoded_langs.indices.to_numpy(), np.concatenate(doc_lengths)
    )
    entries = pa.array(
        lang_indices.astype(np.int64) << 32 | encoded_words.indices.to_numpy()
    ).dictionary_encode()

    keys = entries.dictionary.to_numpy()
    key_indices = entries.indices.to_numpy()
    counts = np.bincount(key_indices)
    codes = np.empty(len(keys), np.int32)
    codes[np.argsort(-counts)] = np.arange(len(keys)) + _GAP_ID + 1
    dictionary = {
        "shard": np.full(len(keys), shard),
        "number": codes,
        "lang": encoded_langs.dictionary.take(keys >> 32),
        "word": encoded_words.dictionary.take(keys & 0xFFFFFFFF).cast(pa.binary()),
        "n": counts,
        "stream": pa.nulls(len(keys), pa.binary()),
    }
    yield pa.RecordBatch.from_pydict(dictionary, _SHARD_SCHEMA)
    stream = np.insert(
        codes[key_indices], np.flatnonzero(np.concatenate(phrase_starts)), _GAP_ID
    )
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard, "n": len(stream), "stream": encode_varints(stream)}],
        _SHARD_SCHEMA,
    )


def _build_shard_filters(
    shard: dict, vocabulary: pa.Table, layouts: Sequence[KeyLayout], range_bits: int
) -> pa.Table:
    """Build the filters for one shard. ``vocabulary`` maps each frequent word's local ``number`` to its ``word_id``."""
    codes = decode_varints(shard["stream"], shard["n"])
    word_id_by_code = np.full(codes.max(initial=0) + 1, _GAP_ID, np.uint64)
    word_id_by_code[vocabulary["number"].to_numpy()] = vocabulary["word_id"].to_numpy()
    stream = word_id_by_code[codes]
    ngram_counts = (
        (layout, layout.count(_extract_ngrams(stream, layout.n_words)))
        for layout in layouts
    )
    return pa.concat_tables(
        [
            _build_filter_rows(layout, key_counts, range_bits, shard["shard"])
            for layout, key_counts in ngram_counts
        ]
    )


def _extract_ngrams(stream: np.ndarray, n_words: int) -> np.ndarray:
    """Return all n-grams of ``n_words`` ids that contain no gap, one n-gram per column."""
    shifted = [
        stream[offset:][: max(len(stream) - n_words + 1, 0)]
        for offset in range(n_words)
    ]
    is_gap_free = np.logical_and.reduce([ids != _GAP_ID for ids in shifted])
    return np.stack([ids[is_gap_free] for ids in shifted])


def _build_filter_rows(
    layout: KeyLayout, key_counts: KeyCounts, range_bits: int, pool: int
) -> pa.Table:
    rows = [
        {"n_words": layout.n_words, "pool": pool, **filter_row}
        for filter_row in layout.to_filters(key_counts, range_bits)
    ]
    return pa.Table.from_pylist(rows, _FILTER_SCHEMA)
