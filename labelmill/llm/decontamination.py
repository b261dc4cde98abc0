"""Detect and remove benchmark passages in training documents.

Tasks build suffix automata from shards of the benchmark. The automata are broadcast and each partition is searched
in place, so matching does not shuffle document text. Words are runs of letters, digits and non-ASCII characters,
with A to Z lower-cased, so matching ignores differences in ASCII case, whitespace and punctuation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from labelmill.llm.batches import Batches, map_batches
from labelmill.llm.documents import one_row_per_id, null_to_empty, wrap_in_struct
from labelmill.llm.suffix_automaton import (
    AUTOMATON_SCHEMA,
    SuffixAutomaton,
    build_automaton,
)
from labelmill.llm.words import Words
from labelmill.operators.grouping import flag_likely_members
from labelmill.operators.partitioning import repartition_if_small
from labelmill.operators.relational import with_running_total
from labelmill.session import scratch_table

MAX_HIT_SHARE = 0.5
MAX_NESTING = 3

# Benchmark bytes per automaton, exceeded by at most one item. The automaton needs up to 15 times as much memory.
SHARD_BYTES = 1 << 20
# Number of automata broadcast at a time. Larger benchmarks need additional passes over the documents.
SHARDS_PER_PASS = 8

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPAN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64())
)
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


@dataclass(frozen=True)
class MatchLimits:
    """Leak thresholds: a match needs ``words`` consecutive words, or a ``coverage`` fraction of the benchmark item."""

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                f"a leak needs at least one word, and a coverage above 0 and up to 1, unlike {self}"
            )

    def window_length(self, item_words: int) -> int:
        return min(self.words, math.ceil(Fraction(str(self.coverage)) * item_words))


DEFAULT_LIMITS = MatchLimits()


class BenchmarkIndex:
    """Suffix automaton index of a ``benchmark`` (``item_id``, ``text``), built once and reusable across corpora.

    Items with null text or no words never match, and items are never truncated. Rows with the same id are treated as
    one item. Items with a null id are still matched, but cannot be identified in the results. Other columns are
    ignored, regardless of name. With an empty benchmark, all documents are clean.
    """

    def __init__(self, benchmark: DataFrame, limits: MatchLimits = DEFAULT_LIMITS):
        columns = F.col("item_id").cast("string"), F.col("text").cast("binary")
        item_bytes = F.expr(
            "octet_length(text) + coalesce(octet_length(item_id), 0) + 1"
        )
        items = (
            benchmark.select(*columns)
            .where("text IS NOT NULL")
            .distinct()
            .withColumn("size", item_bytes)
        )
        total_bytes = items.agg(F.sum("size")).first()[0] or 0
        self.n_passes = max(1, math.ceil(total_bytes / (SHARD_BYTES * SHARDS_PER_PASS)))
        if total_bytes > SHARD_BYTES:
            cumulative = with_running_total(
                items, "so_far", "size", ["item_id", "text"]
            )
            sharded = cumulative.withColumn(
                "shard", F.expr(f"(so_far - size) DIV {SHARD_BYTES}")
            )
        else:
            sharded = items.withColumn("shard", F.lit(0))

        def index_shard(shard: pa.Table) -> pa.Table:
            words = Words.of(shard["text"], _SEPARATORS)
            automaton = build_automaton(
                words, shard["item_id"].to_pylist(), limits.window_length
            )
            return automaton.append_column("shard", shard["shard"][:1].cast(pa.int64()))

        automata = sharded.groupBy("shard").applyInArrow(
            index_shard, from_arrow_schema(AUTOMATON_SCHEMA).add("shard", "long")
        )
        self._automata = scratch_table(
            automata.withColumn("pass", F.expr(f"shard DIV {SHARDS_PER_PASS}")),
            "automata",
        )

    def search(self, texts: DataFrame, pass_index: int) -> DataFrame:
        """Match each row of ``texts`` (``doc_id``, binary ``text``) against the automata of pass ``pass_index``."""
        pass_automata = self._automata.where(F.col("pass") == pass_index).select(
            AUTOMATON_SCHEMA.names
        )
        broadcast_automata = texts.sparkSession.sparkContext.broadcast(
            pass_automata.toArrow()
        )

        def search_batches(batches: Batches) -> Batches:
            automata = SuffixAutomaton.all_in(broadcast_automata.value)
            return (_match_batch(batch, automata) for batch in batches)

        return map_batches(texts, search_batches, from_arrow_schema(_MATCH_SCHEMA))


def find_leaks(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) describing its overlap with the benchmark.

    ``n_hit`` counts how many of its ``n_words`` fall within a leak, and ``contaminated`` is true if any do.
    ``item_ids`` lists the leaked items, sorted as strings. ``spans`` holds the runs of leaked words as half-open
    ranges of words (``first_word``, ``end_word``) and of UTF-8 bytes (``start``, ``end``). ``longest_match`` is the
    longest run of words shared with any item, even below the leak threshold, which is useful for tuning the limits.

    Null or empty text has no words, and texts are never truncated. Null and duplicate ids are handled by
    ``one_row_per_id``. Other columns are ignored, regardless of name. Empty input returns no rows.
    """
    deduped = one_row_per_id(docs.select(F.col("doc_id").cast("long"), "text"))
    texts = repartition_if_small(
        deduped.select("doc_id", null_to_empty("text").cast("binary").alias("text")),
        "doc_id",
    )
    if index.n_passes == 1:
        matches = index.search(texts, 0)
    else:
        # Materialise each pass before starting the next, so executors hold only one pass's automata at a time.
        pass_results = (
            scratch_table(index.search(texts, pass_index), "leaks")
            for pass_index in range(index.n_passes)
        )
        matches = _merge_pass_results(reduce(DataFrame.union, pass_results))
    n_hit = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word) AS n_hit"
    )
    contaminated = F.expr("size(spans) > 0 AS contaminated")
    return matches.select(
        "doc_id", "n_words", n_hit, contaminated, "item_ids", "spans", "longest_match"
    )


def remove_leaks(
    docs: DataFrame,
    index: BenchmarkIndex,
    max_hit_share: float = MAX_HIT_SHARE,
    max_nesting: int = MAX_NESTING,
) -> DataFrame:
    """Replace each span reported by ``find_leaks`` with a newline, and recompute ``n_chars`` if present.

    Removing a span makes the surrounding words adjacent, which can create a new leak, so modified texts are searched
    again until none remain. A document is dropped if it would lose more than ``max_hit_share`` of its words, or if it
    is still contaminated after ``max_nesting`` rounds of removal.

    Clean documents, including those with null text, are unchanged and are rarely shuffled or searched twice. All
    columns are preserved, regardless of name. Null and duplicate ids are handled by ``one_row_per_id``. Empty input
    returns no rows.
    """
    pending = wrap_in_struct(one_row_per_id(docs)).selectExpr(
        "bigint(doc_id) AS doc_id", "doc", "0L AS n_cut"
    )
    clean_dfs = []
    for depth in count(1):
        contaminated = find_leaks(pending.select("doc_id", "doc.text"), index).where(
            "contaminated"
        )
        leaks = scratch_table(
            contaminated.select("doc_id", "spans", "n_hit", "n_words"), "leaks"
        )
        if leaks.isEmpty():
            return reduce(DataFrame.union, clean_dfs, pending.select("doc")).select(
                "doc.*"
            )
        flagged = flag_likely_members(pending, leaks, ["doc_id"], "leaky")
        clean_dfs.append(flagged.where("NOT leaky").select("doc"))
        with_spans = flagged.where("leaky").join(leaks, "doc_id", "left")
        pending = scratch_table(
            _remove_spans(with_spans, max_hit_share if depth <= max_nesting else 0.0),
            "cut",
        )


def _remove_spans(docs: DataFrame, max_hit_share: float) -> DataFrame:
    """Remove any ``spans`` from each ``doc``. ``n_cut`` tracks the cumulative number of words removed."""
    new_text = _text_outside_spans(F.col("doc.text").cast("binary"), F.col("spans"))
    doc_schema = docs.schema["doc"].dataType
    updated_doc = F.col("doc").withField("text", new_text)
    if "n_chars" in doc_schema.names:
        updated_doc = updated_doc.withField(
            "n_chars", F.char_length(new_text).cast(doc_schema["n_chars"].dataType)
        )
    within_limit = docs.where(
        F.expr("coalesce((n_cut + n_hit) / (n_cut + n_words), 0)") <= max_hit_share
    )
    doc = F.when(F.isnull("spans"), F.col("doc")).otherwise(updated_doc).alias("doc")
    return within_limit.select(
        "doc_id", doc, F.expr("n_cut + coalesce(n_hit, 0) AS n_cut")
    )


def _text_outside_spans(content: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(content).cast("long")))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "\n")


def _merge_pass_results(pass_results: DataFrame) -> DataFrame:
    """Aggregate the per-pass results into one row per document."""

    @F.arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def merge_spans_udf(spans: pa.Array) -> pa.Array:
        return pa.array(map(_merge_spans, spans.to_pylist()), pa.list_(_SPAN_TYPE))

    def collect_sorted(column: str) -> Column:
        return F.array_sort(F.flatten(F.collect_list(column)))

    aggregated = pass_results.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.max("longest_match").alias("longest_match"),
        F.array_distinct(collect_sorted("item_ids")).alias("item_ids"),
        collect_sorted("spans").alias("spans"),
    )
    return aggregated.withColumn("spans", merge_spans_udf("spans"))


def _merge_spans(spans: Sequence[dict]) -> list[dict]:
    """Merge adjacent or overlapping spans. The input must be sorted."""
    merged: list[dict] = []
    for span in spans:
        if not merged or span["first_word"] > merged[-1]["end_word"]:
            merged.append(span)
        elif span["end_word"] > merged[-1]["end_word"]:
            merged[-1].update(end_word=span["end_word"], end=span["end"])
    return merged


def _match_batch(
    batch: pa.RecordBatch, automata: Sequence[SuffixAutomaton]
) -> pa.RecordBatch:
    words = Words.of(batch["text"], _SEPARATORS)
    # Difference array: +1 at each window's start and -1 past its end, so the prefix sum is positive inside a window.
    deltas = np.zeros(len(words) + 1, np.int64)
    max_lengths = np.zeros(len(words) + 1, np.int32)
    item_ids: dict[int, set[str]] = defaultdict(set)
    for automaton in automata:
        states, lengths = automaton.longest_matches(words)
        np.maximum(max_lengths[:-1], lengths, out=max_lengths[:-1])
        for end_positions, windows in automaton.occurrences(states, lengths):
            np.add.at(deltas, end_positions + 1 - automaton.window_lengths[windows], 1)
            deltas[end_positions + 1] -= 1
            for row, window in set(
                zip(
                    words.text_of(end_positions).tolist(), windows.tolist(), strict=True
                )
            ):
                item_ids[row].update(automaton.window_items[window].as_py())

    n_words = np.diff(words.bounds)
    columns = [
        batch["doc_id"],
        n_words,
        np.where(n_words > 0, np.maximum.reduceat(max_lengths, words.bounds[:-1]), 0),
        [sorted(item_ids.get(row, ())) for row in range(len(batch))],
        _find_hit_spans(words, np.cumsum(deltas[:-1]) > 0),
    ]
    return pa.RecordBatch.from_pydict(
        dict(zip(_MATCH_SCHEMA.names, columns, strict=True)), _MATCH_SCHEMA
    )


def _find_hit_spans(words: Words, is_hit: np.ndarray) -> pa.ListArray:
    """Return the spans of consecutive leaked words in each text."""
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = is_hit[:-1] & is_hit[1:] & ~words.openers()[1:]
    first_idx = np.flatnonzero(is_hit & ~continues_span[:-1])
    last_idx = np.flatnonzero(is_hit & ~continues_span[1:])
    text_idx = words.text_of(first_idx)
    word_base = words.bounds[text_idx]
    byte_base = words.text_bounds[text_idx]
    edges = (
        first_idx - word_base,
        last_idx + 1 - word_base,
        words.starts[first_idx] - byte_base,
        words.ends[last_idx] - byte_base,
    )
    spans = pa.StructArray.from_arrays(edges, fields=list(_SPAN_TYPE))
    return pa.ListArray.from_arrays(np.searchsorted(first_idx, words.bounds), spans)
