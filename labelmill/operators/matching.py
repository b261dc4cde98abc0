"""Fuzzy joins from OCR strings to the collector catalogue.

Strings are cleaned and normalised into *spellings*. Each distinct spelling is scored once, and the
result is joined back to all rows that contain it.

A small catalogue is broadcast. A large one is searched at decreasing thresholds: its ``PrefixIndex`` first
resolves the spellings that have very similar names, and only the rest are scored in the blocks of ``BlockedNames``.
Within a block, a ``LetterIndex`` prunes the candidates to score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import repeat

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from labelmill.functions.letter_index import LetterIndex
from labelmill.functions.similarity import SCORERS, similarity
from labelmill.functions.text import normalise_name, normalise_ocr_text, strip_noise
from labelmill.operators.name_blocks import BlockedNames
from labelmill.operators.name_prefixes import THRESHOLDS, PrefixIndex
from labelmill.operators.partitioning import cpu_bound_partition_count, salted_join
from labelmill.operators.relational import keep_unique_key_rows
from labelmill.session import scratch_table

DEFAULT_CUTOFF = 40
MATCH_COLUMNS = ("collector_id", "recordedby", "score")

# Catalogues up to this size are broadcast; larger ones are partitioned into blocks.
MAX_BROADCAST_NAMES = 20_000
# Approximate maximum number of spellings scored against a block in one task.
SPELLINGS_PER_BLOCK = 20_000

_SCORED_SCHEMA = (
    "spelling string, collector_id bigint, recordedby string, score int, rank int"
)


def filter_unique_names(name_catalogue: DataFrame) -> DataFrame:
    """Return the catalogue entries whose name identifies exactly one entry."""
    return keep_unique_key_rows(name_catalogue.select("id", "recordedby"), "recordedby")


def build_match_choices(name_catalogue: DataFrame) -> DataFrame:
    """Return the catalogue entries eligible for matching, each with its normalised ``name``."""
    entries = filter_unique_names(name_catalogue).withColumnRenamed(
        "id", "collector_id"
    )
    return entries.withColumn("name", normalise_name("recordedby")).filter("name <> ''")


def top_matches_per_key(key: str, matches: DataFrame, top: int = 1) -> DataFrame:
    """Return the ``top`` matches per key with their ``rank``, ordered by highest score, then smallest id, then name.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles few rows.
    """
    window = Window.partitionBy(key).orderBy(
        F.desc("score"), F.asc_nulls_last("collector_id"), "recordedby"
    )
    return matches.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= top
    )


def count_distinct_strings(strings: DataFrame) -> DataFrame:
    """Return each distinct non-null ``array_to_string`` with its row count ``n_rows`` and its ``spelling``."""
    grouped = strings.dropna(subset="array_to_string").groupBy("array_to_string")
    return grouped.agg(F.expr("count(*) AS n_rows")).withColumn(
        "spelling", normalise_ocr_text("array_to_string")
    )


def distinct_spellings(df: DataFrame) -> DataFrame:
    """Return the distinct non-empty spellings, repartitioned across all cores as they are small but costly to score."""
    spellings = df.select("spelling").distinct()
    return spellings.repartition(
        cpu_bound_partition_count(df), F.xxhash64("spelling")
    ).filter("spelling <> ''")


def _make_block_scorer(
    choices: pa.Table, scorer: str, top: int, pair_counter: Accumulator
) -> Callable[[pa.Array, Iterable[int]], pa.Table]:
    """Build a function that takes spellings and their minimum scores and returns their ``top`` matches in a block."""
    sorted_choices = choices.sort_by(
        [("collector_id", "ascending"), ("recordedby", "ascending")]
    )
    letter_index = (
        LetterIndex(sorted_choices["name"].to_pylist()) if len(sorted_choices) else None
    )

    def score_spellings(spellings: pa.Array, min_scores: Iterable[int]) -> pa.Table:
        matches = [
            (row_index, choice_index, score, rank)
            for row_index, (text, min_score) in enumerate(
                zip(spellings.to_pylist() if letter_index else [], min_scores)
            )
            for rank, (choice_index, score) in enumerate(
                letter_index.best(text, scorer, min_score, top), start=1
            )
        ]
        pair_counter.add(letter_index.take_tally() if letter_index else 0)
        row_indices, choice_indices, scores, ranks = (
            pa.array([match[n] for match in matches], pa.int32()) for n in range(4)
        )
        matched_choices = sorted_choices.take(choice_indices)
        columns = [
            spellings.take(row_indices),
            matched_choices["collector_id"],
            matched_choices["recordedby"],
            scores,
            ranks,
        ]
        return pa.table(columns, ["spelling", *MATCH_COLUMNS, "rank"])

    return score_spellings


class NameMatcher:
    """Finds the best catalogue names for OCR strings. The search is exhaustive: pruning never drops a top match.

    The choices are fixed at construction, so one matcher can be reused across batches. ``pairs_scored``
    counts the (spelling, name) pairs that no index could prune.
    """

    def __init__(
        self,
        name_catalogue: DataFrame,
        scorer: str = "ratio",
        cutoff: int = DEFAULT_CUTOFF,
    ):
        if scorer not in SCORERS:
            raise ValueError(
                f"the scorer is one of {', '.join(SCORERS)}, not {scorer!r}"
            )
        if not 1 <= cutoff <= 100:
            raise ValueError(f"the cutoff lies between 1 and 100, not {cutoff}")
        self.scorer, self.cutoff = scorer, cutoff
        choices = build_match_choices(name_catalogue)
        first_block = choices.limit(MAX_BROADCAST_NAMES + 1).toArrow()
        self._in_one_block = len(first_block) <= MAX_BROADCAST_NAMES
        spark_context = name_catalogue.sparkSession.sparkContext
        self.pairs_scored = spark_context.accumulator(0)
        if self._in_one_block:
            self._choices = spark_context.broadcast(first_block)
        else:
            materialised = scratch_table(choices, "choices")
            self._choices = BlockedNames(materialised)
            self._prefixes = PrefixIndex(materialised)

    def match(self, strings: DataFrame) -> DataFrame:
        """Return every row of ``strings`` with ``clean_text`` and the best match for its ``array_to_string``."""
        cleaned = strings.withColumn("clean_text", strip_noise("array_to_string"))
        normalised = cleaned.withColumn("spelling", normalise_name("clean_text"))
        best_matches = self.score(distinct_spellings(normalised), top=1)
        return salted_join(normalised, best_matches, ["spelling"], "left").select(
            *cleaned.columns, *MATCH_COLUMNS
        )

    def shortlist(self, strings: DataFrame, top: int = 3) -> DataFrame:
        """Return the ``top`` matches for each distinct string, with their rank and the string's row count."""
        string_counts = count_distinct_strings(strings)
        ranked = salted_join(
            string_counts,
            self.score(distinct_spellings(string_counts), top),
            ["spelling"],
        )
        return ranked.select("array_to_string", "rank", *MATCH_COLUMNS, "n_rows")

    def score(self, spellings: DataFrame, top: int) -> DataFrame:
        """Return the ``top`` matches for each spelling with their ``rank``. Spellings must be distinct and non-empty."""
        if not self._in_one_block:
            return reduce(
                DataFrame.unionByName, self._at_falling_thresholds(spellings, top)
            )
        choices = self._choices
        scorer = self.scorer
        cutoff = self.cutoff
        pair_counter = self.pairs_scored

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            score_spellings = _make_block_scorer(
                choices.value, scorer, top, pair_counter
            )
            for batch in batches:
                yield from score_spellings(
                    batch["spelling"], repeat(cutoff)
                ).to_batches()

        return spellings.mapInArrow(score_batches, _SCORED_SCHEMA)

    def _at_falling_thresholds(
        self, spellings: DataFrame, top: int
    ) -> Iterator[DataFrame]:
        """Yield matches from prefix searches at decreasing thresholds, then from blocks for the remaining spellings.

        Each search finds all names that reach its threshold, so once a spelling has ``top`` matches no other can tie.
        """
        unresolved = scratch_table(spellings, "spellings")
        for threshold in sorted(
            {max(value, self.cutoff) for value in THRESHOLDS}, reverse=True
        ):
            score = similarity("spelling", "name", self.scorer, self.pairs_scored)
            scored = (
                self._prefixes.candidates(unresolved, threshold)
                .withColumn("score", score)
                .drop("name")
            )
            ranked = scratch_table(
                top_matches_per_key("spelling", scored, top).filter(
                    F.col("score") >= threshold
                ),
                "matches",
            )
            resolved = ranked.filter(F.col("rank") == top).select("spelling")
            yield ranked.join(resolved, "spelling", "left_semi")
            unresolved = scratch_table(
                unresolved.join(resolved, "spelling", "left_anti"), "spellings"
            )
        yield top_matches_per_key(
            "spelling", self._scored_by_block(unresolved, top), top
        )

    def _scored_by_block(self, spellings: DataFrame, top: int) -> DataFrame:
        """Score each spelling against its candidate blocks. Hot blocks are replicated across several tasks."""
        scorer = self.scorer
        pair_counter = self.pairs_scored
        n_partitions = cpu_bound_partition_count(spellings)
        candidate_blocks = scratch_table(
            self._choices.visits(spellings, scorer, self.cutoff, top, pair_counter),
            "visits",
        )
        # Safe to broadcast: there is one row per block, and the number of blocks is bounded.
        replica_counts = F.broadcast(
            candidate_blocks.groupBy("block").agg(
                F.ceil(F.count("*") / SPELLINGS_PER_BLOCK).alias("copies")
            )
        )

        def group_by_replica(df: DataFrame, replica_sql: str) -> GroupedData:
            salted = (
                df.join(replica_counts, "block")
                .withColumn("copy", F.expr(replica_sql))
                .drop("copies")
            )
            return salted.repartition(n_partitions, "block", "copy").groupBy(
                "block", "copy"
            )

        def score_block(queries: pa.Table, names: pa.Table) -> pa.Table:
            return _make_block_scorer(names, scorer, top, pair_counter)(
                queries["spelling"], queries["floor"].to_pylist()
            )

        left = group_by_replica(candidate_blocks, "pmod(xxhash64(spelling), copies)")
        right = group_by_replica(
            self._choices.rows, "explode(sequence(0L, copies - 1))"
        )
        return left.cogroup(right).applyInArrow(score_block, _SCORED_SCHEMA)
