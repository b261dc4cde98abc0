"""Mine collocations: phrases whose words occur together far more often than separately."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelmill.llm.phrase_counts import PhraseCounts, count_phrases
from labelmill.operators.partitioning import salted_join, get_shuffle_partitions

SCORE_SCALE = 1_000_000

# Fan-in of the top-k reduction: one task merges the top phrases from this many hash buckets of a language.
_SLICES_PER_HEAT = 32
# The sub-phrases whose counts or words must be looked up: each word, and both sides of each split point.
_PHRASE_PARTS_EXPR = """inline(array_distinct(flatten(transform(sequence(1, size(ids) - 1), cut -> array(
    struct(1 AS start, cut AS length), struct(cut + 1 AS start, size(ids) - cut AS length),
    struct(cut + 1 AS start, 1 AS length))))))"""


@dataclass(frozen=True)
class CollocationRules:
    """Thresholds for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. The ``top`` highest-scoring are
    kept per language. A candidate is dropped as a fragment if a single longer candidate accounts for at least
    ``fragment_percent`` percent of its occurrences.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50
    top: int = 2000

    def __post_init__(self) -> None:
        if (
            self.max_words < 2
            or min(self.min_count, self.fragment_percent, self.top) < 1
        ):
            raise ValueError(
                f"a phrase has at least two words, and the other limits are positive, unlike {self}"
            )


DEFAULT_RULES = CollocationRules()


def mine_collocations(
    docs: DataFrame, rules: CollocationRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top phrases per language in ``docs`` (``text``, ``lang``), using exact counts over all rows.

    Text is ASCII lower-cased and split at punctuation and line breaks, so phrases never span them. A phrase that
    occurs ``a`` times is split in two at each word boundary. With ``l`` and ``r`` the counts of the two sides, a split
    scores ``floor(SCORE_SCALE * a ** 2 / (l * r))``. The lowest-scoring split is used, the first in case of ties.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, the language's total word count ``n``, and ``score``.
    Phrases are ranked by score, then by ``a``, then by the bytes of the phrase.

    Null text is treated as empty, a null language as ``und``, and texts are never truncated. Rows are not
    deduplicated by id, so every duplicate is counted. Other columns are ignored, regardless of name. Languages with
    no candidates are omitted, and empty input returns no rows.
    """
    counts = count_phrases(docs, rules.max_words, rules.min_count)
    ranked = _rank_top_phrases(
        _score_candidates(_drop_fragments(counts.phrases, rules), counts, rules),
        rules.top,
    )
    with_totals = ranked.join(counts.totals, "lang")
    return with_totals.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _drop_fragments(phrases: DataFrame, rules: CollocationRules) -> DataFrame:
    """Drop phrases that are fragments of a longer phrase.

    Checking one-word extensions is enough, because no longer extension can be more frequent.
    """
    subphrase_expr = "explode(array(slice(ids, 1, size(ids) - 1), slice(ids, 2, size(ids) - 1))) AS ids"
    extension_counts = (
        phrases.filter("size(ids) > 2")
        .selectExpr(subphrase_expr, "f")
        .groupBy("ids")
        .agg(F.max("f").alias("around"))
    )
    non_fragments = phrases.join(extension_counts, "ids", "left").filter(
        f"100 * coalesce(around, 0) < {rules.fragment_percent} * f"
    )
    return non_fragments.selectExpr("id", "ids", "f AS a")


def _score_candidates(
    candidates: DataFrame, counts: PhraseCounts, rules: CollocationRules
) -> DataFrame:
    """Score each candidate by its lowest-scoring split.

    Every sub-phrase is at least as frequent as its candidate, so it is guaranteed to be in ``counts``.
    """
    subphrases = counts.phrases.filter(F.size("ids") < rules.max_words).selectExpr(
        "ids AS part", "f"
    )
    lookup = counts.words.selectExpr(
        "array(word_id) AS part", "f", "lang", "word"
    ).unionByName(subphrases, True)

    def explode_parts(phrases: DataFrame) -> DataFrame:
        return (
            phrases.selectExpr("*", _PHRASE_PARTS_EXPR)
            .withColumn("part", F.slice("ids", "start", "length"))
            .drop("ids")
        )

    parts = salted_join(
        explode_parts(candidates), lookup, ["part"], like=explode_parts(counts.phrases)
    )
    aggregated = parts.groupBy("id", "a").agg(
        F.max("lang").alias("lang"),
        F.expr("sort_array(collect_list(struct(start, length, f, word))) AS parts"),
    )
    # Decimals keep the products exact for counts of up to 10 ** 16.
    score_expr = (
        f"CAST(a AS decimal(16)) * a * {SCORE_SCALE} DIV (CAST(l AS decimal(16)) * r)"
    )
    return (
        aggregated.withColumn(
            "words", F.expr("filter(parts, part -> part.length = 1).word")
        )
        .withColumn("lefts", F.expr("filter(parts, part -> part.start = 1).f"))
        .withColumn(
            "rights",
            F.expr("filter(parts, part -> part.start + part.length > size(words)).f"),
        )
        .withColumn(
            "cuts",
            F.expr(
                f"zip_with(lefts, rights, (l, r) -> struct({score_expr} AS score, l, r))"
            ),
        )
        .withColumn(
            "weakest",
            F.expr(
                "element_at(cuts, int(array_position(cuts.score, array_min(cuts.score))))"
            ),
        )
        .selectExpr("lang", "array_join(words, ' ') AS phrase", "a", "weakest.*")
    )


def _rank_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language with their ``rank``.

    Uses a multi-stage top-k over hash buckets, so no single task sorts an entire language.
    """
    order = (F.desc("score"), F.desc("a"), "phrase")
    n_buckets = get_shuffle_partitions(scored)
    while n_buckets > 1:
        bucket_window = Window.partitionBy(
            F.pmod(F.xxhash64("phrase"), n_buckets), "lang"
        ).orderBy(*order)
        scored = scored.withColumn("rank", F.row_number().over(bucket_window)).filter(
            F.col("rank") <= top
        )
        n_buckets = math.ceil(n_buckets / _SLICES_PER_HEAT)
    lang_window = Window.partitionBy("lang").orderBy(*order)
    return scored.withColumn("rank", F.row_number().over(lang_window)).filter(
        F.col("rank") <= top
    )
