"""Approximate name matching: only names that share a MinHash signature with a string are scored.

This scores under 1% of all pairs, but that fraction stays roughly constant as the catalogue grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.signatures import minhash_signatures
from labelmill.functions.similarity import similarity
from labelmill.operators import matching
from labelmill.operators.partitioning import (
    cpu_bound_partition_count,
    salted_join,
    repartition_if_small,
)
from labelmill.session import scratch_table

NUM_SIGNATURES = 80
SIGNATURE_SIZE = 4


def approximate_matches(
    strings: DataFrame,
    name_catalogue: DataFrame,
    cutoff: int = matching.DEFAULT_CUTOFF,
    n_signatures: int = NUM_SIGNATURES,
    signature_size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Return each distinct string with its row count and, if one is found, a match with its exact ``ratio`` score.

    Every pair that shares a signature is scored. A few good matches share none and are missed: more
    signatures improve recall, and larger signatures produce fewer unrelated candidates.
    """
    string_counts = matching.count_distinct_strings(strings)
    join_inputs = matching.distinct_spellings(
        string_counts
    ), matching.build_match_choices(name_catalogue)
    pairs = candidate_pairs(*join_inputs, n_signatures, signature_size)
    best_matches = matching.top_matches_per_key(
        "spelling", pairs.withColumn("score", similarity("spelling", "name", "ratio"))
    )
    matched = salted_join(
        string_counts, best_matches.filter(f"score >= {cutoff}"), ["spelling"], "left"
    )
    return matched.select("array_to_string", "n_rows", *matching.MATCH_COLUMNS)


def candidate_pairs(
    spellings: DataFrame,
    choices: DataFrame,
    n_signatures: int = NUM_SIGNATURES,
    signature_size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Return the distinct (spelling, choice) pairs that share a signature. Hot signatures are salted, not dropped."""

    def explode_signatures(df: DataFrame, text_column: str) -> DataFrame:
        signature = F.explode(
            minhash_signatures(text_column, [signature_size] * n_signatures)
        )
        # Materialise the result, since Spark's size estimate ignores the rows added by explode.
        return scratch_table(
            repartition_if_small(df, text_column).withColumn("signature", signature),
            "signatures",
        )

    pairs = salted_join(
        explode_signatures(spellings, "spelling"),
        explode_signatures(choices, "name"),
        ["signature"],
        many_to_many=True,
    )
    return (
        pairs.drop("signature")
        .distinct()
        .repartition(cpu_bound_partition_count(pairs), "spelling", "name")
    )
