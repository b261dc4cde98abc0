"""Inverted index for fuzzy name matching using prefix filtering (Chaudhuri et al. 2006).

Two strings with a high similarity score under any scorer have a long common subsequence, so they must share a minimum
number of character 4-grams. When each string's q-grams are sorted by ascending frequency, the two must share at least
one q-gram in their *prefixes*. Only prefixes are indexed and probed, which avoids the longest posting lists.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.operators.partitioning import cpu_bound_partition_count, salted_join
from labelmill.session import scratch_table

# Similarity thresholds, searched in order. Below the last one, prefixes would contain nearly all q-grams.
THRESHOLDS = (95, 90)

_QGRAM_SIZE = 4
# Q-grams are counted in this many hash buckets to bound the size of the frequency table.
_QGRAM_BUCKETS = 1 << 15
# A string's signature has three bitmasks: the characters that occur at least once, twice and three times.
_MASK_COLUMNS = ("once", "twice", "thrice")


class PrefixIndex:
    """Q-gram prefix index over ``choices``, which must be materialised and have a non-empty ``name``."""

    def __init__(self, choices: DataFrame):
        self._columns = choices.columns
        partitioned_df = choices.repartition(cpu_bound_partition_count(choices), "name")
        buckets = partitioned_df.select(
            F.explode(_qgram_hashes("name")).alias("gram")
        ).groupBy(F.pmod("gram", _QGRAM_BUCKETS))
        bucket_ids, counts = (column.to_numpy() for column in buckets.count().toArrow())
        frequencies = np.bincount(
            bucket_ids, np.minimum(counts, 2**31 - 1), _QGRAM_BUCKETS
        ).astype(int)
        self._frequencies = F.from_json(
            F.lit(json.dumps(frequencies.tolist())), "array<bigint>"
        )
        self._postings = scratch_table(
            self._prefixes(partitioned_df, "name", THRESHOLDS[-1]), "postings"
        )

    def meetings(self, queries_df: DataFrame, threshold: int) -> DataFrame:
        """Join each ``spelling`` to the choices, with one row per q-gram their prefixes share at ``threshold``."""
        partitioned_df = queries_df.repartition(
            cpu_bound_partition_count(queries_df), "spelling"
        )
        probes_df = scratch_table(
            self._prefixes(partitioned_df, "spelling", threshold).drop("place"),
            "probes",
        )
        postings_df = self._postings.filter(
            F.col("place") < _prefix_length("name", threshold)
        )
        return salted_join(probes_df, postings_df, ["gram"], many_to_many=True)

    def candidates(self, queries_df: DataFrame, threshold: int) -> DataFrame:
        """Return distinct ``spelling``/choice pairs that may reach ``threshold`` (at least ``THRESHOLDS[-1]``)."""
        mask_distance = " + ".join(
            f"bit_count(spelling_outline.{mask} ^ name_outline.{mask})"
            for mask in _MASK_COLUMNS
        )
        min_distance = f"greatest({mask_distance}, abs(spelling_outline.length - name_outline.length))"
        total_length = "(spelling_outline.length + name_outline.length)"
        pairs_df = self.meetings(queries_df, threshold).filter(
            f"200 * ({total_length} - {min_distance}) >= {2 * threshold - 1} * {total_length}"
        )
        return pairs_df.select("spelling", *self._columns).distinct()

    def _prefixes(self, df: DataFrame, text_col: str, threshold: int) -> DataFrame:
        """Explode each prefix into a row per ``gram`` and position (``place``). Gram ids sort by frequency first."""

        def to_sort_key(gram: Column) -> Column:
            return (
                F.shiftleft(F.get(self._frequencies, F.pmod(gram, _QGRAM_BUCKETS)), 32)
                + gram
            )

        prefix = F.slice(
            F.sort_array(F.transform(_qgram_hashes(text_col), to_sort_key)),
            1,
            _prefix_length(text_col, threshold),
        )
        return df.select("*", _outline(text_col).alias(f"{text_col}_outline")).select(
            "*", F.posexplode(prefix).alias("place", "gram")
        )


def _qgram_hashes(text_col: str) -> Column:
    """Hash all q-grams, padding the string so that its ends carry the same weight as its middle."""
    padding, n_grams = (
        "#" * (_QGRAM_SIZE - 1),
        f"char_length({text_col}) + {_QGRAM_SIZE - 1}",
    )
    gram = f"substring('{padding}' || {text_col} || '{padding}', start, {_QGRAM_SIZE})"
    return F.expr(f"transform(sequence(1, {n_grams}), start -> hash({gram}))")


def _prefix_length(text_col: str, threshold: int) -> Column:
    """Return one plus the number of q-grams a match can lack while its score still rounds to ``threshold``.

    A common subsequence of length L has L + q - 1 padded q-grams, and every other character of either string breaks
    at most q - 1 of them. The remaining overlap is smallest for the shortest match that can reach the threshold.
    """
    half_points = 2 * threshold - 1
    numerator = (2 * _QGRAM_SIZE - 1) * half_points - 400 * (_QGRAM_SIZE - 1)
    denominator = 400 - half_points
    return F.expr(
        f"int(char_length({text_col}) + 1 - (char_length({text_col}) * {numerator}L + {denominator - 1}) DIV {denominator})"
    )


def _outline(text_col: str) -> Column:
    char_bits = (
        f"transform(split({text_col}, ''), letter -> shiftleft(1L, ascii(letter) % 64))"
    )
    initial = f"struct(bigint(char_length({text_col})) AS length, {', '.join(f'0L AS {mask}' for mask in _MASK_COLUMNS)})"
    prev_masks = ("-1L", *(f"seen.{mask}" for mask in _MASK_COLUMNS))
    masks = ", ".join(
        f"seen.{mask} | ({prev_mask} & letter) AS {mask}"
        for mask, prev_mask in zip(_MASK_COLUMNS, prev_masks)
    )
    return F.expr(
        f"aggregate({char_bits}, {initial}, (seen, letter) -> struct(seen.length AS length, {masks}))"
    )
