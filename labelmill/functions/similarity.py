"""Similarity scores for two normalised names, from 0 to 100, rounded half to even.

``ratio``        twice the number of characters in matching blocks, divided by the combined length
``subsequence``  twice the longest common subsequence (LCS) length, divided by the combined length
``edit``         one minus the ratio of the edit distance to the longer length

The LCS length gives an upper bound for all three and is cheap to compute for many names at once,
so exact scores are only computed for the few candidates whose bound could still make them a top match.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

SCORERS = ("ratio", "subsequence", "edit")


def count_matching_characters(text: str, name: str) -> int:
    """Count matching characters: take the longest common substring (earliest in ``text``) and repeat on both sides."""
    total, stack = 0, [(text, name)]
    while stack:
        left, right = stack.pop()
        left_start = size = position = 0
        while position + size < len(left):
            if left[position : position + size + 1] in right:
                left_start, size = position, size + 1
            else:
                position += 1
        if size:
            right_start = right.find(left[left_start : left_start + size])
            total += size
            if left_start and right_start:
                stack.append((left[:left_start], right[:right_start]))
            if right_start + size < len(right):
                stack.append((left[left_start + size :], right[right_start + size :]))
    return total


def _places(name: str) -> dict[str, int]:
    """Map each character of ``name`` to a bitmask of the positions where it occurs."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(name):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    return char_masks


def edit_distance(text: str, name: str) -> int:
    """Compute the Levenshtein distance bit-parallel, one dynamic programming column at a time (Myers 1999)."""
    char_masks = _places(name)
    full_mask = (1 << len(name)) - 1
    vert_pos, vert_neg = full_mask, 0
    for character in text:
        matches = char_masks.get(character, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        vert_pos = ((vert_pos & diag_zero) << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(text) + vert_pos.bit_count() - vert_neg.bit_count()


def ratio_score(text: str, name: str) -> int:
    return round(
        200 * count_matching_characters(text, name) / max(len(text) + len(name), 1)
    )


def edit_score(text: str, name: str) -> int:
    max_length = max(len(text), len(name))
    return round(100 * (max_length - edit_distance(text, name)) / max(max_length, 1))


def subsequence_score(text: str, name: str) -> int:
    char_masks = _places(name)
    full_mask = (1 << len(name)) - 1
    unmatched = full_mask
    for character in text:
        matches = unmatched & char_masks.get(character, 0)
        unmatched = ((unmatched + matches) | (unmatched ^ matches)) & full_mask
    return round(
        200 * (len(name) - unmatched.bit_count()) / max(len(text) + len(name), 1)
    )


SCORE_FUNCTIONS = dict(
    zip(SCORERS, (ratio_score, subsequence_score, edit_score), strict=True)
)


def similarity(
    text: Column | str,
    name: Column | str,
    scorer: str,
    pair_counter: Accumulator | None = None,
) -> Column:
    """Return the similarity score of two non-null columns, counting the scored pairs in ``pair_counter``."""
    score_fn = SCORE_FUNCTIONS[scorer]

    def score_pairs(texts: pa.Array, names: pa.Array) -> pa.Array:
        if pair_counter is not None:
            pair_counter.add(len(texts))
        return pa.array(map(score_fn, texts.to_pylist(), names.to_pylist()), pa.int32())

    return F.arrow_udf(score_pairs, IntegerType())(text, name)


def score_upper_bounds(
    max_matches: np.ndarray, name_lengths: np.ndarray, text_length: int, scorer: str
) -> np.ndarray:
    """Return an upper bound on each name's score, given that at most ``max_matches`` of its characters can match."""
    if scorer == "edit":
        return np.rint(100.0 * max_matches / np.maximum(name_lengths, text_length))
    return np.rint(200.0 * max_matches / (name_lengths + text_length))


def find_top_matches(
    text: str,
    names: Sequence[str],
    upper_bounds: np.ndarray,
    scorer: str,
    cutoff: int,
    top: int,
) -> list[tuple[int, int]]:
    """Return (index, score) for the ``top`` names that reach ``cutoff``.

    Candidates are scored in descending order of upper bound, stopping once none can improve the result.
    """
    candidates = np.flatnonzero(upper_bounds >= cutoff)
    matches = []
    for index in candidates[
        np.argsort(-upper_bounds[candidates], kind="stable")
    ].tolist():
        if len(matches) == top and (-int(upper_bounds[index]), index) > matches[-1]:
            break
        if (score := SCORE_FUNCTIONS[scorer](text, names[index])) >= cutoff:
            insort(matches, (-score, index))
            del matches[top:]
    return [(index, -negated_score) for negated_score, index in matches]


class BitParallelNameBlock:
    """A block of names packed into one large integer, one bit per character, for bit-parallel matching."""

    def __init__(self, names: Sequence[str]):
        self._names = names
        self._lengths = np.array([len(name) for name in names])
        self._longest = int(self._lengths.max())
        # Pad each name to whole bytes with at least one spare bit, so carries cannot reach the next name.
        byte_widths = self._lengths // 8 + 1
        self._starts = np.cumsum(byte_widths) - byte_widths
        padded = "".join(
            name.ljust(8 * width, "\0")
            for name, width in zip(names, byte_widths.tolist())
        )
        self._characters = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        self._used = self._as_integer(self._characters != 0)
        self._places: dict[str, int] = {}

    def best(
        self, text: str, scorer: str, cutoff: int, top: int
    ) -> list[tuple[int, int]]:
        """Return (index, score) for the ``top`` names that reach ``cutoff``, breaking ties by lowest index."""
        if round(200 * self._longest / (self._longest + len(text))) < cutoff:
            return []
        upper_bounds = score_upper_bounds(
            self.common_subsequences(text), self._lengths, len(text), scorer
        )
        return find_top_matches(text, self._names, upper_bounds, scorer, cutoff, top)

    def common_subsequences(self, text: str) -> np.ndarray:
        """Return the length of the longest common subsequence of ``text`` with each name (Hyyrö 2004)."""
        unmatched = self._used
        for character in text:
            if character not in self._places:
                self._places[character] = self._as_integer(
                    self._characters == ord(character)
                )
            matches = unmatched & self._places[character]
            unmatched = ((unmatched + matches) | (unmatched ^ matches)) & self._used
        matched_bytes = (unmatched ^ self._used).to_bytes(
            len(self._characters) // 8, "little"
        )
        return np.add.reduceat(
            np.bitwise_count(np.frombuffer(matched_bytes, np.uint8)),
            self._starts,
            dtype=np.int64,
        )

    @staticmethod
    def _as_integer(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
