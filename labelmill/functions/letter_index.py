"""Top-k fuzzy search over a block of names, using a character index to prune candidates before scoring.

A character missing from either string cannot match under any scorer. Summing the postings of a text's characters
therefore gives an upper bound on its score against each name. This is much cheaper than scoring, and few names have
a high bound.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np

from labelmill.functions.similarity import (
    SCORE_FUNCTIONS,
    BitParallelNameBlock,
    find_top_matches,
    score_upper_bounds,
)

# Candidate sets with at most this many names beyond ``top`` are scored one at a time.
_FEW = 16
# Candidates are scored in tiers by descending upper bound, and each tier can raise the cutoff for the next.
_TIER_ENDS = (64, 256, 1_024)
# For blocks up to this size, scoring all names at once is faster than pruning.
SMALL_BLOCK_SIZE = 2_000


class LetterIndex:
    """Inverted index from each character to its occurrence count in every name."""

    def __init__(self, names: Sequence[str], small_block: int = SMALL_BLOCK_SIZE):
        self._n_scored = 0
        self._all_at_once = (
            BitParallelNameBlock(names) if len(names) <= small_block else None
        )
        self._names = names
        self._lengths = np.array([len(name) for name in names])
        self._alphabet = frozenset(joined := "".join(names))
        self._letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self._owners = np.repeat(np.arange(len(names)), self._lengths)
        self._count_type = np.min_scalar_type(self._lengths.max())
        self._postings: dict[str, list[np.ndarray]] = {}

    def best(
        self, text: str, scorer: str, cutoff: int, top: int
    ) -> list[tuple[int, int]]:
        """Return (index, score) for the ``top`` names scoring at least ``cutoff``, breaking ties by lowest index."""
        if self._all_at_once:
            self._n_scored += len(self._names)
            return self._all_at_once.best(text, scorer, cutoff, top)
        upper_bounds = score_upper_bounds(
            self._shared_letters(text), self._lengths, len(text), scorer
        )
        candidates = np.flatnonzero(upper_bounds >= cutoff)
        if len(candidates) > _FEW + top:
            # Score the candidates with the highest upper bounds first to tighten the cutoff for the rest.
            top_candidates = candidates[
                np.argpartition(-upper_bounds[candidates], top + 2)[: top + 2]
            ].tolist()
            cutoff = max(
                cutoff,
                sorted(
                    SCORE_FUNCTIONS[scorer](text, self._names[i])
                    for i in top_candidates
                )[-top],
            )
            candidates = candidates[upper_bounds[candidates] >= cutoff]
            self._n_scored += len(top_candidates)
        matches = []
        sorted_candidates = candidates[np.argsort(-upper_bounds[candidates])]
        for tier in np.split(
            sorted_candidates, [end for end in _TIER_ENDS if end < len(candidates)]
        ):
            matches += self._best_among(
                np.sort(tier[upper_bounds[tier] >= cutoff]),
                upper_bounds,
                text,
                scorer,
                cutoff,
                top,
            )
            matches = sorted(matches, key=lambda match: (-match[1], match[0]))[:top]
            if len(matches) == top:
                cutoff = matches[-1][1]
        return matches

    def take_tally(self) -> int:
        """Return the number of names that survived pruning since the last call, and reset the counter."""
        count, self._n_scored = self._n_scored, 0
        return count

    def _best_among(
        self,
        candidates: np.ndarray,
        upper_bounds: np.ndarray,
        text: str,
        scorer: str,
        cutoff: int,
        top: int,
    ) -> list[tuple[int, int]]:
        indexes = candidates.tolist()
        names = [self._names[index] for index in indexes]
        self._n_scored += len(names)
        if len(names) > _FEW + top:
            matches = BitParallelNameBlock(names).best(text, scorer, cutoff, top)
        else:
            matches = find_top_matches(
                text, names, upper_bounds[candidates], scorer, cutoff, top
            )
        return [(indexes[position], score) for position, score in matches]

    def _shared_letters(self, text: str) -> np.ndarray:
        overlap = np.zeros(len(self._names), self._count_type)
        for char, count in Counter(text).items():
            if char in self._alphabet:
                postings = self._postings_of(char)
                overlap += postings[min(count, len(postings)) - 1]
        return overlap

    def _postings_of(self, char: str) -> list[np.ndarray]:
        """Return the per-name counts of ``char`` capped at 1, 2, 3 and 4, then uncapped, to match its count in a text."""
        if char not in self._postings:
            counts = np.bincount(
                self._owners[self._letters == ord(char)], minlength=len(self._names)
            )
            self._postings[char] = [
                counts.clip(max=cap).astype(self._count_type)
                for cap in (1, 2, 3, 4, None)
            ]
        return self._postings[char]
