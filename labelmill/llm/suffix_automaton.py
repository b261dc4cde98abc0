"""A generalised suffix automaton over the words of test items (Blumer et al., 1987).

It accepts every n-gram that occurs in an item, using at most two states per word. Scanning a text word by word
gives the longest matching n-gram that ends at each position. A *window* is an n-gram long enough to indicate
contamination by its item; the windows ending at a position are found by following the suffix links of its state.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelmill.llm.batches import lengths_to_offsets
from labelmill.llm.words import Words

_ROOT, _NONE = 0, -1
_NUMERIC_FIELDS = (
    *("first_edge", "edge_words", "edge_targets", "links", "longest"),
    *("first_window", "next_window", "window_lengths"),
)
AUTOMATON_SCHEMA = pa.schema(
    {
        "vocabulary": pa.list_(pa.binary()),
        "window_items": pa.list_(pa.list_(pa.string())),
        "pairs": pa.list_(pa.int64()),
        **dict.fromkeys(_NUMERIC_FIELDS, pa.list_(pa.int32())),
    }
)


def build_automaton(
    items: Words, item_ids: Sequence[str | None], window_length: Callable[[int], int]
) -> pa.Table:
    """Build one ``AUTOMATON_SCHEMA`` row. ``window_length`` maps an item's word count to its window length."""
    encoded = items.values.dictionary_encode()
    builder = _AutomatonBuilder()
    word_ids = encoded.indices.to_numpy()
    sequences = [word_ids[start:end].tolist() for start, end in pairwise(items.bounds)]
    for words in sequences:
        builder.add(words)

    items_by_window: dict[tuple[int, int], set[str | None]] = defaultdict(set)
    for item_id, words in zip(item_ids, sequences, strict=True):
        length = window_length(len(words))
        for state in builder.states_of_runs(words, length):
            items_by_window[state, length].add(item_id)
    windows = sorted(items_by_window)
    first_window, next_window = builder.chain(windows)

    edges = [
        edge for state_edges in builder.edges for edge in sorted(state_edges.items())
    ]
    fields = {
        "vocabulary": encoded.dictionary.to_pylist(),
        "window_items": [
            sorted(items_by_window[window] - {None}) for window in windows
        ],
        "pairs": np.unique(_bigram_keys(word_ids)[~items.openers()[1:]]),
        "first_edge": lengths_to_offsets(
            np.array([len(state_edges) for state_edges in builder.edges])
        ).tolist(),
        "edge_words": [word for word, _ in edges],
        "edge_targets": [target for _, target in edges],
        "links": builder.links,
        "longest": builder.longest,
        "first_window": first_window,
        "next_window": next_window,
        "window_lengths": [length for _, length in windows],
    }
    return pa.Table.from_pylist([fields], AUTOMATON_SCHEMA)


@dataclass(frozen=True)
class SuffixAutomaton:
    """The automaton as flat arrays. State ``s`` has the edges ``first_edge[s]:first_edge[s + 1]``, sorted by word.

    ``first_window`` gives a state's longest window, and ``next_window`` the next shorter one that is a suffix of it.
    """

    vocabulary: pa.Array
    window_items: pa.ListArray
    pairs: np.ndarray
    first_edge: np.ndarray
    edge_words: np.ndarray
    edge_targets: np.ndarray
    links: np.ndarray
    longest: np.ndarray
    first_window: np.ndarray
    next_window: np.ndarray
    window_lengths: np.ndarray

    @classmethod
    def all_in(cls, table: pa.Table) -> list[SuffixAutomaton]:
        """Load one automaton per row of an ``AUTOMATON_SCHEMA`` table, using zero-copy views."""

        def from_row(row: Mapping[str, pa.Array]) -> SuffixAutomaton:
            return cls(
                **{
                    **row,
                    **{
                        name: row[name].to_numpy()
                        for name in ("pairs", *_NUMERIC_FIELDS)
                    },
                }
            )

        return [
            from_row({name: table[name][i].values for name in AUTOMATON_SCHEMA.names})
            for i in range(len(table))
        ]

    def longest_matches(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the state reached at each word and the length of the longest match ending there.

        Matching restarts at any bigram that occurs in no item. Most positions fall into this case and are handled
        with vectorised operations; only the rest are processed sequentially.
        """
        words = (
            pc.index_in(text.values, self.vocabulary.cast(text.values.type))
            .fill_null(_NONE)
            .to_numpy()
        )
        in_vocab = words != _NONE
        states = np.zeros(len(words), np.int32)
        lengths = in_vocab.astype(np.int32)
        states[in_vocab] = self.edge_targets[words[in_vocab]]
        bigram_starts = np.flatnonzero(
            in_vocab[:-1] & in_vocab[1:] & ~text.openers()[1:]
        )
        is_known_bigram = pc.is_in(
            _bigram_keys(words)[bigram_starts], pa.array(self.pairs)
        ).to_numpy(False)
        self._step_through(
            (bigram_starts[is_known_bigram] + 1).tolist(),
            *map(memoryview, (words, states, lengths)),
        )
        return states, lengths

    def occurrences(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all window matches in batches of (last-word positions, windows). Positions are unique per batch."""
        positions = np.arange(len(states))
        windows = self.first_window[states]
        while (remaining := windows != _NONE).any():
            positions = positions[remaining]
            windows = windows[remaining]
            is_full_match = self.window_lengths[windows] <= lengths[positions]
            yield positions[is_full_match], windows[is_full_match]
            windows = self.next_window[windows]

    def _step_through(
        self,
        positions: list[int],
        words: memoryview,
        states: memoryview,
        lengths: memoryview,
    ) -> None:
        first_edge, edge_words, edge_targets, links, longest = map(
            memoryview,
            (
                self.first_edge,
                self.edge_words,
                self.edge_targets,
                self.links,
                self.longest,
            ),
        )
        for position in positions:
            state = states[position - 1]
            length = lengths[position - 1]
            word = words[position]
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(edge_words, word, first_edge[state], end)
                if edge < end and edge_words[edge] == word:
                    break
                state = links[state]
                length = longest[state]
            states[position], lengths[position] = edge_targets[edge], length + 1


class _AutomatonBuilder:
    """Incremental builder. A state represents n-grams with the same end positions; ``longest`` is their max length."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.links, self.longest = [_NONE], [0]

    def add(self, words: Sequence[int]) -> None:
        last = _ROOT
        for word in words:
            last = (
                self._split_off(last, word)
                if word in self.edges[last]
                else self._append(last, word)
            )

    def states_of_runs(self, words: Sequence[int], length: int) -> Iterator[int]:
        """Yield the state of each n-gram of ``length`` words in a previously added item."""
        state = _ROOT
        for count, word in enumerate(words, start=1):
            state = self.edges[state][word]
            while self.longest[self.links[state]] >= length:
                state = self.links[state]
            if count >= length:
                yield state

    def chain(self, windows: Sequence[tuple[int, int]]) -> tuple[list[int], list[int]]:
        """Build the ``first_window`` and ``next_window`` linked lists from sorted (state, length) pairs."""
        windows_by_state = defaultdict(list)
        for window_id, (state, _) in enumerate(windows):
            windows_by_state[state].append(window_id)
        first_window = [_NONE] * len(self.links)
        next_window = [_NONE] * len(windows)
        for state in sorted(range(1, len(self.links)), key=self.longest.__getitem__):
            first_window[state] = first_window[self.links[state]]
            for window_id in windows_by_state.get(state, ()):
                next_window[window_id], first_window[state] = (
                    first_window[state],
                    window_id,
                )
        return first_window, next_window

    def _append(self, last: int, word: int) -> int:
        new_state = self._new_state(self.longest[last] + 1, _ROOT, {})
        state = last
        while state != _NONE and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.links[state]
        if state != _NONE:
            self.links[new_state] = self._split_off(state, word)
        return new_state

    def _split_off(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.edges[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            self.longest[state] + 1, self.links[target], dict(self.edges[target])
        )
        self.links[target] = clone
        while state != _NONE and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def _new_state(self, longest: int, link: int, edges: dict[int, int]) -> int:
        self.longest.append(longest)
        self.links.append(link)
        self.edges.append(edges)
        return len(self.edges) - 1


def _bigram_keys(words: np.ndarray) -> np.ndarray:
    return words[:-1].astype(np.int64) << 32 | words[1:]
