"""Vectorised word splitting for Arrow batches of text, avoiding a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from labelmill.llm.batches import lengths_to_offsets


def byte_membership_mask(content: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``content`` that occur in ``members``."""
    return np.frombuffer(
        content.translate(bytes(byte in members for byte in range(256))), bool
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in reading order, stored in ``values`` with ASCII letters lower-cased.

    ``content`` is the concatenation of all texts. ``text_bounds``, ``starts`` and ``ends`` are byte offsets
    into it, and text ``n`` contains the words ``bounds[n]:bounds[n + 1]``.
    """

    content: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    values: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> Words:
        """Split non-null binary ``texts`` into words. Separators are ASCII, so multi-byte characters stay intact."""
        raw_texts = texts.to_pylist()
        content = b"".join(raw_texts)
        text_bounds = lengths_to_offsets(np.fromiter(map(len, raw_texts), np.int64))
        in_word = ~byte_membership_mask(content, separators)
        continues = np.zeros(len(content) + 1, bool)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        ends = np.flatnonzero(in_word & ~continues[1:]) + 1
        buffers = map(
            pa.py_buffer,
            (
                lengths_to_offsets(ends - starts),
                content.translate(None, separators).lower(),
            ),
        )
        values = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
        return cls(
            content,
            text_bounds,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
            values,
        )

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def openers(self, delimiters: bytes = b"") -> np.ndarray:
        """Return a mask of the words that come first in their text or first after any byte in ``delimiters``."""
        is_first = np.zeros(len(self) + 1, bool)
        is_first[self.bounds] = True
        if delimiters:
            is_first[
                np.searchsorted(
                    self.starts,
                    np.flatnonzero(byte_membership_mask(self.content, delimiters)),
                )
            ] = True
        return is_first[:-1]
