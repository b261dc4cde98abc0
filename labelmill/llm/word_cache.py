"""Cache the token ids of words in fixed-size arrays for vectorised batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelmill.llm.batches import lengths_to_offsets

# With these limits the cache uses about 110 MB.
SLOT_BITS = 21
MAX_IDS = 12_000_000

# Shorter words are stored inline as the key, with their length in the last byte. Longer ones are rare and always miss.
_KEY_BYTES = 16
_WORDS_PER_BATCH = 1 << 16
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class WordCache:
    """Direct-mapped cache: a collision evicts the existing entry, and a full id buffer clears the whole cache."""

    def __init__(self) -> None:
        # Slot layout: two key halves, offset into the id buffer, token count. All zeros represent the empty word.
        self._slots = np.zeros((1 << SLOT_BITS, 4), np.int64)
        self._ids = np.empty(MAX_IDS, np.uint32)
        self._used = 0

    def encode(
        self, words: pa.StringArray, tokenise: Callable[[str], list[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and per-word offsets. Only cache misses call ``tokenise``."""
        starts = range(0, len(words) or 1, _WORDS_PER_BATCH)
        ids, counts = zip(
            *(
                self._look_up(words[start : start + _WORDS_PER_BATCH], tokenise)
                for start in starts
            )
        )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))

    def _look_up(
        self, words: pa.StringArray, tokenise: Callable[[str], list[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, too_long = _cache_keys(words)
        slots = (keys.view(np.uint64) @ _HASH_MULTIPLIERS >> (64 - SLOT_BITS)).astype(
            np.intp
        )
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != keys[:, 0]) | (entries[:, 1] != keys[:, 1]) | too_long
        )

        new_words = pc.dictionary_encode(words.take(misses))
        new_ids = pa.array(
            map(tokenise, new_words.dictionary.to_numpy(False)), pa.list_(pa.uint32())
        )
        if self._used + len(new_ids.values) > len(self._ids):
            if self._used:
                self._slots[:], self._used = 0, 0
                return self._look_up(words, tokenise)
            self._ids = np.empty(len(new_ids.values), np.uint32)
        id_offsets = self._used + new_ids.offsets.to_numpy()
        dict_indices = new_words.indices.to_numpy()
        self._ids[id_offsets[0] : id_offsets[-1]], self._used = new_ids.values, int(
            id_offsets[-1]
        )
        entries[misses] = np.column_stack(
            [keys[misses], id_offsets[dict_indices], np.diff(id_offsets)[dict_indices]]
        )
        self._slots[slots[misses]] = entries[misses]

        counts = entries[:, 3].astype(np.int32)
        offsets = lengths_to_offsets(counts)
        return (
            self._ids.take(
                np.repeat(entries[:, 2] - offsets[:-1], counts) + np.arange(offsets[-1])
            ),
            counts,
        )


def _cache_keys(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a key of two integers per word, and a mask of the words too long to have a unique key."""
    _, offset_buffer, byte_buffer = words.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(words) + 1, words.offset * 4)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    text = byte_buffer[offsets[0] : offsets[-1]].to_pybytes()
    sliding_windows = np.ndarray(
        len(text) + 1, f"V{_KEY_BYTES}", text + bytes(_KEY_BYTES), strides=1
    )
    keys = (
        sliding_windows[offsets[:-1] - offsets[0]]
        .view(np.uint8)
        .reshape(-1, _KEY_BYTES)
    )
    keys *= np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8).take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.int64), lengths == _KEY_BYTES
