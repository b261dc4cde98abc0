"""Counting quotient filters (Pandey et al., 2017) for exact counting of word-id n-grams.

The ids of an n-gram are packed into a key, which an invertible hash distributes uniformly. The leading bits of
the hash select a *key range*, and therefore a filter. The next bits are the *quotient*, which is encoded implicitly
in a bit vector. All other bits are stored as the *remainder*, so every n-gram can be recovered. Filters are
bulk-loaded in sorted order: they have no empty slots and can be merged like sorted lists.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

FILTER_SCHEMA = pa.schema(
    {
        "key_range": pa.int64(),
        "size": pa.int64(),
        **dict.fromkeys(
            ("occupied", "run_starts", "remainders", "repeated", "counters"),
            pa.binary(),
        ),
    }
)

# The two odd multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class KeyCounts(NamedTuple):
    """Sorted, distinct hashed keys and their counts. ``tails`` has one row per id that does not fit in the head."""

    heads: np.ndarray
    tails: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray | slice) -> KeyCounts:
        return KeyCounts(
            self.heads[indices], self.tails[:, indices], self.counts[indices]
        )

    @classmethod
    def merged(cls, parts: Sequence[KeyCounts]) -> KeyCounts:
        return cls(
            *(np.concatenate(arrays, axis=-1) for arrays in zip(*parts, strict=True))
        ).summed()

    def summed(self) -> KeyCounts:
        """Sort the keys and sum the counts of duplicates."""
        if not len(self.heads):
            return self
        ordered = self.take(np.argsort(self.heads))
        same_head = ordered.heads[1:] == ordered.heads[:-1]
        if (same_head & np.diff(ordered.tails).any(axis=0)).any():
            ordered = self.take(np.lexsort((*self.tails, self.heads)))
        starts = np.flatnonzero(
            np.append(True, ~same_head | np.diff(ordered.tails).any(axis=0))
        )
        return KeyCounts(
            ordered.heads[starts],
            ordered.tails[:, starts],
            np.add.reduceat(ordered.counts, starts),
        )


@dataclass(frozen=True)
class KeyLayout:
    """Key encoding for n-grams of ``n_words`` ids, each less than ``2 ** id_bits``.

    As many ids as fit into 64 bits form the *head*, and the rest form the *tail*. The tail is hashed into the head,
    so that the leading bits depend on every word. There is no limit on vocabulary size or n-gram length.
    """

    n_words: int
    id_bits: int

    @property
    def head_words(self) -> int:
        return min(self.n_words, 64 // self.id_bits)

    @property
    def head_bits(self) -> int:
        return self.head_words * self.id_bits

    def count(self, ids: np.ndarray) -> KeyCounts:
        """Count the n-grams in ``ids``, an unsigned array with one n-gram per column."""
        packed = np.zeros(ids.shape[1], np.uint64)
        tails = ids[self.head_words :]
        for row in ids[: self.head_words]:
            packed = packed << self.id_bits | row
        heads = self._permuted(packed ^ self._stirred(tails), _HASH_MULTIPLIERS)
        return KeyCounts(heads, tails, np.ones(len(heads), np.int64)).summed()

    def word_ids(self, keys: KeyCounts) -> np.ndarray:
        """Decode ``keys`` into word ids, with one n-gram per column."""
        inverses = [
            pow(multiplier, -1, 1 << 64) for multiplier in reversed(_HASH_MULTIPLIERS)
        ]
        packed = self._permuted(keys.heads, inverses) ^ self._stirred(keys.tails)
        shifts = range(self.head_bits - self.id_bits, -1, -self.id_bits)
        return np.vstack(
            [
                *(packed >> shift & _bit_mask(self.id_bits) for shift in shifts),
                keys.tails,
            ]
        )

    def to_filters(self, keys: KeyCounts, range_bits: int) -> Iterator[dict]:
        """Serialise ``keys`` into one ``FILTER_SCHEMA`` row per distinct value of the leading ``range_bits`` bits."""
        ranges = keys.heads >> (self.head_bits - range_bits)
        bounds = (
            [0, *np.flatnonzero(np.diff(ranges)) + 1, len(ranges)]
            if len(ranges)
            else []
        )
        for start, end in pairwise(bounds):
            yield {
                "key_range": int(ranges[start]),
                **self._stored(keys.take(slice(start, end)), range_bits),
            }

    def from_filter(self, row: Mapping, range_bits: int) -> KeyCounts:
        """Deserialise one row produced by ``to_filters``."""
        size = row["size"]
        quotient_bits, widths = self._widths(size, range_bits)
        occupied = np.flatnonzero(
            _unpack_bits(row["occupied"], 1 << quotient_bits)
        ).astype(np.uint64)
        quotients = occupied[np.cumsum(_unpack_bits(row["run_starts"], size)) - 1]
        remainders = _unpack_fields(row["remainders"], widths, size)
        heads = (row["key_range"] << quotient_bits | quotients) << widths[
            0
        ] | remainders[0]
        counts = np.ones(size, np.int64)
        is_repeated = _unpack_bits(row["repeated"], size)
        counts[is_repeated] = decode_varints(
            row["counters"], np.count_nonzero(is_repeated)
        )
        return KeyCounts(heads, remainders[1:], counts)

    def _stored(self, keys: KeyCounts, range_bits: int) -> dict:
        quotient_bits, widths = self._widths(len(keys.heads), range_bits)
        quotients = keys.heads >> widths[0] & _bit_mask(quotient_bits)
        occupied = np.zeros(1 << quotient_bits, bool)
        is_repeated = keys.counts > 1
        occupied[quotients] = True
        return {
            "size": len(quotients),
            "occupied": np.packbits(occupied).tobytes(),
            "run_starts": np.packbits(
                np.append(True, quotients[1:] != quotients[:-1])
            ).tobytes(),
            "remainders": _pack_fields([keys.heads, *keys.tails], widths),
            "repeated": np.packbits(is_repeated).tobytes(),
            "counters": encode_varints(keys.counts[is_repeated]),
        }

    def _widths(self, size: int, range_bits: int) -> tuple[int, list[int]]:
        """Return the bit widths of the quotient (sized for one to two slots per key) and of each remainder field."""
        quotient_bits = min(size.bit_length(), self.head_bits - range_bits)
        tail_widths = [self.id_bits] * (self.n_words - self.head_words)
        return quotient_bits, [
            self.head_bits - range_bits - quotient_bits,
            *tail_widths,
        ]

    def _permuted(self, values: np.ndarray, multipliers: Sequence[int]) -> np.ndarray:
        """Apply a multiply-xorshift-multiply hash. To invert it, pass the modular inverses in reverse order."""
        values = values * multipliers[0] & _bit_mask(self.head_bits)
        return (values ^ values >> (self.head_bits + 1) // 2) * multipliers[
            1
        ] & _bit_mask(self.head_bits)

    def _stirred(self, tails: np.ndarray) -> np.ndarray | int:
        tail_hash = 0
        for row in tails:
            tail_hash = self._permuted(row ^ tail_hash, _HASH_MULTIPLIERS)
        return tail_hash


def encode_varints(values: np.ndarray) -> bytes:
    """Encode non-negative integers as 7-bit varints in byte planes: all first bytes, then all second bytes, etc."""
    planes = []
    while len(values):
        has_more = values > 0x7F
        planes.append((values & 0x7F).astype(np.uint8) | has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
    return b"".join(planes)


def decode_varints(data: bytes, count: int) -> np.ndarray:
    remaining = np.frombuffer(data, np.uint8)
    values = np.zeros(count, np.int64)
    indices, shift = np.arange(count), 0
    while len(indices):
        plane = remaining[: len(indices)]
        remaining = remaining[len(indices) :]
        values[indices] |= (plane & 0x7F).astype(np.int64) << shift
        indices, shift = indices[plane > 0x7F], shift + 7
    return values


def _bit_mask(bits: int) -> int:
    return (1 << bits) - 1


def _unpack_bits(data: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=count).view(bool)


def _pack_fields(fields: Sequence[np.ndarray], widths: Sequence[int]) -> bytes:
    """Bit-pack the low bits of each field at its given width, with no padding between keys."""
    unpacked = (
        np.unpackbits(field.astype(">u8").view(np.uint8)).reshape(-1, 64)
        for field in fields
    )
    return np.packbits(
        np.hstack([bits[:, 64 - width :] for bits, width in zip(unpacked, widths)])
    ).tobytes()


def _unpack_fields(data: bytes, widths: Sequence[int], size: int) -> np.ndarray:
    bits = _unpack_bits(data, size * sum(widths)).reshape(size, sum(widths))
    padded = np.zeros((len(widths), size, 64), bool)
    for field, field_bits in zip(
        padded, np.hsplit(bits, np.cumsum(widths)[:-1]), strict=True
    ):
        field[:, 64 - field_bits.shape[1] :] = field_bits
    return np.packbits(padded).view(">u8").reshape(len(widths), size).astype(np.uint64)
