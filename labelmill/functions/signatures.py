"""MinHash signatures of short texts, computed over character bigrams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType


def minhash_signatures(text: Column | str, band_sizes: Sequence[int]) -> Column:
    """Return an array with one signature per LSH band, each combining that band's number of MinHash values.

    Two texts collide on a band of size n with probability about J**n, where J is the Jaccard similarity of their bigrams.
    """
    return F.arrow_udf(
        lambda texts: _compute_signatures(texts, band_sizes), ArrayType(LongType())
    )(text)


def _compute_signatures(texts: pa.Array, band_sizes: Sequence[int]) -> pa.Array:
    padded = [f" {text}" for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "".join([*padded, " "]).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    bigram_hashes = _multiplicative_hash(code_points[:-1] << 32 | code_points[1:])
    offsets = np.cumsum([0, *map(len, padded)])[:-1]
    signatures = np.zeros((len(padded), len(band_sizes)), np.uint64)
    seeds = _multiplicative_hash(np.arange(1, sum(band_sizes) + 1, dtype=np.uint64))
    for band, seed in zip(
        np.repeat(np.arange(len(band_sizes)), band_sizes), seeds, strict=True
    ):
        signatures[:, band] += _multiplicative_hash(
            np.minimum.reduceat(_multiplicative_hash(bigram_hashes ^ seed), offsets)
        )
    return pa.array(list(signatures.view(np.int64)), pa.list_(pa.int64()))


def _multiplicative_hash(values: np.ndarray) -> np.ndarray:
    """Apply a multiplicative hash to 64-bit integers. The multiplier is 2**64 divided by the golden ratio."""
    values = (values ^ values >> 31) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> 29
