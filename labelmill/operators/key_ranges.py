"""Key ranges with roughly equal row counts. Unlike those of ``repartitionByRange``, the bounds can be reused."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits both the key sample collected to the driver and the list of bounds embedded in the query plan.
MAX_RANGES = 50_000
_SAMPLED_KEYS_PER_RANGE = 40


@dataclass(frozen=True)
class KeyRanges:
    """Range ``n`` has inclusive upper bound ``bounds[n]``. Nulls fall in the first range; the last is unbounded."""

    key: str
    bounds: tuple[str, ...] | tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, key: str, n_ranges: int) -> KeyRanges:
        """Split a string or integer column into up to ``n_ranges`` ranges. Every bound is a key present in ``df``."""
        n_ranges, keys = min(n_ranges, MAX_RANGES), df.select(key).dropna()
        fraction = min(1.0, n_ranges * _SAMPLED_KEYS_PER_RANGE / max(df.count(), 1))
        sample = sorted(keys.sample(fraction, seed=0).toArrow()[0].to_pylist())
        upper_bounds = (
            {sample[len(sample) * i // n_ranges] for i in range(1, n_ranges)}
            if sample
            else ()
        )
        return cls(key, tuple(sorted(upper_bounds)))

    def number(self) -> Column:
        """Return the index of the range containing each row's key, using binary search."""
        if not self.bounds:
            return F.lit(0)
        key_type = "string" if isinstance(self.bounds[0], str) else "bigint"
        bounds = F.from_json(F.lit(json.dumps(self.bounds)), f"array<{key_type}>")
        steps = F.expr(
            f"transform(sequence({len(self.bounds).bit_length() - 1}, 0), bit -> shiftleft(1, bit))"
        )

        def advance_index(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step - 1) < F.col(self.key), index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance_index)
