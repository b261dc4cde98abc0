"""Skew-resistant group aggregates and membership checks that never shuffle a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.operators.partitioning import get_shuffle_partitions

# The Bloom filter has at most 2 ** 20 64-bit words, regardless of the number of members.
BLOOM_ADDRESS_BITS = 20

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], row_id: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add per-group aggregates to each row, like a window aggregation. Keys must not be null.

    Each aggregate is ``(function, value)``, where the function can merge partial results: ``min``, ``max`` or ``sum``.
    Groups are salted by ``row_id`` and pre-aggregated, so the window sees only one row per group and salt value.
    ``df`` is read twice, so it should be cheap to compute or materialised.
    """
    salted = df.withColumn(
        "_slice", F.pmod(F.xxhash64(row_id), get_shuffle_partitions(df))
    )
    partial_aggs = salted.groupBy(*keys, "_slice").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()}
    )
    return salted.join(group_aggs, [*keys, "_slice"]).select(*df.columns, *aggregates)


def flag_likely_members(
    df: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    address_bits: int = BLOOM_ADDRESS_BITS,
) -> DataFrame:
    """Add ``flag_column``, true for every row whose keys occur in ``members`` and for some false positives.

    Broadcasts a bounded-size Bloom filter of the members, for rows that are too large to shuffle.
    The false positive rate rises as the filter fills, so a false positive must only cost work, never change results.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftright(key_hash, 6).bitwiseAND((1 << address_bits) - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    index_column = unique_column_name(df, "_word")
    bits_column = unique_column_name(df, "_bits")
    bloom_filter = members.groupBy(word_index.alias(index_column)).agg(
        F.bit_or(bit_mask).alias(bits_column)
    )
    joined = df.join(
        F.broadcast(bloom_filter), word_index == F.col(index_column), "left"
    )
    return joined.withColumn(
        flag_column, F.coalesce(bits_column, F.lit(0)).bitwiseAND(bit_mask) != 0
    ).drop(index_column, bits_column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return (
        unique_column_name(df, f"{name}_")
        if name.lower() in map(str.lower, df.columns)
        else name
    )
