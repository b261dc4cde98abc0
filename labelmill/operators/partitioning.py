"""Helpers for balancing work across tasks: salted joins for skewed keys and repartitioning of small inputs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.session import create_local_df

# A key with more rows than this is considered hot.
HOT_KEY_ROWS = 20_000
# Hot keys are detected on a sample, sized so that a key at the threshold contributes this many rows.
_SAMPLED_ROWS_PER_HOT_KEY = 50
# Salted keys are hashed to partitions, so each partition needs several salts for the load to balance.
_SALTS_PER_PARTITION = 16

# A single task easily handles an input of this size on disk, so hot key detection is not worthwhile.
_MAX_UNSALTED_BYTES = 1 << 20

# Up to this on-disk lookup size per task, use a shuffle hash join to avoid sorting the larger side.
_MAX_HASHED_BYTES_PER_TASK = 8 << 20

# Below this size per core, Spark creates too few input splits to keep half of the cores busy.
_MIN_BYTES_PER_CORE = 2 << 20
_CPU_BOUND_BYTES_PER_PARTITION = 256 << 10

_COLOCATED_METADATA_KEY = "colocated"

_hot_key_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], DataFrame | None]
] = WeakKeyDictionary()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate for ``rows``. Triggers no job, and overestimates after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(
    rows: DataFrame, key: Column | str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition an input that is too small for Spark to split across all cores. Larger inputs are not shuffled.

    Size estimates are unreliable after a join, so pass the upstream input of ``rows`` as ``like`` to use its size.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or estimate_size_bytes(rows if like is None else like)
        >= cores * _MIN_BYTES_PER_CORE
    ):
        return rows
    is_repartitioned = (
        "RepartitionByExpression" in rows._jdf.queryExecution().analyzed().toString()
    )
    return rows if is_repartitioned else rows.repartition(cores, key)


def spread_in_runs(rows: DataFrame) -> DataFrame:
    """Apply ``repartition_if_small`` before a write, keeping adjacent ids together for better compression."""
    return (
        repartition_if_small(rows, F.expr("id DIV 1024"))
        if dict(rows.dtypes).get("id") == "bigint"
        else rows
    )


def repartition_per_core(rows: DataFrame, key: str | None = None) -> DataFrame:
    """Shuffle into one partition per core, by ``key`` if given and otherwise by source partition id.

    Each Python operator in a task needs its own worker process, and the streaming sources count as such an operator.
    After a shuffle, the next operator reuses the worker that read the rows, so an executor needs only one per core.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, key)
        if key
        else rows.repartitionById(cores, F.spark_partition_id())
    )


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether ``lookup_df`` is small enough for a broadcast join."""
    return (
        estimate_size_bytes(lookup_df)
        <= lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def cpu_bound_partition_count(rows: DataFrame) -> int:
    """Return an explicit partition count for CPU-bound work on small rows: at least one per core, never coalesced."""
    size_based_count = min(
        estimate_size_bytes(rows) // _CPU_BOUND_BYTES_PER_PARTITION,
        get_shuffle_partitions(rows),
    )
    return max(rows.sparkSession.sparkContext.defaultParallelism, size_based_count)


def mark_colocated(rows: DataFrame, key: str) -> DataFrame:
    """Mark ``rows`` as bucketed by ``key`` and free of hot keys, so that ``salted_join`` does not shuffle them."""
    return rows.withMetadata(key, {_COLOCATED_METADATA_KEY: True})


def find_heaviest_keys(rows: DataFrame, key: str, parts: int) -> list:
    """Return the hot keys that would fill over half of one of ``parts`` equal partitions (under ``2 * parts`` keys)."""
    min_rows = max(HOT_KEY_ROWS, rows.count() / parts / 2)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts_df = rows.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    return [
        value
        for value, _ in counts_df.filter(F.col("count") > min_rows * fraction).collect()
    ]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    many_to_many: bool = False,
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, spreading each hot key across several tasks.

    A side within the session's broadcast threshold is broadcast if the join type allows it. Otherwise the
    rows of each hot key are salted, and the matching ``lookup_df`` rows are replicated once per salt.
    With ``many_to_many`` (inner joins only), keys that are hot in ``lookup_df`` are salted too.
    The salt is derived from the ``id`` column if there is one, so that column should be unique per row.

    ``like`` is a cheaper DataFrame with the same key distribution, such as the table that ``rows`` was
    derived from. It replaces ``rows`` for size estimation and hot key detection, and never affects the result.
    """
    if many_to_many and how != "inner":
        raise ValueError(
            f"both sides can only be sliced in an inner join, not in a {how} join"
        )
    if not null_safe and all(_is_colocated(side, on) for side in (lookup_df, rows)):
        return rows.join(lookup_df.hint("shuffle_hash"), list(on), how)
    like = rows if like is None else like
    salt_cols = []
    broadcast_threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    lookup_size = estimate_size_bytes(lookup_df)
    spark_broadcasts_rows = how == "inner" and estimate_size_bytes(rows) <= min(
        broadcast_threshold, lookup_size
    )
    if not spark_broadcasts_rows and lookup_size <= broadcast_threshold:
        # Without the hint, AQE may switch to an unsalted shuffle join.
        lookup_df = F.broadcast(lookup_df)
    elif not spark_broadcasts_rows and (input_size := estimate_size_bytes(like)) > min(
        broadcast_threshold, _MAX_UNSALTED_BYTES
    ):
        if many_to_many and (hot_keys_df := _find_hot_keys(lookup_df, on)) is not None:
            lookup_df, rows = _salt_and_replicate(
                lookup_df, rows, on, hot_keys_df, "_lookup_slice"
            )
            salt_cols.append("_lookup_slice")
        # Add the salt to the join key even if no key is hot. This gives each side its own shuffle,
        # which AQE needs in order to split any remaining skewed partitions.
        rows, lookup_df = _salt_and_replicate(
            rows, lookup_df, on, _find_hot_keys(like, on), "_slice"
        )
        salt_cols.append("_slice")
        if lookup_size <= min(
            input_size, _MAX_HASHED_BYTES_PER_TASK * get_shuffle_partitions(rows)
        ):
            lookup_df = lookup_df.hint("shuffle_hash")
    if not null_safe:
        return rows.join(lookup_df, [*on, *salt_cols], how).drop(*salt_cols)
    struct_key = f"struct({', '.join(on)}) AS _key"
    rows, lookup_df = rows.selectExpr("*", struct_key), lookup_df.selectExpr(
        "*", struct_key
    ).drop(*on)
    return rows.join(lookup_df, ["_key", *salt_cols], how).drop("_key", *salt_cols)


def _is_colocated(rows: DataFrame, on: Sequence[str]) -> bool:
    return [
        field.name
        for field in rows.schema
        if field.metadata.get(_COLOCATED_METADATA_KEY)
    ] == list(on)


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    hot: DataFrame | None,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Add salt column ``name``: one salt per ``skewed_df`` row, with ``other_df`` replicated for each salt of its key."""
    if hot is None:
        return skewed_df.withColumn(name, F.pmod(F.hash(*on), 1)), other_df.withColumn(
            name, F.explode(F.lit([0]))
        )

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot), F.xxhash64(*on) == F.col("_hot_key"), "left"
        )
        return joined_df.withColumn(name, salt_expr).drop(*hot.columns)

    # Hashing the id still allows downstream filters to be pushed down to the scan. Only the partition id
    # can distinguish exact duplicates; unlike a random number, it is stable across task retries.
    salt = F.hash("id") if "id" in skewed_df.columns else F.spark_partition_id()
    n_salts = F.coalesce("_n_slices", F.lit(1))
    return with_salt(skewed_df, F.pmod(salt, n_salts)), with_salt(
        other_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each hot key, cached per DataFrame and join key.

    With n salts in total, at most n keys can exceed the average rows per salt. The top n keys therefore
    include every key worth salting, which bounds the result size by the number of partitions.
    """
    cache = _hot_key_cache.setdefault(rows, {})
    if tuple(on) not in cache:
        max_salts = get_shuffle_partitions(rows) * _SALTS_PER_PARTITION
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
        sample_df = rows.select(*on).sample(fraction, seed=0)
        counts_df = sample_df.groupBy(F.xxhash64(*on)).agg(
            F.expr(f"count(*) / {fraction}D AS n_rows")
        )
        top_keys = (
            counts_df.filter(f"n_rows > {HOT_KEY_ROWS}")
            .orderBy(F.desc("n_rows"))
            .take(max_salts)
        )
        salt_counts = [
            (key, min(math.ceil(n / HOT_KEY_ROWS * _SALTS_PER_PARTITION), max_salts))
            for key, n in top_keys
        ]
        cache[tuple(on)] = (
            create_local_df(
                rows.sparkSession, salt_counts, "_hot_key bigint, _n_slices int"
            )
            if salt_counts
            else None
        )
    return cache[tuple(on)]
