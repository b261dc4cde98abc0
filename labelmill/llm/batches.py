"""Helpers that bound the memory usage of Python tasks streaming through Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from labelmill.session import limit_batch_size

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a bounded batch size."""
    limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal ``keys``, which must be non-null integer columns."""
    key_columns = [batch[key].to_numpy() for key in keys]
    key_changed = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in key_columns]
    )
    return np.flatnonzero(np.concatenate([[True], key_changed]))


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch sorted input so that rows with equal ``keys`` stay in one batch. The caller must bound group sizes."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = find_group_starts(combined, keys)[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending:
        yield pending
