"""Stateful streaming aggregation of the extents of active records.

A record's words arrive close together in time, so its state is evicted after an idle timeout. Eviction loses no
data: a late word starts a new state, and the job merges the resulting extent into the stored one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from labelmill.operators.extent import EXTENT_COLUMNS, filter_extent_words
from labelmill.schemas import BOX_COLUMNS

IDLE_SECONDS = 3600.0
# A worker buffers two pandas DataFrames per record until it fills an Arrow batch, so keep the batches small.
RECORDS_PER_BATCH = 1_000

# Negating the left and top edges turns the extent into an element-wise maximum over all twelve coordinates.
_EXTENT_SIGNS = ["-" if column.startswith("min_") else "" for column in EXTENT_COLUMNS]
_EXTENT_STATE_SCHEMA = "occid string, reach array<double>"


def stream_extent_updates(
    words: DataFrame, idle_seconds: float = IDLE_SECONDS
) -> DataFrame:
    """Return an update-mode stream that emits the extent of a record's recent words whenever a batch expands it.

    A record's state is evicted by the first batch that runs ``idle_seconds`` after its last word. Words are
    pre-aggregated before the shuffle, so records with many words do not cause skew.
    """
    # Workers send state updates only along with output rows, so emit a placeholder row when there is nothing to report.
    placeholder_pdf = pd.DataFrame({"occid": [None], "reach": [None]})

    def update_extent_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            yield placeholder_pdf
            return
        previous = [state.get[0]] if state.exists else []
        extent = np.fmax.reduce(
            [
                *previous,
                *(
                    partial_extent
                    for pdf in pdf_iter
                    for partial_extent in pdf["reach"].array
                ),
            ]
        ).tolist()
        state.update((extent,))
        state.setTimeoutDuration(max(1, round(1000 * idle_seconds)))
        yield (
            placeholder_pdf
            if previous == [extent]
            else pd.DataFrame({"occid": [key[0]], "reach": [extent]})
        )

    signed_edges = ", ".join(
        sign + column for sign, column in zip(_EXTENT_SIGNS, BOX_COLUMNS, strict=True)
    )
    preaggregated_df = (
        filter_extent_words(words)
        .selectExpr("occid", f"array({signed_edges}) AS reach")
        .mapInArrow(_preaggregate_extents, _EXTENT_STATE_SCHEMA)
    )
    updates_df = preaggregated_df.groupBy("occid").applyInPandasWithState(
        update_extent_state,
        _EXTENT_STATE_SCHEMA,
        "reach array<double>",
        "update",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    extent_exprs = (
        f"{sign}reach[{index}] AS {name}"
        for index, (sign, name) in enumerate(zip(_EXTENT_SIGNS, EXTENT_COLUMNS))
    )
    return updates_df.where("reach IS NOT NULL").selectExpr("occid", *extent_exprs)


def _preaggregate_extents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each Arrow batch to one row per record. Spark disallows built-in aggregations before custom state."""
    for batch in batches:
        keys = batch["occid"].dictionary_encode(null_encoding="encode")
        sort_order = np.argsort(keys.indices.to_numpy())
        group_starts = np.searchsorted(
            keys.indices.to_numpy()[sort_order], np.arange(len(keys.dictionary))
        )
        extents = np.fmax.reduceat(
            batch["reach"].flatten().to_numpy().reshape(len(batch), -1)[sort_order],
            group_starts,
        )
        extent_lists = pa.ListArray.from_arrays(
            np.arange(0, extents.size + 1, len(_EXTENT_SIGNS)), extents.ravel()
        )
        yield pa.record_batch({"occid": keys.dictionary, "reach": extent_lists})
