"""An exact k-nearest-neighbour classifier over a bounded number of training rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from labelmill.learning.kernel import split_into_chunks
from labelmill.learning.training import as_points

MAX_TRAINING_ROWS = 20_000

_ROWS_PER_SEARCH = 16


def nearest_neighbour_prediction(
    train_df: DataFrame,
    columns: Sequence[str],
    labels: Sequence[str],
    num_neighbours: int = 5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Column:
    """Return a column with the most common label among each row's nearest neighbours in ``train_df``.

    The model consists of the training rows themselves and is broadcast. To bound its size, only the first
    ``max_training_rows`` rows are used, ordered by a hash of ``id``.
    """
    train_sample = (
        train_df.orderBy(F.xxhash64("id"), "label")
        .limit(max_training_rows)
        .select("label", *columns)
        .toArrow()
    )
    targets = pc.index_in(train_sample["label"], pa.array(labels)).to_numpy()
    model = train_df.sparkSession.sparkContext.broadcast(
        (as_points(train_sample.columns[1:]), targets)
    )

    def predict(*features: pa.Array) -> pa.Array:
        train_points, train_targets = model.value
        # Augment the points so that one matrix product ranks neighbours: a higher score means a smaller distance.
        augmented = np.vstack([train_points.T, -(train_points**2).sum(axis=1) / 2])
        chunks = split_into_chunks(
            np.pad(as_points(features), [(0, 0), (0, 1)], constant_values=1),
            _ROWS_PER_SEARCH,
        )
        predictions = [
            _majority_vote(
                chunk @ augmented, train_targets, len(labels), num_neighbours
            )
            for chunk in chunks
        ]
        return pa.array(labels).take(np.hstack(predictions))

    return F.arrow_udf(predict, StringType())(*columns)


def _majority_vote(
    scores: np.ndarray, targets: np.ndarray, num_labels: int, num_neighbours: int
) -> np.ndarray:
    """Return the most common label index among each row's nearest neighbours; ties favour closer neighbours."""
    row_indices = np.arange(len(scores))
    votes = np.zeros((len(scores), num_labels))
    for rank in range(min(num_neighbours, len(targets))):
        nearest = scores.argmax(axis=1)
        scores[row_indices, nearest] = -np.inf
        votes[row_indices, targets[nearest]] += 1 - rank * 1e-6
    return votes.argmax(axis=1)
