"""Distributed fitting and scoring of multiple kernel classifiers in shared passes over the training rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.learning.kernel import (
    LANDMARKS,
    KernelMap,
    split_into_chunks,
    label_moments,
    solve_pairs,
    predict_by_vote,
)
from labelmill.operators.features import FEATURE_SETS
from labelmill.operators.labels import MAX_FIELDS
from labelmill.session import run_concurrently

# Every feature set is a prefix of these columns.
ALL_FEATURES = max(FEATURE_SETS.values(), key=len)

# This and MAX_FIELDS, which also caps the number of labels, bound everything this module collects or broadcasts.
LANDMARK_POOL = 1_024

# A task's partial sums are the same size regardless of its row count, so small partitions are coalesced.
_MIN_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 500_000

# Number of partial sums merged at each node of the tree aggregation.
_FAN_IN = 16

NO_FOLD = -1


def as_points(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a matrix with one row per point."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def label_counts(df: DataFrame) -> dict[str, int]:
    """Return the row count for each label, sorted by label."""
    counts = df.groupBy("label").count().orderBy("label").take(MAX_FIELDS + 1)
    if len(counts) > MAX_FIELDS or any(label is None for label, _ in counts):
        raise ValueError(
            f"training needs a label on every row, and at most {MAX_FIELDS} different ones"
        )
    return dict(counts)


def _split_by_fold(
    batch: pa.RecordBatch, labels: list[str]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each fold in a batch with its points and their label indices, sorted by label."""
    points = as_points([batch[name] for name in ALL_FEATURES])
    targets = pc.index_in(batch["label"], pa.array(labels)).to_numpy()
    folds = batch["fold"].to_numpy()
    order = np.argsort(targets, kind="stable")
    for fold in np.unique(folds).tolist():
        row_indices = order[folds[order] == fold]
        yield fold, points[row_indices], targets[row_indices]


def _assign_tasks(work_sizes: Sequence[int], num_tasks: int) -> list[int]:
    """Return a task index per work item, greedily assigning the largest items first to the least-loaded task."""
    loads = [0] * num_tasks
    assignments = [0] * len(work_sizes)
    for item_idx in sorted(range(len(work_sizes)), key=lambda i: -work_sizes[i]):
        assignments[item_idx] = loads.index(min(loads))
        loads[assignments[item_idx]] += work_sizes[item_idx]
    return assignments


def _sum_buffers(sums: pa.ChunkedArray) -> np.ndarray:
    return sum(np.frombuffer(partial.as_buffer()) for partial in sums)


def _add_partial_sums(partials: pa.Table) -> pa.Table:
    keys = partials.drop_columns("sums").slice(0, 1)
    return keys.append_column(
        "sums", pa.array([_sum_buffers(partials["sums"]).tobytes()])
    )


class TrainingSet:
    """Labelled rows with an ``id``, the scaled feature columns and, for cross-validation, a ``fold``.

    The input is scanned several times, so it should come from a checkpoint or a table. Every fit uses the full
    input. Kernel landmarks are selected from the first ``landmark_pool`` rows, ordered by a hash of their id.
    """

    def __init__(self, df: DataFrame, landmark_pool: int = LANDMARK_POOL):
        self.spark = df.sparkSession
        sample_df = (
            df.orderBy(F.xxhash64("id")).limit(landmark_pool).selectExpr(*ALL_FEATURES)
        )
        counts, candidates = run_concurrently(
            self.spark, lambda: label_counts(df), sample_df.collect
        )
        self.labels = list(counts)
        self.size = sum(counts.values())
        self._candidates = np.array(candidates).reshape(-1, len(ALL_FEATURES))
        fold_expr = "fold" if "fold" in df.columns else "0 AS fold"
        target_partitions = max(
            self.spark.sparkContext.defaultParallelism, self.size // _MAX_ROWS_PER_TASK
        )
        num_partitions = min(target_partitions, self.size // _MIN_ROWS_PER_TASK + 1)
        self._rows = df.selectExpr(fold_expr, "label", *ALL_FEATURES).coalesce(
            num_partitions
        )

    def kernel_map(
        self, feature_set: str, gamma: float, landmarks: int = LANDMARKS
    ) -> KernelMap:
        """Build the kernel feature map for a feature set. A gamma of 0 means ``1 / num_features``."""
        num_features = len(FEATURE_SETS[feature_set])
        return KernelMap.spanning(
            self._candidates[:, :num_features], gamma or 1 / num_features, landmarks
        )

    def fit(
        self,
        kernels: Sequence[KernelMap],
        costs: Sequence[Sequence[float]],
        held_out_folds: Sequence[int] = (NO_FOLD,),
        precision: type = np.float64,
    ) -> list[np.ndarray]:
        """Fit each kernel at its costs and return its weights, indexed by held-out fold, label pair, cost and feature."""
        num_labels = len(self.labels)
        num_pairs = math.comb(len(self.labels), 2)
        widths = [kernel.width for kernel in kernels]

        def solve(partials: pa.Table) -> pa.Table:
            kernel_idx = partials["kernel"][0].as_py()
            upper_indices = np.triu_indices(widths[kernel_idx])
            weights = []
            for fold in held_out_folds:
                moments = np.zeros((widths[kernel_idx], widths[kernel_idx], num_labels))
                if len(
                    train_sums := partials["sums"].filter(
                        pc.not_equal(partials["fold"], fold)
                    )
                ):
                    moments[upper_indices] = moments[upper_indices[::-1]] = (
                        _sum_buffers(train_sums).reshape(num_labels, -1).T
                    )
                weights.append(
                    solve_pairs(np.ascontiguousarray(moments.T), costs[kernel_idx])
                )
            return pa.table(
                {
                    "kernel": [kernel_idx],
                    "weights": [np.stack(weights).astype(precision).tobytes()],
                }
            )

        num_tasks = min(len(kernels), self.spark.sparkContext.defaultParallelism)
        task_ids_sql = ", ".join(
            map(str, _assign_tasks([width**2 for width in widths], num_tasks))
        )
        assigned_df = self._moments(kernels).withColumn(
            "task", F.expr(f"array({task_ids_sql})[kernel]")
        )
        kernel_groups = assigned_df.repartitionById(num_tasks, "task").groupBy(
            "task", "kernel"
        )
        weights_table = kernel_groups.applyInArrow(
            solve, "kernel bigint, weights binary"
        ).toArrow()
        weights_by_kernel = dict(
            zip(weights_table["kernel"].to_pylist(), weights_table["weights"])
        )
        shapes = [
            (len(held_out_folds), num_pairs, len(kernel_costs), width)
            for width, kernel_costs in zip(widths, costs)
        ]
        return [
            np.frombuffer(
                weights_by_kernel[kernel_idx].as_buffer() if num_pairs else b"",
                precision,
            ).reshape(shape)
            for kernel_idx, shape in enumerate(shapes)
        ]

    def count_right(
        self, kernels: Sequence[KernelMap], weights: Sequence[np.ndarray]
    ) -> DataFrame:
        """Count the correct out-of-fold predictions for each ``kernel`` index and ``cost`` index."""
        labels = self.labels
        folds = range(len(weights[0]))
        broadcast_models = [
            self.spark.sparkContext.broadcast(
                [fold_weights[fold] for fold_weights in weights]
            )
            for fold in folds
        ]
        shape = (len(kernels), weights[0].shape[2])

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            correct_counts = np.zeros(shape, np.int64)
            for fold, points, targets in (
                fold_data
                for batch in batches
                for fold_data in _split_by_fold(batch, labels)
            ):
                for kernel_idx, (kernel, model) in enumerate(
                    zip(kernels, broadcast_models[fold].value)
                ):
                    predictions = [
                        predict_by_vote(kernel.features(chunk), model, len(labels))
                        for chunk in split_into_chunks(points)
                    ]
                    correct_counts[kernel_idx] += (
                        np.hstack(predictions) == targets
                    ).sum(axis=1)
            kernel_indices, cost_indices = np.indices(shape).reshape(2, -1)
            yield pa.RecordBatch.from_pydict(
                {
                    "kernel": kernel_indices,
                    "cost": cost_indices,
                    "n_right": correct_counts.ravel(),
                }
            )

        counts_df = self._rows.mapInArrow(
            score_partition, "kernel bigint, cost bigint, n_right bigint"
        )
        return counts_df.groupBy("kernel", "cost").agg(
            F.expr("sum(n_right) AS n_right")
        )

    def _moments(self, kernels: Sequence[KernelMap]) -> DataFrame:
        """Tree-aggregate partial sums of ``label_moments`` until at most ``_FAN_IN`` remain per kernel and fold."""
        labels = self.labels

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals: dict[tuple[int, int], np.ndarray] = defaultdict(float)
            for fold, points, targets in (
                fold_data
                for batch in batches
                for fold_data in _split_by_fold(batch, labels)
            ):
                label_offsets = np.searchsorted(targets, np.arange(len(labels) + 1))
                for kernel_idx, kernel in enumerate(kernels):
                    totals[kernel_idx, fold] += label_moments(
                        kernel.features(points), label_offsets
                    )
            for (kernel_idx, fold), moments in totals.items():
                sums = moments[:, *np.triu_indices(moments.shape[1])].tobytes()
                yield pa.RecordBatch.from_pydict(
                    {"kernel": [kernel_idx], "fold": [fold], "sums": [sums]}
                )

        partials_df = self._rows.mapInArrow(
            aggregate_partition, "kernel bigint, fold bigint, sums binary"
        )
        partials_df = partials_df.selectExpr(
            "int(kernel) AS kernel", "fold", "spark_partition_id() AS part", "sums"
        )
        num_partials = self._rows.rdd.getNumPartitions()
        while num_partials > _FAN_IN:
            bucketed_df = partials_df.withColumn(
                "part", F.expr(f"int(part DIV {_FAN_IN})")
            )
            partials_df = bucketed_df.groupBy("kernel", "fold", "part").applyInArrow(
                _add_partial_sums, partials_df.schema
            )
            num_partials = math.ceil(num_partials / _FAN_IN)
        return partials_df
