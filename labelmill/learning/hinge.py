"""Distributed training of one-vs-one support-vector machines with the hinge loss, for any number of rows.

A label pair whose rows all fit in one task's sample is solved directly. The other pairs take Newton steps on a smoothed
hinge loss, whose smoothing *width* is halved until its effect is negligible. One pass over the rows computes the exact
gradient and samples the rows near the margin, the only ones that contribute curvature. One task per pair turns both
into a search direction, and a second pass runs the line search. The sample only affects the convergence rate; the
result is the optimum over all rows.
"""

from __future__ import annotations

import io
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.learning.interior_point import solve_max_margin
from labelmill.learning.kernel import (
    KernelMap,
    gaussian_kernel,
    split_into_chunks,
    predict_by_vote,
)
from labelmill.learning.training import label_counts
from labelmill.session import scratch_table, run_concurrently

log = logging.getLogger(__name__)

_STEP_LENGTHS = np.append(0, 0.5 ** np.append(np.arange(0, 4, 0.5), np.arange(4, 20)))
_SHORT_STEP = 0.25
# Number of partitions whose summaries one task merges during tree aggregation.
_FAN_IN = 64
_SUMMARY_SCHEMA = "pair bigint, sign bigint, sample binary, pull binary"
# Column layout of a sample matrix: rank, weight, then the point's coordinates.
_RANK, _WEIGHT, _POINT = 0, 1, slice(2, None)

_INITIAL_SMOOTHING_WIDTH = 0.5
# The width is halved once a step improves the objective by less than this fraction of the smoothing error.
_SMOOTHING_DECAY_THRESHOLD = 0.2
# A row that has just moved away from the margin may return, so its curvature decays over several steps.
_REMEMBERED_STEPS, _FADING = 5, 0.5
# Rows whose curvature times the width is below this are not sampled. They still contribute to the gradient.
_FLAT_TOLERANCE = 1e-5
# Beyond this many widths from the margin, the smoothing error is below double precision.
_SMOOTHING_CUTOFF_WIDTHS = 40


@dataclass(frozen=True)
class HingeSettings:
    """Hyperparameters (the hinge loss ``cost`` and kernel ``gamma``) and limits on the training work.

    The kernel is approximated with up to ``landmarks`` points, selected from ``landmark_pool`` rows. A task holds at
    most ``sample_rows`` rows per label. A pair has converged once a step's improvement plus the smoothing error is less
    than ``tolerance`` times its objective.
    """

    cost: float = 1.0
    gamma: float = 1.0
    landmarks: int = 512
    landmark_pool: int = 4096
    sample_rows: int = 4096
    max_steps: int = 50
    tolerance: float = 1e-5


@dataclass(frozen=True, eq=False)
class OneVsOneModel:
    """One binary classifier per pair of ``labels``, in order, each with a coefficient per landmark and an intercept.

    A positive decision value predicts the first label of the pair.
    """

    labels: list
    gamma: float
    landmarks: np.ndarray
    coefficients: np.ndarray

    def closeness(self, points: np.ndarray) -> np.ndarray:
        """Return the kernel values between each point and each landmark, with a constant 1 for the intercept."""
        return np.hstack(
            [
                gaussian_kernel(points, self.landmarks, self.gamma),
                np.ones((len(points), 1)),
            ]
        )

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Predict each point's label index by one-vs-one voting, breaking ties by lowest index."""
        predictions = [
            predict_by_vote(
                self.closeness(chunk), self.coefficients[:, None], len(self.labels)
            )
            for chunk in split_into_chunks(points)
        ]
        return np.hstack(predictions)[0]


def fit_hinge(df: DataFrame, settings: HingeSettings) -> OneVsOneModel:
    """Fit a model to all rows of ``df`` (``label``, and ``point`` as an array of doubles).

    Rows are deduplicated and weighted by their count.
    """
    uniform_draw = F.expr(
        f"(pmod(xxhash64(label, point), {1 << 52}) + 1) / {1 << 52} AS draw"
    )
    deduplicated_df = df.groupBy("label", "point").count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # A task emits samples for every label it sees, so range-partition by label to keep that number small.
    partitioned_df = (
        deduplicated_df.select("*", uniform_draw)
        .repartitionByRange(parallelism, "label", "draw")
        .sortWithinPartitions("label")
    )
    points_df = scratch_table(partitioned_df, "points")
    pool_df = (
        points_df.orderBy(F.xxhash64("draw"))
        .limit(settings.landmark_pool)
        .select("point")
    )
    counts, candidates = run_concurrently(
        df.sparkSession, lambda: label_counts(points_df), pool_df.toArrow
    )
    kernel = KernelMap.spanning(
        as_matrix(candidates["point"]), settings.gamma, settings.landmarks
    )
    # Weights apply to whitened features, where their norm determines the margin; coefficients to raw kernel values.
    whitening = np.eye(kernel.width)
    whitening[:-1, :-1] = kernel.whitening

    def build_model(weights: np.ndarray) -> OneVsOneModel:
        return OneVsOneModel(
            list(counts),
            settings.gamma,
            kernel.landmarks,
            np.einsum("ij,pj->pi", whitening, weights),
        )

    label_sizes, (first, second) = np.array(list(counts.values())), np.triu_indices(
        len(counts), 1
    )
    is_sampled = (
        np.maximum(label_sizes[first], label_sizes[second]) > settings.sample_rows
    )
    weights, is_active = np.zeros((len(first), kernel.width)), np.ones(len(first), bool)
    whitening_broadcast = df.sparkSession.sparkContext.broadcast(whitening)
    widths = np.full(len(first), _INITIAL_SMOOTHING_WIDTH)
    history = []
    for _ in range(settings.max_steps):
        if not is_active.any():
            break
        model = build_model(weights)
        target_weights = weights.copy()
        history = [(model.coefficients, widths), *history][:_REMEMBERED_STEPS]
        summaries_df = _aggregate_summaries(
            points_df,
            _PassState(model, is_active, widths),
            history,
            is_sampled,
            settings.sample_rows,
        )
        target_weights[is_active] = _solve_newton_step(
            summaries_df,
            _PassState(model, is_active, widths),
            weights,
            is_sampled,
            whitening_broadcast,
            settings,
        )
        weights[~is_sampled] = target_weights[~is_sampled]
        is_active &= is_sampled
        if not is_active.any():
            break
        trial_weights = (
            weights[:, None]
            + _STEP_LENGTHS[:, None] * (target_weights - weights)[:, None]
        )
        losses, smoothing_losses = _compute_line_search_losses(
            points_df,
            _PassState(model, is_active, widths),
            build_model(target_weights).coefficients,
        )
        objectives = (trial_weights[:, :, :-1] ** 2).sum(
            axis=2
        ) / 2 + settings.cost * losses
        smoothed_objectives = objectives + settings.cost * smoothing_losses
        best = np.arange(len(trial_weights)), smoothed_objectives.argmin(axis=1)
        # Scale up the improvement of a short step: it indicates a poor search direction, not convergence.
        improvements = (
            smoothed_objectives[:, 0] - smoothed_objectives[best]
        ) / np.clip(_STEP_LENGTHS[best[1]] / _SHORT_STEP, _STEP_LENGTHS[-1], 1)
        weights, smoothing_errors = (
            trial_weights[best],
            settings.cost * smoothing_losses[best],
        )
        widths = np.where(
            improvements < _SMOOTHING_DECAY_THRESHOLD * smoothing_errors,
            widths / 2,
            widths,
        )
        is_active &= (
            improvements + smoothing_errors > settings.tolerance * objectives[best]
        )
    if is_active.any():
        log.warning(
            "%d pairs of labels were still improving after %d steps",
            is_active.sum(),
            settings.max_steps,
        )
    return build_model(weights)


def as_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a NumPy matrix."""
    values = pc.list_flatten(points).to_numpy(zero_copy_only=False)
    return values.reshape(len(points), len(values) // max(len(points), 1))


class _LabelRows(NamedTuple):
    """The rows of one label in a batch, with the label's active ``pairs`` and its sign in each (``signs``)."""

    pairs: np.ndarray
    signs: np.ndarray
    points: np.ndarray
    closeness: np.ndarray
    counts: np.ndarray
    draws: np.ndarray

    def gaps(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the signed margin violation (the gap), indexed by pair and row."""
        return 1 - self.signs[:, None] * (coefficients[self.pairs] @ self.closeness.T)

    def derivatives(
        self, coefficients: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return slope and curvature of the smoothed hinge ``width * log(1 + exp(gap / width))``, by pair and row."""
        slopes = (
            1 + np.tanh(self.gaps(coefficients) / (2 * widths[self.pairs, None]))
        ) / 2
        return slopes, slopes * (1 - slopes) / widths[self.pairs, None]


class _PassState(NamedTuple):
    """State for one pass over the data: the current model, a mask of active pairs and each pair's smoothing width."""

    machines: OneVsOneModel
    is_open: np.ndarray
    widths: np.ndarray

    def by_label(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_LabelRows]:
        first, second = np.triu_indices(len(self.machines.labels), 1)
        for batch in batches:
            label_indices = pc.index_in(
                batch["label"], pa.array(self.machines.labels, batch["label"].type)
            ).to_numpy()
            for label_index in np.unique(label_indices):
                if len(
                    pairs := np.flatnonzero(
                        self.is_open
                        & ((first == label_index) | (second == label_index))
                    )
                ):
                    label_batch = batch.filter(label_indices == label_index)
                    signs = np.where(first[pairs] == label_index, 1, -1)
                    points = as_matrix(label_batch["point"])
                    counts = label_batch["count"].to_numpy()
                    draws = label_batch["draw"].to_numpy()
                    yield _LabelRows(
                        pairs,
                        signs,
                        points,
                        self.machines.closeness(points),
                        counts,
                        draws,
                    )


class _PairSideSummary(NamedTuple):
    """Summary of one side of a label pair.

    ``sample`` is a priority sample (Duffield et al. 2007). ``pull`` is the gradient term: the sum over all rows of
    kernel values times loss slope.
    """

    sample: np.ndarray
    pull: np.ndarray

    @classmethod
    def merged(
        cls, summaries: Sequence[_PairSideSummary], sample_size: int
    ) -> _PairSideSummary:
        """Merge summaries, keeping ``sample_size`` rows plus one whose rank determines their inclusion probability."""
        sample = np.vstack([summary.sample for summary in summaries])
        return cls(
            sample[np.argsort(sample[:, _RANK])[: sample_size + 1]],
            sum(summary.pull for summary in summaries),
        )

    @classmethod
    def from_rows(cls, table: pa.Table, sample_size: int) -> _PairSideSummary:
        serialised = zip(
            table["sample"].to_pylist(), table["pull"].to_pylist(), strict=True
        )
        return cls.merged(
            [
                cls(np.load(io.BytesIO(sample)), np.frombuffer(gradient))
                for sample, gradient in serialised
            ],
            sample_size,
        )

    def as_row(self, pair: int, sign: int) -> pa.RecordBatch:
        np.save(buffer := io.BytesIO(), self.sample)
        row = {
            "pair": pair,
            "sign": sign,
            "sample": buffer.getvalue(),
            "pull": self.pull.tobytes(),
        }
        return pa.RecordBatch.from_pylist([row])

    def weighted(self, sample_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sampled points and their weights, each divided by its inclusion probability."""
        rows = self.sample[:sample_size]
        threshold = (
            self.sample[sample_size, _RANK]
            if len(self.sample) > sample_size
            else np.inf
        )
        weights = rows[:, _WEIGHT].astype(float)
        return rows[:, _POINT].astype(float), np.maximum(
            weights, np.sqrt(weights) / threshold
        )


def _aggregate_summaries(
    points_df: DataFrame,
    state: _PassState,
    history: Sequence[tuple],
    is_sampled: np.ndarray,
    sample_size: int,
) -> DataFrame:
    """Build a ``_PairSideSummary`` per partition for each side of each active pair, and tree-aggregate to a few.

    For sampled pairs, rows are weighted by their curvature under the coefficients and widths in ``history`` (current
    step first). Single precision is enough for these, as they only affect the search direction. Other pairs keep all
    their rows, weighted by count.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries: dict[tuple[int, int], list[_PairSideSummary]] = {}
        for label_rows in state.by_label(batches):
            slopes, curvatures = zip(
                *(label_rows.derivatives(*step) for step in history)
            )
            gradients = (slopes[0] * label_rows.counts) @ label_rows.closeness
            decayed_curvatures = np.max(
                [_FADING**age * curvature for age, curvature in enumerate(curvatures)],
                axis=0,
            )
            for pair, sign, pair_curvatures, gradient in zip(
                label_rows.pairs.tolist(),
                label_rows.signs.tolist(),
                decayed_curvatures,
                gradients,
            ):
                if is_sampled[pair]:
                    near_margin = np.flatnonzero(
                        pair_curvatures * state.widths[pair] > _FLAT_TOLERANCE
                    )
                    weights = (
                        pair_curvatures[near_margin] * label_rows.counts[near_margin]
                    )
                    ranks = label_rows.draws[near_margin] / np.sqrt(weights)
                    sample = np.column_stack(
                        [ranks, weights, label_rows.points[near_margin]]
                    ).astype(np.float32)
                else:
                    sample = np.column_stack(
                        [
                            label_rows.draws / label_rows.counts,
                            label_rows.counts,
                            label_rows.points,
                        ]
                    )
                summaries[pair, sign] = [
                    _PairSideSummary.merged(
                        [
                            *summaries.get((pair, sign), []),
                            _PairSideSummary(sample, gradient),
                        ],
                        sample_size,
                    )
                ]
        return (summary.as_row(*key) for key, (summary,) in summaries.items())

    def merge_group(key: tuple, group: pa.Table) -> pa.Table:
        row = _PairSideSummary.from_rows(group, sample_size).as_row(
            key[0].as_py(), key[1].as_py()
        )
        return pa.Table.from_batches([row]).append_column("part", group["part"][:1])

    summaries_df = points_df.mapInArrow(
        summarise_partition, _SUMMARY_SCHEMA
    ).withColumn("part", F.spark_partition_id().cast("long"))
    num_partitions = points_df.rdd.getNumPartitions()
    while num_partitions > _FAN_IN:
        grouped = summaries_df.withColumn(
            "part", F.expr(f"part DIV {_FAN_IN}")
        ).groupBy("pair", "sign", "part")
        summaries_df = grouped.applyInArrow(
            merge_group, f"{_SUMMARY_SCHEMA}, part bigint"
        )
        num_partitions = math.ceil(num_partitions / _FAN_IN)
    return summaries_df


def _solve_newton_step(
    summaries_df: DataFrame,
    state: _PassState,
    weights: np.ndarray,
    is_sampled: np.ndarray,
    whitening: Broadcast,
    settings: HingeSettings,
) -> np.ndarray:
    """Return each active pair's weights after a full Newton step, or its exact solution if it is not sampled."""
    model = replace(state.machines, coefficients=None)
    widths = state.widths

    def solve_pair(group: pa.Table) -> pa.Table:
        pair = group["pair"][0].as_py()
        signed_features = []
        costs = []
        neg_loss_gradient = 0
        for sign in (1, -1):
            summary = _PairSideSummary.from_rows(
                group.filter(pc.equal(group["sign"], sign)), settings.sample_rows
            )
            points, sample_weights = summary.weighted(settings.sample_rows)
            signed_features += [
                sign * model.closeness(chunk) @ whitening.value
                for chunk in split_into_chunks(points)
            ]
            costs.append(settings.cost * sample_weights)
            neg_loss_gradient += sign * settings.cost * summary.pull @ whitening.value
        signed_features = np.vstack(signed_features)
        costs = np.hstack(costs)
        if is_sampled[pair]:
            signed_features *= np.sqrt(costs)[:, None]
            # The intercept is unregularised, so add a little curvature for it in case no row is near the margin.
            penalty = np.append(
                np.ones(len(neg_loss_gradient) - 1),
                settings.cost * _FLAT_TOLERANCE / widths[pair],
            )
            neg_gradient = neg_loss_gradient - np.append(weights[pair, :-1], 0)
            solution = weights[pair] + np.linalg.solve(
                signed_features.T @ signed_features + np.diag(penalty), neg_gradient
            )
        else:
            solution = solve_max_margin(
                signed_features, costs, np.zeros(len(neg_loss_gradient))
            )
        return pa.table({"pair": [pair], "weights": [solution]})

    num_tasks = min(
        int(state.is_open.sum()),
        summaries_df.sparkSession.sparkContext.defaultParallelism,
    )
    task_ids_sql = ", ".join(map(str, np.cumsum(state.is_open) % num_tasks))
    partitioned_df = summaries_df.withColumn(
        "task", F.expr(f"array({task_ids_sql})[pair]")
    ).repartitionById(num_tasks, "task")
    solutions = (
        partitioned_df.groupBy("task", "pair")
        .applyInArrow(solve_pair, "pair bigint, weights array<double>")
        .toArrow()
    )
    return as_matrix(solutions.sort_by("pair")["weights"])


def _compute_line_search_losses(
    points_df: DataFrame, state: _PassState, target_coefficients: np.ndarray
) -> np.ndarray:
    """Return the total hinge loss and smoothing error, each by pair and step length towards ``target_coefficients``."""
    shape = (2, len(target_coefficients), len(_STEP_LENGTHS))

    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(shape)
        for label_rows in state.by_label(batches):
            current_gaps = label_rows.gaps(state.machines.coefficients)
            target_gaps = label_rows.gaps(target_coefficients)
            widths = state.widths[label_rows.pairs]
            counts = label_rows.counts.astype(float)
            start = current_gaps / widths[:, None]
            delta = (target_gaps - current_gaps) / widths[:, None]
            for step_index, step_length in enumerate(_STEP_LENGTHS):
                gaps = start + step_length * delta
                smoothing_loss = np.log1p(
                    np.exp(-np.minimum(np.abs(gaps), _SMOOTHING_CUTOFF_WIDTHS))
                )
                losses[:, label_rows.pairs, step_index] += widths * [
                    np.maximum(gaps, 0) @ counts,
                    smoothing_loss @ counts,
                ]
        yield pa.record_batch({"place": np.arange(losses.size), "loss": losses.ravel()})

    totals_df = (
        points_df.mapInArrow(sum_partition_losses, "place bigint, loss double")
        .groupBy("place")
        .agg(F.sum("loss").alias("loss"))
    )
    return totals_df.toArrow().sort_by("place")["loss"].to_numpy().reshape(shape)
