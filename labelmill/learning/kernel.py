"""NumPy routines for the kernel classifier, operating on one batch of rows at a time.

The Gaussian kernel is approximated from a few landmark points (the Nystroem method; Williams and
Seeger 2001). On those features one least-squares support-vector machine is fitted per label pair
(Suykens and Vandewalle 1999), and predictions use one-vs-one voting. The fit only needs sums over
the rows, so training takes one distributed pass, however many values of C are tried.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LANDMARKS = 128

# Stop adding landmarks once every candidate's kernel approximation error is within this tolerance.
_KERNEL_TOLERANCE = 1e-7

# Decision values this close to zero are ties, so rounding error cannot give identical rows different labels.
_TIE_TOLERANCE = 1e-7

# Small enough for a chunk's features and decision values to fit in the CPU cache.
_ROWS_PER_CHUNK = 256


def split_into_chunks(
    rows: np.ndarray, chunk_size: int = _ROWS_PER_CHUNK
) -> list[np.ndarray]:
    """Split a batch into chunks of at most ``chunk_size`` rows. An empty batch gives one empty chunk."""
    return np.split(rows, range(chunk_size, len(rows), chunk_size))


def gaussian_kernel(
    points: np.ndarray, other_points: np.ndarray, gamma: float
) -> np.ndarray:
    """Compute ``exp(-gamma * squared distance)`` pairwise between ``points`` and ``other_points``."""
    exponent = points @ (2 * gamma * other_points.T)
    exponent -= gamma * (points**2).sum(axis=1, keepdims=True)
    exponent -= gamma * (other_points**2).sum(axis=1)
    return np.exp(exponent, out=exponent)


class KernelMap(NamedTuple):
    """Maps points to features whose inner products approximate the Gaussian kernel."""

    gamma: float
    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def spanning(
        cls, candidates: np.ndarray, gamma: float, max_landmarks: int = LANDMARKS
    ) -> KernelMap:
        """Select landmarks by pivoted Cholesky, greedily taking the candidate with the largest residual error."""
        max_rank = min(max_landmarks, len(candidates))
        factor = np.zeros((max_rank, len(candidates)))
        whitening = np.eye(max_rank)
        residuals, pivots = np.ones(len(candidates)), []
        while len(pivots) < max_rank and residuals.max() > _KERNEL_TOLERANCE:
            rank, pivot = len(pivots), int(residuals.argmax())
            pivot_factors = factor[:rank, pivot]
            scale = np.sqrt(residuals[pivot])
            kernel_column = gaussian_kernel(candidates[[pivot]], candidates, gamma)[0]
            factor[rank] = (kernel_column - pivot_factors @ factor[:rank]) / scale
            # Build the inverse incrementally with the factor. Inverting it afterwards would call a threaded
            # routine that deadlocks in some OpenBLAS builds once the process has started Spark's JVM.
            whitening[:, rank] = (
                whitening[:, rank] - whitening[:, :rank] @ pivot_factors
            ) / scale
            residuals -= factor[rank] ** 2
            pivots.append(pivot)
        return cls(
            gamma, candidates[pivots], whitening[: len(pivots), : len(pivots)].copy()
        )

    @property
    def width(self) -> int:
        return len(self.landmarks) + 1

    def features(self, points: np.ndarray) -> np.ndarray:
        """Return each point's features with a constant 1 appended, ignoring dimensions that the landmarks lack."""
        kernel_values = gaussian_kernel(
            points[:, : self.landmarks.shape[1]], self.landmarks, self.gamma
        )
        return np.hstack([kernel_values @ self.whitening, np.ones((len(points), 1))])


def label_moments(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of the features per label. Label ``n`` has rows ``offsets[n]:offsets[n + 1]``."""
    return np.stack([rows.T @ rows for rows in np.split(features, offsets[1:-1])])


def solve_pairs(moments: np.ndarray, costs: Sequence[float]) -> np.ndarray:
    """Return the weights that minimise ``|w|²/2 + C * squared errors``, indexed by label pair, cost and feature.

    The first label of a pair has target 1 and the second -1. The intercept is not penalised.
    """
    first, second = np.triu_indices(len(moments), 1)
    pair_moments = moments[first] + moments[second]
    signed_sums = moments[first, -1] - moments[second, -1]
    count = np.maximum(pair_moments[:, -1, -1:], 1)
    mean = pair_moments[:, -1, :-1] / count
    mean_target = signed_sums[:, -1:] / count
    scatter = pair_moments[:, :-1, :-1] - pair_moments[:, :-1, -1:] * mean[:, None, :]
    rhs = (signed_sums[:, :-1] - mean * signed_sums[:, -1:])[:, :, None]
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    slopes = eigenvectors @ (
        (eigenvectors.mT @ rhs)
        / (np.maximum(eigenvalues, 0)[:, :, None] + 0.5 / np.asarray(costs))
    )
    intercepts = mean_target[:, :, None] - mean[:, None, :] @ slopes
    return np.concatenate([slopes, intercepts], axis=1).mT


def predict_by_vote(
    features: np.ndarray, weights: np.ndarray, num_labels: int
) -> np.ndarray:
    """Predict a label index per cost and row by one-vs-one voting, breaking ties by lowest index."""
    num_pairs, num_costs, num_features = weights.shape
    decisions = weights.reshape(
        num_pairs * num_costs, num_features
    ) @ features.T.astype(weights.dtype, copy=False)
    first_wins = (
        (decisions > -_TIE_TOLERANCE)
        .view(np.uint8)
        .reshape(num_pairs, num_costs * len(features))
    )
    # Start each label with one vote per pair in which it comes second; the loop subtracts those it loses.
    votes = np.repeat(
        np.arange(num_labels, dtype=np.uint8)[:, None],
        num_costs * len(features),
        axis=1,
    )
    for label in range(num_labels - 1):
        label_wins = first_wins[: num_labels - 1 - label]
        first_wins = first_wins[num_labels - 1 - label :]
        votes[label] += label_wins.sum(axis=0, dtype=np.uint8)
        votes[label + 1 :] -= label_wins
    # Pack the inverted label index into the low byte so that max finds the winner, which is far faster than argmax.
    packed_votes = (votes.astype(np.uint16) << 8) | ~np.arange(
        num_labels, dtype=np.uint8
    )[:, None]
    return (~packed_votes.max(axis=0).astype(np.uint8)).reshape(
        num_costs, len(features)
    )


def compute_margins(
    features: np.ndarray, weights: np.ndarray, num_labels: int
) -> np.ndarray:
    """Return each row's smallest pairwise decision value in favour of its predicted label, using the first cost."""
    first, second = np.triu_indices(num_labels, 1)
    decisions = features @ weights[:, 0].T
    predicted = predict_by_vote(features, weights, num_labels)[0][:, None]
    return np.where(
        first == predicted, decisions, np.where(second == predicted, -decisions, np.inf)
    ).min(axis=1)
