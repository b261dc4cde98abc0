"""Interior-point solver for a soft-margin SVM on a bounded set of rows within one task (Ferris and Munson 2002)."""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-7
_MAX_STEPS = 100
# Each step covers at most this fraction of the distance to the nearest bound.
_STEP_FRACTION = 0.995
# Keeps the linear system non-singular when no row constrains the intercept, without noticeably biasing it.
_INTERCEPT_PENALTY = 1e-9


def solve_max_margin(
    signed_features: np.ndarray, costs: np.ndarray, linear_term: np.ndarray
) -> np.ndarray:
    """Find ``v`` minimising ``|v[:-1]|² / 2 + costs @ max(0, 1 - signed_features @ v) - linear_term @ v``.

    Each row of ``signed_features`` is a feature vector with a trailing 1, multiplied by the sign of its label, so
    ``v[-1]`` is the unregularised intercept.
    """
    if len(signed_features) + 2 >= signed_features.shape[1]:
        return _follow_central_path(signed_features, costs, linear_term)
    # The weights lie in the span of the rows and the linear term, which here has fewer dimensions than the features.
    basis, coordinates = np.linalg.qr(
        np.vstack([signed_features[:, :-1], linear_term[:-1]]).T
    )
    reduced = np.column_stack(
        [coordinates.T, np.append(signed_features[:, -1], linear_term[-1])]
    )
    solution = _follow_central_path(reduced[:-1], costs, reduced[-1])
    return np.append(basis @ solution[:-1], solution[-1])


def _follow_central_path(
    signed_features: np.ndarray, costs: np.ndarray, linear_term: np.ndarray
) -> np.ndarray:
    """Solve the soft-margin problem with Mehrotra's predictor-corrector method.

    ``duals`` holds each row's Lagrange multiplier and its cost minus that multiplier. ``slacks`` holds each row's margin
    surplus and margin violation. All stay positive while their products converge to zero.
    """
    penalty = np.append(np.ones(signed_features.shape[1] - 1), _INTERCEPT_PENALTY)
    weights = np.zeros(signed_features.shape[1])
    duals = np.stack([costs, costs]) / 2
    slacks = np.ones((2, len(costs)))
    for _ in range(_MAX_STEPS):
        dual_residual = penalty * weights - linear_term - duals[0] @ signed_features
        primal_residual = signed_features @ weights - 1 - slacks[0] + slacks[1]
        duality_gap = (duals * slacks).sum()
        objective_scale = (penalty * weights) @ weights / 2 + costs @ slacks[1]
        if (
            duality_gap <= _TOLERANCE * objective_scale
            and np.abs(primal_residual).max() <= _TOLERANCE**0.5
        ):
            break
        row_scaling = 1 / (slacks / duals).sum(axis=0)
        scaled_features = signed_features * np.sqrt(row_scaling)[:, None]
        normal_matrix = scaled_features.T @ scaled_features + np.diag(penalty)

        slack_rhs = -slacks
        for is_corrector in (False, True):
            reduced_rhs = slack_rhs[0] - slack_rhs[1] - primal_residual
            weight_step = np.linalg.solve(
                normal_matrix,
                (row_scaling * reduced_rhs) @ signed_features - dual_residual,
            )
            dual_step = np.outer(
                [1, -1], row_scaling * (reduced_rhs - signed_features @ weight_step)
            )
            slack_step = slack_rhs - slacks / duals * dual_step
            step_length = _STEP_FRACTION / max(
                _STEP_FRACTION, (-dual_step / duals).max(), (-slack_step / slacks).max()
            )
            if not is_corrector:
                gap_ratio = (
                    (duals + step_length * dual_step)
                    * (slacks + step_length * slack_step)
                ).sum() / duality_gap
                slack_rhs = (
                    gap_ratio**3 * duality_gap / duals.size - dual_step * slack_step
                ) / duals - slacks
        weights += step_length * weight_step
        duals = duals + step_length * dual_step
        slacks = slacks + step_length * slack_step
    return weights
