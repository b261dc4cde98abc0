"""Cross-validated grid search over C and gamma, and feature set selection."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelmill.learning.kernel import KernelMap
from labelmill.learning.svm import (
    KernelClassifier,
    ClassifierSettings,
    train_classifiers,
)
from labelmill.learning.training import ALL_FEATURES, TrainingSet
from labelmill.operators.features import (
    FEATURE_SETS,
    NUM_FOLDS,
    assign_contiguous_folds,
    split_size_aggregates,
)
from labelmill.operators.relational import with_report_totals
from labelmill.session import create_local_df

# Models are broadcast for scoring. A grid whose models exceed this size is scored in multiple passes.
MODEL_BYTES_PER_PASS = 128 << 20


def geometric_range(start: float, end: float, factor: float) -> tuple[float, ...]:
    """Return the geometric sequence ``start``, ``start * factor``, ... up to but excluding ``end``."""
    if start <= 0 or factor <= 1:
        raise ValueError(
            f"a range needs a positive start and a factor above 1, not {start} and {factor}"
        )
    num_steps = math.ceil(math.log(max(end / start, 1), factor))
    return tuple(
        value
        for step in range(num_steps + 1)
        if (value := float(start * factor**step)) < end
    )


@dataclass(frozen=True)
class ParameterGrid:
    """Hyperparameter values to search in every combination. A gamma of 0 means ``1 / num_features``."""

    c_values: Sequence[float]
    gamma_values: Sequence[float]

    def __post_init__(self) -> None:
        if min(self.c_values, default=0) <= 0 or min(self.gamma_values, default=-1) < 0:
            raise ValueError(
                "a grid needs positive values of c, and values of gamma that are not negative"
            )

    @classmethod
    def from_ranges(cls, c: Sequence[float], gamma: Sequence[float]) -> ParameterGrid:
        """Build a grid from a ``(start, end, factor)`` range for each parameter."""
        return cls(geometric_range(*c), geometric_range(*gamma))


FULL_GRID = ParameterGrid.from_ranges(c=(2**-5, 2**15, 2), gamma=(2**-15, 2**3, 2))
QUICK_GRID = ParameterGrid(c_values=(1, 10, 100), gamma_values=(0, 0.001, 0.1))


def build_cv_training_set(split_df: DataFrame, folds: int = NUM_FOLDS) -> TrainingSet:
    """Build a training set from the training rows of a split, assigned to contiguous folds."""
    return TrainingSet(
        assign_contiguous_folds(
            split_df.filter("is_train").selectExpr("id", "label", *ALL_FEATURES), folds
        )
    )


def grid_scores(
    training_set: TrainingSet, grid: ParameterGrid = FULL_GRID, folds: int = NUM_FOLDS
) -> DataFrame:
    """Compute the cross-validated ``mean_accuracy`` of every feature set at every grid point.

    The whole grid takes two passes over the rows: one to fit all models, and one to score each row
    with the models that held out its fold. ``is_best`` marks one grid point per feature set, with ties
    broken by the largest C, then the largest gamma.
    """
    costs = sorted(set(map(float, grid.c_values)))
    kernel_params = list(
        product(FEATURE_SETS, sorted(set(map(float, grid.gamma_values))))
    )
    kernels = [
        training_set.kernel_map(feature_set, gamma)
        for feature_set, gamma in kernel_params
    ]
    bytes_per_feature = (
        folds
        * len(costs)
        * math.comb(len(training_set.labels), 2)
        * np.float32().itemsize
    )
    count_dfs = []
    for offset, kernel_batch in _batch_kernels(
        kernels, MODEL_BYTES_PER_PASS / max(bytes_per_feature, 1)
    ):
        weights = training_set.fit(
            kernel_batch, [costs] * len(kernel_batch), range(folds), np.float32
        )
        count_dfs.append(
            training_set.count_right(kernel_batch, weights).withColumn(
                "kernel", F.col("kernel") + offset
            )
        )

    grid_df = create_local_df(
        training_set.spark,
        (
            (
                kernel_idx,
                cost_idx,
                feature_set,
                _exact_log2(c),
                _exact_log2(gamma),
                c,
                gamma,
            )
            for (kernel_idx, (feature_set, gamma)), (cost_idx, c) in product(
                enumerate(kernel_params), enumerate(costs)
            )
        ),
        "kernel bigint, cost bigint, feature_set string, c_exp int, gamma_exp int, c double, gamma double",
    )
    scores_df = grid_df.join(
        reduce(DataFrame.union, count_dfs), ["kernel", "cost"], "left"
    ).selectExpr(
        *grid_df.columns[2:],
        f"coalesce(n_right, 0) / {max(training_set.size, 1)} AS mean_accuracy",
    )
    rank_window = Window.partitionBy("feature_set").orderBy(
        *map(F.desc, ("mean_accuracy", "c", "gamma"))
    )
    return scores_df.withColumn("is_best", F.row_number().over(rank_window) == 1)


def _batch_kernels(
    kernels: list[KernelMap], max_features: float
) -> Iterator[tuple[int, list[KernelMap]]]:
    """Yield ``(start index, batch)`` for consecutive kernels with at most ``max_features`` features in total.

    A kernel that exceeds the limit on its own gets its own batch.
    """
    start = 0
    for end in range(1, len(kernels) + 1):
        if (
            end == len(kernels)
            or sum(kernel.width for kernel in kernels[start : end + 1]) > max_features
        ):
            yield start, kernels[start:end]
            start = end


def _exact_log2(value: float) -> int | None:
    """Return the exponent if ``value`` is a power of two, otherwise None."""
    mantissa, exponent = math.frexp(value)
    return exponent - 1 if mantissa == 0.5 else None


def score_curves(scores_df: DataFrame) -> DataFrame:
    """Collect grid scores into parallel arrays per feature set for plotting, sorted by C then gamma, descending."""
    sorted_points = F.expr(
        "sort_array(collect_list(struct(c, gamma, mean_accuracy)), false) AS points"
    )
    return (
        scores_df.groupBy("feature_set")
        .agg(sorted_points)
        .selectExpr(
            "feature_set",
            "points.c AS c_values",
            "points.gamma AS gamma_values",
            "points.mean_accuracy AS scores",
            "array_max(points.mean_accuracy) AS best_score",
        )
    )


def _evaluate_on_test_set(
    split_df: DataFrame, models: Sequence[KernelClassifier]
) -> DataFrame:
    """Return one row with the split sizes, ``majority_share`` and each model's test accuracy, in a single pass."""
    prediction_cols = {
        f"answer_{model_idx}": model.prediction()
        for model_idx, model in enumerate(models)
    }
    correct_counts = (
        F.expr(f"count_if(is_test AND label = {name}) AS {name}")
        for name in prediction_cols
    )
    label_stats_df = (
        split_df.withColumns(prediction_cols)
        .groupBy("label")
        .agg(*split_size_aggregates(), *correct_counts)
    )
    return label_stats_df.selectExpr(
        *(
            f"coalesce(sum({size_col}), 0) AS {size_col}"
            for size_col in ("n_rows", "n_train", "n_test")
        ),
        "try_divide(max(n_rows), sum(n_rows)) AS majority_share",
        f"array({', '.join(f'try_divide(sum({name}), sum(n_test))' for name in prediction_cols)}) AS accuracies",
    )


def baseline_report(split_df: DataFrame) -> DataFrame:
    """Report the test accuracy of the untuned classifier for each feature set."""
    baseline_settings = [
        ClassifierSettings.untuned(feature_set) for feature_set in FEATURE_SETS
    ]
    models = train_classifiers(
        TrainingSet(split_df.filter("is_train")), baseline_settings
    )
    row_exprs = (
        f"""struct('{config.feature_set}' AS feature_set, {len(config.columns)} AS n_features,
                   {config.c}D AS c, {config.gamma}D AS gamma, n_rows, n_train, n_test,
                   accuracies[{model_idx}] AS accuracy, majority_share)"""
        for model_idx, config in enumerate(baseline_settings)
    )
    return _evaluate_on_test_set(split_df, models).selectExpr(
        f"inline(array({', '.join(row_exprs)}))"
    )


def compare_feature_sets(
    split_df: DataFrame, training_set: TrainingSet, scores_df: DataFrame
) -> tuple[DataFrame, dict[str, KernelClassifier]]:
    """Refit each feature set's best grid point on all training rows and test it against the untuned baseline.

    Returns the report, in which ``is_best`` marks the best feature set, and the tuned model for each feature set.
    """
    best_params = {
        row.feature_set: row for row in scores_df.filter("is_best").collect()
    }
    tuned_settings = [
        ClassifierSettings(name, best_params[name].c, best_params[name].gamma)
        for name in FEATURE_SETS
    ]
    models = train_classifiers(
        training_set, [*tuned_settings, *map(ClassifierSettings.untuned, FEATURE_SETS)]
    )
    row_exprs = (
        f"""struct('{config.feature_set}' AS feature_set, {len(config.columns)} AS n_features,
                   {config.c}D AS best_c, {config.gamma}D AS best_gamma,
                   {best_params[config.feature_set].mean_accuracy}D AS cv_accuracy,
                   accuracies[{model_idx}] AS test_accuracy,
                   accuracies[{model_idx + len(tuned_settings)}] AS baseline_accuracy)"""
        for model_idx, config in enumerate(tuned_settings)
    )
    report_df = _evaluate_on_test_set(split_df, models).selectExpr(
        f"inline(array({', '.join(row_exprs)}))"
    )
    best_feature_set = F.expr(
        "max_by(feature_set, struct(test_accuracy, -n_features)) FILTER (WHERE test_accuracy > 0)"
    )
    flagged_df = with_report_totals(report_df, winner=best_feature_set).selectExpr(
        *report_df.columns, "feature_set <=> winner AS is_best"
    )
    return flagged_df, dict(zip(FEATURE_SETS, models))
