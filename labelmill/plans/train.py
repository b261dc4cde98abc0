"""The training job: tunes, saves and verifies a classifier from the usable feature rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from labelmill.learning.evaluation import accuracy
from labelmill.learning.saved import SavedResults, load_results, save_results
from labelmill.learning.tuning import (
    FULL_GRID,
    ParameterGrid,
    compare_feature_sets,
    build_cv_training_set,
    grid_scores,
)
from labelmill.operators.features import (
    FEATURE_SETS,
    NUM_FOLDS,
    TRAIN_FRACTION,
    split_size_aggregates,
    assign_train_test_split,
)
from labelmill.plans.catalogue import IntegrityError
from labelmill.session import checkpoint, run_concurrently
from labelmill.sources.stores import Folder

log = logging.getLogger(__name__)


def train_and_save(
    df: DataFrame,
    output: Folder,
    train_fraction: float = TRAIN_FRACTION,
    num_folds: int = NUM_FOLDS,
    grid: ParameterGrid = FULL_GRID,
    seed: int = 0,
) -> SavedResults:
    """Split usable rows into train and test sets, tune a classifier per feature set, and save the best with all results.

    The output contains ``split_sizes``, ``grid_scores``, ``feature_set_report``, ``predictions``,
    ``test_predictions`` and ``model``. The results are reloaded, and returned only if the reloaded model
    reproduces the saved accuracy.
    """
    split_df = checkpoint(assign_train_test_split(df, train_fraction, seed))
    sizes = split_df.agg(*split_size_aggregates())
    training_set, counts = run_concurrently(
        output.spark, lambda: build_cv_training_set(split_df, num_folds), sizes.first
    )
    log.info("training on %d rows and testing on %d", counts.n_train, counts.n_test)

    scores = checkpoint(grid_scores(training_set, grid, num_folds))
    report, models = compare_feature_sets(split_df, training_set, scores)
    report = checkpoint(report)
    best_row = report.filter("is_best").first()
    best_model = models[best_row.feature_set if best_row else next(iter(FEATURE_SETS))]
    save_results(
        output,
        best_model,
        split_df,
        split_sizes=sizes,
        grid_scores=scores,
        feature_set_report=report,
    )

    saved = load_results(output)
    test_predictions = saved.predictions().filter("is_test")
    loaded_accuracy, _ = run_concurrently(
        output.spark,
        lambda: accuracy(saved.model.classify(test_predictions)),
        lambda: saved.tables.create("test_predictions", test_predictions),
    )
    if loaded_accuracy != saved.accuracy:
        raise IntegrityError(
            f"the saved accuracy is {saved.accuracy}, but the saved model reaches {loaded_accuracy}"
        )
    log.info("best model: %s with accuracy %s", saved.model.settings, saved.accuracy)
    return saved
