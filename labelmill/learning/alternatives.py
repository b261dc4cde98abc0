"""Four alternative classifiers, used as baselines for the kernel classifier."""

from __future__ import annotations

import math

from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.learning.neighbours import (
    MAX_TRAINING_ROWS,
    nearest_neighbour_prediction,
)
from labelmill.learning.training import label_counts
from labelmill.schemas import SCALED_COLUMNS
from labelmill.session import run_concurrently

PREDICTION_COLUMNS = (
    "prediction_rf",
    "prediction_nn",
    "prediction_knn",
    "prediction_log",
)

# Each training iteration is a Spark job, and below this partition size the task overhead dominates.
_ROWS_PER_TASK = 5_000
_NEIGHBOURS = 5


def predict_with_alternatives(
    split_df: DataFrame,
    iterations: int = 40,
    seed: int = 0,
    max_neighbour_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit a random forest, a neural network, k-nearest neighbours and a logistic regression concurrently.

    ``split_df`` should be checkpointed; it is returned with each model's predictions for the test rows. The
    network makes about ``iterations`` passes over the training rows, and the regression half as many. The
    neighbour search is exact and uses at most ``max_neighbour_rows`` training rows.
    """
    train_df = split_df.filter("is_train")
    counts = label_counts(train_df)
    if len(counts) < 2:
        constant_prediction = F.when(
            F.col("is_test"), F.lit(min(counts, default=None)).cast("string")
        )
        return split_df.withColumns(
            dict.fromkeys(PREDICTION_COLUMNS, constant_prediction)
        )

    labels = F.lit(list(counts))
    # The network converges much faster on zero-centred inputs with a standard deviation of about one.
    centred_features = array_to_vector(
        F.expr(f"array({', '.join(f'4 * {name} - 2' for name in SCALED_COLUMNS)})")
    )
    label_index = F.array_position(labels, F.col("label")) - 1.0
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(counts)}}
    examples_df = train_df.select(
        centred_features.alias("features"),
        label_index.alias("label", metadata=label_metadata),
    )
    examples_df = examples_df.coalesce(math.ceil(sum(counts.values()) / _ROWS_PER_TASK))

    estimators = {
        "prediction_rf": RandomForestClassifier(numTrees=16, maxDepth=9, seed=seed),
        "prediction_nn": MultilayerPerceptronClassifier(
            layers=[len(SCALED_COLUMNS), 32, len(counts)], maxIter=iterations, seed=seed
        ),
        "prediction_log": LogisticRegression(
            family="multinomial", maxIter=iterations // 2
        ),
    }
    *models, knn_prediction = run_concurrently(
        split_df.sparkSession,
        *(
            lambda estimator=estimator: estimator.fit(examples_df)
            for estimator in estimators.values()
        ),
        lambda: nearest_neighbour_prediction(
            train_df, SCALED_COLUMNS, list(counts), _NEIGHBOURS, max_neighbour_rows
        ),
    )

    scored_df = split_df.withColumn("features", centred_features)
    predictions = {"prediction_knn": knn_prediction}
    for name, model in zip(estimators, models):
        scored_df = (
            model.setPredictionCol(name)
            .setRawPredictionCol("")
            .setProbabilityCol("")
            .transform(scored_df)
        )
        predictions[name] = labels[F.col(name).cast("int")]
    test_predictions = (
        F.when(F.col("is_test"), predictions[name]).alias(name)
        for name in PREDICTION_COLUMNS
    )
    return scored_df.select(*split_df.columns, *test_predictions)
