"""Settings, training and prediction for the kernel support vector classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from labelmill.learning.kernel import (
    LANDMARKS,
    KernelMap,
    split_into_chunks,
    compute_margins,
    predict_by_vote,
)
from labelmill.learning.training import LANDMARK_POOL, TrainingSet, as_points
from labelmill.operators.features import FEATURE_SETS


@dataclass(frozen=True)
class ClassifierSettings:
    """The feature set, misclassification cost ``c``, and ``gamma`` for the kernel ``exp(-gamma * distance**2)``."""

    feature_set: str = "area"
    c: float = 128.0
    gamma: float = 4.0

    def __post_init__(self) -> None:
        if self.feature_set not in FEATURE_SETS:
            raise ValueError(
                f"the feature set is one of {', '.join(FEATURE_SETS)}, not {self.feature_set!r}"
            )
        if self.c <= 0 or self.gamma < 0:
            raise ValueError(
                f"c must be positive and gamma not negative, not {self.c} and {self.gamma}"
            )

    @classmethod
    def untuned(cls, feature_set: str) -> ClassifierSettings:
        """Return the conventional default hyperparameters, used as the baseline for tuning."""
        return cls(feature_set, 1.0, 1 / len(FEATURE_SETS[feature_set]))

    @property
    def columns(self) -> tuple[str, ...]:
        return FEATURE_SETS[self.feature_set]


@dataclass(frozen=True, eq=False)
class KernelClassifier:
    """A trained classifier. Its size depends on the number of labels and landmarks, not on the dataset size."""

    settings: ClassifierSettings
    labels: list[str]
    kernel: KernelMap
    weights: np.ndarray

    def prediction(self) -> Column:
        """Return the label predicted from the scaled feature columns. Null only if the training set was empty."""
        labels = self.labels
        kernel = self.kernel
        weights = self.weights
        if not labels:
            return F.lit(None).cast("string")

        def predict(*columns: pa.Array) -> pa.Array:
            predictions = [
                predict_by_vote(kernel.features(chunk), weights, len(labels))
                for chunk in split_into_chunks(as_points(columns))
            ]
            return pa.array(labels).take(np.hstack(predictions)[0])

        return F.arrow_udf(predict, StringType())(*self.settings.columns)

    def margin(self) -> Column:
        """Return the predicted label's smallest pairwise margin: about 1 for a typical word, 0 on a decision boundary."""
        labels = self.labels
        kernel = self.kernel
        weights = self.weights
        if len(labels) < 2:
            return F.lit(1.0)

        def predict_margin(*columns: pa.Array) -> pa.Array:
            chunks = split_into_chunks(as_points(columns))
            return pa.array(
                np.hstack(
                    [
                        compute_margins(kernel.features(chunk), weights, len(labels))
                        for chunk in chunks
                    ]
                )
            )

        return F.arrow_udf(predict_margin, DoubleType())(*self.settings.columns)

    def classify(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming DataFrame."""
        return df.withColumn("prediction", self.prediction())

    def classify_test_side(self, split_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column that is populated for test rows and null for all others."""
        return split_df.withColumn(
            "prediction", F.when(F.col("is_test"), self.prediction())
        )


def train_classifiers(
    training_set: TrainingSet,
    settings: Sequence[ClassifierSettings],
    landmarks: int = LANDMARKS,
) -> list[KernelClassifier]:
    """Train one classifier per entry in ``settings``, in a single pass over the training rows."""
    kernels = [
        training_set.kernel_map(config.feature_set, config.gamma, landmarks)
        for config in settings
    ]
    weights = training_set.fit(kernels, [[config.c] for config in settings])
    return [
        KernelClassifier(config, training_set.labels, kernel, fold_weights[0])
        for config, kernel, fold_weights in zip(settings, kernels, weights)
    ]


def train_classifier(
    split_df: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
    landmarks: int = LANDMARKS,
    landmark_pool: int = LANDMARK_POOL,
) -> KernelClassifier:
    """Fit one classifier on all training rows of a checkpointed train/test split. Test rows are never used.

    The kernel is approximated with up to ``landmarks`` points, selected from ``landmark_pool`` training rows.
    """
    return train_classifiers(
        TrainingSet(split_df.filter("is_train"), landmark_pool), [settings], landmarks
    )[0]
