"""Save and load a trained classifier and its results as Parquet tables.

Each save is written to a numbered subfolder, and the latest complete one is loaded. A save therefore
supersedes older ones only once it is complete, and streams that loaded an older model are unaffected.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from labelmill.learning.evaluation import accuracy
from labelmill.learning.kernel import KernelMap
from labelmill.learning.svm import KernelClassifier, ClassifierSettings
from labelmill.session import create_local_df
from labelmill.sources.stores import Folder

_MODEL_SCHEMA = """feature_set string, c double, gamma double, accuracy double, labels array<string>,
                   kernel_gamma double, landmarks array<double>, whitening array<double>, weights array<double>"""


@dataclass(frozen=True)
class SavedResults:
    """A loaded classifier, its test accuracy, and the folder containing the tables saved with it."""

    model: KernelClassifier
    accuracy: float | None
    tables: Folder

    def predictions(self) -> DataFrame:
        """Read the model's train/test split with its saved predictions."""
        return self.tables.read("predictions")


def _list_saves(folder: Folder) -> list[str]:
    return [name for name in folder.names() if re.fullmatch(r"save-\d{6}", name)]


def _find_latest_complete_save(folder: Folder) -> Folder | None:
    return next(
        (
            save_folder
            for save_folder in map(folder.subfolder, reversed(_list_saves(folder)))
            if save_folder.exists("model")
        ),
        None,
    )


def save_results(
    folder: Folder, model: KernelClassifier, split_df: DataFrame, **reports: DataFrame
) -> None:
    """Save the model, its settings and test accuracy, the train/test split with its predictions, and any reports."""
    version = (
        max(
            (int(name.removeprefix("save-")) for name in _list_saves(folder)), default=0
        )
        + 1
    )
    save_folder = folder.subfolder(f"save-{version:06d}")
    predictions_df, *_ = save_folder.create_all(
        predictions=model.classify_test_side(split_df), **reports
    )
    settings, kernel = model.settings, model.kernel
    row = (
        *(
            settings.feature_set,
            settings.c,
            settings.gamma,
            accuracy(predictions_df),
            model.labels,
            kernel.gamma,
        ),
        *(
            matrix.ravel()
            for matrix in (kernel.landmarks, kernel.whitening, model.weights)
        ),
    )
    # Write the model table last, since it marks the save as complete.
    save_folder.create("model", create_local_df(folder.spark, [row], _MODEL_SCHEMA))


def has_results(folder: Folder) -> bool:
    return _find_latest_complete_save(folder) is not None


def load_results(folder: Folder) -> SavedResults:
    """Load the latest complete save in ``folder``. Saves are self-contained."""
    save_folder = _find_latest_complete_save(folder)
    if save_folder is None:
        raise FileNotFoundError(f"{folder.root} holds no saved classifier")
    row = save_folder.read("model").first()
    settings = ClassifierSettings(row.feature_set, row.c, row.gamma)
    landmarks = np.reshape(row.landmarks, (-1, len(settings.columns)))
    kernel = KernelMap(
        row.kernel_gamma,
        landmarks,
        np.reshape(row.whitening, (len(landmarks), len(landmarks))),
    )
    weights = np.reshape(row.weights, (math.comb(len(row.labels), 2), 1, kernel.width))
    return SavedResults(
        KernelClassifier(settings, row.labels, kernel, weights),
        row.accuracy,
        save_folder,
    )
