"""Publishes the best tuned classifier as a Spark ML pipeline that any Spark job can load, apply and tune further."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from labelmill.learning.stages import Accuracy, KernelSVC
from labelmill.learning.svm import ClassifierSettings
from labelmill.plans.catalogue import IntegrityError
from labelmill.session import run_concurrently, create_local_df
from labelmill.sources.filesystem import FileSystem
from labelmill.sources.stores import Folder

log = logging.getLogger(__name__)

_MODEL_METADATA_SCHEMA = (
    "feature_set string, c double, gamma double, labels array<string>, accuracy double"
)


@dataclass(frozen=True)
class PublishedClassifier:
    """The model loaded from its published path, and its accuracy on the test set."""

    model: PipelineModel
    accuracy: float | None


def build_word_pipeline(settings: ClassifierSettings) -> Pipeline:
    """Build a pipeline that maps a word's scaled columns to a ``prediction``. A gamma of 0 means ``1 / n_features``."""
    assembler = VectorAssembler(inputCols=list(settings.columns), outputCol="features")
    return Pipeline(
        stages=[
            assembler,
            KernelSVC(
                cost=settings.c, gamma=settings.gamma or 1 / len(settings.columns)
            ),
        ]
    )


def publish_classifier(
    split_df: DataFrame, settings: ClassifierSettings, path: str
) -> PublishedClassifier:
    """Fit a hinge-loss SVM on all training rows of a persisted split, and save the pipeline to the new folder ``path``.

    The result can be loaded with just ``PipelineModel.load(path)``. Its ``description`` table records the settings,
    labels and accuracy. The folder is committed only if the reloaded model has the same accuracy as before saving.
    """
    spark = split_df.sparkSession
    test_df = split_df.filter("is_test")
    with FileSystem(spark, path).new_folder(
        path, is_made_by_block=True
    ) as staging_path:
        fitted = build_word_pipeline(settings).fit(split_df.filter("is_train"))
        fitted.save(staging_path)
        loaded = PipelineModel.load(staging_path)
        fitted_accuracy, loaded_accuracy = run_concurrently(
            spark,
            *(
                lambda model=model: Accuracy().evaluate(model.transform(test_df))
                for model in (fitted, loaded)
            ),
        )
        if loaded_accuracy != fitted_accuracy:
            raise IntegrityError(
                f"the accuracy was {fitted_accuracy} before saving, but the saved model reaches {loaded_accuracy}"
            )
        metadata = (
            settings.feature_set,
            settings.c,
            settings.gamma,
            fitted.stages[-1].machines.labels,
            fitted_accuracy,
        )
        Folder(spark, staging_path).create(
            "description", create_local_df(spark, [metadata], _MODEL_METADATA_SCHEMA)
        )
    log.info("published %s with accuracy %s at %s", settings, loaded_accuracy, path)
    return PublishedClassifier(PipelineModel.load(path), loaded_accuracy)
