"""Queries that train, tune, apply and evaluate word classifiers."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.learning import evaluation, tuning
from labelmill.learning.alternatives import (
    PREDICTION_COLUMNS,
    predict_with_alternatives,
)
from labelmill.learning.saved import SavedResults, load_results, save_results
from labelmill.learning.svm import ClassifierSettings, train_classifier
from labelmill.operators.features import (
    assign_train_test_split,
    filter_usable_rows,
    word_features,
)
from labelmill.operators.lines import LINE_WORD_COLUMNS
from labelmill.operators.suggestions import suggest_values
from labelmill.plans.classify import classify_words
from labelmill.plans.publish import publish_classifier
from labelmill.plans.train import train_and_save
from labelmill.queries.features import classifier_rows
from labelmill.queries.inputs import read_catalogue_and_words, materialize
from labelmill.schemas import FIELD_VERSIONS, SCALED_COLUMNS
from labelmill.session import checkpoint, scratch_path
from labelmill.sources.stores import Folder

log = logging.getLogger(__name__)

_PREDICTION_COLUMNS = ("id", "label", "occid", "is_train", "prediction")


def _load_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return checkpoint(
        assign_train_test_split(classifier_rows(spark, folder).drop("text"))
    )


def _train_and_predict(
    split_df: DataFrame, settings: ClassifierSettings = ClassifierSettings()
) -> DataFrame:
    return train_classifier(split_df, settings).classify_test_side(split_df)


def _predictions_with_metadata(results: SavedResults) -> DataFrame:
    return _add_model_metadata(
        results.predictions(), results.model.settings, results.accuracy
    )


def _add_model_metadata(
    predictions: DataFrame, settings: ClassifierSettings, accuracy: float | None
) -> DataFrame:
    metadata = {"c": settings.c, "gamma": settings.gamma, "accuracy": accuracy}
    columns = {name: F.lit(value).cast("double") for name, value in metadata.items()}
    return predictions.withColumns(
        {"feature_set": F.lit(settings.feature_set), **columns}
    )


def train_word_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job: tune on three feature sets, save the best model, and return its predictions."""
    results = train_and_save(
        classifier_rows(spark, folder), Folder.scratch(spark, "training")
    )
    word_columns = (
        "id",
        "label",
        "occid",
        "text",
        "text_len",
        "is_train",
        "prediction",
    )
    return _predictions_with_metadata(results).select(
        *word_columns, "feature_set", "c", "gamma", "accuracy"
    )


def publish_word_classifier(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Refit the best tuned model with hinge loss, save it to ``model`` for Spark ML, then reload it and predict."""
    tuning_results = train_and_save(
        classifier_rows(spark, folder), Folder.scratch(spark, "training")
    )
    split_df = tuning_results.predictions()
    settings = tuning_results.model.settings
    published = publish_classifier(
        split_df, settings, model or scratch_path(spark, "model")
    )
    predictions = published.model.transform(split_df).select(
        "id", "label", *SCALED_COLUMNS, "is_train", "prediction"
    )
    return _add_model_metadata(predictions, settings, published.accuracy)


def svm_predictions(
    spark: SparkSession,
    folder: str,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Train a single kernel classifier on word positions and predict the field of every word in the test set."""
    return _train_and_predict(_load_train_test_split(spark, folder), settings).select(
        *_PREDICTION_COLUMNS
    )


def baseline_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Report the accuracy of the untuned kernel classifier on each feature set."""
    return tuning.baseline_report(_load_train_test_split(spark, folder))


def svm_grid_search(
    spark: SparkSession, folder: str, grid: tuning.ParameterGrid = tuning.FULL_GRID
) -> DataFrame:
    """Compute the four-fold cross-validation accuracy of each feature set for every C and gamma in the grid."""
    return materialize(
        "grid_scores",
        tuning.grid_scores(
            tuning.build_cv_training_set(_load_train_test_split(spark, folder)), grid
        ),
    )


def grid_score_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grid search scores as parallel arrays per feature set, for plotting against C and gamma."""
    return tuning.score_curves(
        tuning.grid_scores(
            tuning.build_cv_training_set(_load_train_test_split(spark, folder))
        )
    )


def feature_set_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare tuned and untuned models on the word, line and area feature sets, and flag the best set."""
    split_df = _load_train_test_split(spark, folder)
    training_set = tuning.build_cv_training_set(split_df)
    report, _ = tuning.compare_feature_sets(
        split_df, training_set, tuning.grid_scores(training_set)
    )
    return report


def classify_all_words(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the field of every word with a usable position, in particular those without a weak label."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    return classify_words(words, catalogue, Folder.scratch(spark, "classify"))


def suggest_field_values(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a value from the scan for each blank field of a record, for manual review."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    output = Folder.scratch(spark, "classify")
    predictions = classify_words(
        words, catalogue, output, columns=LINE_WORD_COLUMNS, margins=True
    )
    return suggest_values(predictions, catalogue.records)


def classify_without_locality(
    spark: SparkSession, folder: str, without_labels: Sequence[str] = ("locality",)
) -> DataFrame:
    """Train and test on labels from all 16 catalogue fields, excluding the classes in ``without_labels``."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    features_df = filter_usable_rows(
        word_features(words, catalogue, FIELD_VERSIONS), without_labels
    )
    return _train_and_predict(
        checkpoint(assign_train_test_split(features_df.drop("text")))
    ).select(*_PREDICTION_COLUMNS)


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return predictions from four alternative classifiers on the same split, and write and log their accuracies."""
    output = Folder.scratch(spark, "comparison")
    predictions = predict_with_alternatives(_load_train_test_split(spark, folder))
    predictions = output.create(
        "predictions",
        predictions.select("id", "label", "is_train", "is_test", *PREDICTION_COLUMNS),
    )
    report = output.create(
        "accuracies", evaluation.compute_accuracies(predictions, PREDICTION_COLUMNS)
    )
    log.info("test accuracies: %s", dict(report.select("model", "accuracy").collect()))
    return predictions.drop("is_test")


def reload_saved_results(spark: SparkSession, folder: str) -> DataFrame:
    """Save a trained classifier and its results, reload them, and predict again using only the saved artifacts."""
    split_df = _load_train_test_split(spark, folder)
    output = Folder.scratch(spark, "model")
    save_results(output, train_classifier(split_df), split_df)
    results = load_results(output)
    saved_predictions = _predictions_with_metadata(results).withColumnRenamed(
        "prediction", "saved_prediction"
    )
    return results.model.classify_test_side(saved_predictions).selectExpr(
        *("id", "label", *SCALED_COLUMNS, "is_train", "saved_prediction"),
        *(
            "prediction AS reloaded_prediction",
            "c",
            "gamma",
            "accuracy AS saved_accuracy",
        ),
    )


def prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count correct and incorrect predictions per true label, and report the overall accuracy."""
    return evaluation.counts_by_label(
        _train_and_predict(_load_train_test_split(spark, folder))
    )


def prediction_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classifier's confusion matrix, with the precision of each predicted field."""
    return evaluation.confusion_matrix(
        _train_and_predict(_load_train_test_split(spark, folder))
    )


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize word positions and lengths for correct versus incorrect predictions."""
    return evaluation.describe_outcomes(
        _train_and_predict(_load_train_test_split(spark, folder))
    )


def predictions_with_source(spark: SparkSession, folder: str) -> DataFrame:
    """Join predictions to their source word, scan and catalogue number. Also write the test rows to a table."""
    words = Folder(spark, folder).read("ocr_words")
    joined_df = checkpoint(
        evaluation.join_predictions_to_words(
            _train_and_predict(_load_train_test_split(spark, folder)), words
        )
    )
    materialize("test_predictions", joined_df.filter("NOT is_train"))
    return joined_df
