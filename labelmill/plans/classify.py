"""Predicts the field of every stored word, in particular those that cannot be labelled from the catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from labelmill.learning.svm import KernelClassifier, train_classifier
from labelmill.operators.catalogue import Catalogue
from labelmill.operators.extent import words_within_extent, compute_text_extents
from labelmill.operators.features import (
    build_scaled_features,
    assign_train_test_split,
    filter_usable_rows,
)
from labelmill.operators.labels import label_words
from labelmill.schemas import CORNER_COLUMNS, LABEL_FIELDS, SCALED_COLUMNS
from labelmill.session import checkpoint
from labelmill.sources.stores import Store


def classify_words(
    words_df: DataFrame,
    catalogue: Catalogue,
    output: Store,
    model: KernelClassifier | None = None,
    columns: Sequence[str] = ("id", "occid", "text"),
    margins: bool = False,
) -> DataFrame:
    """Classify every word within its record's text extent, then write and return ``word_predictions``.

    Each row contains the word's ``columns``, its scaled corner coordinates, ``has_label`` (whether it has a weak
    label), its ``prediction`` and, if ``margins`` is set, the prediction's ``margin``. If no ``model`` is given,
    one is trained on the weak labels.
    """
    word_boxes_df = words_df.selectExpr("id", "occid", "text", *CORNER_COLUMNS)
    match_results_df = label_words(
        word_boxes_df, catalogue.candidate_values(LABEL_FIELDS)
    )
    labelled_df, extents_df = output.create_all(
        labelled_words=match_results_df.filter("label IS NOT NULL").drop(
            "token", "matches"
        ),
        text_extent=compute_text_extents(words_df),
    )
    if model is None:
        model = train_classifier(
            checkpoint(
                assign_train_test_split(
                    filter_usable_rows(build_scaled_features(labelled_df, extents_df))
                )
            )
        )
    label_flags_df = (
        labelled_df.select("id").distinct().selectExpr("id", "true AS has_label")
    )
    features_df = (
        words_within_extent(words_df, extents_df)
        .join(label_flags_df, "id", "left")
        .fillna(False, "has_label")
    )
    predictions_df = model.classify(
        features_df.selectExpr(*columns, *SCALED_COLUMNS, "has_label")
    )
    return output.create(
        "word_predictions",
        (
            predictions_df.withColumn("margin", model.margin())
            if margins
            else predictions_df
        ),
    )
