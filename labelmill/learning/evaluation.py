"""Evaluation reports. Each takes a train/test split with ``label`` and, for the test rows, ``prediction``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.operators.features import NUMERIC_COLUMNS
from labelmill.operators.relational import with_report_totals
from labelmill.operators.statistics import describe
from labelmill.session import checkpoint, create_local_df

_OUTCOMES = ("correct", "incorrect")


def compute_accuracies(
    predictions_df: DataFrame, columns: Sequence[str] = ("prediction",)
) -> DataFrame:
    """Return one row per prediction column, with its name in ``model`` and its test accuracy."""
    metric_exprs = (
        f"""struct('{column}' AS model, count(*) AS n_test, count_if(label = {column}) AS n_correct,
                   try_divide(count_if(label = {column}), count(*)) AS accuracy)"""
        for column in columns
    )
    metrics_df = predictions_df.filter("is_test").selectExpr(
        f"array({', '.join(metric_exprs)}) AS lines"
    )
    return metrics_df.selectExpr("inline(lines)")


def accuracy(predictions_df: DataFrame) -> float | None:
    """Return the fraction of test rows predicted correctly, or None if there are no test rows."""
    return compute_accuracies(predictions_df).first().accuracy


def counts_by_label(predictions_df: DataFrame) -> DataFrame:
    """Count correct and incorrect predictions per true label, with per-label recall and overall accuracy."""
    counts_df = predictions_df.groupBy("label").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(is_train) AS n_train"),
        F.expr("count_if(is_test AND label <=> prediction) AS n_correct"),
        F.expr("count_if(is_test AND NOT label <=> prediction) AS n_incorrect"),
    )
    recall_df = counts_df.selectExpr(
        "*", "try_divide(n_correct, n_correct + n_incorrect) AS recall"
    )
    return with_report_totals(
        recall_df,
        accuracy=F.expr("try_divide(sum(n_correct), sum(n_correct + n_incorrect))"),
    )


def confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Count test rows per true and predicted label, including zeros, with row- and column-normalised shares."""
    counts_df = predictions_df.groupBy("label", "prediction").agg(
        F.expr("count_if(is_test) AS n")
    )
    # There are only a few labels, so collect the whole matrix into one row and explode it to fill in missing cells.
    matrix_df = counts_df.selectExpr(
        "collect_set(label) AS labels", "collect_list(struct(*)) AS cells"
    )
    pairs_df = matrix_df.selectExpr("*", "explode(labels) AS label").selectExpr(
        "*", "explode(labels) AS prediction"
    )

    def sum_cells_where(condition: str) -> str:
        return (
            f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, cell.n, 0))"
        )

    return pairs_df.selectExpr(
        "label",
        "prediction",
        f"{sum_cells_where('cell.label = label AND cell.prediction = prediction')} AS n_words",
        f"try_divide(n_words, {sum_cells_where('cell.label = label')}) AS share_of_label",
        f"try_divide(n_words, {sum_cells_where('cell.prediction = prediction')}) AS share_of_prediction",
    )


def describe_outcomes(
    predictions_df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Run ``describe`` on correctly and incorrectly predicted test rows; ``n`` is 0 for an outcome with no rows."""
    outcome_expr = "if(label <=> prediction, '{}', '{}') AS outcome".format(*_OUTCOMES)
    test_df = checkpoint(
        predictions_df.filter("is_test").selectExpr(outcome_expr, *columns)
    )
    keys_df = create_local_df(
        predictions_df.sparkSession,
        product(_OUTCOMES, columns),
        "outcome string, feature string",
    )
    return keys_df.join(
        describe(test_df, "outcome", columns), keys_df.columns, "left"
    ).fillna(0, "n")


def join_predictions_to_words(
    predictions_df: DataFrame, words_df: DataFrame
) -> DataFrame:
    """Join each prediction to the record, scan, line and text of its source word, and add ``is_correct``."""
    word_columns = ("occid", "catalognumber", "filename", "line_id", "word_id", "text")
    joined_df = predictions_df.select("id", "label", "is_train", "prediction").join(
        words_df, "id"
    )
    return joined_df.selectExpr(
        "id",
        "label",
        *word_columns,
        "is_train",
        "prediction",
        "label = prediction AS is_correct",
    )
