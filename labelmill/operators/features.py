"""Build classifier features from labelled words and scaled positions, and assign train/test splits and folds."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.functions.text import text_length
from labelmill.operators.catalogue import Catalogue
from labelmill.operators.extent import (
    ABOVE_ORIGIN,
    IN_UNIT_RANGE,
    compute_text_extents,
    with_scaled_corners,
)
from labelmill.operators.labels import Fields, field_columns, label_words
from labelmill.operators.partitioning import salted_join
from labelmill.operators.relational import add_row_numbers
from labelmill.schemas import CORNER_COLUMNS, LABEL_FIELDS, SCALED_COLUMNS

# Nested feature sets, simplest first. Ties in score go to the earlier set.
_WORD_FEATURES = ("scaled_word_x0", "scaled_word_y0")
_LINE_FEATURES = (*_WORD_FEATURES, "scaled_line_x0", "scaled_line_y0")
_AREA_FEATURES = (*_LINE_FEATURES, "scaled_area_x0", "scaled_area_y0")
FEATURE_SETS = {"word": _WORD_FEATURES, "line": _LINE_FEATURES, "area": _AREA_FEATURES}

NUMERIC_COLUMNS = ("text_len", *SCALED_COLUMNS)

TRAIN_FRACTION = 0.3
NUM_FOLDS = 4


def build_scaled_features(
    labelled_words: DataFrame, extents: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct word and label, with the word's corners scaled to its record's extent.

    ``labelled_words`` must include the corner columns and ``label``. Words on or outside the extent's left
    or top edge are dropped.
    """
    joined = salted_join(
        labelled_words.filter("label IS NOT NULL"), extents, ["occid"], like=like
    )
    scaled = with_scaled_corners(joined.filter(ABOVE_ORIGIN))
    return scaled.selectExpr("id", "occid", "text", "label", *SCALED_COLUMNS).distinct()


def word_features(
    words: DataFrame,
    catalogue: Catalogue,
    fields: Fields = LABEL_FIELDS,
    extents: DataFrame | None = None,
) -> DataFrame:
    """Build scaled features directly from stored words and the catalogue."""
    values = catalogue.candidate_values(field_columns(fields))
    return _features_from_values(
        words,
        values,
        compute_text_extents(words) if extents is None else extents,
        fields,
    )


def features_from_candidates(
    words: DataFrame,
    candidates: DataFrame,
    extents: DataFrame,
    fields: Fields = LABEL_FIELDS,
) -> DataFrame:
    """Build scaled features directly from stored words and a candidates table."""
    return _features_from_values(
        words,
        candidates.select("occid", *field_columns(fields)).distinct(),
        extents,
        fields,
    )


def _features_from_values(
    words: DataFrame, values: DataFrame, extents: DataFrame, fields: Fields
) -> DataFrame:
    """Label and scale words, passing the corner columns through labelling to avoid a join on id."""
    corners = words.selectExpr("id", "occid", "text", *CORNER_COLUMNS)
    return build_scaled_features(
        label_words(corners, values, fields), extents, like=corners
    )


def features_from_labels(
    labels: DataFrame, words: DataFrame, extents: DataFrame
) -> DataFrame:
    """Build scaled features from a stored label table, joining on id to get each word's corners."""
    distinct_labels = (
        labels.filter("label IS NOT NULL").select("id", "label").distinct()
    )
    corners = words.selectExpr("id", "occid", "text", *CORNER_COLUMNS)
    return build_scaled_features(
        corners.join(distinct_labels, "id"), extents, like=corners
    )


def filter_usable_rows(
    features: DataFrame, excluded_labels: Sequence[str] = ()
) -> DataFrame:
    """Keep feature rows within the unit range, add ``text_len``, and drop the classes in ``excluded_labels``."""
    usable = features.filter(IN_UNIT_RANGE).withColumn("text_len", text_length("text"))
    if excluded_labels:
        usable = usable.filter(~F.col("label").isin(*excluded_labels))
    return usable.selectExpr(
        "id", "occid", "text_len", "label", *SCALED_COLUMNS, "text"
    )


def build_feature_arrays(df: DataFrame) -> DataFrame:
    """Return one row per word, label and feature set, with that set's values in the ``features`` array."""
    stack_args = ", ".join(
        f"'{name}', array({', '.join(columns)})"
        for name, columns in FEATURE_SETS.items()
    )
    return df.selectExpr(
        "id",
        "label",
        f"stack({len(FEATURE_SETS)}, {stack_args}) AS (feature_set, features)",
    )


def _is_sampled(share: float, seed: int, salt: str) -> Column:
    """Return a predicate that samples words with probability ``share``, hashing the id to be deterministic."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share lies between 0 and 1, not {share}")
    return F.expr(
        f"shiftrightunsigned(xxhash64('{salt}', {seed:d}L, id), 32) < {round(share * 2**32)}L"
    )


def assign_train_test_split(
    df: DataFrame,
    share: float = TRAIN_FRACTION,
    seed: int = 0,
    test_share: float | None = None,
) -> DataFrame:
    """Add ``is_train`` and ``is_test``. All rows of a word with multiple labels get the same assignment.

    The test set is the complement of the training set or, with ``test_share``, an independent sample that may overlap it.
    """
    is_train = _is_sampled(share, seed, "train")
    is_test = ~is_train if test_share is None else _is_sampled(test_share, seed, "test")
    return df.withColumns({"is_train": is_train, "is_test": is_test})


def split_size_aggregates() -> list[Column]:
    """Return aggregate expressions for the total, training and test row counts."""
    counts = (
        "count(*) AS n_rows",
        "count_if(is_train) AS n_train",
        "count_if(is_test) AS n_test",
    )
    return [F.expr(count) for count in counts]


def assign_contiguous_folds(df: DataFrame, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``position``, the row number by id and label, and ``fold``, which splits that order into even ranges."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {n_folds}")
    numbered, n_rows = add_row_numbers(df, "position", order_by=("id", "label"))
    fold_ends = accumulate(
        n_rows // n_folds + (fold < n_rows % n_folds) for fold in range(n_folds - 1)
    )
    return numbered.withColumn(
        "fold", F.expr(" + ".join(f"int(position > {end})" for end in fold_ends))
    )


def position_grid(df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Bin words by top-left corner into a grid over the extent, count each label per cell, and flag the top label."""
    cell_exprs = (
        f"least(int(floor({n_bins} * scaled_word_{axis}0)), {n_bins - 1}) AS cell_{axis}"
        for axis in "xy"
    )
    counts = df.groupBy(*map(F.expr, cell_exprs), "label").agg(
        F.expr("count(*) AS n_words")
    )
    cell_window = Window.partitionBy("cell_x", "cell_y")
    return counts.withColumns(
        {
            "share": F.col("n_words") / F.sum("n_words").over(cell_window),
            "is_top": F.row_number().over(
                cell_window.orderBy(F.desc("n_words"), "label")
            )
            == 1,
        }
    )
