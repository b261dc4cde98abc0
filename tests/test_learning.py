"""Tests for the classifiers on synthetic data: three concentric rings that are not linearly separable."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelmill.learning import neighbours, training, tuning
from labelmill.learning.evaluation import accuracy
from labelmill.learning.kernel import (
    KernelMap,
    gaussian_kernel,
    label_moments,
    solve_pairs,
)
from labelmill.learning.saved import load_results, save_results
from labelmill.learning.svm import ClassifierSettings, train_classifier
from labelmill.learning.training import ALL_FEATURES
from labelmill.operators.features import assign_train_test_split
from labelmill.operators.labels import MAX_FIELDS
from labelmill.session import checkpoint, create_local_df
from tests.helpers import (
    Crash,
    assert_same_rows,
    crash_before_publishing,
    lookup,
    collect_rows,
)

SCHEMA = "id bigint, label string, " + ", ".join(
    f"{name} double" for name in ALL_FEATURES
)
RING_LABELS = ["inner", "middle", "outer"]
TWO_FEATURE_SETTINGS = ClassifierSettings("word", 100, 4)


@pytest.fixture(scope="module")
def rings(spark):
    points = np.random.default_rng(0).random((2000, 6))
    ring_indices = np.digitize(np.hypot(*(points[:, :2] - 0.5).T), [0.2, 0.4])
    rows = [(n, RING_LABELS[ring_indices[n]], *points[n]) for n in range(len(points))]
    return checkpoint(assign_train_test_split(create_local_df(spark, rows, SCHEMA)))


def exact_predictions(train_points, targets, test_points, c, gamma):
    """Predict labels with one-vs-one least-squares SVMs, solved in dual form using the full kernel matrix."""
    labels = sorted(set(targets))
    votes = np.zeros((len(test_points), len(labels)))
    for first, second in zip(*np.triu_indices(len(labels), 1)):
        pair_mask = np.isin(targets, [labels[first], labels[second]])
        kernel = np.exp(
            -gamma
            * (
                (
                    train_points[pair_mask, None]
                    - np.vstack([train_points[pair_mask], test_points])
                )
                ** 2
            ).sum(axis=2)
        )
        system = np.pad(
            kernel[:, : pair_mask.sum()] + np.eye(pair_mask.sum()) / (2 * c),
            (0, 1),
            constant_values=1,
        )
        system[-1, -1] = 0
        solution = np.linalg.pinv(system, hermitian=True) @ [
            *np.where(targets[pair_mask] == labels[first], 1, -1),
            0,
        ]
        decisions = solution[:-1] @ kernel[:, pair_mask.sum() :] + solution[-1]
        votes[np.arange(len(test_points)), np.where(decisions >= 0, first, second)] += 1
    return np.array(labels)[votes.argmax(axis=1)]


def as_arrays(df, dimensions: int):
    sorted_rows = sorted(collect_rows(df), key=lambda row: row["id"])
    points = [[row[name] for name in ALL_FEATURES[:dimensions]] for row in sorted_rows]
    return np.array(points), np.array([row["label"] for row in sorted_rows])


@pytest.mark.parametrize(
    ("dimensions", "gamma", "error"), [(2, 4, 1e-5), (6, 2**-15, 1e-6), (6, 0.25, 1e-3)]
)
def test_landmark_features_approximate_gaussian_kernel(dimensions, gamma, error):
    candidates, points = np.random.default_rng(1).random((2, 1000, dimensions))
    features = KernelMap.spanning(candidates, gamma).features(points)[:, :-1]
    assert (
        np.abs(features @ features.T - gaussian_kernel(points, points, gamma)).max()
        < error
    )


def test_weights_solved_from_moments_minimise_regularised_squared_loss():
    features = np.hstack(
        [np.random.default_rng(2).normal(size=(50, 4)), np.ones((50, 1))]
    )
    targets = np.repeat([1, -1], [20, 30])
    weights = solve_pairs(label_moments(features, np.array([0, 20, 50])), [0.1, 10])
    for c_index, c in enumerate([0.1, 10]):
        pair_weights = weights[0, c_index]
        gradient = [*pair_weights[:-1], 0] + 2 * c * features.T @ (
            features @ pair_weights - targets
        )
        assert np.allclose(gradient, 0, atol=1e-9)


def test_predictions_match_full_kernel_reference(rings):
    predictions_df = train_classifier(rings, TWO_FEATURE_SETTINGS).classify(
        rings.filter("is_test")
    )
    expected = exact_predictions(
        *as_arrays(rings.filter("is_train"), 2), as_arrays(predictions_df, 2)[0], 100, 4
    )
    assert [row.prediction for row in predictions_df.orderBy("id").collect()] == list(
        expected
    )
    assert accuracy(predictions_df) > 0.9


def test_model_is_independent_of_partitioning_and_test_labels(rings, monkeypatch):
    expected_df = train_classifier(rings).classify(rings)
    monkeypatch.setattr(training, "_FAN_IN", 2)
    masked_df = rings.selectExpr(
        "* EXCEPT (label)", "if(is_train, label, 'hidden') AS label"
    )
    assert_same_rows(
        train_classifier(checkpoint(masked_df.repartition(7))).classify(rings),
        expected_df,
    )


@pytest.mark.parametrize(
    ("kept", "answer"), [("label = 'inner'", "inner"), ("NOT is_train", None)]
)
def test_single_label_or_empty_training_set_gives_constant_prediction(
    rings, kept, answer
):
    model = train_classifier(rings.filter(kept))
    assert set(lookup(model.classify(rings), "id", "prediction").values()) == {answer}


@pytest.mark.parametrize("model_bytes", [tuning.MODEL_BYTES_PER_PASS, 30_000])
def test_grid_scores_match_reference_cross_validation(rings, monkeypatch, model_bytes):
    monkeypatch.setattr(tuning, "MODEL_BYTES_PER_PASS", model_bytes)
    scores = collect_rows(
        tuning.grid_scores(
            tuning.build_cv_training_set(rings),
            tuning.ParameterGrid([0.5, 100], [0, 4]),
        )
    )
    points, targets = as_arrays(rings.filter("is_train"), 2)
    assert len(scores) == 3 * 4 and sum(row["is_best"] for row in scores) == 3
    for row in (row for row in scores if row["feature_set"] == "word"):
        c, gamma = row["c"], row["gamma"] or 0.5
        fold_predictions = [
            exact_predictions(
                np.delete(points, fold, 0),
                np.delete(targets, fold),
                points[fold],
                c,
                gamma,
            )
            for fold in np.array_split(np.arange(len(points)), 4)
        ]
        assert row["mean_accuracy"] == pytest.approx(
            (np.concatenate(fold_predictions) == targets).mean()
        )
        assert (row["c_exp"], row["gamma_exp"]) == (
            {0.5: -1}.get(row["c"]),
            {4: 2}.get(row["gamma"]),
        )


def test_ties_prefer_largest_hyperparameters_and_simplest_feature_set(rings):
    single_label_df = rings.filter("label = 'outer'")
    cv_training_set = tuning.build_cv_training_set(single_label_df)
    report_df, _ = tuning.compare_feature_sets(
        single_label_df,
        cv_training_set,
        tuning.grid_scores(cv_training_set, tuning.QUICK_GRID),
    )
    best_params = report_df.select(
        "feature_set", "best_c", "best_gamma", "test_accuracy", "is_best"
    ).collect()
    assert sorted(map(tuple, best_params)) == [
        (name, 100, 0.1, 1, name == "word") for name in ("area", "line", "word")
    ]


def test_geometric_range_excludes_upper_bound():
    assert tuning.FULL_GRID.c_values == tuple(2.0**n for n in range(-5, 15))
    assert tuning.FULL_GRID.gamma_values == tuple(2.0**n for n in range(-15, 3))
    assert tuning.geometric_range(1, 1001, 10) == (1, 10, 100, 1000)
    assert tuning.geometric_range(5, 5, 2) == ()
    with pytest.raises(ValueError, match="factor"):
        tuning.geometric_range(1, 10, 1)


def test_save_results_replaces_previous_results_atomically(rings, output):
    old_model = train_classifier(rings, ClassifierSettings.untuned("area"))
    new_model = train_classifier(rings, TWO_FEATURE_SETTINGS)
    with pytest.raises(FileNotFoundError):
        load_results(output)
    save_results(output, old_model, rings)
    with crash_before_publishing("model.parquet"), pytest.raises(Crash):
        save_results(output, new_model, rings)
    assert load_results(output).model.settings == old_model.settings

    save_results(output, new_model, rings)
    saved = load_results(output)
    assert saved.model.settings == TWO_FEATURE_SETTINGS and saved.accuracy == accuracy(
        new_model.classify(rings)
    )
    assert_same_rows(saved.model.classify_test_side(rings), saved.predictions())


def test_nearest_neighbours_are_exact_for_small_training_set(rings):
    prediction_col = neighbours.nearest_neighbour_prediction(
        rings.filter("is_train"), ALL_FEATURES, RING_LABELS, 1
    )
    (train_points, targets), (query_points, _) = as_arrays(
        rings.filter("is_train"), 6
    ), as_arrays(rings, 6)
    nearest_indices = (
        ((query_points[:, None] - train_points) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert [
        row[1] for row in sorted(rings.select("id", prediction_col).collect())
    ] == list(targets[nearest_indices])


@pytest.mark.parametrize("max_training_rows", [20_000, 300])
def test_nearest_neighbours_are_exact_within_capped_training_sample(
    spark, rings, max_training_rows
):
    rng = np.random.default_rng(3)
    train_df = create_local_df(
        spark,
        [(n, rng.choice(RING_LABELS), *rng.random(6)) for n in range(6000)],
        SCHEMA,
    )
    prediction_col = neighbours.nearest_neighbour_prediction(
        train_df, ALL_FEATURES, RING_LABELS, 5, max_training_rows
    )
    train_points, targets = as_arrays(
        train_df.orderBy(F.xxhash64("id")).limit(max_training_rows), 6
    )
    for query_point, (_, prediction) in zip(
        as_arrays(rings, 6)[0],
        sorted(rings.select("id", prediction_col).collect()),
        strict=True,
    ):
        votes = Counter(
            targets[np.argsort(((train_points - query_point) ** 2).sum(axis=1))[:5]]
        )
        assert votes[prediction] == max(votes.values())


def test_training_supports_one_label_per_field_up_to_max_fields(spark):
    centres = np.random.default_rng(4).random((MAX_FIELDS, 6))
    df = create_local_df(
        spark,
        [(n, f"field {n % MAX_FIELDS}", *centres[n % MAX_FIELDS]) for n in range(3000)],
        SCHEMA,
    )
    split_df = checkpoint(assign_train_test_split(df))
    assert accuracy(train_classifier(split_df).classify(split_df)) == 1
