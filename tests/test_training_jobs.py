"""Test training jobs against brute-force baselines and metrics recomputed from their output."""

from datetime import date, timedelta
from math import sqrt

import numpy as np
import pandas as pd
import pytest

from fleetmend.columns import FEATURES, LABEL, MATRIX_COLUMNS
from fleetmend.models.store import ModelStore, current_tree
from fleetmend.models.tree import Tree
from fleetmend.plans.training import retrain_and_promote
from tests.support import (
    assert_valid_split_candidates,
    assert_same_rows,
    run_reference_sql,
    parametrize_outcomes,
)


def history(outcome):
    return run_reference_sql(outcome.data, "load_history_matrix")


def matrix(outcome):
    return run_reference_sql(outcome.data, "labelled_matrix").dropna()


def with_features(outcome):
    """Join the job output to the history features, asserting one row per valid history row."""
    history_rows = history(outcome)
    rows = outcome.frame().merge(
        history_rows, on=["line_id", LABEL], validate="one_to_one"
    )
    assert len(rows) == len(history_rows) == len(outcome.rows)
    return rows


def cumulative_label_weights(rows, features, weights=1):
    """Return the cumulative weights of labels 0 and 1 at each value of each feature."""
    label_weights = pd.DataFrame(
        {0: weights * (1 - rows[LABEL]), 1: weights * rows[LABEL]}
    )
    cumulative = pd.concat(
        label_weights.groupby(rows[feature]).sum().cumsum() for feature in features
    )
    return cumulative.to_numpy().T


def best_threshold_accuracy(rows, features=("sensorvalue",), weights=1):
    """Return the best accuracy from predicting 1 when a single feature exceeds a threshold."""
    negatives, positives = cumulative_label_weights(rows, features, weights)
    return max(negatives + positives.max() - positives) / (
        negatives.max() + positives.max()
    )


def accuracy(rows, weights=None):
    return np.average(rows.prediction == rows[LABEL], weights=weights)


def assert_train_split_ratio(train_count, total_count):
    assert abs(train_count - 0.7 * total_count) <= 2 * sqrt(total_count)


def assert_determined_by_features(rows, column):
    assert rows.groupby(FEATURES)[column].nunique().max() == 1


@parametrize_outcomes("train_test_split")
def test_split_ratio_holds_across_labels_and_row_positions(outcome):
    rows = with_features(outcome).sort_values("line_id")
    halves = rows[: len(rows) // 2], rows[len(rows) // 2 :]
    for group in (rows, *halves, rows[rows[LABEL] == 0], rows[rows[LABEL] == 1]):
        assert_train_split_ratio((group.side == "train").sum(), len(group))


@parametrize_outcomes("train_maintenance_tree")
def test_trained_tree_matches_threshold_baseline_on_holdout(spark, outcome):
    (report,), rows = outcome.rows, history(outcome)
    test_count = report.tp + report.fp + report.fn + report.tn
    assert report.usable_rows == report.train_rows + test_count == len(rows)
    assert_train_split_ratio(report.train_rows, len(rows))
    assert report.accuracy == (report.tp + report.tn) / test_count
    assert report.accuracy >= best_threshold_accuracy(rows, FEATURES) - 0.01 - 3 / sqrt(
        len(rows)
    )
    assert (
        ModelStore(f"{outcome.out}/models").current(spark).training_rows
        == report.train_rows
    )


@parametrize_outcomes("fitted_tree_nodes")
def test_exported_nodes_have_correct_counts_and_reduce_impurity(outcome):
    def impurity(labels):
        return 2 * labels.sum() * (1 - labels.mean()) if len(labels) else 0

    def sum_leaf_impurity(node_no, rows):
        node = nodes.pop(node_no)
        assert node_no < 2**6 and len(rows) > 0
        assert (node.negatives, node.positives) == (
            (1 - rows[LABEL]).sum(),
            rows[LABEL].sum(),
        )
        if node.feature is None:
            return impurity(rows[LABEL])
        left_mask = rows[node.feature] <= node.threshold
        left, right = rows[left_mask], rows[~left_mask]
        assert impurity(left[LABEL]) + impurity(right[LABEL]) < impurity(rows[LABEL])
        return sum_leaf_impurity(2 * node_no, left) + sum_leaf_impurity(
            2 * node_no + 1, right
        )

    nodes = {node.node_no: node for node in outcome.rows}
    history_rows = history(outcome)
    left_counts = cumulative_label_weights(history_rows, FEATURES)
    child_counts = left_counts, left_counts.max(axis=1, keepdims=True) - left_counts
    best_split_impurity = min(
        sum(
            2 * counts.prod(axis=0) / counts.sum(axis=0).clip(1)
            for counts in child_counts
        )
    )
    assert sum_leaf_impurity(1, history_rows) <= best_split_impurity + 0.005 * len(
        history_rows
    )
    assert not nodes


@parametrize_outcomes("fitted_tree_nodes")
def test_exported_nodes_can_be_loaded_for_serving(spark, outcome):
    tree = current_tree(spark.read.parquet(f"{outcome.out}/tree_nodes"))
    assert sorted(tree.nodes) == sorted(node.node_no for node in outcome.rows)


@parametrize_outcomes("tree_holdout_predictions")
def test_leaf_probabilities_use_only_training_rows(outcome):
    rows = outcome.frame()
    assert_same_rows(
        rows[MATRIX_COLUMNS].values.tolist(), matrix(outcome).values.tolist()
    )
    train = rows[rows.side == "train"]
    assert_train_split_ratio(len(train), len(rows))
    assert_determined_by_features(rows, "leaf_no")
    assert rows.leaf_no.nunique() <= 32
    assert np.allclose(
        rows.probability, rows.leaf_no.map(train.groupby("leaf_no")[LABEL].mean())
    )
    assert (rows.prediction == (rows.probability > 0.5)).all()
    assert accuracy(train) >= best_threshold_accuracy(train) - 1 / sqrt(len(rows))


@parametrize_outcomes("class_weighted_tree")
def test_class_weights_are_balanced(outcome):
    rows = with_features(outcome)
    train = rows[rows.side == "train"]
    weights = 1 / train[LABEL].map(train[LABEL].value_counts())
    positive_weights = (weights * train[LABEL]).groupby(train.leaf_no).sum()
    leaf_probabilities = positive_weights / weights.groupby(train.leaf_no).sum()
    assert np.allclose(rows.probability, rows.leaf_no.map(leaf_probabilities))
    baseline = best_threshold_accuracy(train, weights=weights)
    assert accuracy(train, weights) >= baseline - 1 / sqrt(len(rows))


@parametrize_outcomes("tree_feature_ablation")
def test_sensor_ablation_causes_largest_accuracy_drop(outcome):
    ablations = outcome.frame().set_index("left_out")
    rows = history(outcome)
    assert sorted(ablations.index) == sorted(["none", *FEATURES])
    assert ablations.rows_lost.idxmax() == "sensorvalue"
    assert (
        ablations.rows_lost == ablations.correct_rows["none"] - ablations.correct_rows
    ).all()
    for excluded_feature, metrics in ablations.iterrows():
        assert metrics.usable_rows == len(rows)
        assert_train_split_ratio(len(rows) - metrics.test_rows, len(rows))
        baseline = best_threshold_accuracy(rows, set(FEATURES) - {excluded_feature})
        assert metrics.accuracy >= baseline - 0.01 - 3 / sqrt(len(rows))


@parametrize_outcomes("tune_tree_depth")
def test_best_depth_is_refit_on_all_rows(spark, outcome):
    depths = outcome.frame().set_index("max_depth").sort_index()
    rows = history(outcome)
    assert list(depths.index) == [2, 3, 5, 8]
    assert (depths.usable_rows == len(rows)).all() and (
        depths.positives == rows[LABEL].sum()
    ).all()
    assert depths.accuracy.min() >= best_threshold_accuracy(
        rows, FEATURES
    ) - 0.01 - 2 / sqrt(len(rows))
    assert list(depths.index[depths.chosen]) == [depths.accuracy.idxmax()]
    assert ModelStore(f"{outcome.out}/models").current_id(spark) is None
    saved_tree = ModelStore(f"{outcome.out}/tuned_models").current(spark)
    assert saved_tree.training_rows == len(rows)
    assert (
        max(node.depth for node in saved_tree.nodes.values())
        == depths.accuracy.idxmax()
    )


@parametrize_outcomes("walk_forward_backtest")
def test_backtest_trains_on_labels_finalized_before_each_month(outcome):
    rows = matrix(outcome)
    metrics_by_month = {metrics.month_start: metrics for metrics in outcome.rows}
    for month_start, test in rows.groupby(
        rows.timeid.map(lambda day: day.replace(day=1))
    ):
        train_count = (rows.timeid < month_start - timedelta(days=7)).sum()
        if train_count:
            metrics = metrics_by_month.pop(month_start)
            assert metrics[1:4] == (train_count, len(test), test[LABEL].sum())
            assert metrics.accuracy >= best_threshold_accuracy(test) - 3 / sqrt(
                min(train_count, len(test))
            )
    assert not metrics_by_month


@parametrize_outcomes("unseen_aircraft_validation")
def test_folds_are_grouped_by_aircraft_and_balanced(outcome):
    rows = outcome.frame()
    assert_same_rows(
        rows[MATRIX_COLUMNS].values.tolist(), matrix(outcome).values.tolist()
    )
    assert rows.groupby("aircraftid").fold_no.nunique().max() == 1
    fold_sizes = rows.groupby("fold_no").aircraftid.nunique()
    assert (
        list(fold_sizes.index) == [1, 2, 3] and fold_sizes.max() - fold_sizes.min() <= 1
    )
    assert accuracy(rows) >= best_threshold_accuracy(rows) - 3 / sqrt(len(rows))


@parametrize_outcomes("compare_tree_ensembles")
def test_all_compared_models_match_threshold_baseline(outcome):
    rows = with_features(outcome)
    test = rows[rows.side == "test"]
    baseline = best_threshold_accuracy(rows, FEATURES)
    reported_accuracy = (
        pd.read_parquet(f"{outcome.out}/ensemble_metrics").set_index("model").accuracy
    )
    for model in ("tree", "forest", "boosted"):
        column = f"{model}_probability"
        assert rows[column].between(0, 1).all()
        assert_determined_by_features(rows, column)
        assert reported_accuracy[model] == accuracy(
            test.assign(prediction=test[column] > 0.5)
        )
        assert reported_accuracy[model] >= baseline - 0.01 - 3 / sqrt(len(rows))


@parametrize_outcomes("logistic_baseline")
def test_logistic_model_converges_to_maximum_likelihood(outcome):
    rows = with_features(outcome)
    design_matrix = (
        (rows[FEATURES] / rows[FEATURES].abs().max()).assign(intercept=1).to_numpy()
    )
    coefficients = np.zeros(5)
    for _ in range(25):
        fitted = 1 / (1 + np.exp(-design_matrix @ coefficients))
        hessian = design_matrix.T @ (design_matrix * (fitted * (1 - fitted))[:, None])
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (rows[LABEL] - fitted)
        )
    assert np.allclose(rows.probability, fitted, rtol=0, atol=1e-6)
    assert list(pd.read_parquet(f"{outcome.out}/logistic_model")) == [
        "intercept",
        *FEATURES,
    ]


@parametrize_outcomes("retrain_and_promote")
def test_challenger_is_promoted_only_if_more_accurate(spark, outcome):
    (comparison,) = outcome.rows
    scored = run_reference_sql(outcome.data, "matrix_at_leaves").query(
        "is_current and ever_interrupted"
    )
    test = scored[scored.timeid >= date(2024, 3, 1)]
    train_count = (scored.timeid <= date(2024, 2, 22)).sum()
    current_correct = (test.prediction == test[LABEL]).sum()
    assert comparison[:4] == (
        train_count,
        len(test),
        scored.model_id.max(),
        current_correct,
    )
    assert comparison.promoted == (comparison.challenger_correct > current_correct)
    tolerance = 3 / sqrt(min(train_count, len(test)))
    assert (
        comparison.challenger_correct / len(test)
        >= best_threshold_accuracy(test) - tolerance
    )
    serving_model_id = ModelStore(f"{outcome.out}/models").current_id(spark)
    assert serving_model_id == comparison.current_model_id + comparison.promoted


def test_champion_is_loaded_from_inputs_even_if_store_has_model(
    spark, folders, tmp_path
):
    ModelStore(f"{tmp_path}/models").save(spark, Tree.leaf(1, 0))
    assert (
        retrain_and_promote(spark, folders["empty"], tmp_path).first().current_model_id
        == 12
    )


@parametrize_outcomes("tree_split_candidates")
def test_split_candidates_are_counted_exactly(outcome):
    assert_valid_split_candidates(outcome.rows, history(outcome))


@parametrize_outcomes("run_all_stages")
def test_full_pipeline_scores_every_request_with_features(outcome):
    columns = ["request_id", "status", *FEATURES]
    responses = outcome.frame().sort_values("request_id", ignore_index=True)
    expected = run_reference_sql(outcome.data, "request_features")[columns]
    pd.testing.assert_frame_equal(
        responses[columns], expected.sort_values("request_id", ignore_index=True)
    )
    assert (responses.prediction.isin([0, 1]) == (responses.status == "ok")).all()
    assert_determined_by_features(responses, "prediction")


@parametrize_outcomes("stream_serve_while_retraining")
def test_requests_are_served_exactly_once_across_model_updates(outcome):
    responses = outcome.frame()
    expected = run_reference_sql(outcome.data, "request_features")[
        ["request_id", "status"]
    ]
    assert_same_rows(
        responses[["request_id", "status"]].values.tolist(), expected.values.tolist()
    )
    assert (responses.prediction.notna() == (responses.status == "ok")).all()
    request_times = run_reference_sql(outcome.data, "typed_requests")[
        ["request_id", "requested_at"]
    ]
    serving_model_ids = (
        responses.merge(request_times).sort_values("requested_at").model_id
    )
    assert serving_model_ids.is_monotonic_increasing and serving_model_ids.nunique() > 1


@pytest.mark.parametrize(
    "row_count",
    [
        pytest.param(row_count, id=job, marks=pytest.mark.job(job, "empty"))
        for job, row_count in {
            "train_maintenance_tree": 1,
            "fitted_tree_nodes": 0,
            "tree_split_candidates": 0,
            "tree_holdout_predictions": 0,
            "class_weighted_tree": 0,
            "tree_feature_ablation": 5,
            "tune_tree_depth": 4,
            "walk_forward_backtest": 0,
            "unseen_aircraft_validation": 0,
            "compare_tree_ensembles": 0,
            "logistic_baseline": 0,
            "retrain_and_promote": 1,
            "stream_serve_while_retraining": 0,
        }.items()
    ],
)
def test_training_jobs_handle_empty_input(row_count, outcome):
    assert len(outcome.rows) == row_count
