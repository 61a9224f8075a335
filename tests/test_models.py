"""Tests for decision tree training, prediction and persistence."""

from datetime import date
from random import Random

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler

from fleetmend.columns import FEATURES, LABEL
from fleetmend.functions.splits import side
from fleetmend.models import alternatives, validation
from fleetmend.models.binning import split_candidates
from fleetmend.models.store import MllibTree, ModelStore, current_tree, saved_trees
from fleetmend.models.training import fit_tree
from fleetmend.models.tree import Node, Tree
from fleetmend.sources import MissingInputError
from tests.support import assert_valid_split_candidates, make_dataframe

ROW_SCHEMA = f"{LABEL} int, " + ", ".join(f"{feature} double" for feature in FEATURES)
STUMP = Tree.of([Node(1, 5, 5, "sensorvalue", 0.1 + 0.2), Node(2, 4, 1), Node(3, 1, 4)])
ALWAYS_NEGATIVE_TREE = Tree.of([Node(1, 9, 1)])


def collect_predictions(tree, df):
    return [prediction for (prediction,) in df.select(tree.prediction()).collect()]


# The skewed case stops at depth 4 because splits at depth 5 tie exactly, so either would be valid.
@pytest.fixture(
    scope="module", params=[([1] * 12, 5), ([60, 1, 1, 2, 1, 1, 2, 1, 1, 1, 40, 1], 4)]
)
def mllib_fit(spark, request):
    """Fit MLlib's Gini classifier on uniform or skewed data and return (predictions, model)."""
    rng, rows, (weights, depth) = Random(1), [], request.param
    for _ in range(3000):
        features = rng.choices(range(12), weights, k=len(FEATURES))
        rows.append((int(rng.gauss(features[0] + 2 * features[3], 4) > 20), *features))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    assembled_df = assembler.transform(make_dataframe(spark, ROW_SCHEMA, rows))
    model = DecisionTreeClassifier(labelCol=LABEL, maxDepth=depth).fit(assembled_df)
    return model.transform(assembled_df), model


def test_tree_fitted_on_binned_counts_matches_mllib_gini_tree(mllib_fit):
    df, model = mllib_fit
    tree = fit_tree(df, model.getMaxDepth())
    assert collect_predictions(tree, df) == [row.prediction for row in df.collect()]


@pytest.mark.parametrize(
    ("feature", "values", "faulty"),
    [
        ("sensorvalue", "if(id < 5050, 50 + id % 5, if(id < 5300, 60, 70))", 70),
        ("flightcycles", "if(id < 300, 1, 4)", 1),
        ("sensorvalue", "if(id < 5030, id / 100, 70)", 70),
    ],
    ids=["rare neighbour", "rare value", "frequent among many"],
)
def test_binning_separates_rare_values_from_frequent_values(
    spark, feature, values, faulty
):
    feature_exprs = (
        f"double({values if name == feature else 1}) AS {name}" for name in FEATURES
    )
    df = spark.range(10_000).selectExpr(
        *feature_exprs, f"int({feature} = {faulty}) AS {LABEL}"
    )
    tree = fit_tree(df, max_depth=1, find_categories=False)
    assert collect_predictions(tree, df) == [row[LABEL] for row in df.collect()]


def test_bins_stay_small_on_skewed_features(spark):
    df = spark.range(20_000).selectExpr(
        f"int(id % 7 = 0) AS {LABEL}",
        "double(if(id % 50 = 0, id / 1900, id % 11)) AS flighthours",
        "double(least(id, 31)) AS flightcycles",
        "double(least(id, 32)) AS delayedminutes",
        "double(if(id % 3 = 0, 9000, id)) AS sensorvalue",
    )
    assert_valid_split_candidates(split_candidates(df).collect(), df.toPandas())


def test_loaded_mllib_tree_reproduces_predictions(spark, mllib_fit, tmp_path):
    df, model = mllib_fit
    model.save(f"{tmp_path}/model")
    tree = current_tree(MllibTree(f"{tmp_path}/model").read(spark))
    assert collect_predictions(tree, df) == [row.prediction for row in df.collect()]


def test_categorical_splits_use_sets_and_round_trip_through_store(spark, tmp_path):
    df = make_dataframe(
        spark, ROW_SCHEMA, [(int(n != 2), 1, n, 0, 60) for n in (1, 2, 3, 4) * 5]
    )
    store = ModelStore(str(tmp_path))
    saved_tree = store.save(spark, fit_tree(df, max_depth=1))
    assert store.current(spark) == saved_tree
    with_unseen_df = make_dataframe(
        spark, ROW_SCHEMA, [(0, 1, cycles, 0, 60) for cycles in (1, 2, 3, 4, 0, 9)]
    )
    assert collect_predictions(saved_tree, with_unseen_df) == [1, 0, 1, 1, 1, 1]


@pytest.mark.parametrize("labels", [[1], [0, 0, 0], [0, 1], [1, 0, 1, 1]], ids=str)
def test_all_classifiers_handle_tiny_training_sets(spark, labels):
    rows = [(label, 1, i, 0, 60 + label, "train") for i, label in enumerate(labels)]
    df = make_dataframe(spark, f"{ROW_SCHEMA}, side string", rows)
    logistic_col = alternatives.logistic_probability(alternatives.fit_logistic(df))
    scored_df = alternatives.with_ensemble_probabilities(df).withColumn(
        "logistic", logistic_col
    )
    for row in scored_df.collect():
        assert row.tree_probability == round(row.boosted_probability) == row[LABEL]
        assert round(row.logistic) == row[LABEL] and 0 <= row.forest_probability <= 1


def test_out_of_fold_predictions_train_only_on_other_folds(spark):
    def predict_out_of_fold(labels_by_fold):
        rows = [(label, 1, 1, 0, fold, fold) for fold, label in labels_by_fold.items()]
        df = validation.out_of_fold_predictions(
            make_dataframe(spark, f"{ROW_SCHEMA}, fold_no int", rows)
        )
        return dict(df.select("fold_no", "prediction").collect())

    assert predict_out_of_fold({1: 0, 2: 1, 3: 1})[1] == 1
    assert predict_out_of_fold({2: 1}) == {2: None}


def test_challenger_is_promoted_only_if_it_outperforms_champion(spark):
    days = [date(2024, 2, 22), date(2024, 2, 23), date(2024, 3, 1)]
    rows = [(label, 1, 1, 0, label, day) for day in days for label in (0, 1)]
    df = make_dataframe(spark, f"{ROW_SCHEMA}, timeid date", rows)
    promoted_tree, report_df = validation.evaluate_challenger(
        df, ALWAYS_NEGATIVE_TREE, days[-1], horizon_days=7
    )
    assert promoted_tree and report_df.first()[:] == (2, 2, None, 1, 2, True)
    assert (
        validation.evaluate_challenger(df, STUMP, days[-1], horizon_days=7)[0] is None
    )


def test_train_test_split_depends_only_on_key_and_seed(spark):
    def collect_assignments(df, seed):
        return dict(df.select("id", side("id", seed=seed)).collect())

    df = spark.range(2000)
    assert (
        collect_assignments(df, 1)
        == collect_assignments(df.repartition(7), 1)
        != collect_assignments(df, 2)
    )


def test_thresholds_are_exact_and_inclusive(spark):
    df = make_dataframe(
        spark, "sensorvalue double", [(0.3,), (0.1 + 0.2,), (0.3000000000000001,)]
    )
    assert collect_predictions(STUMP, df) == [0, 0, 1]


def test_invalid_trees_are_rejected():
    with pytest.raises(ValueError, match="lacks node 3"):
        Tree.of([Node(1, 1, 1, "sensorvalue", 1.0), Node(2, 1, 0)])
    with pytest.raises(ValueError, match="unknown feature"):
        Tree.of([Node(1, 1, 1, "altitude", 1.0), Node(2, 1, 0), Node(3, 0, 1)])


def test_partial_save_keeps_previous_model_current(spark, tmp_path):
    store = ModelStore(str(tmp_path))
    first = store.save(spark, STUMP)
    (tmp_path / "model_id=2").mkdir()
    (tmp_path / "model_id=2" / "part-0.parquet").write_text(
        "made up to look half written"
    )
    assert store.current(spark) == first
    second = store.save(spark, ALWAYS_NEGATIVE_TREE)
    assert saved_trees(store.read(spark)) == [first, second]


def test_missing_model_raises_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no saved model"):
        ModelStore(f"{tmp_path}/models").current(spark)
    with pytest.raises(MissingInputError, match="no saved model"):
        current_tree(make_dataframe(spark, "model_nodes", []))
