"""Model training jobs. The latest tree in the ``models`` store is the serving model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetmend.columns import AIRCRAFT_DAY, KPIS, LABEL
from fleetmend.functions.splits import DEFAULT_SEED, assign_fold, is_in_split, side
from fleetmend.inputs import Data
from fleetmend.models import alternatives, validation
from fleetmend.models.store import ModelStore
from fleetmend.models.training import fit_tree
from fleetmend.operators.history import escape_line_breaks
from fleetmend.operators.matrix import filter_complete_rows
from fleetmend.plans.fleet import Fleet
from fleetmend.plans.labelling import DEFAULT_CUTOFF
from fleetmend.plans.preparation import load_history_matrix
from fleetmend.sources.readers import CsvTable
from fleetmend.sources.scratch import materialize, output_folder
from fleetmend.sources.writers import literal_table, write_csv, write_table

MODELS = "models"
TUNED_MODELS = "tuned_models"
HOLDOUT_METRICS = "holdout_metrics"


def train_maintenance_tree(
    spark: SparkSession, data: Data, out: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Read the exported matrix, split it, fit and save the tree, and report hold-out metrics.

    The matrix is read as CSV. A non-CSV source is first exported to ``training_input``, so the
    training data is stored alongside the model. Metrics are computed on the tree reloaded from
    the model store and written to ``holdout_metrics``. If there are no training rows, neither
    the model nor the metrics are saved.
    """
    out = output_folder(spark, out)
    fleet = Fleet(spark, data)
    source = fleet.source("history_matrix")
    if not isinstance(source, CsvTable):
        source = CsvTable(f"{out}/training_input")
        write_csv(escape_line_breaks(fleet.history_lines()), source.path)
    history_df = load_history_matrix(spark, {"history_matrix": source}, out)
    df = history_df.withColumn("side", side("line_id", seed=seed))

    tree = fit_tree(df.filter(is_in_split("train")))
    if not tree.nodes:
        return validation.holdout_report(df, tree)
    store = ModelStore(f"{out}/{MODELS}")
    store.save(spark, tree)
    report_df = validation.holdout_report(df, store.current(spark))
    return write_table(report_df, f"{out}/{HOLDOUT_METRICS}")


def fitted_tree_nodes(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Fit a tree with only threshold splits on all training rows and write it to ``tree_nodes``."""
    tree = fit_tree(Fleet(spark, data).history(), find_categories=False)
    nodes_df = tree.to_table(spark).drop("categories")
    return write_table(nodes_df, f"{output_folder(spark, out)}/tree_nodes")


def tree_holdout_predictions(
    spark: SparkSession, data: Data, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on the freshly labelled matrix and score its train and test rows for error analysis."""
    split_col = side(*AIRCRAFT_DAY, *KPIS, seed=seed)
    df = _materialize_matrix(Fleet(spark, data)).withColumn("side", split_col)
    return fit_tree(df.filter(is_in_split("train"))).score(df)


def class_weighted_tree(
    spark: SparkSession, data: Data, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train with balanced class weights to improve recall on maintenance days."""
    df = _materialize_history(spark, data).withColumn(
        "side", side("line_id", seed=seed)
    )
    scored_df = fit_tree(df.filter(is_in_split("train")), balanced=True).score(df)
    return scored_df.select(
        "line_id", LABEL, "side", "leaf_no", "probability", "prediction"
    )


def tree_feature_ablation(
    spark: SparkSession, data: Data, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure each feature's importance by retraining the tree without it."""
    df = _materialize_history(spark, data).withColumn(
        "side", side("line_id", seed=seed)
    )
    return validation.feature_ablation(df)


def tune_tree_depth(
    spark: SparkSession, data: Data, out: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select the max depth by three-fold cross-validation, then fit and save a tree with it.

    The tree is saved to ``tuned_models``, so it does not replace the serving model.
    """
    fold_col = assign_fold("line_id", folds=validation.FOLDS, seed=seed)
    df = _materialize_history(spark, data).withColumn("fold_no", fold_col)
    best_depth, report_df = validation.search_max_depth(df)
    tree = fit_tree(df, max_depth=best_depth)
    if tree.nodes:
        ModelStore(f"{output_folder(spark, out)}/{TUNED_MODELS}").save(spark, tree)
    return report_df


def walk_forward_backtest(spark: SparkSession, data: Data) -> DataFrame:
    """Retrain at the start of each month on earlier data only, and test on that month."""
    fleet = Fleet(spark, data)
    return validation.validate_walk_forward(
        filter_complete_rows(fleet.matrix()), fleet.horizon_days
    )


def unseen_aircraft_validation(
    spark: SparkSession, data: Data, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return out-of-fold predictions, scoring each aircraft with a tree fitted only on others."""
    df = materialize(
        validation.with_aircraft_fold(_materialize_matrix(Fleet(spark, data)), seed)
    )
    return validation.out_of_fold_predictions(df)


def compare_tree_ensembles(
    spark: SparkSession, data: Data, out: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score all rows with a decision tree, a random forest and boosted trees to compare them.

    Writes the scores to ``ensemble_scores`` and each model's test metrics to ``ensemble_metrics``.
    """
    out = output_folder(spark, out)
    df = _materialize_history(spark, data).withColumn(
        "side", side("line_id", seed=seed)
    )
    probability_cols = [
        f"{model}_probability" for model in alternatives.COMPARED_MODELS
    ]
    scored_df = alternatives.with_ensemble_probabilities(df, seed)
    saved_scores_df = write_table(
        scored_df.select("line_id", LABEL, "side", *probability_cols),
        f"{out}/ensemble_scores",
    )
    write_table(
        alternatives.ensemble_metrics(saved_scores_df), f"{out}/ensemble_metrics"
    )
    return saved_scores_df


def logistic_baseline(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Fit a logistic model to convergence, save it as ``logistic_model``, and score all rows."""
    df = _materialize_history(spark, data)
    coefficients = alternatives.fit_logistic(df)
    schema = ", ".join(f"{name} double" for name in coefficients)
    coefficients_df = literal_table(spark, [coefficients], schema)
    write_table(coefficients_df, f"{output_folder(spark, out)}/logistic_model")
    probability = alternatives.logistic_probability(coefficients)
    return df.select("line_id", LABEL, probability.alias("probability"))


def retrain_and_promote(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    test_from: date = DEFAULT_CUTOFF.date(),
) -> DataFrame:
    """Train a challenger tree and promote it only if it beats the champion on the latest days.

    The champion is the current tree in ``model_nodes``. A promoted challenger is added to the
    model store; an empty store is first initialized with the champion.
    """
    fleet = Fleet(spark, data)
    store = ModelStore(f"{output_folder(spark, out)}/{MODELS}")
    champion = fleet.current_tree()
    if store.current_id(spark) is None:
        store.save(spark, champion)
    df = _materialize_matrix(fleet)
    winner, report_df = validation.evaluate_challenger(
        df, champion, test_from, fleet.horizon_days
    )
    if winner:
        store.save(spark, winner)
    return report_df


def _materialize_history(spark: SparkSession, data: Data) -> DataFrame:
    return materialize(Fleet(spark, data).history())


def _materialize_matrix(fleet: Fleet) -> DataFrame:
    return materialize(filter_complete_rows(fleet.matrix()))
