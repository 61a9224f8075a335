"""Jobs that evaluate saved models against labelled rows."""

from pyspark.sql import DataFrame, SparkSession

from fleetmend.columns import LABEL
from fleetmend.functions.dates import truncate_to_week
from fleetmend.inputs import Data
from fleetmend.models import evaluation
from fleetmend.models.store import ModelStore
from fleetmend.operators.matrix import filter_complete_rows
from fleetmend.plans.fleet import Fleet


def score_history_matrix(spark: SparkSession, data: Data) -> DataFrame:
    """Score every valid row of the exported matrix with the current model."""
    fleet = Fleet(spark, data)
    scored_df = fleet.current_tree().score(fleet.history())
    return scored_df.select("line_id", LABEL, "leaf_no", "probability", "prediction")


def saved_model_metrics(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each saved model's confusion matrix, accuracy, recalls, precisions and test error."""
    fleet = Fleet(spark, data)
    return evaluation.compute_metrics_by_model(fleet.history(), fleet.saved_trees())


def saved_model_disagreement(spark: SparkSession, data: Data) -> DataFrame:
    """Compare saved models pairwise to measure the impact of replacing one with another."""
    fleet = Fleet(spark, data)
    return evaluation.compute_pairwise_agreement(fleet.history(), fleet.saved_trees())


def alarm_threshold_curve(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each model's ROC curve: detected faults versus false alarms at every threshold."""
    fleet = Fleet(spark, data)
    return evaluation.compute_roc_curves(fleet.history(), fleet.saved_trees())


def best_single_thresholds(spark: SparkSession, data: Data) -> DataFrame:
    """Find each feature's best "alarm above a threshold" rule, as a baseline for models."""
    return evaluation.find_best_thresholds(Fleet(spark, data).history())


def prune_saved_tree(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Prune splits from the current model that do not improve results on held-out rows.

    With ``out``, the pruned tree is saved to the model store ``pruned_models``.
    """
    fleet = Fleet(spark, data)
    pruned_tree, nodes = evaluation.prune(fleet.history(), fleet.current_tree())
    if out:
        ModelStore(f"{out}/pruned_models").save(spark, pruned_tree)
    return nodes


def weekly_model_metrics(spark: SparkSession, data: Data) -> DataFrame:
    """Compute weekly metrics for each saved model against actual interruptions."""
    fleet = Fleet(spark, data)
    labelled_df = filter_complete_rows(fleet.matrix()).withColumn(
        "week_start", truncate_to_week("timeid")
    )
    metrics = evaluation.compute_metrics_by_model(
        labelled_df, fleet.saved_trees(), "week_start"
    )
    return metrics.drop("recall_negative", "precision_negative", "test_error")


def aircraft_model_metrics(spark: SparkSession, data: Data) -> DataFrame:
    """Evaluate the current model per aircraft, including those with no interruptions."""
    fleet = Fleet(spark, data)
    scored_df = fleet.current_tree().score(
        filter_complete_rows(fleet.whole_fleet_matrix())
    )
    return evaluation.compute_metrics(scored_df, "aircraftid", "ever_interrupted")


def leaf_calibration(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each leaf's predicted probability with the fleet's observed positive rate."""
    fleet = Fleet(spark, data)
    return evaluation.compute_calibration(
        filter_complete_rows(fleet.matrix()), fleet.current_tree()
    )
