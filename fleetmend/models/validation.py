"""Validation experiments that fit several trees and evaluate each on held-out data.

An experiment fits its trees concurrently, then evaluates them all in one scan. The input is read
several times, so materialize it first if it is expensive to compute.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmend.columns import FEATURES, LABEL
from fleetmend.concurrency import run_concurrently
from fleetmend.functions.dates import date_literal, truncate_to_month
from fleetmend.functions.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    ratio_metrics,
    sum_if,
)
from fleetmend.functions.splits import DEFAULT_SEED, is_in_split, uniform_hash
from fleetmend.models.evaluation import compute_metrics
from fleetmend.models.training import MAX_DEPTH, fit_tree, training_set
from fleetmend.models.tree import Tree
from fleetmend.operators.joins import join_lookup
from fleetmend.operators.matrix import label_known_before
from fleetmend.operators.running import with_row_number
from fleetmend.sources.scratch import materialize
from fleetmend.sources.writers import literal_table

FOLDS = 3
CANDIDATE_DEPTHS = (2, 3, 5, 8)


def correct_rows(tree: Tree) -> Column:
    """Return an aggregate expression that counts the tree's correct predictions."""
    return F.count_if(tree.prediction() == F.col(LABEL))


def holdout_report(df: DataFrame, tree: Tree) -> DataFrame:
    """Return one row of test metrics for a tree fitted on the train split. Requires ``side``."""
    predictions = df.filter(is_in_split("test")).withColumn(
        "prediction", tree.prediction()
    )
    return compute_metrics(predictions.fillna(0, ["prediction"])).selectExpr(
        f"tp + fp + fn + tn + {tree.training_rows} AS usable_rows",
        f"bigint({tree.training_rows}) AS train_rows",
        "*",
    )


def feature_ablation(df: DataFrame) -> DataFrame:
    """Compare test accuracy with all features and with each one left out. Requires ``side``."""
    subsets = {
        left_out: [name for name in FEATURES if name != left_out]
        for left_out in ["none", *FEATURES]
    }
    with training_set(df.filter(is_in_split("train"))) as train_set:
        fit_tasks = [
            partial(train_set.fit_tree, features) for features in subsets.values()
        ]
        trees = dict(zip(subsets, run_concurrently(df.sparkSession, fit_tasks)))
    return (
        df.filter(is_in_split("test"))
        .agg(
            F.count("*").alias("test_rows"),
            *(correct_rows(tree).alias(left_out) for left_out, tree in trees.items()),
        )
        .withColumn("with_all", F.col("none"))
        .unpivot(["test_rows", "with_all"], list(trees), "left_out", "correct_rows")
        .selectExpr(
            "left_out",
            f"test_rows + {trees['none'].training_rows} AS usable_rows",
            "test_rows",
            "correct_rows",
            "try_divide(correct_rows, test_rows) AS accuracy",
            "with_all - correct_rows AS rows_lost",
        )
    )


def search_max_depth(
    df: DataFrame, depths: Sequence[int] = CANDIDATE_DEPTHS
) -> tuple[int, DataFrame]:
    """Cross-validate over ``fold_no``; return the best depth and total confusion counts per depth.

    Shallower trees are truncations of the deepest one, so one fit per fold covers all depths.
    """
    trees = _fit_fold_trees(df, max(depths))

    def count_predicted_positives(depth: int) -> Column:
        # Use one aggregate per tree to keep the generated methods small enough for the JIT.
        predictions = {
            fold: tree.up_to_depth(depth).prediction() for fold, tree in trees.items()
        }
        return sum(
            sum_if(F.col("fold_no") == fold, prediction)
            for fold, prediction in predictions.items()
        )

    counts = df.groupBy(LABEL).agg(
        F.array(F.count("*"), *map(count_predicted_positives, depths))
    )
    counts_by_label = defaultdict(lambda: [0] * (1 + len(depths)), counts.collect())
    (negatives, *false_positives), (positives, *true_positives) = (
        counts_by_label[0],
        counts_by_label[1],
    )
    results = [
        {
            "max_depth": depth,
            "tp": tp,
            "fp": fp,
            "fn": positives - tp,
            "tn": negatives - fp,
        }
        for depth, tp, fp in zip(depths, true_positives, false_positives)
    ]
    best_depth = min(results, key=lambda r: (r["fp"] + r["fn"], r["max_depth"]))[
        "max_depth"
    ]
    schema = "max_depth int, tp bigint, fp bigint, fn bigint, tn bigint"
    return best_depth, literal_table(df.sparkSession, results, schema).select(
        "max_depth",
        F.expr("tp + fp + fn + tn AS usable_rows"),
        F.expr("tp + fn AS positives"),
        *CONFUSION_CELLS,
        *ratio_metrics("accuracy"),
        (F.col("max_depth") == best_depth).alias("chosen"),
    )


def with_aircraft_fold(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``fold_no``, assigning aircraft round-robin in seeded hash order to balance the folds."""
    aircraft = df.select("aircraftid").distinct()
    hashed_aircraft = aircraft.withColumn("draw", uniform_hash("aircraftid", seed=seed))
    fold_assignments = with_row_number(
        hashed_aircraft, ["draw", "aircraftid"], "turn"
    ).selectExpr("aircraftid", f"int(pmod(turn, {FOLDS})) + 1 AS fold_no")
    return join_lookup(df, fold_assignments, ["aircraftid"])


def out_of_fold_predictions(df: DataFrame) -> DataFrame:
    """Add the ``prediction`` of a tree fitted on the other folds; null if they are empty."""
    trees = _fit_fold_trees(df).items()
    predictions = (
        F.when(F.col("fold_no") == fold, tree.prediction()) for fold, tree in trees
    )
    return df.withColumn("prediction", F.coalesce(*predictions))


def validate_walk_forward(df: DataFrame, horizon_days: int) -> DataFrame:
    """Compute each month's confusion counts using a tree fitted on labels known at its start.

    The input is materialized and partitioned by month, so training reads only earlier partitions
    and evaluation reads only the test month.
    """
    month_start = F.col("month_start")
    partitioned_df = materialize(
        df.withColumn("month_start", truncate_to_month("timeid")), ["month_start"]
    )

    def evaluate_month(month: date) -> dict | None:
        start = date_literal(month)
        train_filter = (month_start < start) & label_known_before(month, horizon_days)
        tree = fit_tree(partitioned_df.filter(train_filter))
        if not tree.nodes:
            return None
        predictions = partitioned_df.filter(month_start == start).withColumn(
            "prediction", tree.prediction()
        )
        counts = predictions.agg(*confusion_counts()).first().asDict()
        return {"month_start": month, "train_rows": tree.training_rows, **counts}

    months = sorted(
        month for (month,) in partitioned_df.select(month_start).distinct().collect()
    )
    results = run_concurrently(
        df.sparkSession, [partial(evaluate_month, month) for month in months[1:]]
    )
    schema = "month_start date, train_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint"
    return literal_table(df.sparkSession, list(filter(None, results)), schema).select(
        "month_start",
        "train_rows",
        F.expr("tp + fp + fn + tn AS test_rows"),
        F.expr("tp + fn AS positives"),
        *CONFUSION_CELLS,
        *ratio_metrics("accuracy"),
    )


def evaluate_challenger(
    df: DataFrame, champion: Tree, test_from: date, horizon_days: int
) -> tuple[Tree | None, DataFrame]:
    """Fit a challenger on earlier days and compare it with ``champion`` from ``test_from`` on.

    Returns the challenger if it is more accurate (otherwise None) and a one-row comparison report.
    """
    challenger = fit_tree(df.filter(label_known_before(test_from, horizon_days)))
    test_rows, champion_correct, challenger_correct = (
        df.filter(F.col("timeid") >= date_literal(test_from))
        .agg(F.count("*"), correct_rows(champion), correct_rows(challenger))
        .first()
    )
    report = {
        "train_rows": challenger.training_rows,
        "test_rows": test_rows,
        "current_model_id": champion.model_id,
        "current_correct": champion_correct,
        "challenger_correct": challenger_correct if challenger.nodes else None,
        "promoted": challenger_correct > champion_correct,
    }
    schema = (
        "train_rows bigint, test_rows bigint, current_model_id bigint, current_correct bigint, "
        "challenger_correct bigint, promoted boolean"
    )
    promoted_tree = challenger if report["promoted"] else None
    return promoted_tree, literal_table(df.sparkSession, [report], schema)


def _fit_fold_trees(df: DataFrame, max_depth: int = MAX_DEPTH) -> dict[int, Tree]:
    """Fit one tree per fold, training on all the other folds."""
    folds = range(1, FOLDS + 1)
    fit_tasks = [
        partial(fit_tree, df.filter(F.col("fold_no") != fold), max_depth)
        for fold in folds
    ]
    return dict(zip(folds, run_concurrently(df.sparkSession, fit_tasks)))
