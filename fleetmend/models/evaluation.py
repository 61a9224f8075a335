"""Evaluate trees and threshold rules on labelled data. All trees are evaluated in one scan."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmend.columns import LABEL
from fleetmend.functions.metrics import confusion_counts, ratio_metrics, sum_if
from fleetmend.models.tree import Tree
from fleetmend.operators.history import unpivot_features
from fleetmend.operators.running import running
from fleetmend.sources.writers import literal_table

_AGREEMENT_CONDITIONS = {
    "both_right": "is_right[a] AND is_right[b]",
    "only_a_right": "is_right[a] AND NOT is_right[b]",
    "only_b_right": "NOT is_right[a] AND is_right[b]",
    "both_wrong": "NOT is_right[a] AND NOT is_right[b]",
}


def compute_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute confusion counts and ratio metrics for ``prediction``, overall or per group."""
    return (
        predictions.groupBy(*group_cols)
        .agg(*confusion_counts())
        .select("*", *ratio_metrics())
    )


def compute_metrics_by_model(
    df: DataFrame, trees: Sequence[Tree], *group_cols: str
) -> DataFrame:
    """Compute confusion counts and ratio metrics for each tree, overall or per group."""
    outcomes = _count_outcomes(df, trees, Tree.prediction, "prediction", group_cols)
    if not group_cols:
        # Keep every model in the report even when the input is empty.
        id_rows = [{"model_id": tree.model_id} for tree in trees]
        models = literal_table(df.sparkSession, id_rows, "model_id bigint")
        outcomes = outcomes.unionByName(models, allowMissingColumns=True)
    counts = outcomes.groupBy("model_id", *group_cols).agg(
        *confusion_counts("row_count")
    )
    return counts.select("*", *ratio_metrics())


def compute_roc_curves(df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Compute each tree's AUC and its confusion counts at every predicted probability.

    Each window partition holds at most one row per leaf.
    """
    cutoff_counts = (
        _count_outcomes(df, trees, Tree.probability, "cutoff")
        .groupBy("model_id", "cutoff")
        .agg(
            sum_if(F.col(LABEL) == 1, "row_count").alias("positives"),
            sum_if(F.col(LABEL) == 0, "row_count").alias("negatives"),
        )
    )
    model_window = Window.partitionBy("model_id")
    cutoff_window = model_window.orderBy(F.desc("cutoff"))
    curves = cutoff_counts.withColumns(
        {
            "cutoff_no": F.row_number().over(cutoff_window),
            "tp": F.sum("positives").over(cutoff_window),
            "fp": F.sum("negatives").over(cutoff_window),
            "fn": F.sum("positives").over(model_window)
            - F.sum("positives").over(cutoff_window),
            "tn": F.sum("negatives").over(model_window)
            - F.sum("negatives").over(cutoff_window),
        }
    )
    # Mann-Whitney U: negatives rank below positives at higher cutoffs, and ties count as half.
    u_statistic = F.sum(F.expr("negatives * (tp - positives / 2)")).over(model_window)
    return curves.select(
        *("model_id", "cutoff_no", "cutoff", "tp", "fp", "fn", "tn"),
        *ratio_metrics("recall_positive", "precision_positive"),
        F.expr("try_divide(fp, fp + tn)").alias("false_alarm_rate"),
        F.try_divide(u_statistic, F.expr("double(tp + fn) * (fp + tn)")).alias("auc"),
    )


def compute_pairwise_agreement(df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """For each pair of trees, count the rows that both, one or neither predicts correctly.

    Rows are pre-aggregated by which trees are correct, so only the counts are exploded per pair.
    """
    is_correct = F.array(*(tree.prediction() == F.col(LABEL) for tree in trees))
    model_ids = F.lit([tree.model_id for tree in trees]).cast("array<bigint>")
    counts = (
        sum_if(F.expr(condition), "count").alias(name)
        for name, condition in _AGREEMENT_CONDITIONS.items()
    )
    disagreements = sum_if(F.expr("is_right[a] != is_right[b]"), "count")
    # Keep every pair in the report even when the input is empty.
    placeholder_df = literal_table(df.sparkSession, [{"count": 0}], "count bigint")
    return (
        df.groupBy(is_correct.alias("is_right"))
        .count()
        .unionByName(placeholder_df, allowMissingColumns=True)
        .select("*", F.posexplode(model_ids).alias("a", "model_a"))
        .select("*", F.posexplode(model_ids).alias("b", "model_b"))
        .filter("model_a < model_b")
        .groupBy("model_a", "model_b")
        .agg(*counts, F.try_divide(disagreements, F.sum("count")).alias("disagreement"))
    )


def compute_calibration(df: DataFrame, tree: Tree) -> DataFrame:
    """Compare each leaf's predicted probability with its observed positive rate."""
    return (
        tree.score(df)
        .groupBy("leaf_no", "probability")
        .agg(
            F.count("*").alias("matrix_rows"),
            F.count_distinct("aircraftid").alias("aircraft"),
            F.sum(LABEL).alias("observed_positives"),
        )
        .withColumn("observed_share", F.expr("observed_positives / matrix_rows"))
    )


def find_best_thresholds(df: DataFrame) -> DataFrame:
    """Search all values of each feature for the most accurate ``value > threshold`` rule."""
    value_counts = (
        unpivot_features(df, LABEL)
        .groupBy("feature", "value")
        .agg(
            F.sum(LABEL).alias("positives"), F.sum(1 - F.col(LABEL)).alias("negatives")
        )
    )
    candidates = running(
        value_counts,
        ["feature"],
        ["value"],
        {"fn": (F.sum, "positives"), "tn": (F.sum, "negatives")},
    )
    # A rule makes fn + (total negatives - tn) errors, so minimizing fn - tn minimizes errors.
    best = F.min(F.expr("struct(fn - tn AS excess, value, fn, tn)"))
    return (
        candidates.groupBy("feature")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            best.alias("best"),
        )
        .selectExpr(
            "feature",
            "best.value AS threshold",
            "positives - best.fn AS tp",
            "negatives - best.tn AS fp",
            "best.fn",
            "best.tn",
        )
        .select("*", *ratio_metrics("accuracy"))
    )


def prune(df: DataFrame, tree: Tree) -> tuple[Tree, DataFrame]:
    """Apply reduced-error pruning: remove splits bottom-up unless they reduce errors on ``df``.

    Returns the pruned tree and a report of each remaining node's row count and errors as a leaf.
    Spark only counts rows per leaf and label; the pruning runs on the driver.
    """
    label_counts = _count_by_node_and_label(df, tree)
    errors_as_leaf = {
        node_no: label_counts[node_no, 1 - node.prediction]
        for node_no, node in tree.nodes.items()
    }
    leaves: set[int] = set()
    for node_no in sorted(tree.nodes, reverse=True):
        children = tree.nodes[node_no].children
        no_improvement = errors_as_leaf[node_no] <= sum(
            errors_as_leaf[child] for child in children
        )
        if not children or (leaves.issuperset(children) and no_improvement):
            leaves.add(node_no)
    pruned = tree.cut_at(lambda node: node.node_no in leaves)
    report = [
        {
            "node_no": node_no,
            "is_leaf": node.is_leaf,
            "prediction": node.prediction,
            "row_count": label_counts[node_no, 0] + label_counts[node_no, 1],
            "own_errors": errors_as_leaf[node_no],
        }
        for node_no, node in pruned.nodes.items()
    ]
    schema = "node_no int, is_leaf boolean, prediction int, row_count bigint, own_errors bigint"
    return pruned, literal_table(df.sparkSession, report, schema)


def _count_by_node_and_label(
    df: DataFrame, tree: Tree
) -> Mapping[tuple[int, int], int]:
    label_counts: Counter = Counter()
    leaf_counts = df.groupBy(tree.leaf_no().alias("leaf_no"), LABEL).count()
    for leaf_no, label, count in leaf_counts.collect():
        for levels_up in range(leaf_no.bit_length()):
            label_counts[leaf_no >> levels_up, label] += count
    return label_counts


def _count_outcomes(
    df: DataFrame,
    trees: Sequence[Tree],
    outcome_fn: Callable[[Tree], Column],
    outcome_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count`` by model, outcome, label and ``group_cols``. Keys may repeat.

    Rows are pre-aggregated by the combined outcomes of all trees before unpivoting by model.
    """
    model_ids = [str(tree.model_id) for tree in trees]
    return (
        df.select(
            *group_cols,
            LABEL,
            *(outcome_fn(tree).alias(id_) for tree, id_ in zip(trees, model_ids)),
        )
        .groupBy(*group_cols, LABEL, *model_ids)
        .agg(F.count("*").alias("row_count"))
        .unpivot([*group_cols, LABEL, "row_count"], model_ids, "model_id", outcome_col)
        .withColumn("model_id", F.col("model_id").cast("bigint"))
    )
