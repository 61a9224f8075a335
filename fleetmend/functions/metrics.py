"""Confusion matrix counts and derived metrics for binary classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmend.columns import LABEL

# Maps each confusion matrix cell to its (prediction, label) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}

RATIOS = {
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "recall_positive": "try_divide(tp, tp + fn)",
    "recall_negative": "try_divide(tn, tn + fp)",
    "precision_positive": "try_divide(tp, tp + fp)",
    "precision_negative": "try_divide(tn, tn + fn)",
    "test_error": "1 - try_divide(tp + tn, tp + fp + fn + tn)",
}


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))


def confusion_counts(weight_col: str | None = None) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates comparing ``prediction`` to the label.

    ``weight_col`` names an optional column holding the number of rows each input row represents.
    """
    counts = []
    for name, (prediction, label) in CONFUSION_CELLS.items():
        in_cell = F.expr(f"prediction = {prediction} AND {LABEL} = {label}")
        counts.append(
            (sum_if(in_cell, weight_col) if weight_col else F.count_if(in_cell)).alias(
                name
            )
        )
    return counts


def ratio_metrics(*names: str) -> list[Column]:
    """Compute the named metrics (all by default) from the confusion counts.

    A metric is null when its denominator is zero.
    """
    return [F.expr(RATIOS[name]).alias(name) for name in names or RATIOS]
