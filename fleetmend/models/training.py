"""Decision tree training with MLlib.

A tree learner only uses the bin that a value falls in, so the training rows are pre-aggregated
into cells, one per combination of bins and label, with the row counts as sample weights.
The raw rows are only scanned, never cached or re-read per tree level, and MLlib fits on at
most 2 * 32^4 cells regardless of the input size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetmend.columns import FEATURES, LABEL
from fleetmend.models.binning import CODE_COLUMNS, Binning
from fleetmend.models.store import read_mllib_nodes
from fleetmend.models.tree import Tree
from fleetmend.operators.profiles import MAX_BINS
from fleetmend.sources.scratch import scratch_folder

MAX_DEPTH = 5

# Rejects splits whose gain is only floating-point noise.
_MIN_GAIN = 1e-12
_CELLS_PER_TASK = 250_000
_MAX_CELLS = 2 * MAX_BINS ** len(FEATURES)


@dataclass(frozen=True)
class TrainingSet:
    """Pre-aggregated training data. ``cells`` holds the feature codes, label and ``row_count``."""

    binning: Binning
    cells: DataFrame

    def balanced(self) -> TrainingSet:
        """Return a copy reweighted so that both classes have the same total weight."""
        negatives = max(1, self.binning.negatives)
        positives = max(1, self.binning.positives)
        weighted_count = F.expr(
            f"row_count * if({LABEL} = 1, {negatives}D, {positives}D)"
        )
        return replace(self, cells=self.cells.withColumn("row_count", weighted_count))

    def fit_tree(
        self, features: Sequence[str] = FEATURES, max_depth: int = MAX_DEPTH
    ) -> Tree:
        """Fit a tree by greedily minimizing Gini impurity. Empty input gives an empty tree."""
        if not self.binning.row_count:
            return Tree()
        # The variance of a 0/1 label is half its Gini impurity, so the regressor makes the same
        # splits as the classifier. The classifier would also merge leaves with the same majority
        # class, losing the distinct probabilities used to rank the scores.
        regressor = DecisionTreeRegressor(
            labelCol=LABEL,
            weightCol="row_count",
            maxDepth=max_depth,
            maxBins=MAX_BINS,
            minInfoGain=_MIN_GAIN,
            seed=0,
        )
        spark = self.cells.sparkSession
        path = f"{scratch_folder(spark)}/tree"
        regressor.fit(self.binning.with_vectors(self.cells, features)).save(path)
        return self._branch(read_mllib_nodes(spark, path), 0, features)

    def _branch(
        self, mllib_nodes: Mapping[int, Row], mllib_id: int, features: Sequence[str]
    ) -> Tree:
        """Convert an MLlib subtree to a ``Tree``, decoding its splits to raw feature values."""
        node = mllib_nodes[mllib_id]
        if node.leftChild < 0:
            weight, positives = map(round, node.impurityStats[:2])
            return Tree.leaf(weight - positives, positives)
        feature = features[node.split.featureIndex]
        codes = list(map(int, node.split.leftCategoriesOrThreshold))
        children = node.leftChild, node.rightChild
        left, right = (self._branch(mllib_nodes, child, features) for child in children)
        if feature in self.binning.boundaries:
            return Tree.split(
                feature, left, right, self.binning.boundaries[feature][codes[0]]
            )
        values = self.binning.categories[feature]
        left_categories = [values[code] for code in codes]
        # Put the smaller branch on the left so that unseen categories follow the larger one.
        if left.training_rows > right.training_rows:
            left, right, left_categories = (
                right,
                left,
                [value for value in values if value not in left_categories],
            )
        return Tree.split(feature, left, right, categories=left_categories)


@contextmanager
def training_set(
    rows: DataFrame, find_categories: bool = True
) -> Iterator[TrainingSet]:
    """Yield a cached, reusable training set from labelled rows. Features must be non-null.

    Bins and categories are learned from ``rows`` only, which avoids leakage from held-out data.
    """
    binning = Binning.learn(rows, find_categories)
    num_partitions = 1 + min(binning.row_count, _MAX_CELLS) // _CELLS_PER_TASK
    cells = (
        binning.with_codes(rows.select(LABEL, *FEATURES))
        .groupBy(*CODE_COLUMNS.values(), LABEL)
        .agg(F.count("*").alias("row_count"))
        .repartition(num_partitions, *CODE_COLUMNS.values())
        .sortWithinPartitions(*CODE_COLUMNS.values(), LABEL)
        .persist()
    )
    try:
        yield TrainingSet(binning, cells)
    finally:
        cells.unpersist()


def fit_tree(
    rows: DataFrame,
    max_depth: int = MAX_DEPTH,
    balanced: bool = False,
    find_categories: bool = True,
) -> Tree:
    """Fit one tree on all four features. If ``balanced``, node counts are class-weighted."""
    with training_set(rows, find_categories) as train_set:
        return (train_set.balanced() if balanced else train_set).fit_tree(
            max_depth=max_depth
        )
