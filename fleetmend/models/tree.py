"""A decision tree stored as a node table and evaluated as one nested SQL expression.

Scoring needs no joins, feature vectors or Python UDFs, and works in both batch and streaming.
Nodes use raw feature values, and label 1 always means maintenance, so a saved tree cannot get
out of sync with the encoding it was trained with.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmend.columns import FEATURES
from fleetmend.sources.writers import literal_table

ROOT = 1
NODE_SCHEMA = (
    "node_no int, feature string, threshold double, negatives bigint, positives bigint, "
    "categories array<double>"
)

_STEP_SCHEMA = (
    "step_no int, node_no int, feature string, threshold double, went_left boolean, "
    "probability_before double, probability_after double"
)


@dataclass(frozen=True)
class Node:
    """Node ``n`` routes a row to ``2n`` if the split condition holds, otherwise to ``2n + 1``.

    The condition is ``feature <= threshold`` or, for a categorical feature, membership in
    ``categories``. A node without a condition is a leaf. ``negatives`` and ``positives`` count
    the training rows that reached the node.
    """

    node_no: int
    negatives: int
    positives: int
    feature: str | None = None
    threshold: float | None = None
    categories: list[float] | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None or (self.threshold is None and not self.categories)

    @property
    def children(self) -> tuple[int, ...]:
        return () if self.is_leaf else (2 * self.node_no, 2 * self.node_no + 1)

    @property
    def depth(self) -> int:
        return self.node_no.bit_length() - 1

    @property
    def probability(self) -> float:
        return self.positives / (self.positives + self.negatives)

    @property
    def prediction(self) -> int:
        return int(self.positives > self.negatives)

    @property
    def test(self) -> str:
        """The split condition as a SQL predicate."""
        if self.categories:
            return f"{self.feature} IN ({', '.join(map(sql_double, self.categories))})"
        return f"{self.feature} <= {sql_double(self.threshold)}"


@dataclass(frozen=True)
class Tree:
    """A decision tree of the nodes reachable from the root. An empty tree always predicts null.

    Input rows must have all the features that the tree splits on.
    """

    nodes: Mapping[int, Node] = field(default_factory=dict)
    model_id: int | None = None

    @classmethod
    def of(cls, nodes: Iterable[Node], model_id: int | None = None) -> Tree:
        """Build a tree from ``nodes``, validating its structure and dropping unreachable nodes."""
        nodes_by_no = {node.node_no: node for node in nodes}
        reachable = {}
        queue = [ROOT] if nodes_by_no else []
        while queue:
            node_no = queue.pop(0)
            if node_no not in nodes_by_no:
                raise ValueError(f"model {model_id} lacks node {node_no}")
            node = reachable[node_no] = nodes_by_no[node_no]
            if not node.is_leaf and node.feature not in FEATURES:
                raise ValueError(
                    f"model {model_id} tests the unknown feature {node.feature!r}"
                )
            queue.extend(node.children)
        return cls(reachable, model_id)

    @classmethod
    def leaf(cls, negatives: int, positives: int) -> Tree:
        """Build a tree with a single leaf."""
        return cls({ROOT: Node(ROOT, negatives, positives)})

    @classmethod
    def split(
        cls,
        feature: str,
        left: Tree,
        right: Tree,
        threshold: float | None = None,
        categories: list[float] | None = None,
    ) -> Tree:
        """Build a tree that routes rows matching the split to ``left`` and others to ``right``."""
        negatives = left.nodes[ROOT].negatives + right.nodes[ROOT].negatives
        positives = left.nodes[ROOT].positives + right.nodes[ROOT].positives
        descendants = (
            replace(node, node_no=node.node_no + branch_no * 2**node.depth)
            for branch_no, branch in enumerate((left, right), start=1)
            for node in branch.nodes.values()
        )
        return cls.of(
            [
                Node(ROOT, negatives, positives, feature, threshold, categories),
                *descendants,
            ]
        )

    @property
    def training_rows(self) -> int:
        """The number of rows the tree was fitted on."""
        root = self.nodes.get(ROOT)
        return root.negatives + root.positives if root else 0

    def cut_at(self, predicate: Callable[[Node], bool]) -> Tree:
        """Return a copy with the nodes matching ``predicate`` collapsed into leaves."""
        nodes = (
            (
                replace(node, feature=None, threshold=None, categories=None)
                if predicate(node)
                else node
            )
            for node in self.nodes.values()
        )
        return Tree.of(nodes, self.model_id)

    def up_to_depth(self, depth: int) -> Tree:
        """Return the tree truncated at ``depth``, equivalent to training with that depth limit."""
        return self.cut_at(lambda node: node.depth >= depth)

    def leaf_no(self) -> Column:
        """Return the node number of the leaf that each row reaches."""
        return self._at_leaf(lambda leaf: str(leaf.node_no), "int")

    def probability(self) -> Column:
        """Return the predicted probability: the training positive rate of each row's leaf."""
        return self._at_leaf(lambda leaf: sql_double(leaf.probability), "double")

    def prediction(self) -> Column:
        """Return the majority training label of each row's leaf, or 0 on a tie."""
        return self._at_leaf(lambda leaf: str(leaf.prediction), "int")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``leaf_no``, ``probability`` and ``prediction``."""
        return df.withColumns(
            {
                "leaf_no": self.leaf_no(),
                "probability": self.probability(),
                "prediction": self.prediction(),
            }
        )

    def steps(self) -> Column:
        """Return each row's decision path from root to leaf as an array of structs."""
        paths = {
            node_no: self._way_to(node)
            for node_no, node in self.nodes.items()
            if node.is_leaf
        }
        schema = f"map<string, array<struct<{_STEP_SCHEMA}>>>"
        paths_by_leaf = F.from_json(F.lit(json.dumps(paths)), schema)
        return paths_by_leaf[self._at_leaf(lambda leaf: f"'{leaf.node_no}'", "string")]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the tree to a DataFrame with one row per node."""
        return literal_table(
            spark, [asdict(node) for node in self.nodes.values()], NODE_SCHEMA
        )

    def _at_leaf(self, leaf_to_sql: Callable[[Node], str], sql_type: str) -> Column:
        def subtree_to_sql(node_no: int) -> str:
            node = self.nodes[node_no]
            if node.is_leaf:
                return leaf_to_sql(node)
            left, right = map(subtree_to_sql, node.children)
            return left if left == right else f"if({node.test}, {left}, {right})"

        return F.expr(f"{sql_type}({subtree_to_sql(ROOT) if self.nodes else 'NULL'})")

    def _way_to(self, node: Node) -> list[dict]:
        if node.node_no == ROOT:
            return []
        parent = self.nodes[node.node_no // 2]
        step = {
            "step_no": node.depth,
            "node_no": parent.node_no,
            "feature": parent.feature,
            "threshold": parent.threshold,
            "went_left": node.node_no == parent.children[0],
            "probability_before": parent.probability,
            "probability_after": node.probability,
        }
        return [*self._way_to(parent), step]


def sql_double(value: float) -> str:
    """Format any double, including infinities, as an exact SQL constant."""
    return f"double('{float(value)!r}')"
