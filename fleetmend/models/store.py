"""Model persistence: load trees from a node table and save new versions atomically."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetmend.columns import FEATURES
from fleetmend.models.tree import NODE_SCHEMA, ROOT, Node, Tree
from fleetmend.sources.folders import Folder
from fleetmend.sources.readers import MissingInputError, select_required
from fleetmend.sources.schemas import SCHEMAS
from fleetmend.sources.writers import overwrite_writer

# Trees are compiled to SQL expressions, so their size is checked before they are loaded.
MAX_NODES_PER_TREE = 2**11 - 1
MAX_TOTAL_NODES = 100_000

_MLLIB_NODE_SCHEMA = (
    "id int, leftChild int, rightChild int, impurityStats array<double>, "
    "split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>"
)


def current_tree(nodes: DataFrame) -> Tree:
    """Load the tree with the highest ``model_id``, which defaults to 1 if the column is missing."""
    sorted_nodes = _select_node_columns(nodes).orderBy(F.desc("model_id"), "node_no")
    rows = sorted_nodes.limit(MAX_NODES_PER_TREE + 1).collect()
    return _build_trees(
        [row for row in rows if row.model_id == rows[0].model_id], MAX_NODES_PER_TREE
    )[0]


def saved_trees(nodes: DataFrame) -> list[Tree]:
    """Load all saved trees in ascending ``model_id`` order."""
    return _build_trees(
        _select_node_columns(nodes).limit(MAX_TOTAL_NODES + 1).collect(),
        MAX_TOTAL_NODES,
    )


@dataclass(frozen=True)
class ModelStore:
    """A directory of versioned trees that serves the latest. Usable as a ``model_nodes`` source.

    Saves are atomic, so jobs can load the current tree at any time, and an interrupted save
    leaves the previous version serving.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the nodes of all saved trees."""
        return self._nodes(spark, self._model_ids(spark))

    def current_id(self, spark: SparkSession) -> int | None:
        """Return the serving tree's ``model_id``, or None if the store is empty."""
        return max(self._model_ids(spark), default=None)

    def current(self, spark: SparkSession) -> Tree:
        """Load the serving tree."""
        return current_tree(self._nodes(spark, self._model_ids(spark)[-1:]))

    def save(self, spark: SparkSession, tree: Tree) -> Tree:
        """Save the tree as the serving model and return it with its assigned ``model_id``.

        IDs are assigned sequentially; a tree keeps its existing ID only if the store is empty.
        """
        if not tree.nodes:
            raise MissingInputError(
                "there were no usable training rows, so no model was fitted"
            )
        latest_id = self.current_id(spark)
        preserve_id = latest_id is None and tree.model_id is not None
        model_id = tree.model_id if preserve_id else (latest_id or 0) + 1
        overwrite_writer(tree.to_table(spark)).parquet(self._folder_of(model_id))
        return replace(tree, model_id=model_id)

    def _model_ids(self, spark: SparkSession) -> list[int]:
        partitions = Folder(spark, self.path).finished_writes("model_id=*")
        return sorted(int(name.removeprefix("model_id=")) for name in partitions)

    def _nodes(self, spark: SparkSession, model_ids: Sequence[int]) -> DataFrame:
        if not model_ids:
            raise MissingInputError(
                f"there is no saved model in {self.path}; train one first"
            )
        reader = spark.read.schema(f"{NODE_SCHEMA}, model_id bigint").option(
            "basePath", self.path
        )
        return reader.parquet(*map(self._folder_of, model_ids))

    def _folder_of(self, model_id: int) -> str:
        return f"{self.path}/model_id={model_id}"


@dataclass(frozen=True)
class MllibTree:
    """A ``model_nodes`` source backed by a saved MLlib ``DecisionTreeClassificationModel``.

    The model must have been fitted on the four ``FEATURES`` in order, with class 1 meaning
    maintenance. MLlib stores only category codes, so ``categories`` lists each feature's values
    in code order. If it is omitted, the codes are used as the values.
    """

    path: str
    categories: Mapping[str, Sequence[float]] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the MLlib model as a node table."""
        tree = Tree.of(self._nodes_below(read_mllib_nodes(spark, self.path), 0, ROOT))
        return tree.to_table(spark)

    def _nodes_below(
        self, mllib_nodes: Mapping[int, Row], mllib_id: int, node_no: int
    ) -> Iterator[Node]:
        row = mllib_nodes[mllib_id]
        node = Node(
            node_no, round(row.impurityStats[0]), round(sum(row.impurityStats[1:]))
        )
        if row.leftChild < 0:
            yield node
            return
        feature = FEATURES[row.split.featureIndex]
        split_values = row.split.leftCategoriesOrThreshold
        if row.split.numCategories < 0:
            yield replace(node, feature=feature, threshold=split_values[0])
        else:
            values = self.categories.get(feature, range(row.split.numCategories))
            yield replace(
                node,
                feature=feature,
                categories=[values[int(code)] for code in split_values],
            )
        yield from self._nodes_below(mllib_nodes, row.leftChild, 2 * node_no)
        yield from self._nodes_below(mllib_nodes, row.rightChild, 2 * node_no + 1)


def read_mllib_nodes(spark: SparkSession, path: str) -> dict[int, Row]:
    """Read the nodes of a saved MLlib decision tree, keyed by node ID. The root has ID 0."""
    nodes = spark.read.schema(_MLLIB_NODE_SCHEMA).parquet(f"{path}/data")
    rows = nodes.limit(MAX_NODES_PER_TREE + 1).collect()
    _check_size(rows, MAX_NODES_PER_TREE)
    return {row.id: row for row in rows}


def _select_node_columns(nodes: DataFrame) -> DataFrame:
    if "model_id" not in nodes.columns:
        nodes = nodes.withColumn("model_id", F.lit(1))
    optional_cols = ["categories"] if "categories" in nodes.columns else []
    return select_required(
        nodes, "model_nodes", [*SCHEMAS["model_nodes"], *optional_cols]
    )


def _check_size(rows: list[Row], max_nodes: int) -> None:
    if not rows:
        raise MissingInputError("there is no saved model: model_nodes is empty")
    if len(rows) > max_nodes:
        raise ValueError(f"cannot load more than {max_nodes} tree nodes at once")


def _build_trees(rows: list[Row], max_nodes: int) -> list[Tree]:
    _check_size(rows, max_nodes)
    nodes_by_model = defaultdict(list)
    for row in rows:
        node = row.asDict()
        nodes_by_model[node.pop("model_id")].append(Node(**node))
    return [
        Tree.of(nodes_by_model[model_id], model_id)
        for model_id in sorted(nodes_by_model)
    ]
