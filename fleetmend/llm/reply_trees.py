"""Selects conversations from reply trees using only the DataFrame API."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmend.sources.scratch import materialize

_MAX_LARGE_TREES = 1000


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role``, ``text`` rows to messages for ``select_best_paths``.

    Each row's parent is the previous row. Null turns sort last, ties are broken by role and text,
    and duplicate rows are kept.
    """
    sort_cols = [F.col(name).asc_nulls_last() for name in ("turn", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols))
    return turns.select(
        "conv_id", row_number.alias("message_id"), "role", "text"
    ).withColumns(
        {"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0.0)}
    )


def select_best_paths(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """Return the messages on the top root-to-leaf paths per ``conv_id`` (all paths if ``None``).

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths are ranked by descending mean score (nulls count as 0), then
    descending length, then leaf id. Returns ``conv_id``, ``branch`` (the 1-based rank),
    ``path_score``, ``position`` (0 at the root), ``message_id``, ``role`` and ``text``.

    A message whose parent is null or missing is a root. Messages in or below a cycle have no root
    and are excluded. Rows with the same ids are deduplicated, keeping the highest score. Null ids
    are otherwise treated as ordinary values.
    """
    return with_messages(rank_paths(messages, paths_per_tree), messages)


def rank_paths(edges: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """Compute ``select_best_paths`` rows from ids and scores only, without ``role`` or ``text``."""
    parent_key = F.when(F.col("parent_id").isNotNull(), _node_key("parent_id"))
    nodes = (
        edges.groupBy("conv_id", "message_id")
        .agg(F.max(F.struct(_score_or_zero(), "parent_id")).alias("one"))
        .select("conv_id", "message_id", "one.*")
        .select(
            _node_key("message_id").alias("node"), parent_key.alias("above"), "score"
        )
    )
    levels = _build_jump_tables(
        nodes.select("node", "above", F.lit(1).alias("length"), "score")
    )
    leaves = (
        levels[-1]
        .filter("above IS NULL")
        .join(
            levels[0].select(F.col("above").alias("node")).distinct(),
            "node",
            "left_anti",
        )
    )
    rank_order = F.desc("path_score"), F.desc("length"), "node"
    tree_window = Window.partitionBy("conv_id")
    paths = (
        leaves.selectExpr("*", "node.conv_id", "score / length AS path_score")
        .withColumn("branch", F.row_number().over(tree_window.orderBy(*rank_order)))
        .select(
            "conv_id",
            "branch",
            "path_score",
            (F.col("length") - 1).alias("position"),
            "node",
        )
    )
    if paths_per_tree is not None:
        paths = paths.filter(F.col("branch") <= paths_per_tree)
    for jump_table in reversed(levels[:-1]):
        paths = _with_ancestors(paths, jump_table)
    return materialize(
        paths.withColumn("message_id", F.col("node.message_id")).drop("node")
    )


def with_messages(
    paths: DataFrame, messages: DataFrame, skew_threshold: int = 10_000
) -> DataFrame:
    """Add ``role`` and ``text`` to each row returned by ``rank_paths``.

    Texts are shuffled once, by ``conv_id``, so each path can be formatted within its partition.
    Trees with more than ``skew_threshold`` messages would overload a task, so the 1,000 largest
    are first pruned to the messages on a selected path, using a semi join keyed by message.
    """
    message = F.struct(_score_or_zero(), "parent_id", "role", "text").alias("message")
    pruned = _prune_large_trees(
        messages.select("conv_id", "message_id", message), paths, skew_threshold
    )
    best_message = F.max("message").over(Window.partitionBy("conv_id", "message_id"))
    return (
        paths.repartition("conv_id")
        .unionByName(pruned.repartition("conv_id"), allowMissingColumns=True)
        .withColumn("message", best_message)
        .filter("branch IS NOT NULL")
        .select(*paths.columns, "message.role", "message.text")
    )


def _prune_large_trees(
    messages: DataFrame, paths: DataFrame, skew_threshold: int
) -> DataFrame:
    tree_key = F.xxhash64("conv_id")
    sizes = (
        messages.groupBy(tree_key.alias("tree"))
        .count()
        .filter(F.col("count") > skew_threshold)
    )
    hot_keys = [
        row.tree for row in sizes.orderBy(F.desc("count")).take(_MAX_LARGE_TREES)
    ]
    if not hot_keys:
        return messages
    path_nodes = (
        paths.filter(tree_key.isin(hot_keys))
        .select(_node_key("message_id").alias("step"))
        .distinct()
    )
    on_path = _node_key("message_id") == F.col("step")
    pruned = messages.filter(tree_key.isin(hot_keys)).join(
        path_nodes, on_path, "left_semi"
    )
    return messages.filter(~tree_key.isin(hot_keys)).union(pruned)


def _score_or_zero() -> Column:
    return F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")


def _node_key(id_column: str) -> Column:
    return F.struct("conv_id", F.col(id_column).alias("message_id"))


def _build_jump_tables(base_level: DataFrame) -> list[DataFrame]:
    """Build jump tables by pointer doubling, self-joining until every message reaches its root.

    At level k, a row covers the 2^k messages from ``node`` upwards, with their ``length`` and total
    ``score``. ``above`` is the next ancestor, or null once the root is included. A thread of 1,000
    replies therefore takes ten joins, none of which involve message text.
    """
    levels = [materialize(base_level)]
    num_unresolved = None
    while True:
        level = levels[-1]
        unresolved = level.filter("above IS NOT NULL")
        # Each join resolves at least the topmost unresolved message, unless only cycles remain.
        previous_count = num_unresolved
        num_unresolved = unresolved.count()
        if num_unresolved in (0, previous_count):
            return levels
        ancestors = level.select(
            F.col("node").alias("above"), F.struct("*").alias("upper")
        )
        extended = unresolved.join(ancestors, "above", "left").select(
            "node",
            "upper.above",
            (F.col("length") + F.zeroifnull("upper.length")).alias("length"),
            (F.col("score") + F.zeroifnull("upper.score")).alias("score"),
        )
        levels.append(
            materialize(level.filter("above IS NULL").union(extended).hint("rebalance"))
        )


def _with_ancestors(paths: DataFrame, jump_table: DataFrame) -> DataFrame:
    """Extend each path with the ancestor one jump above each of its current nodes."""
    current = F.struct("position", "node")
    ancestor = F.expr("struct(position - length AS position, above AS node)")
    return (
        paths.join(jump_table.filter("above IS NOT NULL"), "node", "left")
        .select("conv_id", "branch", "path_score", F.inline(F.array(current, ancestor)))
        .filter("position >= 0")
    )
