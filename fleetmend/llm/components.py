"""Compute connected components of arbitrarily large graphs using distributed union-find."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmend.operators.joins import join_lookup
from fleetmend.sources.scratch import materialize

EDGE_SCHEMA = "node long, parent long"


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id it is connected to.

    ``edges`` must match ``EDGE_SCHEMA`` and contain no nulls; direction is ignored. The root
    (smallest node) of each component is omitted from the output.

    In each iteration, every task reduces its edges to star graphs with a local union-find, before
    and after a shuffle by node. Pointer jumping then links each node to its grandparent, so the
    number of iterations is roughly logarithmic in the path length. No step groups by component,
    so a giant component does not cause skew. Edges are sorted first so that a retried task
    produces identical shuffle output.
    """
    reduce_to_stars = partial(_reduce_edge_batches, edges_per_task)
    edges = materialize(edges)
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    while True:
        forest = materialize(
            edges.coalesce(num_partitions)
            .sortWithinPartitions("node", "parent")
            .mapInArrow(reduce_to_stars, EDGE_SCHEMA)
            .repartition(num_partitions, "node")
            .mapInArrow(reduce_to_stars, EDGE_SCHEMA)
        )
        if _is_star_forest(forest):
            return forest.groupBy("node").agg(F.min("parent").alias("component"))
        grandparents = forest.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        edges = join_lookup(forest, grandparents, ["parent"], "left").select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def propagate_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace the ``first`` value of each distinct ``node`` with the minimum in its component."""
    labelled_nodes = join_lookup(
        nodes, connected_components(edges), ["node"], "left"
    ).select("node", "first", F.coalesce("component", "node").alias("component"))
    component_mins = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("first")
    )
    return join_lookup(
        labelled_nodes.drop("first"), component_mins, ["component"]
    ).select("node", "first")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets containing each ``left`` and ``right`` pair.

    ``roots`` maps each item to the smallest member of its set and is updated in place.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(
        np.concatenate([left, right]).astype(np.int64), return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_sets(roots, endpoints[: len(left)], endpoints[len(left) :])
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def _reduce_edge_batches(
    links_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def reduce_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return build_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * links_at_once:
            yield reduce_buffer(buffer)
            buffer = []
    if buffer:
        yield reduce_buffer(buffer)


def _is_star_forest(forest: DataFrame) -> bool:
    """Check whether every node has at most one parent and every parent is a root."""
    endpoints = forest.select(
        F.explode(F.array("node", "parent")).alias("node"), "parent"
    )
    node_status = endpoints.groupBy("node").agg(
        (F.min("parent") != F.max("parent")).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
