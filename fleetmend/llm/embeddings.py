"""Near-duplicate vector detection by exact cosine similarity, tiled along the principal axes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmend.llm.arrays import flatten_lists, list_lengths
from fleetmend.llm.components import propagate_component_min, union_sets
from fleetmend.operators.joins import join_lookup
from fleetmend.operators.running import with_row_number
from fleetmend.sources.scratch import materialize
from fleetmend.sources.writers import literal_table

# Bounds are computed in single precision. This tolerance covers their rounding error.
_COSINE_TOLERANCE = 1e-3
_PANEL_ROWS = 256
_DIMENSION_STEPS = 4


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, block_rows: int = 8192
) -> DataFrame:
    """Link every pair of rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of direct neighbours),
    ``component_id`` (minimum id in its connected component) and ``kept`` (whether it has that id).
    Other columns are ignored. Vectors that are null, empty or zero, or contain a null or non-finite
    value, are never linked, nor are vectors of different lengths. Duplicate rows link to each
    other. A null id is the minimum only if its component has no non-null id.

    Exact duplicates are collapsed and weighted by their count. The distinct vectors are sorted
    along the first principal axis and split into blocks. Each pair of blocks forms a tile unless
    their distance on that axis rules out a match. Tiles emit link counts and a spanning forest
    rather than all pairs. Pruning improves with the variance captured by the leading axes; for
    uniformly distributed vectors the cost remains quadratic.
    """
    if not -1 <= threshold <= 1 or block_rows < 1:
        raise ValueError("threshold must be a cosine and block_rows positive")
    rows = vectors.select(
        "vec_id", F.when(_is_valid_embedding(), F.col("embedding")).alias("embedding")
    )
    distinct_vectors = materialize(
        rows.dropna(subset="embedding")
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    )
    axes = vectors.sparkSession.sparkContext.broadcast(
        compute_principal_axes(distinct_vectors)
    )

    @F.arrow_udf("double")
    def project_onto_first_axis(embeddings: pa.Array) -> pa.Array:
        # Unlike a matrix product, this rounds identically in any batch, so task retries agree.
        normalized = _normalize_rows(_matrix(embeddings, len(axes.value)))
        return pa.array((normalized * axes.value[:, 0]).sum(axis=1))

    projected = distinct_vectors.withColumn(
        "leading", project_onto_first_axis("embedding")
    )
    nodes = materialize(with_row_number(projected, ["leading", "embedding"], "node"))
    nodes = nodes.withColumn("block", F.floor(F.col("node") / block_rows))
    matches = materialize(
        nodes.join(_find_candidate_tiles(nodes, threshold), "block")
        .select("low", "high", "block", "node", "copies", "embedding")
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _compare_tile(tile, axes, threshold),
            "node long, parent long, links long",
        )
    )
    duplicate_links = nodes.select("node", (F.col("copies") - 1).alias("links"))
    links = duplicate_links.union(matches.drop("parent"))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    component_ids = propagate_component_min(
        nodes.select("node", "first"), matches.drop("links")
    )
    results = (
        nodes.select("node", "embedding")
        .join(link_counts, "node")
        .join(component_ids, "node")
    )
    component_id = F.coalesce("first", "vec_id")
    return join_lookup(rows, results, ["embedding"], "left").select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the unit vectors' principal axes as orthonormal columns, by descending eigenvalue.

    The vectors are not centred, since only a pure rotation preserves cosine similarity. Tasks sum
    outer products, and only the aggregated d x d matrix is collected to the driver.
    """
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    sums = (
        vectors.select("embedding")
        .mapInArrow(partial(_second_moments, width), "cell long, moment double")
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    moments = np.zeros(width * width)
    moments[sums["cell"].to_numpy()] = sums["moment"].to_numpy()
    return np.linalg.eigh(moments.reshape(width, width)).eigenvectors[:, ::-1].copy()


def _is_valid_embedding() -> Column:
    all_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return all_finite & F.exists("embedding", lambda value: value != 0)


def _find_candidate_tiles(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``block`` of each tile (``low``, ``high``), pruned by block min/max."""
    extents = sorted(
        nodes.groupBy("block").agg(F.min("leading"), F.max("leading")).collect()
    )
    _, mins, maxs = np.array(extents, np.float64).reshape(-1, 3).T
    last_blocks = (
        np.searchsorted(
            mins, maxs + math.sqrt(2 - 2 * threshold) + _COSINE_TOLERANCE, side="right"
        )
        - 1
    )
    block_ranges = [
        {"low": low, "last": high} for low, high in enumerate(last_blocks.tolist())
    ]
    return (
        literal_table(nodes.sparkSession, block_ranges, "low long, last long")
        .repartition("low")
        .select("low", F.explode(F.sequence("low", "last")).alias("high"))
        .withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    )


def _matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Build a zero-padded matrix, scaling each row by a power of two so squares cannot overflow."""
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < list_lengths(embeddings)[:, None]] = flatten_lists(
        embeddings
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _second_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((width, width))
    for batch in batches:
        normalized = _normalize_rows(_matrix(batch["embedding"], width))
        moments += normalized.T @ normalized
    cells = np.flatnonzero(moments)
    yield pa.record_batch({"cell": cells, "moment": moments.ravel()[cells]})


@dataclass(frozen=True)
class _Tile:
    """A tile's exact vectors and their principal-axis projections, chunked by dimension."""

    exact: np.ndarray
    lengths: np.ndarray
    steps: list[np.ndarray]
    suffix_norms: list[
        np.ndarray
    ]  # norm of each vector's remaining dimensions after each step

    @classmethod
    def of(cls, embeddings: pa.ChunkedArray, axes: np.ndarray) -> _Tile:
        exact = _matrix(embeddings, len(axes))
        rotated = (_normalize_rows(exact) @ axes).astype(np.float32)
        steps = [
            step.copy() for step in np.array_split(rotated, _DIMENSION_STEPS, axis=1)
        ]
        ends = np.cumsum([step.shape[1] for step in steps])
        suffix_norms = [np.linalg.norm(rotated[:, end:], axis=1) for end in ends]
        return cls(exact, list_lengths(embeddings), steps, suffix_norms)

    def links(self, rows: np.ndarray, columns: np.ndarray, threshold: float) -> tuple:
        """Return pairs that meet the threshold, pruning vectors early by a cosine upper bound."""
        partial_dots = np.float32(0)
        for step, norms in zip(self.steps, self.suffix_norms):
            partial_dots = step[rows] @ step[columns].T + partial_dots
            is_candidate = (
                partial_dots + np.outer(norms[rows], norms[columns])
                >= threshold - _COSINE_TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            if not len(rows):
                return rows, columns
            partial_dots = partial_dots.compress(row_mask, axis=0).compress(
                column_mask, axis=1
            )
        left = self.exact[rows]
        right = self.exact[columns]
        cosines = (
            left
            @ right.T
            / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
        )
        is_linked = (cosines >= threshold) & (rows[:, None] < columns)
        row_idx, column_idx = np.nonzero(
            is_linked & (self.lengths[rows, None] == self.lengths[columns])
        )
        return rows[row_idx], columns[column_idx]


def _compare_tile(vectors: pa.Table, axes: Broadcast, threshold: float) -> pa.Table:
    """Return the linked-row count and union-find parent of each vector with links in the tile."""
    vectors = vectors.sort_by("node")
    nodes, copies, blocks = (
        vectors[name].to_numpy() for name in ("node", "copies", "block")
    )
    tile = _Tile.of(vectors["embedding"], axes.value)

    def split_into_panels(block: int) -> list[np.ndarray]:
        rows = np.flatnonzero(blocks == block)
        return np.split(rows, range(_PANEL_ROWS, len(rows), _PANEL_ROWS))

    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for rows, columns in product(
        split_into_panels(blocks[0]), split_into_panels(blocks[-1])
    ):
        if rows[0] <= columns[0]:
            left, right = tile.links(rows, columns, threshold)
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_sets(roots, left, right)
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "parent": nodes[roots[is_linked]],
            "links": link_counts[is_linked],
        }
    )
