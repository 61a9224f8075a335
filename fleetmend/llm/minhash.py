"""MinHash signatures of character shingles, and LSH band keys for finding similar texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetmend.llm.arrays import (
    code_points,
    combined_hash,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    is_run_start,
)

_EMPTY_CELL = np.uint32(2**32 - 1)
_CELLS_PER_BATCH = 2**17


@dataclass(frozen=True)
class MinHasher:
    """Computes signatures of ``bands * rows`` values using densified one-permutation hashing.

    Each shingle is hashed once. The hash selects a signature cell, and each cell keeps its minimum
    value. An empty cell copies the first non-empty cell in its own fixed random probe order.
    """

    shingle_chars: int = 5
    bands: int = 24
    rows: int = 7

    def __post_init__(self) -> None:
        if min(self.shingle_chars, self.bands, self.rows) < 1:
            raise ValueError("shingle_chars, bands and rows must be positive")

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_keys(self, texts: pa.Array) -> np.ndarray:
        """Return 64-bit keys indexed by ``[text, band]``. Every text needs at least one shingle."""
        num_cells = self.bands * self.rows
        probe_order = (
            combined_hash(np.arange(num_cells * num_cells))
            .reshape(num_cells, num_cells)
            .argsort(axis=0)
        )
        lengths = pc.utf8_length(texts).to_numpy()
        band_ids = np.arange(self.bands, dtype=np.uint64)
        keys = np.empty((len(texts), self.bands), np.uint64)
        for batch_slice in slice_by_weight(lengths + num_cells, _CELLS_PER_BATCH):
            minima = self._minima(
                "".join(texts[batch_slice].to_pylist()), lengths[batch_slice]
            )
            signatures = _densify(minima, probe_order).reshape(
                -1, self.rows, self.bands
            )
            keys[batch_slice] = combined_hash(*signatures.swapaxes(0, 1), band_ids)
        return keys.view(np.int64)

    def _minima(self, joined_text: str, lengths: np.ndarray) -> np.ndarray:
        num_cells = self.bands * self.rows
        hashes = ngram_hashes(code_points(joined_text), self.shingle_chars)
        values = hashes.astype(np.uint32) >> np.uint32(1)
        cross_boundary_indices = lengths_to_offsets(lengths)[1:-1, None] - np.arange(
            1, self.shingle_chars
        )
        values[cross_boundary_indices] = _EMPTY_CELL
        cells = (hashes >> np.uint64(32)).view(np.int64) * num_cells >> 32
        cells += np.repeat(np.arange(len(lengths)) * num_cells, lengths)[: len(cells)]
        minima = np.full(len(lengths) * num_cells, _EMPTY_CELL)
        np.minimum.at(minima, cells, values)
        return minima


class ShingleSets:
    """Exact character shingle sets for a batch of texts. Every text needs at least one shingle."""

    def __init__(self, texts: pa.Array, shingle_chars: int):
        lengths = pc.utf8_length(texts).to_numpy()
        counts = lengths - shingle_chars + 1
        codes = _encode_shingles(code_points("".join(texts.to_pylist())), shingle_chars)
        shingle_ids = _dictionary_encode(
            codes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]
        )
        text_prefixes = np.arange(len(texts) + 1) << 32
        entries = np.sort(np.repeat(text_prefixes[:-1], counts) + shingle_ids)
        entries = entries[is_run_start(entries)]
        self._offsets = np.searchsorted(entries, text_prefixes)
        self._sizes = np.diff(self._offsets)
        self._shingles = entries & (2**32 - 1)
        self._marked = np.zeros(shingle_ids.max() + 1, np.int32)

    def similarities(self, text_index: int, start: int, end: int) -> np.ndarray:
        """Return the Jaccard similarity between one text and each text in ``[start, end)``."""
        query_shingles = self._shingles[
            self._offsets[text_index] : self._offsets[text_index + 1]
        ]
        offsets = self._offsets[start : end + 1]
        self._marked[query_shingles] = 1
        is_shared = self._marked.take(self._shingles[offsets[0] : offsets[-1]])
        self._marked[query_shingles] = 0
        intersection = np.add.reduceat(
            is_shared, offsets[:-1] - offsets[0], dtype=np.int32
        )
        return intersection / (
            len(query_shingles) + self._sizes[start:end] - intersection
        )


def _encode_shingles(points: np.ndarray, shingle_chars: int) -> np.ndarray:
    """Encode the shingle at each position as a collision-free integer."""
    base = int(points.max()) + 1
    codes = points.astype(np.int64)
    for shift in range(1, shingle_chars):
        if (int(codes.max()) + 1) * base >= 2**63:
            codes = _dictionary_encode(codes)
        codes = codes[:-1] * base + points[shift:]
    return codes


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _densify(minima: np.ndarray, probe_order: np.ndarray) -> np.ndarray:
    densified = minima.copy()
    empty_indices = np.flatnonzero(minima == _EMPTY_CELL)
    cells = empty_indices % len(probe_order)
    for probe_offsets in probe_order - np.arange(len(probe_order)):
        densified[empty_indices] = probed_values = minima[
            empty_indices + probe_offsets[cells]
        ]
        still_empty = np.flatnonzero(probed_values == _EMPTY_CELL)
        if not len(still_empty):
            break
        empty_indices = empty_indices[still_empty]
        cells = cells[still_empty]
    return densified
