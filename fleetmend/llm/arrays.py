"""NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers with well-spread bits, from the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def slice_by_weight(weights: np.ndarray, per_slice: int) -> Iterator[slice]:
    """Cut a sequence into runs of whole items that weigh about ``per_slice`` each."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(weights)[:-1] // per_slice))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def slice_by_bytes(texts: pa.Array, bytes_per_slice: int) -> Iterator[slice]:
    """Cut texts into runs of about so many bytes, which bounds the arrays made from them."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), bytes_per_slice
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each item starts when all are laid end to end, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges of the given starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the texts' offsets in them."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def combined_hash(*parts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each position's values in equally shaped unsigned arrays."""
    hashes = parts[0].astype(np.uint64)
    for part in parts[1:]:
        hashes *= _STEP
        hashes += part
    for _ in range(2):
        hashes *= _SCRAMBLE
        hashes ^= hashes >> np.uint64(32)
    return hashes


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive values."""
    count = max(0, len(values) - length + 1)
    return combined_hash(*(values[shift : shift + count] for shift in range(length)))


def group_into_lists(name: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per distinct key with lists of its values, which shuffle far faster than rows."""
    order = pc.sort_indices(pa.array(keys)).to_numpy()
    keys = keys[order]
    starts = np.flatnonzero(is_run_start(keys))
    offsets = pa.array(np.append(starts, len(keys)), pa.int32())
    lists = {
        column: pa.ListArray.from_arrays(offsets, pa.array(values[order]))
        for column, values in columns.items()
    }
    return pa.table({name: keys[starts], **lists})


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The values of all lists, end to end."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """How many values each list has."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)
