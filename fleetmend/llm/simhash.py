"""Near-duplicate document detection using SimHash fingerprints and their deletion variants."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from fleetmend.llm.arrays import (
    flatten_lists,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
)
from fleetmend.llm.components import (
    EDGE_SCHEMA,
    propagate_component_min,
    build_star_edges,
)
from fleetmend.llm.frames import (
    document_key,
    estimate_num_groups,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from fleetmend.llm.tiles import chunk_buckets, build_tiles
from fleetmend.operators.joins import join_lookup
from fleetmend.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLES_PER_BATCH = 2**15
_VARIANTS_PER_TASK = 2**21
_FINGERPRINTS_PER_CHUNK = 512
_PAIRS_PER_BATCH = 2**20


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster documents by linking fingerprints within a Hamming distance of ``max_distance``.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (a 64-bit long) and
    ``component_id``, the minimum id in its connected component (null only if all ids are null).
    Texts with no words, including nulls, have fingerprint 0 and so share a component.
    """
    fingerprints, representatives = _group_fingerprints(
        docs, shingle_words, max_distance
    )
    # Force a sort-merge join: duplicate fingerprints compress so well that millions of rows would
    # look small enough to broadcast.
    return join_lookup(fingerprints.hint("merge"), representatives, ["node"]).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, with all its columns.

    The row with the smallest id is kept. Ties are broken by text hash, and repeated rows are
    deduplicated.
    """
    _, representatives = _group_fingerprints(docs, shingle_words, max_distance)
    keys_to_keep = representatives.select("first.key").distinct()
    retained_docs = wrap_columns(docs, key=document_key()).join(
        keys_to_keep, "key", "left_semi"
    )
    return unwrap_columns(retained_docs.dropDuplicates(["key"]))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash: the bits set in the XXH64 of more than half of the text's word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


def link_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect all distinct ``node`` values within ``max_distance`` bits.

    When split into ``max_distance // 2 + 1`` segments, two such fingerprints differ by at most one
    bit in some segment, so they share a variant of that segment with one bit masked out.
    Fingerprints are joined on these variants and the Hamming distance is then verified. A cluster
    of near-duplicates yields a spanning set of edges rather than all pairs.
    """
    variants = F.array(
        *(
            F.xxhash64(F.lit(masked_bit), F.col("node").bitwiseAND(mask))
            for masked_bit, mask in enumerate(_variant_masks(max_distance))
        )
    )
    members = fingerprints.select(F.explode(variants), "node").toDF("bucket", "member")
    chunks = chunk_buckets(members, _FINGERPRINTS_PER_CHUNK, min_members=2)
    candidates = (
        build_tiles(chunks, chunks)
        .filter("left_chunk <= right_chunk")
        .select("left", "right")
    )
    return candidates.mapInArrow(
        partial(_verify_candidate_pairs, max_distance), EDGE_SCHEMA
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint, and the first document in each fingerprint's cluster."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be positive and max_distance 0 to {FINGERPRINT_BITS - 1}"
        )
    node = fingerprint(text_or_empty(), shingle_words)
    fingerprints = materialize(
        docs.select("doc_id", document_key().alias("key"), node.alias("node"))
    )
    first_docs = fingerprints.groupBy("node").agg(
        F.min(F.struct("key", "doc_id")).alias("first")
    )
    # By default, Spark would size partitions by the fingerprints, not their exploded variants.
    n_partitions = estimate_num_groups(
        fingerprints, F.lit(FINGERPRINT_BITS), _VARIANTS_PER_TASK
    )
    nodes = fingerprints.select("node").distinct().repartition(n_partitions)
    return fingerprints, propagate_component_min(
        first_docs, link_similar_fingerprints(nodes, max_distance)
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_len = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_len)))
    )
    digests = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority = np.packbits(2 * bit_counts > len(words) - shingle_len + 1)
    return int.from_bytes(majority.tobytes(), "big", signed=True)


def _variant_masks(max_distance: int) -> list[int]:
    """Return, for each bit, a signed 64-bit mask that selects the other bits in its segment."""
    segment = np.arange(FINGERPRINT_BITS) * (max_distance // 2 + 1) // FINGERPRINT_BITS
    mask_bits = (segment[:, None] == segment) & ~np.eye(FINGERPRINT_BITS, dtype=bool)
    return np.packbits(mask_bits, axis=1).view(">i8").ravel().tolist()


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_sizes = list_lengths(batch["left"])
        right_sizes = list_lengths(batch["right"])
        for part in slice_by_weight(left_sizes * right_sizes, _PAIRS_PER_BATCH):
            pair_counts = np.repeat(right_sizes[part], left_sizes[part])
            right_offsets = np.repeat(
                lengths_to_offsets(right_sizes[part])[:-1], left_sizes[part]
            )
            left = np.repeat(flatten_lists(batch["left"][part]), pair_counts)
            right = flatten_lists(batch["right"][part])[
                concat_ranges(right_offsets, pair_counts)
            ]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield build_star_edges(left[is_match], right[is_match])
