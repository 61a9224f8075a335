"""Removes exact and near-duplicate lines across the corpus."""

from collections.abc import Iterator
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmend.llm.arrays import (
    combined_hash,
    flatten_lists,
    list_lengths,
    group_into_lists,
    lengths_to_offsets,
    slice_by_weight,
    is_run_start,
)
from fleetmend.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from fleetmend.llm.frames import (
    checkpoint_and_release,
    document_key,
    estimate_num_groups,
    once,
    unwrap_columns,
    wrap_columns,
)
from fleetmend.llm.minhash import MinHasher, ShingleSets
from fleetmend.llm.tiles import chunk_buckets, build_tiles
from fleetmend.operators.joins import join_lookup
from fleetmend.sources.scratch import materialize

_WHITESPACE = " \t\r\n"
_BAND_KEYS_PER_GROUP = 400_000
_SMALL_BUCKET = 16
_LINES_PER_CHUNK = 256
_BYTES_PER_BATCH = 2**16


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Deduplicate lines, keeping the first in each cluster by document id and line number.

    Lines are split on ``\\n`` and trimmed before comparison. Two lines match if they are equal, or
    if they share a MinHash band and the exact Jaccard similarity of their character shingles is at
    least ``threshold``. The default bands give 99.6% recall at a similarity of 0.8 and nearly 100%
    above it. A cluster is a connected component of these matches.

    Returns every row, with duplicates removed from ``text`` and ``n_lines_removed`` added. Blank
    lines and null texts are preserved. Lines shorter than a shingle only match exact duplicates.
    Null ids sort last. Rows with the same id and text count as one document and get the same result.
    Other columns pass through regardless of name, and empty input produces empty output.
    """
    return unwrap_columns(
        _with_deduplicated_text(docs, threshold, hasher),
        text=F.col("text"),
        n_lines_removed=F.col("n_removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Like ``dedup_lines``, but add no column and drop documents emptied by deduplication."""
    is_emptied = (F.col("n_removed") > 0) & (_trim_whitespace(F.col("text")) == "")
    return unwrap_columns(
        _with_deduplicated_text(docs, threshold, hasher).filter(~is_emptied),
        text=F.col("text"),
    )


def cluster_similar_lines(
    lines: DataFrame, threshold: float, hasher: MinHasher
) -> DataFrame:
    """Map each line that has near duplicates to the ``root`` line of its connected component.

    Lines are identified by two independent hashes, ``node`` and ``checksum``. Roots get no row.

    Candidates are verified in two passes, so a large bucket of near duplicates costs about one
    comparison per member. The first pass compares each member with the bucket's pivot (its minimum
    node). In buckets that still span several components, the second pass compares the members
    outside the largest component with all others. The resulting components are the same as with
    an all-pairs comparison of every bucket.
    """
    members = checkpoint_and_release(_find_candidate_buckets(lines, hasher))
    candidates = join_lookup(
        lines.select("node", "line"), members.select("node").distinct(), ["node"]
    )
    texts = checkpoint_and_release(
        candidates.groupBy("node").agg(F.min("line").alias("line"))
    )
    verify = partial(_verify_candidate_pairs, hasher.shingle_chars, threshold)
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    non_pivots = materialize(
        join_lookup(members, pivots, ["bucket"]).filter("node != pivot")
    )
    pivot_components = materialize(
        connected_components(
            _build_pivot_tiles(non_pivots, texts).mapInArrow(verify, EDGE_SCHEMA)
        )
    )
    remaining = _build_remaining_tiles(
        non_pivots.filter("size > 2"), texts, pivot_components
    )
    components = connected_components(
        remaining.mapInArrow(verify, EDGE_SCHEMA).union(pivot_components)
    )
    line_keys = texts.select("node", F.crc32("line").alias("checksum"))
    roots = line_keys.select(
        F.col("node").alias("component"), F.struct("*").alias("root")
    )
    return join_lookup(components.join(line_keys, "node"), roots, ["component"]).drop(
        "component"
    )


def _trim_whitespace(text: Column) -> Column:
    """Trim whitespace only where needed, since trimming a character set scans the whole text."""
    edge_checks = (
        F.startswith(text, char) | F.endswith(text, char)
        for char in map(F.lit, _WHITESPACE)
    )
    return F.when(
        reduce(or_, edge_checks), F.btrim(text, F.lit(_WHITESPACE))
    ).otherwise(text)


def _with_deduplicated_text(
    docs: DataFrame, threshold: float, hasher: MinHasher
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and be 1 at most")
    lines = (
        docs.select(document_key().alias("key"), "text")
        .select("key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", _trim_whitespace(F.col("line")))
        .filter(F.col("line") != "")
        .withColumns({"node": F.xxhash64("line"), "checksum": F.crc32("line")})
    )
    roots = materialize(cluster_similar_lines(lines, threshold, hasher))
    first_occurrences = (
        join_lookup(lines.drop("line"), roots, ["node", "checksum"], "left")
        .groupBy(
            F.coalesce("root.node", "node"), F.coalesce("root.checksum", "checksum")
        )
        .agg(F.min(F.struct("key", "line_no")).alias("first"))
        .groupBy(F.col("first.key").alias("key"))
        .agg(F.collect_list("first.line_no").alias("staying"))
    )
    doc_lines = F.col("lines")
    blank_indices = F.transform(
        doc_lines, lambda line, i: F.when(_trim_whitespace(line) == "", i)
    )
    kept_indices = F.sort_array(
        F.concat(F.array_compact(blank_indices), F.coalesce("staying", F.array()))
    )
    return (
        wrap_columns(docs, key=document_key())
        .join(first_occurrences, "key", "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn("kept", once(kept_indices))
        .select(
            "row",
            F.array_join(F.transform("kept", lambda i: doc_lines[i]), "\n").alias(
                "text"
            ),
            F.coalesce(F.array_size(doc_lines) - F.array_size("kept"), F.lit(0)).alias(
                "n_removed"
            ),
        )
    )


def _find_candidate_buckets(lines: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return ``bucket`` and ``node`` for the band keys shared by multiple distinct lines.

    Sorting places a line's duplicates in one batch and keeps batches deterministic on task retry.
    """
    num_groups = estimate_num_groups(lines, F.lit(hasher.bands), _BAND_KEYS_PER_GROUP)
    return (
        lines.filter(F.substring("line", hasher.shingle_chars, 1) != "")
        .select("node", "line")
        .sortWithinPartitions("node")
        .mapInArrow(
            partial(_route_band_keys, hasher, num_groups),
            "group long, buckets array<long>, nodes array<long>",
        )
        .groupBy("group")
        .applyInArrow(_filter_shared_keys, "bucket long, node long")
        .distinct()
    )


def _route_band_keys(
    hasher: MinHasher, groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each batch's band keys into groups, salting hot keys to avoid skew.

    A key's unsalted group receives at most enough lines per batch to identify its bucket as large.
    All lines of a large bucket also go to a salted group, where the key is detected as shared too.
    Even a key shared by a third of all lines therefore overloads no group.
    """
    for batch in filter(len, batches):
        nodes, unique_indices = np.unique(batch["node"].to_numpy(), return_index=True)
        keys = hasher.band_keys(batch["line"].take(unique_indices)).ravel()
        order = np.argsort(keys)
        keys = keys[order]
        nodes = nodes[order // hasher.bands]
        starts, sizes = _find_runs(keys)
        within_cap = np.arange(len(keys)) - np.repeat(starts, sizes) <= _SMALL_BUCKET
        is_hot = np.repeat(sizes > _SMALL_BUCKET, sizes)
        salted_keys = combined_hash((keys[is_hot] ^ nodes.sum()).view(np.uint64)).view(
            np.int64
        )
        yield from group_into_lists(
            "group",
            np.concatenate([keys[within_cap], salted_keys]) % groups,
            buckets=np.concatenate([keys[within_cap], keys[is_hot]]),
            nodes=np.concatenate([nodes[within_cap], nodes[is_hot]]),
        ).to_batches()


def _filter_shared_keys(group: pa.Table) -> pa.Table:
    """Keep the band keys shared by multiple distinct lines.

    A small bucket is fully contained in its group, so its id is derived from its members. This
    lets buckets with identical members be deduplicated.
    """
    keys = flatten_lists(group["buckets"])
    nodes = flatten_lists(group["nodes"])
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(
        keys, pa.array(sorted_keys[~is_run_start(sorted_keys)])
    ).to_numpy(False)
    entries = np.array([keys[is_repeated], nodes[is_repeated]])
    keys, nodes = entries[:, np.lexsort(entries[::-1])]
    is_distinct = is_run_start(keys) | is_run_start(nodes)
    keys = keys[is_distinct]
    nodes = nodes[is_distinct]
    starts, sizes = _find_runs(keys)
    bucket_ids = np.where(
        sizes <= _SMALL_BUCKET, np.add.reduceat(nodes, starts), keys[starts]
    )
    is_shared = np.repeat(sizes > 1, sizes)
    return pa.table(
        {"bucket": np.repeat(bucket_ids, sizes)[is_shared], "node": nodes[is_shared]}
    )


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(is_run_start(sorted_values))
    return starts, np.diff(starts, append=len(sorted_values))


def _build_pivot_tiles(non_pivots: DataFrame, texts: DataFrame) -> DataFrame:
    """Build tiles that pair each pivot with the other members of all its buckets."""
    members = texts.select("node", F.struct("node", "line").alias("member"))
    pivot_pairs = non_pivots.select(F.col("pivot").alias("bucket"), "node").distinct()
    chunks = chunk_buckets(pivot_pairs.join(members, "node"), _LINES_PER_CHUNK)
    pivots = members.select(
        F.col("node").alias("bucket"), F.array("member").alias("left")
    )
    return _concat_tile_members(
        join_lookup(chunks, pivots, ["bucket"]).withColumnRenamed("members", "right")
    )


def _build_remaining_tiles(
    non_pivots: DataFrame, texts: DataFrame, components: DataFrame
) -> DataFrame:
    """Build tiles that pair members outside a bucket's largest component with all its members."""
    labeled = join_lookup(non_pivots, components, ["node"], "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    unresolved_buckets = (
        labeled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
    )
    unresolved_members = materialize(
        join_lookup(labeled, unresolved_buckets, ["bucket"])
        .join(texts, "node")
        .select(
            "bucket",
            F.struct(F.col("component").alias("node"), "line").alias("member"),
            (F.col("component") != F.col("largest.component")).alias("outside"),
        )
    )
    minority_chunks = chunk_buckets(
        unresolved_members.filter("outside"), _LINES_PER_CHUNK
    )
    all_chunks = chunk_buckets(unresolved_members, _LINES_PER_CHUNK)
    return _concat_tile_members(build_tiles(minority_chunks, all_chunks))


def _concat_tile_members(tiles: DataFrame) -> DataFrame:
    return tiles.select(
        F.concat("left", "right").alias("members"), F.size("left").alias("n_left")
    )


def _verify_candidate_pairs(
    shingle_chars: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match each tile's left and right lines by exact Jaccard similarity; yield spanning edges."""
    for batch in filter(len, batches):
        line_bytes = pc.binary_length(
            batch["members"].flatten().field("line")
        ).to_numpy()
        tile_bytes = np.add.reduceat(
            line_bytes, lengths_to_offsets(list_lengths(batch["members"]))[:-1]
        )
        for tile_slice in slice_by_weight(tile_bytes, _BYTES_PER_BATCH):
            members = batch["members"][tile_slice].flatten()
            nodes = members.field("node").to_numpy()
            shingle_sets = ShingleSets(members.field("line"), shingle_chars)
            offsets = lengths_to_offsets(
                list_lengths(batch["members"][tile_slice])
            ).tolist()
            left_indices, matches = [], []
            for start, end, n_left in zip(
                offsets, offsets[1:], batch["n_left"][tile_slice].to_pylist()
            ):
                for left in range(start, start + n_left):
                    is_similar = (
                        shingle_sets.similarities(left, start + n_left, end)
                        >= threshold
                    )
                    left_indices.append(left)
                    matches.append(nodes[start + n_left : end][is_similar])
            yield build_star_edges(
                np.repeat(nodes[left_indices], list(map(len, matches))),
                np.concatenate(matches),
            )
