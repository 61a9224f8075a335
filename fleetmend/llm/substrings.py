"""Removes passages that appear in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content. A
window's *anchor* is its minimizer, the word n-gram with the smallest hash. Identical windows have
the same anchor, and an *excerpt*, a run of consecutive windows that share an anchor, is routed to
that anchor's shard. Excerpts whose anchor occurs only once in the corpus cannot match and are not
shuffled. Hashes are used only for routing: the index detects duplicates on the actual words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetmend.llm.arrays import (
    combined_hash,
    flatten_lists,
    ngram_hashes,
    list_lengths,
    group_into_lists,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    is_run_start,
)
from fleetmend.llm.fm_index import FMIndex
from fleetmend.llm.frames import (
    checkpoint_and_release,
    document_key,
    estimate_num_groups,
    once,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from fleetmend.llm.spans import total_span_length, merge_spans, items_outside_spans

_SHARDS_PER_BLOCK = 3
_COPIES_PER_SHARD = 1024
_WORDS_PER_BATCH = 2**18

_ANCHOR_COUNT_SCHEMA = "group long, anchors array<long>, counts array<int>, block long"
_SHARED_ANCHOR_SCHEMA = "block long, anchors array<long>, crowded array<boolean>"
_EXCERPT_SCHEMA = "rank long, text_hash long, start int, words string, shard long"
_MATCH_SCHEMA = "rank long, text_hash long, start int, end int"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, **kwargs: int
) -> DataFrame:
    """Remove every run of ``min_words`` words that also appears in an earlier document.

    Words are split on ASCII whitespace and compared exactly. Earlier means a smaller ``doc_id``, so
    repeats within a document or across rows with the same id are kept. Runs are matched against
    the original input, before any removal.

    Returns every row with ``n_words``, ``n_removed`` and ``removed`` (spans of word positions), and
    with those words and their trailing whitespace stripped from ``text``. Texts with no matches,
    including nulls, are unchanged. ``kwargs`` are forwarded to ``find_repeated_spans``.
    """
    spans = checkpoint_and_release(
        merge_spans(find_repeated_spans(docs, min_words, **kwargs))
    )
    text = F.col("row.text")
    words = F.col("words")
    removed = F.coalesce("spans", F.array())
    docs_with_spans = (
        wrap_columns(docs, key=document_key())
        .join(spans, "key", "left")
        .withColumn("words", once(_words_with_spacing(text_or_empty("row.text"))))
    )
    deduped_text = F.array_join(items_outside_spans(words, F.col("spans")), "")
    return unwrap_columns(
        docs_with_spans,
        text=F.when(F.col("spans").isNull(), text).otherwise(deduped_text),
        n_words=F.size(words).cast("long"),
        n_removed=total_span_length(removed),
        removed=removed,
    )


def find_repeated_spans(
    docs: DataFrame,
    min_words: int,
    block_bytes: int = 2**22,
    max_per_anchor: int = 20_000,
) -> DataFrame:
    """Return word spans (``key``, ``start``, ``end``) that also appear in earlier documents.

    Spans may overlap. Documents are processed in blocks of about ``block_bytes``. To limit skew,
    the windows of an anchor with more than ``max_per_anchor`` excerpts are distributed across
    shards. Neither setting changes the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    n_blocks = estimate_num_groups(docs, F.octet_length("text"), block_bytes)
    sharder = _Sharder(min_words, n_blocks, max_per_anchor)
    by_block = (
        docs.filter(F.col("text") != "")
        .select(document_key().alias("key"), F.col("text").cast("binary"))
        .select(
            F.pmod(F.xxhash64("key"), F.lit(n_blocks)).alias("block"), "key.*", "text"
        )
        .groupBy("block")
    )
    shared_anchors = (
        by_block.applyInArrow(
            lambda block: sharder.count_anchors(block), _ANCHOR_COUNT_SCHEMA
        )
        .groupBy("group")
        .applyInArrow(lambda group: sharder.find_shared(group), _SHARED_ANCHOR_SCHEMA)
    )
    return (
        by_block.cogroup(shared_anchors.groupBy("block"))
        .applyInArrow(
            lambda block, shared: sharder.send_excerpts(block, shared), _EXCERPT_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(lambda shard: sharder.search(shard), _MATCH_SCHEMA)
        .select(F.struct("rank", "text_hash").alias("key"), "start", "end")
    )


def _words_with_spacing(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0)


@dataclass(frozen=True)
class _Sharder:
    """Executor-side steps that turn blocks of documents into shards of excerpts and search them."""

    window: int
    blocks: int
    max_per_anchor: int

    def count_anchors(self, block: pa.Table) -> pa.Table:
        """Count the occurrences of each anchor in the block."""
        _, _, anchors, _, _ = self._excerpts(block)
        anchors, counts = np.unique(anchors, return_counts=True)
        groups = anchors % (self.blocks // 3 + 1)
        grouped = group_into_lists(
            "group", groups, anchors=anchors, counts=counts.astype(np.int32)
        )
        return grouped.append_column(
            "block", pa.repeat(block["block"][0], len(grouped))
        )

    def find_shared(self, group: pa.Table) -> pa.Table:
        """Return each block's anchors that occur more than once in the corpus, flagging hot ones."""
        anchors = flatten_lists(group["anchors"])
        _, anchor_ids = np.unique(anchors, return_inverse=True)
        totals = np.bincount(anchor_ids, flatten_lists(group["counts"]))[anchor_ids]
        blocks = np.repeat(group["block"].to_numpy(), list_lengths(group["anchors"]))
        is_shared = totals > 1
        is_hot = totals[is_shared] > self.max_per_anchor
        return group_into_lists(
            "block", blocks[is_shared], anchors=anchors[is_shared], crowded=is_hot
        )

    def send_excerpts(self, block: pa.Table, shared: pa.Table) -> pa.Table:
        """Assign the block's excerpts with shared anchors to shards, independently of row order."""
        block = block.sort_by([("rank", "ascending"), ("text_hash", "ascending")])
        words, doc_offsets, anchors, starts, n_windows = self._excerpts(block)
        shared_anchors = flatten_lists(shared["anchors"])
        is_hot = flatten_lists(shared["crowded"]).astype(bool)
        is_whole = np.isin(anchors, shared_anchors[~is_hot])
        is_split = np.isin(anchors, shared_anchors[is_hot])
        split_starts = concat_ranges(starts[is_split], n_windows[is_split])
        ends = (
            np.concatenate([starts[is_whole] + n_windows[is_whole] - 1, split_starts])
            + self.window
        )
        starts = np.concatenate([starts[is_whole], split_starts])
        texts = [
            b" ".join(words[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        shard_keys = np.concatenate(
            [anchors[is_whole].view(np.uint64), _hash_texts(texts[is_whole.sum() :])]
        )
        row_idx = np.searchsorted(doc_offsets, starts, side="right") - 1
        excerpts = (
            block.select(["rank", "text_hash"])
            .take(row_idx)
            .append_column("start", pa.array(starts - doc_offsets[row_idx], pa.int32()))
            .append_column("words", pa.array(texts, pa.string()))
        )
        output_idx, shard_keys = _salt_duplicate_excerpts(excerpts, shard_keys)
        shards = shard_keys.view(np.int64) % (self.blocks * _SHARDS_PER_BLOCK)
        return excerpts.take(output_idx).append_column("shard", pa.array(shards))

    def search(self, shard: pa.Table) -> pa.Table:
        """Index the shard's distinct excerpts and return matches of at least ``window`` words.

        All copies of an excerpt after the first document that contains it have the same matches,
        so only one is queried and its result is reused for the rest.
        """
        shard = shard.sort_by("rank").combine_chunks()
        ranks = shard["rank"].to_numpy()
        excerpts = shard["words"].chunk(0).dictionary_encode()
        excerpt_ids = excerpts.indices.to_numpy()
        words = pc.split_pattern(excerpts.dictionary, " ")
        symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
        lengths = list_lengths(words)
        first_ranks = ranks[np.unique(excerpt_ids, return_index=True)[1]]
        indexed_ranks = np.unique(first_ranks)
        index = FMIndex(symbols, lengths, np.searchsorted(indexed_ranks, first_ranks))

        query_keys = 2 * excerpt_ids + (ranks > first_ranks[excerpt_ids])
        _, query_idx, n_copies = np.unique(
            query_keys, return_index=True, return_counts=True
        )
        offsets, matches = lengths_to_offsets(lengths), []
        for part in slice_by_weight(lengths[excerpt_ids[query_idx]], _WORDS_PER_BATCH):
            ids = excerpt_ids[query_idx[part]]
            query_ranks = np.searchsorted(indexed_ranks, ranks[query_idx[part]])
            patterns = symbols[concat_ranges(offsets[ids], lengths[ids])]
            match_lengths = index.matching_statistics(
                patterns, lengths[ids], query_ranks, self.window
            )
            matches.append(
                _merge_long_matches(match_lengths, lengths[ids], self.window)
            )
            matches[-1][0] += part.start
        pattern_idx, *span = np.concatenate(matches, axis=1)
        row_idx = np.argsort(query_keys)[
            concat_ranges(
                lengths_to_offsets(n_copies)[pattern_idx], n_copies[pattern_idx]
            )
        ]
        starts, ends = np.repeat(span, n_copies[pattern_idx], axis=1)
        excerpt_starts = shard["start"].to_numpy()[row_idx]
        return (
            shard.select(["rank", "text_hash"])
            .take(row_idx)
            .append_column("start", pa.array(starts + excerpt_starts, pa.int32()))
            .append_column("end", pa.array(ends + excerpt_starts, pa.int32()))
        )

    def _excerpts(self, block: pa.Table) -> tuple:
        """Return all words, document offsets, and each excerpt's anchor, start and window count."""
        ngram_size = max(1, 2 * self.window // 5)
        words: list[bytes] = []
        doc_offsets = []
        excerpts = [np.empty((3, 0), np.int64)]
        for text in block["text"]:
            doc_words = text.as_py().split()
            if len(doc_words) >= self.window:
                hashes = ngram_hashes(_hash_texts(doc_words), ngram_size).view(np.int64)
                min_idx = sliding_window_view(
                    hashes, self.window - ngram_size + 1
                ).argmin(axis=1)
                min_idx += np.arange(len(min_idx))
                starts = np.flatnonzero(is_run_start(min_idx))
                n_windows = np.diff(starts, append=len(min_idx))
                excerpts.append(
                    np.array([hashes[min_idx[starts]], starts + len(words), n_windows])
                )
            doc_offsets.append(len(words))
            words += doc_words
        return words, np.array(doc_offsets, np.int64), *np.concatenate(excerpts, axis=1)


def _hash_texts(texts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, texts), np.uint64, len(texts))


def _merge_long_matches(
    match_lengths: np.ndarray, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Merge consecutive matches of at least ``window`` words into (excerpt, start, end) spans."""
    offsets = lengths_to_offsets(lengths)
    is_long = match_lengths >= window
    bounds = np.union1d(np.flatnonzero(is_run_start(is_long)), offsets)
    starts = bounds[:-1][is_long[bounds[:-1]]]
    ends = bounds[1:][is_long[bounds[:-1]]] + window - 1
    excerpt_idx = np.searchsorted(offsets, starts, side="right") - 1
    return np.array(
        [excerpt_idx, starts - offsets[excerpt_idx], ends - offsets[excerpt_idx]]
    )


def _salt_duplicate_excerpts(
    excerpts: pa.Table, shard_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and shard keys, salted so that very common passages do not skew a shard.

    An excerpt keeps its original key only for the first document in the block that contains it.
    Later copies need only that first occurrence to match, so they are routed in small salted
    batches that each include a replica of it.
    """
    excerpt_ids = (
        excerpts["words"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    ranks = excerpts["rank"].to_numpy()
    order = np.lexsort((ranks, excerpt_ids))
    first_idx = order[is_run_start(excerpt_ids[order])][excerpt_ids]
    original_idx = np.flatnonzero(ranks == ranks[first_idx])
    dup_idx = order[(ranks > ranks[first_idx])[order]]
    salt = np.arange(len(dup_idx), dtype=np.uint64) // _COPIES_PER_SHARD
    salted_keys = combined_hash(
        ranks[first_idx[dup_idx]].view(np.uint64),
        first_idx[dup_idx].view(np.uint64),
        salt,
    )
    is_batch_start = is_run_start(salted_keys)
    return (
        np.concatenate([original_idx, dup_idx, first_idx[dup_idx[is_batch_start]]]),
        np.concatenate(
            [shard_keys[original_idx], salted_keys, salted_keys[is_batch_start]]
        ),
    )
