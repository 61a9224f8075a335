"""Tests for shard balance, co-location of duplicates, and data movement during rebalancing."""

import zlib
from collections import Counter
from random import Random

import pytest

from fleetmend.llm import queries
from fleetmend.llm.sharding import (
    ShardMap,
    assign_shards,
    rebalance_shards,
    with_positions,
    write_shards,
)
from tests.llm import corpus
from tests.support import assert_same_rows, get_physical_plan

TEXTS = [corpus.generate_text(Random(seed), 5 + seed % 40) for seed in range(1500)]


def size_of(text):
    return len((text or "").encode()) + 1


def assert_shards_balanced(rows, n_shards):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += size_of(row.text)
    assert sorted(shard_sizes) == list(range(n_shards))
    assert max(shard_sizes.values()) <= 1.01 * min(shard_sizes.values())


def test_duplicates_are_colocated_unless_they_cause_skew(spark):
    texts = TEXTS + 20 * TEXTS[:5] + 900 * TEXTS[39:40] + corpus.EDGE_CASE_TEXTS
    input_rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    docs = corpus.make_documents(spark, input_rows)
    rows = with_positions(
        assign_shards(docs, rebalance_shards(ShardMap.round_robin(8), docs))
    ).collect()
    assert_same_rows([row[:2] for row in rows], input_rows)
    assert_shards_balanced(rows, 8)
    corpus.assert_extra_columns_kept(rows)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert {text: n for text, n in shards_per_text.items() if n > 1} == {TEXTS[39]: 8}
    for shard in range(8):
        positions = sorted(row.position for row in rows if row.shard == shard)
        assert positions == list(range(len(positions)))


def test_rebalancing_saved_shard_map_limits_data_movement(spark, tmp_path):
    docs = corpus.make_documents(spark, enumerate(TEXTS))
    map_dir = f"{tmp_path}/map"
    assert ShardMap.load(spark, map_dir) is None
    initial_map = rebalance_shards(ShardMap.round_robin(8), docs)
    initial_map.save(spark, map_dir)
    rebalance_shards(ShardMap.load(spark, map_dir), docs, 9).save(spark, map_dir)
    expanded_map = ShardMap.load(spark, map_dir)
    assert expanded_map.version == 2 and ShardMap.load(spark, map_dir, 1) == initial_map
    before = {
        row.doc_id: row.shard for row in assign_shards(docs, initial_map).collect()
    }
    after = write_shards(docs, expanded_map, f"{tmp_path}/shards").collect()
    assert_shards_balanced(after, 9)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 9
    moved_bytes = sum(
        size_of(row.text) for row in after if row.shard != before[row.doc_id]
    )
    assert moved_bytes <= 1.1 / 9 * sum(map(size_of, TEXTS))
    assert (
        rebalance_shards(expanded_map, docs).shard_of_slot == expanded_map.shard_of_slot
    )
    assert_shards_balanced(
        assign_shards(docs, rebalance_shards(expanded_map, docs, 5)).collect(), 5
    )
    with pytest.raises(FileExistsError):
        initial_map.save(spark, map_dir)


def test_empty_input_leaves_shard_map_unchanged(spark):
    docs = corpus.make_documents(spark, [])
    initial_map = ShardMap.round_robin(3, 16)
    assert (
        rebalance_shards(initial_map, docs).shard_of_slot == initial_map.shard_of_slot
    )
    assert with_positions(assign_shards(docs, initial_map)).collect() == []


def test_oversized_document_gets_dedicated_shard(spark):
    docs = corpus.make_documents(spark, enumerate(["x" * 500_000, *TEXTS[:50]]))
    rows = sorted(
        assign_shards(docs, rebalance_shards(ShardMap.round_robin(3), docs)).collect()
    )
    assert rows[0].shard not in {row.shard for row in rows[1:]}


def test_report_checksums_every_document_without_python_udfs(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder, "documents").collect()
    report = queries.balanced_shards(spark, sample_folder)
    expected = [
        (doc.doc_id, size_of(doc.text), zlib.crc32(doc.text.encode())) for doc in docs
    ]
    assert_same_rows([row[:3] for row in report.collect()], expected)
    assert "Python" not in get_physical_plan(report)
