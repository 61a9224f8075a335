"""Tests for SimHash clustering against bit-by-bit reference fingerprints and Hamming distances."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from fleetmend.llm import simhash
from tests.llm import corpus
from tests.support import assert_same_rows, get_physical_plan, make_dataframe


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text):
    words = corpus.split_words(corpus.ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return signed(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def broadcast_row_counts(executed_df):
    counts = re.findall(
        r"BroadcastQueryStage .*rowCount=([^)]+)", get_physical_plan(executed_df)
    )
    return [float(count) for count in counts]


def test_components_match_all_pairs_reference(spark):
    rng = Random(1)
    originals = [corpus.generate_text(rng, size) for size in (2, 3, 4, 150, 300, 300)]
    texts = [corpus.replace_words(rng, text) for text in originals for _ in range(12)]
    texts += [
        *originals,
        originals[3].upper(),
        corpus.generate_text(rng, 40_000),
        *corpus.EDGE_CASE_TEXTS,
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    components = corpus.least_reachable(fingerprints, similar_pairs)
    assert any(
        fingerprints[doc_id] != fingerprints[root_id]
        for doc_id, root_id in components.items()
    )
    actual = simhash.find_near_duplicates(
        corpus.make_documents(spark, enumerate(texts))
    )
    assert_same_rows(
        actual.collect(),
        [(doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in fingerprints],
    )


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_connects_all_similar_pairs_in_multi_chunk_buckets(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "_FINGERPRINTS_PER_CHUNK", 4)
    rng, fingerprints = Random(2), [0, 2**64 - 1]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(map(signed, fingerprints))
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    edges = simhash.link_similar_fingerprints(
        make_dataframe(spark, "node long", zip(fingerprints)), max_distance
    )
    assert corpus.least_reachable(
        fingerprints, edges.collect()
    ) == corpus.least_reachable(fingerprints, similar_pairs)


def test_does_not_broadcast_variants_of_small_fingerprint_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    fingerprints = session.range(2000).selectExpr(
        "xxhash64(id DIV 2) ^ (id % 2) AS node"
    )
    edges = simhash.link_similar_fingerprints(fingerprints, 3)
    assert len(set(edges.collect())) == 1000
    assert max(broadcast_row_counts(edges), default=0) <= 2000


def test_does_not_broadcast_per_document_fingerprints(spark):
    texts = [corpus.generate_text(Random(seed), 20) for seed in range(5)]
    components = simhash.find_near_duplicates(
        corpus.make_documents(spark, enumerate(100 * texts))
    )
    assert sorted(row.component_id for row in components.collect()) == sorted(
        100 * [*range(5)]
    )
    assert max(broadcast_row_counts(components), default=0) <= len(texts)


def test_keeps_exactly_one_row_per_component(spark):
    text_a, text_b, text_c = (
        corpus.generate_text(Random(seed), 50) for seed in range(3)
    )
    rows = [(None, text_a), (4, text_a), (4, text_a), (5, text_a), (4, text_b)]
    rows += [(None, text_c), (7, None), (8, "")]
    deduped_rows = simhash.drop_near_duplicates(
        corpus.make_documents(spark, rows)
    ).collect()
    assert_same_rows(
        [row[:2] for row in deduped_rows],
        [(4, text_a), (4, text_b), (None, text_c), (7, None)],
    )
    corpus.assert_extra_columns_kept(deduped_rows)


def test_empty_input_returns_no_components(spark):
    assert (
        simhash.find_near_duplicates(corpus.make_documents(spark, [])).collect() == []
    )
