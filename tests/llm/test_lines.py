"""Tests for line deduplication against a brute-force, all-pairs reference."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa

from fleetmend.llm import lines
from fleetmend.llm.minhash import MinHasher, ShingleSets
from tests.llm import corpus
from tests.support import assert_same_rows

# Many bands with few rows each avoid false negatives, but also make dissimilar lines collide.
HIGH_RECALL_HASHER = MinHasher(bands=30, rows=2)


def shingles(text):
    return {text[i : i + 5] for i in range(max(1, len(text) - 4))}


def jaccard(left, right):
    left, right = shingles(left), shingles(right)
    return len(left & right) / len(left | right)


def reference_dedup(texts):
    distinct = {
        line.strip(" \t\r") for text in texts for line in (text or "").split("\n")
    } - {""}
    similar_pairs = [
        pair for pair in combinations(distinct, 2) if jaccard(*pair) >= 0.8
    ]
    components = corpus.least_reachable(distinct, similar_pairs)
    seen = set()
    for doc_id, text in enumerate(texts):
        kept_lines = []
        doc_lines = (text or "").split("\n")
        for line in doc_lines:
            component = components.get(line.strip(" \t\r"))
            if component is None or component not in seen:
                kept_lines.append(line)
            seen.add(component)
        yield doc_id, text and "\n".join(kept_lines), len(doc_lines) - len(kept_lines)


def test_keeps_first_line_of_each_component(spark, monkeypatch):
    monkeypatch.setattr(lines, "_LINES_PER_CHUNK", 8)
    monkeypatch.setattr(lines, "_SMALL_BUCKET", 3)
    monkeypatch.setattr(lines, "_BAND_KEYS_PER_GROUP", 1000)
    rng = Random(1)
    pool = [corpus.generate_text(rng, size) for size in (8, 15, 15, 30)]
    for _ in range(120):
        pool.append(corpus.replace_words(rng, rng.choice(pool), rng.randint(1, 2)))
    pool += ["", "  ", "}", "ab", "aaaaa", "aaaaaaa", f" {pool[0]}\r"] * 3
    texts = [
        "\n".join(rng.choices(pool, k=5)) for _ in range(60)
    ] + corpus.EDGE_CASE_TEXTS
    deduped_rows = lines.dedup_lines(
        corpus.make_documents(spark, enumerate(texts)), hasher=HIGH_RECALL_HASHER
    ).collect()
    actual = [(row.doc_id, row.text, row.n_lines_removed) for row in deduped_rows]
    assert_same_rows(actual, reference_dedup(texts))
    corpus.assert_extra_columns_kept(deduped_rows)


def test_orders_null_ids_last_and_drops_emptied_documents(spark):
    long_text = corpus.generate_text(Random(2), 30_000)
    rows = [
        (None, "shared\nown"),
        *2 * [(2, f"shared\n{long_text}")],
        (4, None),
        (5, ""),
    ]
    rows.append((3, f"\n{corpus.replace_words(Random(3), long_text, 20)}\nshared"))
    deduped_rows = lines.drop_repeated_lines(
        corpus.make_documents(spark, rows)
    ).collect()
    assert_same_rows([row[:2] for row in deduped_rows], [(None, "own"), *rows[1:5]])


def test_default_bands_have_high_recall_just_above_threshold():
    rng, pairs = Random(4), []
    while len(pairs) < 1000:
        size = rng.randint(8, 80)
        line = corpus.generate_text(rng, size)
        pair = line, corpus.replace_words(rng, line, 1 + size // 16)
        pairs += [pair] * (0.8 <= jaccard(*pair) <= 0.84)
    left, right = (MinHasher().band_keys(pa.array(side)) for side in zip(*pairs))
    assert (left == right).any(axis=1).mean() >= 0.99 and MinHasher().recall(
        0.8
    ) >= 0.996
    assert not (left == np.roll(right, 1, axis=0)).any()


def test_jaccard_similarities_are_exact_for_unicode_text():
    rng = Random(5)
    texts = [
        "".join(rng.choices("a漢\U0010ffff", k=rng.randint(5, 200))) for _ in range(20)
    ]
    actual = ShingleSets(pa.array(texts), 5).similarities(3, 2, 20)
    assert actual.tolist() == [jaccard(texts[3], text) for text in texts[2:]]


def test_empty_input_returns_no_rows(spark):
    assert lines.dedup_lines(corpus.make_documents(spark, [])).collect() == []
