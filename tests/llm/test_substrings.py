"""Tests for the FM-index and substring deduplication against a brute-force window search."""

from math import inf
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmend.llm import queries, substrings
from fleetmend.llm.definitions import SUBSTRING_DEDUP_SQL
from fleetmend.llm.fm_index import FMIndex, WaveletTree
from tests.llm import corpus
from tests.support import assert_same_rows

PASSAGES = st.lists(
    st.tuples(st.text("abc", min_size=1), st.integers(0, 4)), min_size=1
)


def as_arrays(passages):
    texts, owners = zip(*passages)
    symbols = ["_abc".index(letter) for letter in "".join(texts)]
    return np.array(symbols), np.array(list(map(len, texts))), np.array(owners)


def reference_substring_dedup(rows, width):
    def get_ngrams(text):
        words = corpus.split_words(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    ranked = [
        (inf if doc_id is None else doc_id, doc_id, text) for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, _, text in sorted(ranked, key=lambda row: -row[0]):
        min_rank_by_ngram.update(dict.fromkeys(get_ngrams(text), rank))
    for rank, doc_id, text in ranked:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed_positions = {i + offset for i in starts for offset in range(width)}
        words = corpus.split_words(text)
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), kept_words, sorted(
            removed_positions
        )


def test_wavelet_tree_rank_and_range_minimum_queries():
    rng = np.random.default_rng(1)
    values = rng.integers(3, 40, 256)
    bounds = np.sort(rng.integers(0, 256, (2, 500)), axis=0)
    bounds[1] += 1
    query_values = rng.choice(values, 500)
    tree = WaveletTree(values)
    counts = [
        [(values[:end] == value).sum() for value, end in zip(query_values, ends)]
        for ends in bounds
    ]
    assert tree.rank(query_values, bounds).tolist() == counts
    assert tree.minimum(bounds).tolist() == [
        values[start:end].min() for start, end in bounds.T
    ]


@settings(deadline=None, max_examples=200)
@given(PASSAGES, PASSAGES)
def test_matching_statistics_return_longest_matches_from_earlier_owners(
    passages, patterns
):
    passages = [*passages, ("c", 4)]
    expected = []
    for pattern, owner in patterns:
        earlier_text = " ".join(
            text for text, passage_owner in passages if passage_owner < owner
        )
        for i in range(len(pattern)):
            suffix = pattern[i:]
            expected.append(
                max(n for n in range(len(suffix) + 1) if suffix[:n] in earlier_text)
            )
    index = FMIndex(*as_arrays(passages))
    assert index.matching_statistics(*as_arrays(patterns)).tolist() == expected
    clipped_lengths = index.matching_statistics(*as_arrays(patterns), threshold=3).clip(
        min=2
    )
    assert clipped_lengths.tolist() == [max(2, length) for length in expected]


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (13, {}),
        (13, {"block_bytes": 30_000, "max_per_anchor": 8}),
        (3, {"block_bytes": 60_000}),
    ],
)
def test_removes_exactly_the_ngrams_seen_in_earlier_documents(
    spark, monkeypatch, width, sizes
):
    monkeypatch.setattr(substrings, "_COPIES_PER_SHARD", 3)
    rng = Random(width)
    passages = [corpus.generate_text(rng, size) for size in (12, 13, 14, 60, 60)] + [
        "a b " * 15
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            rng.choice([*passages, corpus.generate_text(rng, 9), passages[3].upper()])
            for _ in range(3)
        )
        for _ in range(80)
    ]
    long_text = corpus.generate_text(rng, 10_000)
    texts += [
        long_text,
        corpus.replace_words(rng, long_text, 400),
        *corpus.EDGE_CASE_TEXTS,
    ]
    same_id_text = corpus.generate_text(rng, 20)
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        (500, same_id_text),
        (500, f"{same_id_text} {same_id_text}"),
    ]
    docs = corpus.make_documents(spark, rows)
    deduped_rows = substrings.remove_repeated_passages(docs, width, **sizes).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            corpus.split_words(row.text),
            [i for span in row.removed for i in range(*span)],
        )
        for row in deduped_rows
    ]
    assert_same_rows(actual, reference_substring_dedup(rows, width))
    assert all(row[:2] in rows for row in deduped_rows if not row.n_removed)
    corpus.assert_extra_columns_kept(deduped_rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "a b c " * 2)]], ids=len
)
def test_input_without_full_ngrams_is_unchanged(spark, rows):
    deduped_rows = substrings.remove_repeated_passages(
        corpus.make_documents(spark, rows)
    ).collect()
    assert_same_rows([row[:2] for row in deduped_rows], rows)


def test_report_matches_reference_sql(spark, sample_folder):
    report = queries.substring_dedup(spark, sample_folder)
    corpus.assert_equals_sql(report, sample_folder, SUBSTRING_DEDUP_SQL)
