"""Tests comparing near-duplicate vector groups with the full cosine similarity matrix."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetmend.llm import embeddings, queries
from fleetmend.llm.definitions import EMBEDDING_GROUPS_SQL
from tests.llm import corpus
from tests.support import assert_same_rows, make_dataframe


def group_near_duplicates(spark, rows, **options):
    vectors_df = make_dataframe(
        spark, "vec_id long, embedding array<double>", rows
    ).repartition(3)
    input_df = vectors_df.withColumns({"node": F.lit("x"), "first": F.lit("y")})
    return embeddings.find_near_duplicate_vectors(input_df, **options).collect()


@pytest.mark.parametrize("decay", [1.0, 0.6])
def test_finds_all_pairs_with_and_without_dominant_dimensions(spark, decay):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 22))[rng.integers(60, size=500) ** 2 // 60]
    vectors = (centroids + 0.35 * rng.normal(size=(500, 22))) * decay ** np.arange(22)
    vectors = np.vstack([vectors, vectors[[3] * 200], 2 * vectors[:20]])
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = corpus.least_reachable(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, int(adjacency[i].sum()), root, i == root) for i, root in roots.items()
    ]
    block_rows = 300 if decay == 1 else 40
    assert_same_rows(
        group_near_duplicates(
            spark, enumerate(vectors.tolist()), block_rows=block_rows
        ),
        expected,
    )


def test_invalid_vectors_have_no_matches(spark):
    singletons = 2 * [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] + [
        [1.0, 0.0, 0.0]
    ]
    rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [1.0, 0.1]),
    ]
    matched = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected = [(i, 0, i, True) for i in range(len(singletons))] + matched
    assert_same_rows(
        group_near_duplicates(spark, [*enumerate(singletons), *rows]), expected
    )


def test_threshold_comparison_uses_double_precision(spark):
    above, below = 0.9 + 1e-12, 0.9 - 1e-12
    vectors = [
        [1, 0],
        [above, (1 - above**2) ** 0.5],
        [below, -((1 - below**2) ** 0.5)],
    ]
    assert [
        row.n_links for row in sorted(group_near_duplicates(spark, enumerate(vectors)))
    ] == [1, 1, 0]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(spark, []) == []


def test_report_matches_reference_sql(spark, sample_folder):
    result_df = queries.embedding_groups(spark, sample_folder)
    corpus.assert_equals_sql(result_df, sample_folder, EMBEDDING_GROUPS_SQL)
