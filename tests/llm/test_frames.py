"""Tests for the DataFrame helpers shared by the operators."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetmend.llm.frames import split_by_hash_filter
from fleetmend.llm.tiles import chunk_buckets, build_tiles


@pytest.mark.parametrize(("slots", "most_suspects"), [(1, 200), (64, 60), (2**22, 10)])
def test_hash_filter_preserves_rows_and_has_no_false_negatives(
    spark, slots, most_suspects
):
    df = spark.range(200).toDF("key")
    keys_df = spark.range(0, 200, 20).toDF("key")
    candidates, unmatched = (
        [row.key for row in part.collect()]
        for part in split_by_hash_filter(df, keys_df, slots)
    )
    assert sorted(candidates + unmatched) == list(range(200))
    assert (
        set(range(0, 200, 20)) <= set(candidates) and len(candidates) <= most_suspects
    )


def test_single_bucket_tiles_cover_all_pairs_and_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    chunks_df = chunk_buckets(
        session.range(200).selectExpr("id % 1 AS bucket", "id AS member"), 10
    )
    result_df = build_tiles(chunks_df, chunks_df).select(
        F.spark_partition_id(), F.size("left") * F.size("right")
    )
    pair_counts = Counter()
    for partition_id, n_pairs in result_df.collect():
        pair_counts[partition_id] += n_pairs
    assert (
        pair_counts.total() == 200**2
        and max(pair_counts.values()) < pair_counts.total() / 4
    )
