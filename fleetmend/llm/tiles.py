"""Joins bucket members in tiles (pairs of chunks), so that no task has to hold a large bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmend.operators.joins import join_lookup


def chunk_buckets(
    members: DataFrame, chunk_size: int, min_members: int = 1
) -> DataFrame:
    """Hash each ``bucket``'s ``member`` values into ``members`` arrays of about ``chunk_size``.

    The merge hint prevents broadcasting the members. Spark estimates the size of exploded rows from
    their input, and would otherwise collect tens of millions of them on the driver.
    """
    bucket_sizes = (
        members.groupBy("bucket").count().filter(F.col("count") >= min_members)
    )
    chunk_id = F.pmod(F.xxhash64("member"), F.ceil(F.col("count") / chunk_size))
    return (
        join_lookup(members.hint("merge"), bucket_sizes, ["bucket"])
        .groupBy("bucket", chunk_id.alias("chunk"))
        .agg(F.collect_list("member").alias("members"))
    )


def build_tiles(left_chunks: DataFrame, right_chunks: DataFrame) -> DataFrame:
    """Return one row per pair of ``left`` and ``right`` chunks to compare within a bucket.

    The result is repartitioned to distribute each bucket's tiles across all tasks.
    """

    def rename_for_side(chunks: DataFrame, side: str) -> DataFrame:
        return chunks.withColumnsRenamed({"chunk": f"{side}_chunk", "members": side})

    tiles = rename_for_side(left_chunks, "left").join(
        rename_for_side(right_chunks, "right"), "bucket"
    )
    return tiles.repartition("bucket", "left_chunk", "right_chunk")
