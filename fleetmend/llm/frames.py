"""DataFrame helpers shared by the operators: row keys, temporary columns and checkpointing."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmend.sources.scratch import scratch_folder

_MAX_ID = 2**63 - 1
_PREFILTER_SLOTS = 2**22


def document_key() -> Column:
    """Return a key that identifies and orders documents, even with null or duplicate ids."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("rank"),
        F.xxhash64("text").alias("text_hash"),
    )


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def wrap_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add temporary columns without name clashes."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unwrap_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct. Results replace columns of the same name or are appended."""
    remaining = dict(result_cols)
    row_cols = [
        remaining.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *row_cols, *(column.alias(name) for name, column in remaining.items())
    )


def once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer cannot duplicate it."""
    return F.explode(F.array(expr))


def estimate_num_groups(rows: DataFrame, weight: Column, target_weight: int) -> int:
    """Return the number of hash buckets needed for each to total about ``target_weight``."""
    total_weight = rows.agg(F.sum(weight)).first()[0] or 0
    return max(1, math.ceil(total_weight / target_weight))


def split_by_hash_filter(
    rows: DataFrame, lookup_keys: DataFrame, n_slots: int = _PREFILTER_SLOTS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in ``lookup_keys`` and the rest.

    Keys are hashed into ``n_slots`` slots, and only occupied slots are broadcast, so ``rows`` is
    not shuffled. False positives increase with occupancy; there are no false negatives.
    """
    slot = F.pmod(F.xxhash64("key"), F.lit(n_slots))
    occupied_slots = F.broadcast(lookup_keys.select(slot.alias("taken")).distinct())
    join_condition = slot == F.col("taken")
    return rows.join(occupied_slots, join_condition, "left_semi"), rows.join(
        occupied_slots, join_condition, "left_anti"
    )


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint a small result to shared storage and delete its large upstream shuffle files."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_folder(rows.sparkSession))
    checkpointed = rows.checkpoint()
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed
