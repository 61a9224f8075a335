"""A lookup join that stays parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key. Null keys never match.

    Adaptive query execution splits a skewed partition only if both join sides come directly from
    a shuffle. A lookup table just aggregated by the same keys does not, so the hot key would
    go to a single task. Joining on a struct of the keys forces a separate shuffle of that table.
    Spark still broadcasts a side that turns out to be small.
    """
    value_columns = [column for column in lookup_df.columns if column not in keys]
    keyed_lookup = lookup_df.dropna(subset=list(keys)).select(
        F.struct(*keys).alias("_key"), *value_columns
    )
    return df.join(keyed_lookup, F.struct(*keys) == F.col("_key"), how).drop("_key")
