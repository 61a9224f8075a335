"""Deterministic train/test splits and fold assignment.

Rows are assigned by hashing their key with a seed. Unlike ``rand`` and ``randomSplit``, this does
not depend on row order or partitioning, so a retried task produces the same assignment.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 0
TRAIN_FRACTION = 0.7

_MANTISSA_BITS = 53


def uniform_hash(*key_cols: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key columns and seed to a uniformly distributed value in [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def side(
    *key_cols: str, seed: int = DEFAULT_SEED, train_fraction: float = TRAIN_FRACTION
) -> Column:
    """Assign each row to ``train`` with probability ``train_fraction``, otherwise to ``test``."""
    return F.when(
        uniform_hash(*key_cols, seed=seed) < train_fraction, "train"
    ).otherwise("test")


def assign_fold(*key_cols: str, folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each row a fold number from 1 to ``folds`` with equal probability."""
    return (uniform_hash(*key_cols, seed=seed) * folds).cast("int") + 1


def is_in_split(name: str) -> Column:
    """Check whether a row's ``side`` column matches the given split name."""
    return F.col("side") == name
