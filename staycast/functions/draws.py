"""Deterministic, hash-based pseudo-random values.

``rand()`` depends on partitioning and row order, so its output can change on a rerun or task retry.
These functions hash a seed, a salt and the row's key columns instead. Different salts give
independent values for the same row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


def random_key(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return a uniform 64-bit integer, usable as a sort key to randomise row order."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_columns)


def random_fraction(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return a uniform double in [0, 1)."""
    bits = F.shiftrightunsigned(
        random_key(seed, salt, *key_columns), 64 - _MANTISSA_BITS
    )
    return bits / float(2**_MANTISSA_BITS)


def random_index(
    size: Column | int, seed: int, salt: str, *key_columns: Column | str
) -> Column:
    """Return a uniform integer from 0 to ``size - 1``."""
    return F.pmod(random_key(seed, salt, *key_columns), F.lit(size))
