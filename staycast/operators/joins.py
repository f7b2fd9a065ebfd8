"""Many-to-one joins against a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup`` using null-safe equality.

    Adaptive query execution broadcasts ``lookup`` if it is small, and otherwise splits skewed
    partitions of ``df``. It can split them only when both sides are shuffled for the join
    itself. Plain equality would reuse the partitioning of an aggregated ``lookup`` and leave a
    hot key in one task; null-safe equality hashes different expressions, forcing a new shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
