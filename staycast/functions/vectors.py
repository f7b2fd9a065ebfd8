"""Column expressions for feature vectors stored as ``array<double>``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def interpolate(start: Column | str, end: Column | str, fraction: Column) -> Column:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``."""
    return F.zip_with(start, end, lambda a, b: a + fraction * (b - a))


def replace_slice(vector: Column | str, offset: Column, values: Column) -> Column:
    """Replace a slice of the vector with ``values``, starting at the zero-based ``offset``."""
    head = F.slice(vector, 1, offset)
    tail = F.slice(vector, offset + F.size(values) + 1, F.size(vector))
    return F.concat(head, values, tail)


def pick(vector: str, indices: Sequence[int]) -> Column:
    """Select the elements at the zero-based ``indices``, in the given order."""
    return F.array(*[F.col(vector)[index] for index in indices])
