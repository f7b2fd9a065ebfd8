"""Deterministic holdout splits and cross-validation folds with exact stratification.

Each class is ordered by a seeded hash and split at exact ranks. The hash values at those ranks
are found with a few histogram passes, so the rows themselves are never sorted or shuffled.
Input DataFrames must have a unique ``row_id`` and a 0/1 ``churned`` column. They are read more
than once, so pass a table scan or a materialized DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.draws import DEFAULT_SEED, random_fraction, random_key

DEFAULT_TEST_SHARE = 0.25
DEFAULT_FOLDS = 3

# Each histogram pass resolves 10 more hash bits, so it returns at most 1,024 rows per cutpoint.
_FIRST_SHIFT, *_FINER_SHIFTS = (54, 44, 34, 24, 14, 4, 0)

ClassSizes = Mapping[int, int]


def get_class_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label."""
    return dict(df.groupBy("churned").count().collect())


def allocate_holdout_quotas(
    sizes: ClassSizes, test_share: float = DEFAULT_TEST_SHARE
) -> dict[int, int]:
    """Allocate test rows (``test_share`` of all rows, rounded up) in proportion to class size.

    Uses the largest remainder method, breaking ties in favour of the smaller label.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, got {test_share}.")
    n_rows = sum(sizes.values())
    n_test = math.ceil(n_rows * Fraction(str(test_share)))
    quotas = {label: size * n_test // n_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * n_test % n_rows), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``subset`` column (``train`` or ``test``), giving each class its exact test quota."""

    def get_cut_ranks(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            label: [quota]
            for label, quota in allocate_holdout_quotas(sizes, test_share).items()
        }

    bucket = _bucket_by_class_rank(
        df, random_key(seed, "split", "row_id"), get_cut_ranks
    )
    return df.withColumn("subset", F.when(bucket == 0, "test").otherwise("train"))


def stratified_folds(
    df: DataFrame,
    n_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    identity: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Add a zero-based ``fold`` column; within a class, fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, got {n_folds}.")

    def get_cut_ranks(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            label: [size * fold // n_folds for fold in range(1, n_folds)]
            for label, size in sizes.items()
        }

    return df.withColumn(
        "fold",
        _bucket_by_class_rank(df, random_key(seed, "fold", *identity), get_cut_ranks),
    )


def stable_split(
    df: DataFrame, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``subset`` column by hashing ``customerid``, or ``row_id`` if the customer ID is null.

    Proportions are approximate, but no customer appears in both subsets or moves between them as
    the table grows.
    """
    random_value = F.when(
        F.isnotnull("customerid"),
        random_fraction(seed, "holdout-customer", "customerid"),
    ).otherwise(random_fraction(seed, "holdout-row", "row_id"))
    return df.withColumn(
        "subset", F.when(random_value < test_share, "test").otherwise("train")
    )


@dataclass
class _CutpointSearch:
    """Search state for finding the key at a given zero-based rank within a class.

    The target key is at offset ``remaining`` in the histogram bin that starts at ``lowest``.
    """

    label: int
    remaining: int
    lowest: int = -(2**63)

    def narrow(self, histogram: Sequence[tuple[int, int, int]]) -> None:
        for label, bin_start, count in histogram:
            if label == self.label and bin_start >= self.lowest:
                if count > self.remaining:
                    self.lowest = bin_start
                    return
                self.remaining -= count


def _bucket_by_class_rank(
    df: DataFrame,
    key: Column,
    get_cut_ranks: Callable[[ClassSizes], Mapping[int, Sequence[int]]],
) -> Column:
    """Return each row's bucket index: the number of cutpoints in its class at or below its key."""

    def get_bin_start(shift: int) -> Column:
        return F.shiftleft(F.shiftright(key, shift), shift)

    def collect_histogram(
        candidates: DataFrame, shift: int
    ) -> list[tuple[int, int, int]]:
        return sorted(
            candidates.groupBy("churned", get_bin_start(shift)).count().collect()
        )

    histogram = collect_histogram(df, _FIRST_SHIFT)
    sizes: dict[int, int] = {}
    for label, _, count in histogram:
        sizes[label] = sizes.get(label, 0) + count
    cuts = [
        _CutpointSearch(label, rank)
        for label, ranks in get_cut_ranks(sizes).items()
        for rank in ranks
        if rank < sizes[label]
    ]
    for cut in cuts:
        cut.narrow(histogram)
    for coarse_shift, fine_shift in zip((_FIRST_SHIFT, *_FINER_SHIFTS), _FINER_SHIFTS):
        unresolved = [cut for cut in cuts if cut.remaining]
        if not unresolved:
            break
        candidate_df = df.filter(
            get_bin_start(coarse_shift).isin([cut.lowest for cut in unresolved])
        )
        histogram = collect_histogram(candidate_df, fine_shift)
        for cut in unresolved:
            cut.narrow(histogram)
    if any(cut.remaining for cut in cuts):
        raise ValueError(
            "Rows cannot be split exactly because their ids are not unique."
        )
    indicators = [
        ((F.col("churned") == cut.label) & (key >= cut.lowest)).cast("int")
        for cut in cuts
    ]
    return sum(indicators, F.lit(0))
