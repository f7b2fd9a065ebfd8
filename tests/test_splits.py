from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staycast.operators.splits import (
    allocate_holdout_quotas,
    stable_split,
    stratified_folds,
    stratified_split,
)
from staycast.plans import sampling
from tests.builders import collect_by_key, get_executed_plan


def make_labelled_df(spark, retained, churned):
    return spark.range(retained + churned).select(
        (F.col("id") * 7 - 50).alias("row_id"),
        (F.col("id") < churned).cast("int").alias("churned"),
    )


def count_by_columns(df, *columns):
    return Counter(
        {tuple(row[:-1]): row[-1] for row in df.groupBy(*columns).count().collect()}
    )


@given(st.integers(1, 10**15), st.integers(1, 10**15))
def test_quotas_sum_to_holdout_size_and_preserve_class_proportions(retained, churned):
    quotas = allocate_holdout_quotas({0: retained, 1: churned})
    total_rows = retained + churned
    test_rows = -(-total_rows // 4)
    assert quotas[0] + quotas[1] == test_rows
    assert 2 * abs(quotas[1] * total_rows - churned * test_rows) <= total_rows


def test_quota_remainder_tie_favours_retained_class():
    assert allocate_holdout_quotas({0: 2, 1: 2}) == {0: 1, 1: 0}


@pytest.mark.parametrize(
    "sizes", [(0, 0), (1, 0), (2, 2), (7, 1), (2_500_003, 400_001)]
)
def test_split_and_folds_have_exact_sizes(spark, sizes):
    df = make_labelled_df(spark, *sizes)
    quotas = allocate_holdout_quotas(
        {label: size for label, size in enumerate(sizes) if size}
    )
    subset_counts = count_by_columns(stratified_split(df), "churned", "subset")
    fold_counts = count_by_columns(stratified_folds(df), "churned", "fold")
    for label, size in enumerate(sizes):
        assert subset_counts[label, "test"] == quotas.get(label, 0)
        assert subset_counts[label, "train"] == size - quotas.get(label, 0)
        fold_sizes = [fold_counts[label, fold] for fold in range(3)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


def test_split_depends_on_the_seed_but_not_on_partitioning(spark):
    df = make_labelled_df(spark, 800, 200)
    split = collect_by_key(stratified_split(df), "row_id")
    assert collect_by_key(stratified_split(df.repartition(3)), "row_id") == split
    assert collect_by_key(stratified_split(df, seed=1), "row_id") != split
    lower_half = [split[row_id].subset for row_id in sorted(split)[:500]]
    assert lower_half.count("test") / 500 == pytest.approx(0.25, abs=2 / 1000**0.5)


def test_stratified_split_does_not_shuffle(spark):
    assert "Exchange" not in get_executed_plan(
        stratified_split(make_labelled_df(spark, 80, 20))
    )


def test_stratified_split_rejects_duplicate_row_ids(spark):
    with pytest.raises(ValueError, match="not unique"):
        stratified_split(make_labelled_df(spark, 8, 0).withColumn("row_id", F.lit(1)))


def test_stable_split_groups_by_customer_and_preserves_assignments(spark):
    customerid = F.when(F.col("row_id") % 5 != 0, F.floor(F.col("row_id") / 20))
    df = make_labelled_df(spark, 4000, 0).withColumn("customerid", customerid)
    full_split = collect_by_key(stable_split(df), "row_id")
    assert (
        collect_by_key(stable_split(df.filter("row_id < 900")), "row_id").items()
        <= full_split.items()
    )
    assignments = {
        (row.customerid, row.subset)
        for row in full_split.values()
        if row.customerid is not None
    }
    assert len(assignments) == len(dict(assignments))
    assert (
        abs(Counter(dict(assignments).values())["test"] - len(assignments) / 4)
        <= 2 * len(assignments) ** 0.5
    )
    assert {row.subset for row in full_split.values() if row.customerid is None} == {
        "train",
        "test",
    }


def test_sampling_plan_sizes_match_class_balance(spark, medium_dir):
    subset_counts = count_by_columns(
        sampling.stratified_split(spark, medium_dir), "churned", "subset"
    )
    fold_counts = count_by_columns(
        sampling.stratified_folds(spark, medium_dir), "churned"
    )
    stable_counts = count_by_columns(
        sampling.stable_holdout_split(spark, medium_dir), "churned"
    )
    for expected in sampling.class_balance(spark, medium_dir).collect():
        assert subset_counts[expected.churned, "test"] == expected.test_rows
        assert subset_counts[expected.churned, "train"] == expected.train_rows
        assert (
            fold_counts[expected.churned,]
            == stable_counts[expected.churned,]
            == expected.total_rows
        )
