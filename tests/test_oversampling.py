from collections import Counter

import numpy as np
import pytest

from staycast.operators.oversampling import (
    get_neighbour_count,
    oversample,
    generate_synthetic_rows,
    with_class_weights,
)
from staycast.plans import features, sampling
from tests import brute_force
from tests.builders import collect_by_key, make_matrix_table


@pytest.mark.parametrize(
    ("rows", "count"), [(0, 1), (1, 1), (2, 1), (3, 2), (6, 5), (100, 5)]
)
def test_neighbour_count(rows, count):
    assert get_neighbour_count(rows) == count


def test_synthetic_rows_interpolate_neighbours_deterministically(spark):
    vectors = np.random.default_rng(2).normal(size=(1600, 3))
    matrix_df = make_matrix_table(spark, vectors, labels=[0] * 40 + [1] * 1560)
    ranks = {
        (a, b): rank
        for a, rank, b, _ in brute_force.find_neighbours(range(40), vectors[:40], 5)
    }

    rows = collect_by_key(generate_synthetic_rows(matrix_df), "synthetic_no")
    assert sorted(rows) == list(range(1520))
    for row in rows.values():
        base = vectors[row.base_row_id]
        neighbour = vectors[row.neighbour_row_id]
        assert row.churned == 0 and 0 <= row.gap < 1
        assert row.features == list(base + row.gap * (neighbour - base))
    rank_counts = Counter(
        ranks[row.base_row_id, row.neighbour_row_id] for row in rows.values()
    )
    assert sorted(rank_counts) == [1, 2, 3, 4, 5] and min(rank_counts.values()) > 240
    assert len({row.base_row_id for row in rows.values()}) == 40
    assert np.mean([row.gap for row in rows.values()]) == pytest.approx(0.5, abs=0.03)
    assert (
        collect_by_key(
            generate_synthetic_rows(matrix_df.repartition(7)), "synthetic_no"
        )
        == rows
    )


def test_oversample_leaves_balanced_classes_unchanged(spark):
    matrix_df = make_matrix_table(spark, [[1], [2], [3], [4]], labels=[0, 1, 0, 1])
    assert collect_by_key(
        oversample(matrix_df).select(*matrix_df.columns), "row_id"
    ) == collect_by_key(matrix_df, "row_id")


@pytest.mark.parametrize("labels", [[0, 0, 0], [0, 0, 1], []])
def test_rejects_class_with_fewer_than_two_rows(spark, labels):
    with pytest.raises(ValueError, match="at least two training rows"):
        generate_synthetic_rows(make_matrix_table(spark, [[1.0]] * len(labels), labels))


def test_class_weights_balance_the_classes(spark):
    weighted_df = with_class_weights(
        make_matrix_table(spark, [[1.0]] * 7, [0] * 5 + [1] * 2)
    )
    assert dict(weighted_df.groupBy("churned").sum("weight").collect()) == {
        0: 5.0,
        1: 5.0,
    }


@pytest.mark.parametrize("query", [sampling.smote_oversample, sampling.smote_approx])
def test_smote_queries_balance_class_counts(spark, small_dir, query):
    class_counts = collect_by_key(sampling.class_balance(spark, small_dir), "churned")
    rows = collect_by_key(query(spark, small_dir), "synthetic_no")
    assert sorted(rows) == list(
        range(class_counts[0].total_rows - class_counts[1].total_rows)
    )


def test_balanced_training_set_does_not_leak_test_rows(spark, small_dir):
    matrix = collect_by_key(features.training_matrix(spark, small_dir), "row_id")
    rows = sampling.balanced_training_set(spark, small_dir).collect()
    original_rows = {row.row_id: row for row in rows if row.subset != "synthetic"}
    assert {
        key: (key, row.features, row.churned) for key, row in original_rows.items()
    } == matrix
    for row in rows:
        assert (row.fold is None) == (row.subset == "test")
        if row.subset == "synthetic":
            parents = (
                original_rows[row.base_row_id],
                original_rows[row.neighbour_row_id],
            )
            assert {(parent.subset, parent.churned) for parent in parents} == {
                ("train", 1)
            }
    fold_counts = Counter(
        (row.churned, row.fold) for row in rows if row.subset != "test"
    )
    assert (
        len(fold_counts) == 6
        and max(fold_counts.values()) - min(fold_counts.values()) <= 1
    )
    assert (
        sum(size if label else -size for (label, _), size in fold_counts.items()) == 0
    )
