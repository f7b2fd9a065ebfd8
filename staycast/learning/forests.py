"""Random forests trained in parallel by tree, for training sets of bounded size.

Training a deep forest level by level repeatedly sends millions of nodes to the tasks. Instead, a
single shuffle replicates the binned rows (one byte per feature) to every task, and each task
trains its assigned trees locally. Trees are stored as flat arrays, using 13 bytes per node.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.learning.histograms import (
    BINS,
    as_arrays,
    find_best_splits,
    find_thresholds,
    score_column,
    to_bins,
)
from staycast.operators.cell_search import to_vector_matrix
from staycast.session import ship_package
from staycast.sources import files


class Tree(NamedTuple):
    """A decision tree stored as flat arrays.

    At each node, rows whose bin for ``feature`` is at most ``cut`` go to node ``left``, and the
    rest go to ``left + 1``. A leaf points to itself. ``value`` is the churn rate per node, and
    ``gain`` is the total impurity decrease per feature.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray


_TREE_FIELDS = (
    "feature array<int>, cut array<tinyint>, left array<int>, value array<float>, "
    "gain array<double>, tree_no bigint"
)


@dataclass(frozen=True, eq=False)
class PackedForest:
    """A forest of array-backed trees over features binned by ``thresholds``."""

    thresholds: Sequence[np.ndarray]
    trees: Sequence[Tree]

    def probabilities(self, configs: Sequence[tuple[int, int]]) -> Column:
        """Score ``features``, returning one churn probability per (tree count, depth) config.

        Truncating the forest to a tree count and depth is equivalent to fitting with that config.
        """
        spark = SparkSession.active()
        ship_package(spark)
        broadcast_forest = spark.sparkContext.broadcast(self)
        return score_column(
            lambda vectors: _predict(broadcast_forest.value, configs, vectors)
        )

    def importances(self) -> list[float]:
        """Return normalized impurity-based feature importances, weighting all trees equally."""
        per_tree = [
            tree.gain / tree.gain.sum() for tree in self.trees if tree.gain.any()
        ]
        return np.mean(per_tree or [self.trees[0].gain], axis=0).tolist()

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        ship_package(spark)
        broadcast_trees = spark.sparkContext.broadcast(self.trees)

        def serialize_trees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tree_id in batch["id"].to_pylist():
                    fields = {
                        **broadcast_trees.value[tree_id]._asdict(),
                        "tree_no": tree_id,
                    }
                    yield pa.record_batch(
                        {name: [value] for name, value in fields.items()}
                    )

        trees_df = spark.range(len(self.trees)).mapInArrow(
            serialize_trees, _TREE_FIELDS
        )
        trees_df.write.parquet(f"{path}/trees")
        files.write_json(
            spark, f"{path}/thresholds.json", [t.tolist() for t in self.thresholds]
        )

    @staticmethod
    def is_saved_in(spark: SparkSession, path: str) -> bool:
        return files.exists(spark, f"{path}/thresholds.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PackedForest:
        thresholds = files.read_json(spark, f"{path}/thresholds.json")
        table = spark.read.parquet(f"{path}/trees").toArrow()
        trees = [
            Tree(*[table[name][i].values.to_numpy() for name in Tree._fields])
            for i in np.argsort(table["tree_no"].to_numpy())
        ]
        return cls([np.array(edges, float) for edges in thresholds], trees)


def grow_forest(
    df: DataFrame, num_trees: int, max_depth: int, seed: int
) -> PackedForest:
    """Train a forest on bootstrap samples using Gini impurity. Each task holds all rows.

    A tree depends only on the rows, the seed and its index, not on which task trains it.
    """
    ship_package(df.sparkSession)
    thresholds = find_thresholds(df, seed)
    num_tasks = min(num_trees, df.sparkSession.sparkContext.defaultParallelism)

    def fit_trees(
        task_id: int, blocks: Iterable[tuple[int, bytes]]
    ) -> Iterator[tuple[int, Tree]]:
        _, *columns = zip(*sorted(pickle.loads(block) for _, block in blocks))
        training_arrays = [np.concatenate(chunks) for chunks in columns]
        for tree_id in range(task_id, num_trees, num_tasks):
            rng = np.random.default_rng([seed % 2**64, tree_id])
            yield tree_id, _grow_tree(*training_arrays, max_depth, rng)

    trees_by_id = (
        as_arrays(df)
        .withColumn("place", F.monotonically_increasing_id())
        .mapInArrow(partial(_pack_binned_batches, thresholds), "block binary")
        .rdd.flatMap(lambda row: [(task_id, row.block) for task_id in range(num_tasks)])
        .partitionBy(num_tasks, int)
        .mapPartitionsWithIndex(fit_trees)
        .collectAsMap()
    )
    return PackedForest(
        thresholds, [trees_by_id[tree_id] for tree_id in range(num_trees)]
    )


def _pack_binned_batches(
    thresholds: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins = np.ascontiguousarray(to_bins(to_vector_matrix(batch), thresholds).T)
        labels = batch["churned"].to_numpy().astype(np.int8)
        weights = batch["weight"].to_numpy()
        block = (batch["place"][0].as_py(), bins, labels, weights)
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _grow_tree(
    bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
    rng: np.random.Generator,
) -> Tree:
    """Grow a tree level by level, splitting each impure node on its own random feature subset."""
    num_rows, num_features = bins.shape
    subset_size = math.ceil(math.sqrt(num_features))
    weights = weights * np.bincount(
        rng.integers(num_rows, size=num_rows), minlength=num_rows
    )
    in_bag = np.flatnonzero(weights)
    starts = in_bag * num_features
    labels = labels[in_bag].astype(np.intp)
    weights = weights[in_bag]
    # Node indices are relative to the level; ``totals`` holds each node's total and churned weight.
    node = np.zeros(len(in_bag), np.intp)
    totals = np.array([[weights.sum()], [weights @ labels]])
    levels = []
    gain = np.zeros(num_features)
    level_offset = 0
    while num_nodes := totals.shape[1]:
        feature = np.zeros(num_nodes, np.int32)
        cut = np.full(num_nodes, BINS, np.int8)
        left = np.arange(level_offset, level_offset + num_nodes, dtype=np.int32)
        levels.append((feature, cut, left, (totals[1] / totals[0]).astype(np.float32)))
        level_offset += num_nodes
        is_impure = (totals[1] > 0) & (totals[1] < totals[0])
        impure = np.flatnonzero(is_impure)
        if len(levels) > max_depth or not len(impure):
            break
        active_rows = np.flatnonzero((node >= 0) & is_impure[node])
        starts = starts[active_rows]
        labels = labels[active_rows]
        weights = weights[active_rows]
        node = (np.cumsum(is_impure) - 1)[node[active_rows]]
        subsets = (
            rng.random((len(impure), num_features))
            .argsort(axis=1)[:, :subset_size]
            .T.copy()
        )
        hist_offsets = (labels * len(impure) + node) * BINS
        histograms = np.empty((2, len(impure), subset_size, BINS))
        for i, features in enumerate(subsets):
            hist_indices = hist_offsets + bins.take(starts + features[node])
            sums = np.bincount(hist_indices, weights, 2 * len(impure) * BINS)
            histograms[:, :, i] = sums.reshape(2, -1, BINS)
        histograms[0] += histograms[1]
        splits = find_best_splits(histograms)
        best_features = subsets[splits.feature, np.arange(len(impure))]
        has_gain = splits.gain > 0
        children = np.where(has_gain, 2 * np.cumsum(has_gain) - 2, -2)
        parents = impure[has_gain]
        feature[parents], cut[parents] = best_features[has_gain], splits.cut[has_gain]
        left[parents] = level_offset + children[has_gain]
        gain += np.bincount(best_features, splits.gain, num_features)
        node = children[node] + (
            bins.take(starts + best_features[node]) > splits.cut[node]
        )
        totals = splits.sides[:, has_gain].reshape(2, 2 * len(parents))
    return Tree(*map(np.concatenate, zip(*levels)), gain)


def _predict(
    forest: PackedForest, configs: Sequence[tuple[int, int]], vectors: np.ndarray
) -> np.ndarray:
    bins = to_bins(vectors, forest.thresholds).T.astype(np.int8, order="C")
    starts = np.arange(len(bins)) * bins.shape[1]
    tree_counts, depths = np.array(configs).T
    sums = np.zeros((len(configs), len(bins)))
    for tree_id, tree in enumerate(forest.trees[: tree_counts.max()]):
        node = np.zeros(len(bins), np.intp)
        for depth in range(depths.max() + 1):
            if depth:
                goes_right = bins.take(
                    starts + tree.feature.take(node)
                ) > tree.cut.take(node)
                node = (tree.left.take(node) + goes_right).astype(np.intp)
            for config_index in np.flatnonzero(
                (depths == depth) & (tree_counts > tree_id)
            ):
                sums[config_index] += tree.value.take(node)
    return sums / tree_counts[:, None]
