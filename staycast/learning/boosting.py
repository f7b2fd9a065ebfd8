"""Train multiple gradient-boosted models in shared passes over the data.

Rows are cached on the executors as blocks of binned features and margins. One Spark job aggregates
the histograms for the next tree level of every model, so a whole parameter grid takes as many jobs
as its largest fit. Histograms are computed only for the smaller child of a split; its sibling's are
derived by subtraction from the parent's.

The models match those of MLlib's ``GBTClassifier``, except that all sums are exact. Ties between
splits therefore go to the first candidate, whereas in MLlib they depend on floating-point rounding.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.learning.histograms import (
    BINS,
    as_arrays,
    find_best_splits,
    score_column,
    to_bins,
)
from staycast.operators.cell_search import to_vector_matrix
from staycast.session import ship_package

# In units of rows * models: the cost of task startup, and the maximum workload per task.
_TASK_START = 80_000
_TARGET_TASK_SIZE = 8_000_000
_BATCHES_PER_BLOCK = 8
# Above this many tasks, treeReduce merges histograms on the executors before they reach the driver.
_DIRECT_TASKS = 48
# Recompute the margins from the binned data after this many trees to keep the RDD lineage short.
_MAX_LINEAGE_TREES = 20
# Limit on models * leaves * features, which keeps a task's histograms under 10 MB.
_MAX_PASS_SIZE = 2**16
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class FitSpec(NamedTuple):
    """Hyperparameters of one model, trained on all rows outside the ``held_out`` fold."""

    held_out: int | None
    trees: int
    max_depth: int
    learning_rate: float


@dataclass
class Node:
    """A node in a list-backed tree. Bins <= ``cut`` go to ``left``, the others to ``left + 1``."""

    weight: float
    value: float
    feature: int = -1
    cut: int = 0
    left: int = -1
    gain: float = 0.0


Tree = list[Node]
Histograms = dict[FitSpec, np.ndarray]
# Tree format sent to tasks: (node, feature, cut, left) per split, and a margin increment per node.
_SplitRules = list[tuple[int, int, int, int]]
_MarginUpdates = Mapping[FitSpec, Sequence[tuple[_SplitRules, list[float]]]]


class _Block(NamedTuple):
    """Binned training rows for one held-out fold, with -1/+1 labels and per-model margins."""

    bins: np.ndarray
    sign: np.ndarray
    weight: np.ndarray | None
    margins: dict[FitSpec, np.ndarray | float]


def can_train_jointly(fits: Sequence[FitSpec], width: int) -> bool:
    """Return whether all fits are supported and their histograms for a level fit in one job."""
    params_supported = all(
        fit.trees > 0 and fit.max_depth > 0 and 0 < fit.learning_rate <= 1
        for fit in fits
    )
    return (
        params_supported
        and sum(2**fit.max_depth for fit in fits) * max(width, BINS) <= _MAX_PASS_SIZE
    )


def tree_weight(learning_rate: float, tree_index: int) -> float:
    """Return 1.0 for the first tree, which fits the labels directly, else the learning rate."""
    return float(learning_rate) if tree_index else 1.0


def boost(
    rows: DataFrame,
    fits: Sequence[FitSpec],
    thresholds: Mapping[int | None, Sequence[np.ndarray]],
) -> dict[FitSpec, list[Tree]]:
    """Train the trees of each fit on ``rows``, using the bin thresholds for its held-out fold."""
    sc = rows.sparkSession.sparkContext
    ship_package(rows.sparkSession)
    weighted = "weight" in rows.columns
    rows = as_arrays(rows)
    num_rows, total_weight = rows.agg(F.count("*"), F.sum("weight")).first()
    # Residuals are at most 4 in magnitude, so this is an upper bound on every sum.
    bound = 2.0 ** math.ceil(math.log2(4 * total_weight))
    workload = num_rows * len(fits)
    num_cores = sc.defaultParallelism
    num_tasks = max(
        math.ceil(math.sqrt(workload / _TASK_START)),
        math.ceil(workload / _TARGET_TASK_SIZE),
    )
    num_tasks = min(
        num_tasks, num_cores * math.ceil(workload / num_cores / _TARGET_TASK_SIZE)
    )
    binned = (
        _deal(rows, num_tasks)
        .mapInArrow(
            partial(_pack_binned_blocks, fits, thresholds, weighted, bound),
            "block binary",
        )
        .rdd.map(lambda row: pickle.loads(row.block))
        .persist(_STORAGE_LEVEL)
    )
    ensembles: dict[FitSpec, list[Tree]] = {fit: [] for fit in fits}
    updates: dict[FitSpec, list] = {fit: [] for fit in fits}
    cached_rdds: list[RDD[_Block]] = []
    try:
        # Truncate the lineage, or the upstream plan would be sent with every task of every level.
        binned.checkpoint()
        binned.count()
        for tree_index in range(max(fit.trees for fit in fits)):
            active_fits = [fit for fit in ensembles if tree_index < fit.trees]
            if tree_index % _MAX_LINEAGE_TREES:
                blocks = cached_rdds[-1].map(
                    partial(
                        _update_margins, {fit: updates[fit][-1:] for fit in active_fits}
                    )
                )
            else:
                broadcast_updates = sc.broadcast(
                    {fit: updates[fit] for fit in active_fits}
                )
                blocks = binned.map(
                    partial(_apply_broadcast_updates, broadcast_updates)
                )
            cached_rdds.append(blocks.persist(_STORAGE_LEVEL))
            for fit, tree in _grow_next_trees(
                blocks, active_fits, tree_index == 0, bound
            ).items():
                ensembles[fit].append(tree)
                updates[fit].append(_build_margin_update(fit, tree_index, tree))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in (binned, *cached_rdds):
            blocks.unpersist()
    return ensembles


def boosted_probabilities(
    models: Sequence[tuple[FitSpec, Sequence[Tree]]], thresholds: Sequence[np.ndarray]
) -> Column:
    """Return a column with each model's churn probability for the row's ``features``."""
    broadcast_updates = SparkSession.active().sparkContext.broadcast(
        {
            fit: [
                _build_margin_update(fit, *indexed_tree)
                for indexed_tree in enumerate(trees)
            ]
            for fit, trees in models
        }
    )
    fits = [fit for fit, _ in models]

    def predict(vectors: np.ndarray) -> np.ndarray:
        dummy_labels = np.zeros(len(vectors), np.int8)
        block = _Block(
            to_bins(vectors, thresholds), dummy_labels, None, dict.fromkeys(fits, 0.0)
        )
        margins = _apply_broadcast_updates(broadcast_updates, block).margins
        return 1 / (1 + np.exp(-2 * np.array([margins[fit] for fit in fits])))

    return score_column(predict)


def _deal(rows: DataFrame, num_tasks: int) -> DataFrame:
    """Balance rows over at most ``num_tasks`` partitions, shuffling only to add partitions."""
    num_partitions = rows.rdd.getNumPartitions()
    if num_partitions < num_tasks:
        return rows.repartition(num_tasks)
    return rows.coalesce(
        math.ceil(num_partitions / math.ceil(num_partitions / num_tasks))
    )


def _build_margin_update(
    fit: FitSpec, tree_index: int, tree: Tree
) -> tuple[_SplitRules, list[float]]:
    return _get_split_rules(tree), [
        tree_weight(fit.learning_rate, tree_index) * node.value for node in tree
    ]


def _grow_next_trees(
    blocks: RDD[_Block], fits: Sequence[FitSpec], first: bool, bound: float
) -> dict[FitSpec, Tree]:
    """Grow the next tree for each fit, running one Spark job per level."""
    trees: dict[FitSpec, Tree] = {fit: [] for fit in fits}
    pending_nodes = {fit: [0] for fit in fits}
    parent_histograms = {}
    depth = 0
    while pending_nodes:
        requested = {
            fit: (_get_split_rules(trees[fit]), nodes)
            for fit, nodes in pending_nodes.items()
        }
        partial_sums = blocks.mapPartitions(
            partial(_compute_partition_histograms, requested, first, bound)
        )
        merge_on_driver = blocks.getNumPartitions() <= _DIRECT_TASKS
        sums = (
            partial_sums.reduce(_merge_histograms)
            if merge_on_driver
            else partial_sums.treeReduce(_merge_histograms)
        )
        depth += 1
        for fit, histograms in sums.items():
            tree, nodes = trees[fit], pending_nodes.pop(fit)
            if tree:
                nodes = nodes + [node + 1 if node % 2 else node - 1 for node in nodes]
                histograms = np.concatenate(
                    [histograms, parent_histograms[fit] - histograms], axis=1
                )
            else:
                weight, target_sum = histograms[:, 0, 0].sum(axis=1).tolist()
                tree.append(Node(weight, target_sum / weight))
            parent_histograms[fit], smaller_children = _split_nodes(
                tree, nodes, histograms
            )
            if smaller_children and depth < fit.max_depth:
                pending_nodes[fit] = smaller_children
    return trees


def _split_nodes(
    tree: Tree, nodes: list[int], histograms: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Split the nodes with positive gain; return their histograms and their smaller children."""
    splits = find_best_splits(histograms)
    split_indices = np.flatnonzero(splits.gain > 0)
    smaller_children = []
    for index in split_indices:
        node = tree[nodes[index]]
        node.feature, node.cut, node.gain = (
            field[index].item() for field in splits[:3]
        )
        node.left = len(tree)
        weights, target_sums = splits.sides[:, index].tolist()
        tree.extend(
            Node(weight, target_sum / weight)
            for weight, target_sum in zip(weights, target_sums)
        )
        smaller_children.append(node.left + (weights[1] < weights[0]))
    return histograms[:, split_indices], smaller_children


def _get_split_rules(tree: Tree) -> _SplitRules:
    return [
        (node_id, node.feature, node.cut, node.left)
        for node_id, node in enumerate(tree)
        if node.left >= 0
    ]


def _quantize_for_exact_sum(values: np.ndarray, bound: float) -> np.ndarray:
    """Round off the low-order bits so that sums up to ``bound`` are order-independent."""
    return (values + 3 * bound) - 3 * bound


def _pack_binned_blocks(
    fits: Sequence[FitSpec],
    thresholds: Mapping[int | None, Sequence[np.ndarray]],
    weighted: bool,
    bound: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
        table = pa.Table.from_batches(chunk)
        for fold, fold_thresholds in thresholds.items():
            rows = (
                table
                if fold is None
                else table.filter(table["fold"].to_numpy() != fold)
            )
            if len(rows):
                block = _Block(
                    to_bins(to_vector_matrix(rows), fold_thresholds),
                    (2 * rows["churned"].to_numpy() - 1).astype(np.int8),
                    (
                        _quantize_for_exact_sum(rows["weight"].to_numpy(), bound)
                        if weighted
                        else None
                    ),
                    {fit: 0.0 for fit in fits if fit.held_out == fold},
                )
                yield pa.record_batch({"block": [pickle.dumps(block)]})


def _assign_rows_to_leaves(
    block: _Block, split_rules: _SplitRules
) -> dict[int, np.ndarray]:
    """Return a boolean row mask for each current leaf."""
    leaf_masks = {0: np.ones(len(block.sign), bool)}
    for node, feature, cut, left in split_rules:
        parent_mask = leaf_masks.pop(node)
        leaf_masks[left] = parent_mask & (block.bins[feature] <= cut)
        leaf_masks[left + 1] = parent_mask ^ leaf_masks[left]
    return leaf_masks


def _update_margins(steps: _MarginUpdates, block: _Block) -> _Block:
    """Return the block with the tree predictions in ``steps`` added to its margins."""
    margins = {}
    for fit in block.margins.keys() & steps.keys():
        margins[fit] = np.full(len(block.sign), block.margins[fit])
        for split_rules, increments in steps[fit]:
            leaf_ids = np.zeros(len(block.sign), np.min_scalar_type(len(increments)))
            for leaf_id, mask in _assign_rows_to_leaves(block, split_rules).items():
                leaf_ids += mask.view(np.uint8) * leaf_ids.dtype.type(leaf_id)
            margins[fit] += np.take(increments, leaf_ids)
    return block._replace(margins=margins)


def _apply_broadcast_updates(steps: Broadcast[_MarginUpdates], block: _Block) -> _Block:
    return _update_margins(steps.value, block)


def _compute_partition_histograms(
    wanted: Mapping[FitSpec, tuple[_SplitRules, list[int]]],
    first: bool,
    bound: float,
    blocks: Iterable[_Block],
) -> Iterator[Histograms]:
    """Compute one partition's partial histograms for the nodes in ``wanted``."""
    _freeze_gc()
    sums: Histograms = {}
    for block in blocks:
        # Process features in pairs to halve the number of passes over the rows.
        paired_bins = block.bins[::2].astype(np.uint16) * BINS
        paired_bins[: len(block.bins) // 2] += block.bins[1::2]
        root_weight_sums = None
        for fit in block.margins.keys() & wanted.keys():
            split_rules, nodes = wanted[fit]
            row_indices, joint_bins = slice(None), paired_bins
            if split_rules:
                leaf_masks = _assign_rows_to_leaves(block, split_rules)
                rows_by_node = [np.flatnonzero(leaf_masks[node]) for node in nodes]
                node_offsets = np.arange(len(nodes), dtype=np.int32) * BINS**2
                row_indices = np.concatenate(rows_by_node)
                joint_bins = paired_bins.take(row_indices, axis=1) + np.repeat(
                    node_offsets, list(map(len, rows_by_node))
                )
            sign = block.sign[row_indices].astype(float)
            weight = None if block.weight is None else block.weight[row_indices]
            target = (
                sign
                if first
                else 4 * sign / (1 + np.exp(2 * sign * block.margins[fit][row_indices]))
            )
            target = _quantize_for_exact_sum(
                target if weight is None else target * weight, bound
            )
            if not split_rules and root_weight_sums is None:
                root_weight_sums = _accumulate_histograms(joint_bins, weight, 1)
            weight_sums = (
                _accumulate_histograms(joint_bins, weight, len(nodes))
                if split_rules
                else root_weight_sums
            )
            histograms = np.array(
                [weight_sums, _accumulate_histograms(joint_bins, target, len(nodes))],
                float,
            )
            sums = _merge_histograms(sums, {fit: histograms[:, :, : len(block.bins)]})
    yield sums


@cache
def _freeze_gc() -> None:
    """Exclude this worker's loaded libraries from the garbage collection run after each task.

    Scanning them takes as long as computing one level's histograms and delays the next level.
    """
    gc.collect()
    gc.freeze()


def _accumulate_histograms(
    joint_bins: np.ndarray, values: np.ndarray | None, nodes: int
) -> np.ndarray:
    """Sum ``values`` by node, feature and bin, given each row's joint bin per feature pair."""
    joint_sums = np.array(
        [np.bincount(pair, values, nodes * BINS**2) for pair in joint_bins]
    )
    joint_sums = joint_sums.reshape(len(joint_bins), nodes, BINS, BINS)
    marginals = [np.einsum("pnab->npa", joint_sums), np.einsum("pnab->npb", joint_sums)]
    return np.stack(marginals, axis=2).reshape(nodes, -1, BINS)


def _merge_histograms(sums: Histograms, more: Histograms) -> Histograms:
    return sums | {
        fit: sums[fit] + histograms if fit in sums else histograms
        for fit, histograms in more.items()
    }
