"""NumPy kernels for nearest-neighbour search, each run on one bounded group or batch in a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LEAF = -1

# Relative tolerance on squared distances, well above their rounding error, so that rounding can
# add a candidate but never drop one.
_MARGIN = 1e-11

# Distance matrix entries per block; small enough to fit in the CPU cache.
_BLOCK_ENTRIES = 2**17

# Number of target runs scanned per requested neighbour; see ``_find_candidate_pairs``.
_RUNS_PER_MATCH = 3


@dataclass(frozen=True)
class CellTree:
    """A k-d tree that partitions space into cells, each identified by its leaf node index.

    An internal node routes vectors whose value on ``axis`` is at most ``cut`` to node ``left``,
    and those with larger values to ``left + 1``.
    """

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def single_cell(cls) -> CellTree:
        return cls(np.full(1, _LEAF, np.int32), np.zeros(1), np.zeros(1, np.int32))

    @classmethod
    def grow(cls, sample: np.ndarray, leaf_size: int) -> CellTree:
        """Build a tree from a sample of distinct vectors, with at most ``leaf_size`` per leaf."""
        axes, thresholds, left_children = [], [], []
        nodes = [np.arange(len(sample))]
        for sample_idx in nodes:
            axis, threshold = (
                _find_best_split(sample[sample_idx])
                if len(sample_idx) > leaf_size
                else (_LEAF, 0.0)
            )
            axes.append(axis)
            thresholds.append(threshold)
            left_children.append(len(nodes))
            if axis != _LEAF:
                goes_left = sample[sample_idx, axis] <= threshold
                nodes.extend((sample_idx[goes_left], sample_idx[~goes_left]))
        return cls(
            np.array(axes, np.int32),
            np.array(thresholds),
            np.array(left_children, np.int32),
        )

    @property
    def is_divided(self) -> bool:
        return len(self.axis) > 1

    def graft(self, subtrees: Iterable[tuple[int, CellTree]]) -> CellTree:
        """Return a new tree with the given leaf cells replaced by their subtrees."""
        axes = [self.axis.copy()]
        thresholds = [self.cut.copy()]
        left_children = [self.left.copy()]
        num_nodes = len(self.axis)
        for cell, subtree in subtrees:
            shifted_left = subtree.left + (num_nodes - 1)
            for parts, values in (
                (axes, subtree.axis),
                (thresholds, subtree.cut),
                (left_children, shifted_left),
            ):
                parts[0][cell] = values[0]
                parts.append(values[1:])
            num_nodes += len(subtree.axis) - 1
        return CellTree(
            np.concatenate(axes),
            np.concatenate(thresholds),
            np.concatenate(left_children),
        )

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each vector."""
        node = np.zeros(len(vectors), np.int32)
        while (active_idx := np.flatnonzero(self.axis[node] != _LEAF)).size:
            parent = node[active_idx]
            node[active_idx] = self.left[parent] + (
                vectors[active_idx, self.axis[parent]] > self.cut[parent]
            )
        return node

    def within_reach(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the vectors whose search radius overlaps it."""
        max_sq_dist = radii**2 * (1 + _MARGIN)
        # Stack entries: node, bounding box, in-range vector indices, squared distances to the box.
        root_box = np.tile([-np.inf, np.inf], (vectors.shape[1], 1))
        stack = [(0, root_box, np.arange(len(vectors)), np.zeros(len(vectors)))]
        while stack:
            node, box, query_idx, box_sq_dist = stack.pop()
            axis = self.axis[node]
            if axis == _LEAF:
                yield node, query_idx
                continue
            values = vectors[query_idx, axis]
            axis_sq_dist = _squared_distances_to_bounds(values, *box[axis])
            for side in (0, 1):
                child_box = box.copy()
                child_box[axis, 1 - side] = self.cut[node]
                child_sq_dist = box_sq_dist + (
                    _squared_distances_to_bounds(values, *child_box[axis])
                    - axis_sq_dist
                )
                in_range = ~(child_sq_dist > max_sq_dist[query_idx])
                if in_range.any():
                    stack.append(
                        (
                            self.left[node] + side,
                            child_box,
                            query_idx[in_range],
                            child_sq_dist[in_range],
                        )
                    )

    def visits(
        self, vectors: np.ndarray, radii: np.ndarray, source_cell: int
    ) -> pa.ListArray:
        """For each vector in ``source_cell``, list the other cells within its search radius."""
        cells, queries_by_cell = zip(*self.within_reach(vectors, radii))
        query_idx = np.concatenate(queries_by_cell)
        cell_ids = np.repeat(cells, list(map(len, queries_by_cell)))
        order = np.argsort(query_idx)
        order = order[cell_ids[order] != source_cell]
        return _group_into_lists(
            pa.array(cell_ids[order], pa.int32()), query_idx[order], len(vectors)
        )


def _find_best_split(vectors: np.ndarray) -> tuple[int, float]:
    """Find the most balanced split between distinct values on the axis with the widest spread."""
    sorted_values = np.sort(vectors, axis=0)
    left_sizes = np.arange(1, len(sorted_values))[:, None]
    min_child_sizes = np.minimum(left_sizes, left_sizes[::-1]) * (
        sorted_values[1:] > sorted_values[:-1]
    )
    balance = min_child_sizes.max(axis=0)
    spread = np.abs(sorted_values - sorted_values[len(sorted_values) // 2]).mean(axis=0)
    # Skip near-constant axes: they give skewed splits even when outliers inflate their spread.
    axis = int(np.argmax(np.where(2 * balance >= balance.max(), spread, -1.0)))
    split_idx = min_child_sizes[:, axis].argmax()
    low = sorted_values[split_idx, axis]
    high = sorted_values[split_idx + 1, axis]
    midpoint = low / 2 + high / 2
    return axis, float(midpoint if low <= midpoint < high else low)


def to_vector_matrix(
    points: pa.Table | pa.RecordBatch, column: str = "features"
) -> np.ndarray:
    """Convert a vector column of a non-empty table to a matrix."""
    return pc.list_flatten(points[column]).to_numpy().reshape(len(points), -1)


def find_nearest_in_cell(
    vectors: np.ndarray, radii: np.ndarray, cell_points: pa.Table, k: int
) -> pa.ListArray:
    """Return each vector's ``k`` nearest rows in a cell as ``(distance, row_id)``, nearest first.

    Each row of ``cell_points`` represents all ``row_ids`` that share its vector. Rows beyond a
    vector's search radius, plus a rounding tolerance, are excluded.
    """
    row_ids = pc.list_flatten(cell_points["row_ids"]).to_numpy()
    rows_per_point = pc.list_value_length(cell_points["row_ids"]).to_numpy()
    targets = np.repeat(to_vector_matrix(cell_points), rows_per_point, axis=0)
    block_results = []
    for query_idx, target_idx in _find_candidate_pairs(vectors, radii, targets, k):
        distance = np.sqrt(
            np.square(vectors[query_idx] - targets[target_idx]).sum(axis=1)
        )
        order = np.lexsort((row_ids[target_idx], distance, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        block_results.append(
            (query_idx[top_k], distance[top_k], row_ids[target_idx[top_k]])
        )
    match_query_idx, distances, neighbours = (
        np.concatenate(parts) for parts in zip(*block_results)
    )
    matches = pa.StructArray.from_arrays(
        [distances, neighbours], ["distance", "row_id"]
    )
    return _group_into_lists(matches, match_query_idx, len(vectors))


def _find_candidate_pairs(
    vectors: np.ndarray, radii: np.ndarray, targets: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate (query, target) index pairs, sorted by query.

    The candidates include each vector's ``k`` nearest targets within its search radius.

    A matrix product estimates all distances quickly but with rounding error, so a pair is pruned
    only if it exceeds the distance bound by more than that error. The bound comes from the minima
    of a few runs of targets, which is nearly as tight as a full sort and far cheaper.
    """
    centre = np.median(targets, axis=0)
    vectors = vectors - centre
    targets = targets - centre
    sq_norms = _squared_norms(vectors)
    # |v - t|^2 = -2 v.t + |v|^2 + |t|^2
    left = np.column_stack([-2 * vectors, sq_norms, np.ones(len(vectors))])
    right = np.vstack([targets.T, np.ones(len(targets)), _squared_norms(targets)])
    run_starts = np.arange(
        0, len(targets), max(1, len(targets) // (k * _RUNS_PER_MATCH))
    )
    kth_idx = min(k, len(run_starts)) - 1
    block_size = max(1, _BLOCK_ENTRIES // len(targets))
    for start in range(0, len(vectors), block_size):
        block = slice(start, start + block_size)
        approx_sq_dist = left[block] @ right
        kth_bound = np.sort(
            np.minimum.reduceat(approx_sq_dist, run_starts, axis=1), axis=1
        )[:, kth_idx]
        max_sq_dist = np.minimum(kth_bound, radii[block] ** 2)
        max_sq_dist += _MARGIN * (max_sq_dist + sq_norms[block])
        query_idx, target_idx = divmod(
            np.flatnonzero(~(approx_sq_dist > max_sq_dist[:, None])), len(targets)
        )
        yield query_idx + start, target_idx


def _group_into_lists(
    values: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Collect values into one list per group. The input must be sorted by ``group_ids``."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _squared_distances_to_bounds(
    values: np.ndarray, low: float, high: float
) -> np.ndarray:
    return np.square(np.maximum(np.maximum(low - values, values - high), 0))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
