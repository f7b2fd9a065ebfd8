import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from staycast.operators.cell_search import CellTree, find_nearest_in_cell


@pytest.fixture(scope="module")
def awkward_rows():
    """Return IDs and vectors with mixed-scale clusters, ties, outliers and one-third duplicates."""
    rng = np.random.default_rng(1)
    vectors = np.vstack(
        [
            rng.normal(size=(500, 4)) * [100, 10, 1, 0],
            rng.normal(size=(100, 4)) * 1e-3 + 1e7,
            rng.integers(0, 4, size=(400, 4)),
            [[1e12, 0, 0, 0], [0, -1e12, 0, 0], [-0.0, 0, 0, 0]],
            np.tile([1.0, 2.0, 3.0, 0.5], (500, 1)),
        ]
    )
    return rng.permutation(len(vectors)) * 3 - 100, vectors


@settings(deadline=None)
@given(arrays(float, (40, 3), elements=st.integers(-5, 5)), st.floats(0, 8))
def test_search_visits_all_cells_with_vectors_within_radius(vectors, radius):
    tree = CellTree.grow(np.unique(vectors, axis=0), leaf_size=3)
    cells = tree.locate(vectors)
    visited = {
        (index, cell)
        for cell, indices in tree.within_reach(vectors, np.full(len(vectors), radius))
        for index in indices
    }
    within_radius = (
        np.linalg.norm(vectors[:, None] - vectors[None, :], axis=2) <= radius
    )
    assert {
        (source, cells[target]) for source, target in zip(*np.nonzero(within_radius))
    } <= visited


@settings(deadline=None)
@given(
    arrays(float, (60, 3), elements=st.integers(-3, 3), fill=st.nothing()),
    arrays(
        float,
        (60, 1),
        elements=st.sampled_from([0, 0.1, -1e5, 1e9, 1e15]),
        fill=st.nothing(),
    ),
)
def test_cell_search_is_exact_despite_rounding_error(grid_points, offsets):
    vectors = grid_points + offsets
    cell = pa.table(
        {"features": list(vectors), "row_ids": [[n] for n in range(len(vectors))]}
    )
    actual = find_nearest_in_cell(
        vectors, np.full(len(vectors), np.inf), cell, 4
    ).to_pylist()
    distances = np.sqrt(np.square(vectors[:, None] - vectors[None, :]).sum(axis=2))
    expected = np.argsort(distances, axis=1, kind="stable")[:, :4]
    assert [
        [match["row_id"] for match in matches] for matches in actual
    ] == expected.tolist()
