"""NumPy helpers for ragged arrays, stored as values and offsets like Arrow strings and lists."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed uint64 values with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of maximal runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def slice_by_budget(
    sizes: np.ndarray, budget: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices that fit within ``budget``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        num_items = (
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1 - start
        )
        stop = start + max(1, min(num_items, max_items or num_items))
        yield slice(start, stop)
        start = stop


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive rolling hash over each window of ``width`` 64-bit hashes."""

    def combine_hashes(
        left: np.ndarray, right: np.ndarray, right_width: int
    ) -> np.ndarray:
        combined = left * np.uint64(pow(_GOLDEN_GAMMA, right_width, 2**64))
        combined += right
        return combined

    return _reduce_windows(hashes, width, combine_hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_windows(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def _reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window with an associative ``combine`` in O(log width) passes."""
    if len(values) < width:
        return values[:0]
    acc, span = values, 1
    for bit in f"{width:b}"[1:]:
        acc = combine(acc[:-span], acc[span:], span)
        span = 2 * span
        if bit == "1":
            acc = combine(acc[:-1], values[span:], 1)
            span = span + 1
    return acc


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the raw bytes of each segment in an Arrow binary array without copying them."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column. Nulls become empty segments."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract possibly overlapping byte ranges into an Arrow binary array."""
    return to_binary(
        data[expand_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def remove_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint byte ranges from the segments. Ranges must not span segments."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary(data[keep_mask], offsets - removed_before)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)
