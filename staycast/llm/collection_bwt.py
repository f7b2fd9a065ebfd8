"""Build the suffix array of many short strings, column by column.

This follows Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation
sequencing datasets" (2012). Each round extends every string's suffix by one symbol to the left.
The partial Burrows-Wheeler transform (BWT) determines where the new suffixes are inserted, and
the longest common prefix (LCP) values are derived from those of the shorter suffixes. Suffixes
are never compared directly. Each round reads one spill file sequentially and writes the next.

Shorter strings are added in later rounds, so that all strings finish in the last round. The BWT
therefore never holds an end marker while it is in use, and strings may contain all 256 byte values.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem


class SuffixArray(NamedTuple):
    """Start positions in the data of the sorted non-empty suffixes, and their LCP array."""

    positions: np.ndarray
    lcp: np.ndarray


class RoundSpillFiles:
    """Spill the latest round's BWT and LCP arrays to a temporary directory under ``parent_uri``."""

    def __init__(self, parent_uri: str) -> None:
        self._file_system, path = FileSystem.from_uri(parent_uri)
        self._folder = f"{path}/rounds-{uuid.uuid4().hex}"
        self._round = 0

    def __enter__(self) -> RoundSpillFiles:
        self._file_system.create_dir(self._folder)
        return self

    def __exit__(self, *_: object) -> None:
        self._file_system.delete_dir(self._folder)

    def write(self, bwt: np.ndarray, lcp: np.ndarray) -> None:
        self._round += 1
        with self._file_system.open_output_stream(
            f"{self._folder}/{self._round}"
        ) as stream:
            stream.write(lcp)
            stream.write(bwt)

    def consume(self, lcp_dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        path = f"{self._folder}/{self._round}"
        with self._file_system.open_input_file(path) as stream:
            content = stream.read()
        self._file_system.delete_file(path)
        lcp = np.frombuffer(
            content, lcp_dtype, len(content) // (1 + lcp_dtype.itemsize)
        )
        return np.frombuffer(content, np.uint8, offset=lcp.nbytes), lcp


def build_suffix_array(
    data: np.ndarray, offsets: np.ndarray, max_lcp: int, spill_dir: str
) -> SuffixArray:
    """Sort the suffixes of all strings and compute their LCP array.

    Common prefixes stop at string boundaries, and their lengths are capped at ``max_lcp``.
    Runtime grows with the total length times the length of a string, so keep strings short.
    """
    length_order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[:-1][length_order]
    lengths = np.diff(offsets)[length_order]
    lcp_dtype = np.min_scalar_type(max_lcp + 1)
    # Row indices of each string's longest suffix so far, ascending, and the matching string IDs.
    inserted_rows = string_ids = np.empty(0, np.int64)
    with RoundSpillFiles(spill_dir) as spill_files:
        spill_files.write(data[:0], np.empty(0, lcp_dtype))
        for column in range(lengths.max(initial=0), -1, -1):
            new_string_ids = np.arange(
                len(string_ids), np.searchsorted(-lengths, -column, "right")
            )
            bwt, lcp = spill_files.consume(lcp_dtype)
            symbol_order = np.argsort(bwt[inserted_rows], kind="stable")
            ranks, pred_lcp, succ_lcp = _extend_suffixes(
                bwt, lcp, inserted_rows, max_lcp
            )
            # The empty suffixes of all strings sort first, ordered by string ID.
            string_ids = np.concatenate([new_string_ids, string_ids[symbol_order]])
            extended_rows = len(string_ids) + ranks
            inserted_rows = np.concatenate([new_string_ids, extended_rows])
            is_existing = np.ones(len(bwt) + len(inserted_rows), bool)
            is_existing[inserted_rows] = False
            next_bwt = np.zeros(len(is_existing), np.uint8)
            next_lcp = np.zeros(len(is_existing) + 1, lcp_dtype)
            next_bwt[is_existing], next_lcp[:-1][is_existing] = bwt, lcp
            next_lcp[extended_rows + 1], next_lcp[extended_rows] = succ_lcp, pred_lcp
            if column:
                next_bwt[inserted_rows] = data[starts[string_ids] + column - 1]
            spill_files.write(next_bwt, next_lcp[:-1])
        bwt, lcp = spill_files.consume(lcp_dtype)
    positions = _locate_suffixes(bwt, inserted_rows, starts, lengths)
    return SuffixArray(positions[len(starts) :], lcp[len(starts) :])


def _extend_suffixes(
    bwt: np.ndarray, lcp: np.ndarray, rows: np.ndarray, max_lcp: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the suffixes at ``rows`` by prepending their BWT symbols.

    Return the new ranks and each extended suffix's LCP with its predecessor and successor.
    These neighbours come from the nearest rows with the same symbol, so the LCP is one for
    that symbol plus the minimum LCP between the two rows.
    """
    symbol_order = np.argsort(bwt, kind="stable")
    is_selected = np.zeros(len(bwt), bool)
    is_selected[rows] = True
    ranks = np.flatnonzero(is_selected.take(symbol_order))
    succ_ranks = np.concatenate([ranks, ranks + 1])
    pred = symbol_order.take(succ_ranks - 1, mode="clip")
    succ = symbol_order.take(succ_ranks, mode="clip")
    matches = np.flatnonzero((pred < succ) & (bwt[pred] == bwt[succ]))
    lcps = np.zeros(len(succ_ranks), lcp.dtype)
    lcps[matches] = np.minimum(
        _range_minima(lcp, pred[matches] + 1, succ[matches] + 1) + 1, max_lcp
    )
    return ranks, lcps[: len(ranks)], lcps[len(ranks) :]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each non-empty range's minimum, using two overlapping windows of doubling width."""
    minima = np.empty(len(starts), values.dtype)
    pending_ranges, width = np.arange(len(starts)), 1
    while len(pending_ranges):
        minima[pending_ranges] = np.minimum(values[starts], values[ends - width])
        remaining = np.flatnonzero(ends - starts > 2 * width)
        pending_ranges = pending_ranges[remaining]
        starts = starts[remaining]
        ends = ends[remaining]
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


def _locate_suffixes(
    bwt: np.ndarray,
    full_string_rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return each row's suffix position by traversing all strings backwards via the LF mapping."""
    lf_rows = np.delete(np.arange(len(bwt)), full_string_rows)
    lf_map = np.zeros(len(bwt), np.int64)
    lf_map[lf_rows[np.argsort(bwt[lf_rows], kind="stable")]] = np.arange(
        len(starts), len(bwt)
    )
    positions = np.zeros(len(bwt), np.int64)
    rows = np.arange(len(starts))
    ends = starts + lengths
    for step in range(1, lengths.max(initial=0) + 1):
        rows = lf_map[rows[: np.searchsorted(-lengths, -step, "right")]]
        positions[rows] = ends[: len(rows)] - step
    return positions
