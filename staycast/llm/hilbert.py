"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates in ``[0, 2**bits)``.

    Cells with consecutive indices share a face, so sorting by index preserves spatial locality.
    """
    if cells.shape[1] * bits > 63:
        raise ValueError("A Hilbert key holds at most 63 bits over all dimensions.")
    axes = np.array(cells.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level) & 1 == 1
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # Decode the interleaved bits as a Gray code: each key bit is their running parity.
            keys = (keys << 1) | (((axis >> level) ^ keys) & 1)
    return keys
