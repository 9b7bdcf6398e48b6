"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

from __future__ import annotations

import numpy as np


def compute_hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below ``2 ** bits``. Consecutive indices are adjacent cells."""
    if bits * coords.shape[1] > 63:
        raise ValueError("a key must fit into 63 bits")
    axes = coords.T.astype(np.int64)
    levels = range(bits - 1, 0, -1)
    for level in levels:
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axes[0] ^= low_mask * level_bit | swap_mask
            axis ^= swap_mask

    keys = np.zeros(len(coords), np.int64)
    for level in (*levels, 0):
        for axis in axes:
            # The interleaved bits form a Gray code, so XOR each one with the previously decoded bit.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
