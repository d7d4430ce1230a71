"""Hilbert curve indexing using the transposition method of Skilling (2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return each row's Hilbert index. Coordinates must be below `2 ** bits` and total at most 63 bits per row."""
    axes = coords.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        lower_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level) & 1 == 1
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & lower_mask)
            axes[0] ^= np.where(reflect, lower_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits form the Gray code of the Hilbert index.
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
