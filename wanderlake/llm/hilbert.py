"""Hilbert curve indices in any number of dimensions (Skilling, 2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates as big-endian bytes.

    Coordinates must be below 2 ** `n_bits`, and `n_bits` must be at most 8.
    """
    axes = coords.T.astype(np.uint8, order="C")
    levels = range(n_bits - 1, -1, -1)
    for level in levels:
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            # Reflect the curve in the upper half of an axis and rotate it in the lower half.
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & low_mask & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray = np.bitwise_xor.accumulate(axes)
    carries = [(gray[-1] >> level & 1) * np.uint8((1 << level) - 1) for level in levels]
    gray ^= np.bitwise_xor.reduce(carries)
    return np.packbits(
        np.concatenate([gray >> level & 1 for level in levels]), axis=0
    ).T
