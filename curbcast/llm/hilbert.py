"""Hilbert curve indexing, based on Skilling (2004), *Programming the Hilbert curve*."""

import numpy as np

KEY_BITS = 60


def hilbert_keys(points: np.ndarray, bits: int | None = None) -> np.ndarray:
    """Return the Hilbert index of each row of ``points``, which lie in the unit cube.

    Each axis is quantised into ``2 ** bits`` cells, by default at the finest resolution a 64-bit
    key allows. Consecutive keys map to adjacent cells.
    """
    bits = bits or KEY_BITS // points.shape[1]
    axes = np.clip((points.T * 2**bits).astype(np.int64, order="C"), 0, 2**bits - 1)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(in_upper_half, low_bits_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the key.
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def squash_to_unit_interval(z_scores: np.ndarray) -> np.ndarray:
    """Map roughly standard normal coordinates to roughly uniform values in the unit interval."""
    return 0.5 + 0.5 * np.tanh(0.85 * z_scores)
