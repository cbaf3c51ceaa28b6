"""Places on a Hilbert curve for many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells``, whole numbers below 2**bits.

    Columns times ``bits`` must not exceed 63. From the top bit down, each cube of the grid is
    reflected or has two axes exchanged so that the curve enters it where it left the one before;
    the bits then form a Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(axes):
            inside = (x[i] & bit) != 0
            exchange = np.where(inside, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(inside, below, exchange)
            x[i] ^= exchange
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            keys = keys << 1 | (x[i] >> level & 1)
    return keys
