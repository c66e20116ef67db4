"""Places of points along a Hilbert curve, for whole arrays at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` on the curve through a grid.

    ``cells`` holds one coordinate per column, each from 0 to ``2**bits - 1``;
    columns times ``bits`` must not exceed 63. Neighbouring places always lie
    in cells that touch. Follows J. Skilling, "Programming the Hilbert curve" (2004).
    """
    x = cells.astype(np.int64).T.copy()
    high = 1 << (bits - 1)
    step = high
    while step > 1:
        low = step - 1
        for axis in x:
            turned = (axis & step) > 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
        step >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, step = np.zeros_like(x[0]), high
    while step > 1:
        flip ^= np.where(x[-1] & step, step - 1, 0)
        step >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key
