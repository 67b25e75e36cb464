"""Connected components of the few links within one task."""

from __future__ import annotations

import numpy as np


def spanning(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """The least position that links reach from each of n positions."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[x], root[y])
        before = root.copy()
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        root = root[root]
        if (root == before).all():
            return root
