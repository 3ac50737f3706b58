"""Spanning forests of the links that one task finds."""

from __future__ import annotations

import numpy as np


def spanning_forest(pairs: np.ndarray, names: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links to keep connected what they connect, by name of node."""
    root = list(range(len(names)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    out = []
    for a, b in pairs.tolist():
        x, y = top(a), top(b)
        if x != y:
            root[x] = y
            out.append((int(names[a]), int(names[b])))
    return out
