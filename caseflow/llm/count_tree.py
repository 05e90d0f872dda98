"""An R-tree over count vectors, searched by the largest overlap that two sets can have."""

from __future__ import annotations

import numpy as np

LEAF_POINTS = 16


def least_overlap(size_a, size_b, percent: int):
    """The smallest intersection with which sets of these sizes reach the Jaccard percentage."""
    return -(-percent * (size_a + size_b) // (100 + percent))


class CountTree:
    """Points are the group counts of sets. A node keeps the largest count per group and the
    smallest set size below it, so that the summed minima of a query and the node bound the
    overlap with every set below."""

    def __init__(self, points: np.ndarray):
        self.points, self.sizes = points, points.sum(axis=1)
        self.nodes: list[tuple[np.ndarray, int, tuple[int, int] | np.ndarray]] = []
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray) -> int:
        held = self.points[rows]
        if len(rows) <= LEAF_POINTS:
            below = rows
        else:
            widest = int(np.argmax(held.max(axis=0) - held.min(axis=0)))
            order = rows[np.argsort(held[:, widest], kind="stable")]
            below = (self._build(order[:len(rows) // 2]), self._build(order[len(rows) // 2:]))
        self.nodes.append((held.max(axis=0), int(self.sizes[rows].min()), below))
        return len(self.nodes) - 1

    def search(self, point: np.ndarray, percent: int) -> np.ndarray:
        """Rows of all points whose sets may reach the Jaccard percentage with the given one."""
        size, found, open_nodes = int(point.sum()), [], [self.root]
        while open_nodes:
            most, smallest, below = self.nodes[open_nodes.pop()]
            if np.minimum(point, most).sum() < least_overlap(size, smallest, percent):
                continue
            if isinstance(below, tuple):
                open_nodes += below
            else:
                bound = np.minimum(point, self.points[below]).sum(axis=1)
                found.append(below[bound >= least_overlap(size, self.sizes[below], percent)])
        return np.concatenate(found) if found else np.zeros(0, np.int64)
