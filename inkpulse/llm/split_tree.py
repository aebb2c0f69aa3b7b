"""A tree of split points over vectors, for finding those within a range of distances.

Each inner node has a few split points, and a vector goes to the nearest one.
For each split point the node keeps the smallest and largest distance to the
vectors below every sibling (GNAT; Brin, 1995). Whoever looks for vectors
between two distances of a query leaves out a sibling as soon as one of these
ranges does not meet what the triangle inequality allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row to every point."""
    squares = (rows ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


class SplitTree:
    """Split points come from a sample; ranges are only right once all vectors have been taken in."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, fanout: int = 8, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.points: list[np.ndarray] = []
        #: Per node the next node below each split point; leaf number n is written as ~n.
        self.below: list[np.ndarray] = []
        self.leaves = 0
        sample = np.unique(sample, axis=0)
        pending: list[tuple[int, int, np.ndarray]] = [(-1, 0, sample)]
        while pending:
            parent, place, rows = pending.pop()
            if len(rows) <= max(leaf_rows, 1):
                code = ~self.leaves
                self.leaves += 1
            else:
                code = len(self.points)
                points = self._far_apart(rows, fanout, rng)
                side = np.argmin(distances(rows, points), axis=1)
                self.points.append(points)
                self.below.append(np.zeros(len(points), np.int64))
                pending += [(code, i, rows[side == i]) for i in range(len(points))]
            if parent >= 0:
                self.below[parent][place] = code
        #: near[node][i, j] and far[node][i, j]: range of distances from split point i to the vectors below j.
        self.near = [np.full((len(p), len(p)), np.inf) for p in self.points]
        self.far = [np.full((len(p), len(p)), -np.inf) for p in self.points]

    @staticmethod
    def _far_apart(rows: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
        """Up to n different rows, each the farthest from those before it among some random ones."""
        offered = rows[rng.choice(len(rows), min(3 * n, len(rows)), replace=False)]
        chosen, gap = [0], distances(offered, offered[:1])[:, 0]
        while len(chosen) < min(n, len(offered)):
            chosen.append(int(np.argmax(gap)))
            gap = np.minimum(gap, distances(offered, offered[chosen[-1:]])[:, 0])
        return offered[chosen]

    def _paths(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray | None, np.ndarray | None]]:
        """Every node with the rows that come to it, their distances and sides; leaves without these."""
        pending = [(0 if self.points else ~0, np.arange(len(rows)))]
        while pending:
            node, at = pending.pop()
            if node < 0 or not len(at):
                yield node, at, None, None
                continue
            gap = distances(rows[at], self.points[node])
            side = np.argmin(gap, axis=1)
            yield node, at, gap, side
            pending += [(int(child), at[side == i]) for i, child in enumerate(self.below[node])]

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row."""
        out = np.zeros(len(rows), np.int64)
        for node, at, _, _ in self._paths(rows):
            if node < 0:
                out[at] = ~node
        return out

    def ranges(self, rows: np.ndarray) -> Iterator[tuple[int, int, int, float, float]]:
        """Node, split point, sibling, smallest and largest distance, as far as these rows tell."""
        for node, at, gap, side in self._paths(rows):
            for j in np.unique(side) if gap is not None else ():
                part = gap[side == j]
                for i, (low, high) in enumerate(zip(part.min(0), part.max(0))):
                    yield node, i, int(j), float(low), float(high)

    def take_in(self, node: int, i: int, j: int, near: float, far: float) -> None:
        self.near[node][i, j] = min(near, self.near[node][i, j])
        self.far[node][i, j] = max(far, self.far[node][i, j])

    def reached(self, queries: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every leaf that may hold vectors between the inner and outer distance of some queries, with those queries."""
        pending = [(0 if self.points else ~0, np.arange(len(queries)))]
        while pending:
            node, at = pending.pop()
            if not len(at):
                continue
            if node < 0:
                yield ~node, at
                continue
            gap = distances(queries[at], self.points[node])
            most = gap + outer[at, None]
            least = np.maximum(gap - outer[at, None], inner[at, None] - gap)
            for j, child in enumerate(self.below[node]):
                meets = (self.near[node][:, j] <= most) & (self.far[node][:, j] >= least)
                pending.append((int(child), at[meets.all(axis=1)]))
