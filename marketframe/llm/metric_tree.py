"""A tree over points in which each node keeps distances between its subtrees.

A node has several split points, and every point belongs to the nearest one.
For each split point the node keeps the least and greatest distance to the
points below each of its siblings.  A search for points within a ring around a
query measures the distances to the split points; by the triangle inequality
they leave only some distances possible for each subtree, and a subtree whose
possible distances miss the ring is left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Split points of a node, and the fewest sampled points worth splitting.
WAYS, FEWEST = 16, 64


@dataclass
class Node:
    """``children`` holds node numbers, and -1 - n for leaf n."""

    points: np.ndarray
    children: list[int]
    low: np.ndarray
    high: np.ndarray


def _spread(points: np.ndarray, ways: int) -> np.ndarray:
    """Up to ``ways`` different points, each as far as possible from those before it."""
    chosen = [points[((points - points[0]) ** 2).sum(axis=1).argmax()]]
    nearest = ((points - chosen[0]) ** 2).sum(axis=1)
    while len(chosen) < ways and nearest.max() > 0:
        chosen.append(points[nearest.argmax()])
        nearest = np.minimum(nearest, ((points - chosen[-1]) ** 2).sum(axis=1))
    return np.array(chosen)


def distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (to**2).sum(axis=1) - 2 * (points @ to.T)
    return np.sqrt(np.maximum(squares, 0))


class MetricTree:
    """Grown on a sample; ``widen`` then makes its distances hold for all points."""

    def __init__(self, sample: np.ndarray, most: float, ways: int = WAYS, fewest: int = FEWEST) -> None:
        """Splits the sample until a leaf has at most ``most`` or fewer than ``fewest`` points, or equal ones only."""
        self.nodes: list[Node] = []
        self.n_leaves = 0
        self.slack = 1e-6 * float(np.sqrt((sample**2).sum(axis=1).max(initial=0)))  # for rounding
        self.root = self._grow(sample, max(most, fewest), ways)

    def _grow(self, points: np.ndarray, most: float, ways: int) -> int:
        splits = _spread(points, ways) if len(points) > most else points[:0]
        if len(splits) < 2:
            self.n_leaves += 1
            return -self.n_leaves
        number, size = len(self.nodes), (len(splits), len(splits))
        self.nodes.append(Node(splits, [], np.full(size, np.inf), np.full(size, -np.inf)))
        nearest = np.stack([((points - x) ** 2).sum(axis=1) for x in splits]).argmin(axis=0)
        self.nodes[number].children = [self._grow(points[nearest == i], most, ways) for i in range(len(splits))]
        return number

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of every point."""
        found = np.zeros(len(points), np.int64)
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            number, places = todo.pop()
            if number < 0:
                found[places] = -1 - number
            elif len(places):
                nearest = distances(points[places], self.nodes[number].points).argmin(axis=1)
                todo += [(child, places[nearest == i]) for i, child in enumerate(self.nodes[number].children)]
        return found

    def _below(self, number: int) -> list[int]:
        return [-1 - number] if number < 0 else [leaf for child in self.nodes[number].children for leaf in self._below(child)]

    def ranges(self, points: np.ndarray, leaves: np.ndarray) -> list[tuple[int, int, int, float, float]]:
        """Node, split point, child, and the least and greatest distance between the two for these points."""
        found = []
        for number, node in enumerate(self.nodes):
            for child, below in enumerate(node.children):
                inside = points[np.isin(leaves, self._below(below))]
                if len(inside):
                    far = distances(inside, node.points)
                    found += [(number, i, child, float(a), float(b)) for i, (a, b) in enumerate(zip(far.min(axis=0), far.max(axis=0)))]
        return found

    def widen(self, ranges: list[tuple[int, int, int, float, float]]) -> None:
        for number, split, child, low, high in ranges:
            node = self.nodes[number]
            node.low[split, child] = min(low, node.low[split, child])
            node.high[split, child] = max(high, node.high[split, child])

    def reached(self, queries: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> np.ndarray:
        """Which leaves (columns) may hold points between two distances of each query (rows)."""
        found = np.zeros((len(queries), self.n_leaves), bool)
        todo = [(self.root, np.arange(len(queries)))]
        while todo:
            number, places = todo.pop()
            if number < 0:
                found[places, -1 - number] = True
            elif len(places):
                node = self.nodes[number]
                far = distances(queries[places], node.points)[:, :, None]
                least = np.maximum(far - node.high, node.low - far).max(axis=1)
                most = (far + node.high).min(axis=1)
                meets = (least <= farthest[places, None] + self.slack) & (most >= nearest[places, None] - self.slack)
                todo += [(child, places[meets[:, i]]) for i, child in enumerate(node.children)]
        return found
