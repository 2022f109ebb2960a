"""A multiway tree of split points over vectors, which rules out subtrees by ranges of distances.

Each node has a few split points, and a row belongs to the nearest one, so
hyperplanes halfway between the points part the subtrees.  For each subtree the
node keeps the least and greatest distance of its rows to every one of the
split points, also those of its siblings.  A search asks for rows whose inner
product with a query lies in a window.  With the lengths of a subtree's rows the
window is a ring of distances around the query; a subtree is ruled out as soon
as, seen from one split point, its range of distances cannot meet the ring.

Tree and ranges are bounded by the sample that the split points come from, not
by the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

WAYS = 8
#: Distances come from differences of squares; this share of the squares is left as a margin for rounding.
MARGIN = 1e-12


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, x)


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, _squares(x)[:, None] + _squares(points) - 2 * (x @ points.T)))


@dataclass
class Node:
    """Split points and, for each, the node below it, or ``-1 - leaf``.

    ``near[i, j]`` and ``far[i, j]`` bound the distance of split point i to the rows of subtree j;
    ``short[j]`` and ``long[j]`` bound the squared lengths of these rows.
    """

    points: np.ndarray
    below: list[int] = field(default_factory=list)

    def __post_init__(self) -> None:
        n = len(self.points)
        self.near, self.far = np.full((n, n), np.inf), np.full((n, n), -np.inf)
        self.short, self.long = np.full(n, np.inf), np.full(n, -np.inf)


@dataclass
class Tree:
    nodes: list[Node]
    sizes: list[int]  # sampled rows of each leaf


def _spread_points(x: np.ndarray) -> np.ndarray:
    """Up to WAYS rows that lie far apart: each is the farthest from those before it."""
    chosen = [0]
    gap = distances(x, x[:1])[:, 0]
    while len(chosen) < WAYS and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(x, x[chosen[-1:]])[:, 0])
        gap[chosen] = 0
    return x[chosen]


def grow(sample: np.ndarray, most: int) -> Tree:
    """Split the sample until a leaf has at most ``most`` rows or its rows are all equal."""
    tree = Tree([], [])
    todo: list[tuple[np.ndarray, Node | None, int]] = [(sample, None, 0)]
    while todo:
        x, parent, way = todo.pop()
        points = _spread_points(x) if len(x) > most else x[:1]
        if len(points) < 2:
            place = -1 - len(tree.sizes)
            tree.sizes.append(len(x))
        else:
            place = len(tree.nodes)
            tree.nodes.append(Node(points, [0] * len(points)))
            nearest = distances(x, points).argmin(axis=1)
            todo += [(x[nearest == k], tree.nodes[place], k) for k in range(len(points))]
        if parent:
            parent.below[way] = place
    return tree


def descend(tree: Tree, x: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Take rows down the tree: each node with its rows, their distances to its split points and their way."""
    todo = [(0, np.arange(len(x)))] if tree.nodes else []
    while todo:
        place, rows = todo.pop()
        apart = distances(x[rows], tree.nodes[place].points)
        way = apart.argmin(axis=1)
        yield place, rows, apart, way
        for k, below in enumerate(tree.nodes[place].below):
            if below >= 0 and (way == k).any():
                todo.append((below, rows[way == k]))


def leaves(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The leaf of each row."""
    found = np.zeros(len(x), np.int32)
    for place, rows, _, way in descend(tree, x):
        below = np.array(tree.nodes[place].below)[way]
        found[rows[below < 0]] = -1 - below[below < 0]
    return found


def ranges(tree: Tree, x: np.ndarray) -> Iterator[tuple[int, int, int, float, float]]:
    """What rows add to the ranges: node, way, split point (-1: squared length), least and greatest value."""
    squares = _squares(x)
    for place, rows, apart, way in descend(tree, x):
        for k in np.unique(way):
            own = apart[way == k]
            yield place, int(k), -1, float(squares[rows[way == k]].min()), float(squares[rows[way == k]].max())
            for i, (low, high) in enumerate(zip(own.min(axis=0), own.max(axis=0))):
                yield place, int(k), i, float(low), float(high)


def within_reach(tree: Tree, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, leaf) where the leaf may hold a row whose inner product is from ``low`` to ``high``."""
    if not tree.nodes:
        return np.arange(len(x)), np.zeros(len(x), np.int64)
    squares, found = _squares(x), []
    todo = [(0, np.arange(len(x)))]
    while todo:
        place, rows = todo.pop()
        node = tree.nodes[place]
        apart = distances(x[rows], node.points)[:, :, None]
        margin = MARGIN * (squares[rows][:, None] + np.maximum(node.long, 0))
        outer = np.sqrt(np.maximum(0, squares[rows][:, None] + node.long - 2 * low[rows][:, None] + margin))
        inner = np.sqrt(np.maximum(0, squares[rows][:, None] + node.short - 2 * high[rows][:, None] - margin))
        least = np.maximum(apart - node.far, node.near - apart).max(axis=1)
        most = (apart + node.far).min(axis=1)
        slack = np.sqrt(margin)
        meets = (least <= outer + slack) & (most >= inner - slack) & (node.long >= 0)
        for k, below in enumerate(node.below):
            some = rows[meets[:, k]]
            if below >= 0 and len(some):
                todo.append((below, some))
            elif len(some):
                found.append((some, np.full(len(some), -1 - below)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])
