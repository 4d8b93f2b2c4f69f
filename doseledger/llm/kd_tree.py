"""An array-backed kd-tree for assigning points to cells and nearest-neighbour search in a cell."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from doseledger.llm.runs import lengths_to_offsets

_ROOT = 1
_LEAF_POINTS = 64
# Upper bound on the rounding error of a matrix product, relative to its inputs' squared norms.
_ROUNDING_TOLERANCE = 1e-13


def required_depth(n_points: int, leaf_size: int) -> int:
    """Return the tree depth needed for at most `leaf_size` points per leaf."""
    return math.ceil(math.log2(max(n_points / leaf_size, 1)))


def squared_norms(rows: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", rows, rows)


class KdTree:
    """Partitions the whole space at the given points' medians. Node n has children 2n and 2n + 1."""

    def __init__(self, points: np.ndarray, depth: int):
        self._depth, self.n_leaves = depth, 1 << depth
        self._axis, self._cut = np.zeros(self.n_leaves, int), np.zeros(self.n_leaves)
        self._high = np.full((2 * self.n_leaves, points.shape[1]), np.inf)
        self._low = -self._high
        pending = {_ROOT: points}
        for node in range(_ROOT, self.n_leaves):
            node_points = pending.pop(node)
            left = 2 * node
            right = 2 * node + 1
            if len(node_points):
                self._axis[node] = node_points.var(axis=0).argmax()
                self._cut[node] = np.median(node_points[:, self._axis[node]])
            axis = self._axis[node]
            split_value = self._cut[node]
            self._low[[left, right]], self._high[[left, right]] = (
                self._low[node],
                self._high[node],
            )
            self._high[left, axis] = min(split_value, self._high[node, axis])
            self._low[right, axis] = max(split_value, self._low[node, axis])
            right_mask = node_points[:, axis] > split_value
            pending[left], pending[right] = (
                node_points[~right_mask],
                node_points[right_mask],
            )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        nodes = np.full(len(points), _ROOT)
        rows = np.arange(len(points))
        for _ in range(self._depth):
            nodes = 2 * nodes + (points[rows, self._axis[nodes]] > self._cut[nodes])
        return nodes - self.n_leaves

    def gaps_to(self, leaf: int, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to the leaf's bounding box."""
        node = self.n_leaves + leaf
        return squared_norms(points - points.clip(self._low[node], self._high[node]))

    def leaves_near(
        self, point: np.ndarray, max_sq_dist: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves within `max_sq_dist` and their squared distances, nearest first."""
        nodes, sq_dists = np.array([_ROOT]), np.zeros(1)
        for _ in range(self._depth):
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            sq_dists = squared_norms(
                point - point.clip(self._low[nodes], self._high[nodes])
            )
            nodes = nodes[sq_dists <= max_sq_dist]
            sq_dists = sq_dists[sq_dists <= max_sq_dist]
        sort_order = np.argsort(sq_dists, kind="stable")
        return nodes[sort_order] - self.n_leaves, sq_dists[sort_order]


class PointIndex:
    """A nearest-neighbour index that builds its own kd-tree and stores points sorted by leaf."""

    def __init__(self, points: np.ndarray):
        self._tree = KdTree(points, required_depth(len(points), _LEAF_POINTS))
        leaves = self._tree.leaves_of(points)
        self._rows = np.argsort(leaves, kind="stable")
        self._points = points[self._rows]
        self._edges = lengths_to_offsets(
            np.bincount(leaves, minlength=self._tree.n_leaves)
        )

    def _distances(self, queries: np.ndarray, max_sq_dists: np.ndarray) -> np.ndarray:
        """Return squared distances rounded down, or infinity for leaves beyond a query's limit."""
        sq_dists = np.full((len(queries), len(self._points)), np.inf)
        for leaf, (start, end) in enumerate(pairwise(self._edges)):
            query_indices = np.flatnonzero(
                self._tree.gaps_to(leaf, queries) <= max_sq_dists
            )
            nearby_queries = queries[query_indices]
            points = self._points[start:end]
            sq_norm_sums = squared_norms(nearby_queries)[:, None] + squared_norms(
                points
            )
            sq_dists[query_indices, start:end] = (
                sq_norm_sums * (1 - _ROUNDING_TOLERANCE) - 2 * nearby_queries @ points.T
            )
        return sq_dists

    def nearest_first(
        self, queries: np.ndarray, max_sq_dists: np.ndarray, initial_k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's neighbours within `max_sq_dists`, in batches of increasing radius.

        A batch holds paired query and row indices. The first covers each query's `initial_k`
        nearest rows, and each later one doubles the total covered. The caller may lower
        `max_sq_dists` in place between batches.
        """
        sq_dists = self._distances(queries, max_sq_dists)
        ranks = initial_k * 2 ** np.arange(
            required_depth(len(self._points), initial_k) + 1
        )
        radii = np.sort(sq_dists)[:, ranks.clip(max=len(self._points)) - 1]
        prev_radius = np.full(len(queries), -np.inf)
        for radius in radii.T:
            active = np.flatnonzero(prev_radius < max_sq_dists)
            radius = np.minimum(radius, max_sq_dists)
            active_dists = sq_dists[active]
            pairs = np.nonzero(
                (active_dists > prev_radius[active, None])
                & (active_dists <= radius[active, None])
            )
            yield active[pairs[0]], self._rows[pairs[1]]
            prev_radius = radius
