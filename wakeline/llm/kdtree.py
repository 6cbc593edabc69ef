"""A balanced kd-tree with batched best-first search, which visits each query's leaves in order of distance."""

from collections.abc import Iterator

import numpy as np

from wakeline.llm.arrays import concat_ranges, lengths_to_row_indices

LEAF_SIZE = 64


class KdTree:
    """A kd-tree split at the median of each node's widest axis. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    def __init__(self, points: np.ndarray):
        depth = ((len(points) - 1) // LEAF_SIZE).bit_length()
        order = np.arange(len(points))
        lows = []
        highs = []
        for level in range(depth + 1):
            bounds = np.arange((1 << level) + 1) * len(points) >> level
            lows.append(np.minimum.reduceat(points[order], bounds[:-1]))
            highs.append(np.maximum.reduceat(points[order], bounds[:-1]))
            node = lengths_to_row_indices(np.diff(bounds))
            order = order[
                np.lexsort(
                    (points[order, (highs[-1] - lows[-1]).argmax(axis=1)[node]], node)
                )
            ]
        self._order = order
        self._points = points[order]
        self._leaf_bounds = bounds
        self._low = np.concatenate(lows)
        self._high = np.concatenate(highs)
        self._first_leaf = (1 << depth) - 1

    def _distances_to_boxes(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        deltas = np.maximum(
            np.maximum(self._low[nodes] - queries, queries - self._high[nodes]), 0
        )
        return np.einsum("ij,ij->i", deltas, deltas)

    def walk(
        self, queries: np.ndarray, radius_sq: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search best-first, yielding query and point indices for the in-radius points of each query's next leaf.

        ``radius_sq`` holds each query's squared search radius, which the caller may reduce in place between steps. A
        query stops when its nearest unvisited node is outside the radius.
        """
        queue = np.full((len(queries), len(self._low)), np.inf)
        queue[:, 0] = 0
        while True:
            node = queue.argmin(axis=1)
            min_dist_sq = queue[np.arange(len(queries)), node]
            active = np.flatnonzero(
                np.isfinite(min_dist_sq) & (min_dist_sq <= radius_sq)
            )
            if not len(active):
                return
            queue[active, node[active]] = np.inf
            at_inner = active[node[active] < self._first_leaf]
            at_leaf = active[node[active] >= self._first_leaf]
            for child in (2 * node[at_inner] + 1, 2 * node[at_inner] + 2):
                queue[at_inner, child] = self._distances_to_boxes(
                    queries[at_inner], child
                )

            leaf = node[at_leaf] - self._first_leaf
            sizes = self._leaf_bounds[leaf + 1] - self._leaf_bounds[leaf]
            query_idx = np.repeat(at_leaf, sizes)
            point_idx = concat_ranges(self._leaf_bounds[leaf], sizes)
            deltas = self._points.take(point_idx, axis=0) - queries.take(
                query_idx, axis=0
            )
            in_radius = np.einsum("ij,ij->i", deltas, deltas) <= radius_sq[query_idx]
            if in_radius.any():
                yield query_idx[in_radius], self._order[point_idx[in_radius]]
