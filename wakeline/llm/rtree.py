"""A bulk-loaded R-tree of count vectors, used to generate candidates for set similarity search.

Each set is represented by a point holding its token count per hash bucket. The overlap of two sets is at most the sum
of their points' element-wise minima, and a bounding box's upper corner bounds that sum for every point inside it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wakeline.llm.arrays import concat_ranges, lengths_to_row_indices, runs

_FAN_OUT = 8
_VISITS_PER_STEP = 4096


class Points(NamedTuple):
    """Sets represented as count vectors. Sets are compared only if they share a ``cell`` but not a ``component``."""

    counts: np.ndarray
    size: np.ndarray
    cell: np.ndarray
    component: np.ndarray

    def take(self, indices: np.ndarray) -> "Points":
        """Return the points selected by ``indices``."""
        return Points(*(values[indices] for values in self))


def _packing_order(points: Points) -> np.ndarray:
    """Return the top-down bulk-load order. Within a cell, each node's points are sorted along their widest axis."""
    order = np.argsort(points.cell, kind="stable")
    subtree_size = _FAN_OUT
    while subtree_size < len(order):
        subtree_size *= _FAN_OUT
    while subtree_size > _FAN_OUT:
        counts = points.counts[order]
        positions = np.arange(len(order))
        starts, lengths = runs(points.cell[order], positions // subtree_size)
        split_axis = (
            np.maximum.reduceat(counts, starts) - np.minimum.reduceat(counts, starts)
        ).argmax(axis=1)
        group = lengths_to_row_indices(lengths)
        order = order[np.lexsort((counts[positions, split_axis[group]], group))]
        subtree_size //= _FAN_OUT
    return order


class CountTree:
    """An R-tree that indexes many small cells at once by treating the cell as an extra bounding-box dimension."""

    def __init__(self, points: Points):
        self._order = _packing_order(points)
        low = high = points.take(self._order)
        self._levels = [(low, high)]
        while len(low.size) > _FAN_OUT:
            starts = np.arange(0, len(low.size), _FAN_OUT)
            low = Points(*(np.minimum.reduceat(values, starts) for values in low))
            high = Points(*(np.maximum.reduceat(values, starts) for values in high))
            self._levels.append((low, high))

    def search(
        self, probes: Points, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidate pairs whose Jaccard similarity may reach ``threshold_pct``.

        Each batch holds probe indices, point indices and the similarity upper bound of each pair.
        """
        stack = [
            (
                len(self._levels) - 1,
                np.arange(len(probes.size)),
                np.zeros(len(probes.size), np.int64),
            )
        ]
        while stack:
            level, probe, parent = stack.pop()
            if len(probe) > _VISITS_PER_STEP:
                stack.append(
                    (level, probe[_VISITS_PER_STEP:], parent[_VISITS_PER_STEP:])
                )
                probe = probe[:_VISITS_PER_STEP]
                parent = parent[:_VISITS_PER_STEP]
            low, high = self._levels[level]
            child_counts = np.minimum(len(low.size) - parent * _FAN_OUT, _FAN_OUT)
            probe = np.repeat(probe, child_counts)
            box = concat_ranges(parent * _FAN_OUT, child_counts)

            cell = probes.cell[probe]
            component = probes.component[probe]
            has_other_component = (low.component[box] != component) | (
                high.component[box] != component
            )
            is_eligible = (
                (low.cell[box] <= cell) & (cell <= high.cell[box]) & has_other_component
            )
            probe, box = probe[is_eligible], box[is_eligible]
            overlap = np.minimum(probes.counts[probe], high.counts[box]).sum(axis=1)
            union = probes.size[probe] + low.size[box] - overlap
            is_candidate = 100 * overlap >= threshold_pct * union
            if level and is_candidate.any():
                stack.append((level - 1, probe[is_candidate], box[is_candidate]))
            elif is_candidate.any():
                yield probe[is_candidate], self._order[box[is_candidate]], overlap[
                    is_candidate
                ] / union[is_candidate]
