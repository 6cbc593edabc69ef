"""Bin packing by bin completion: a branch-and-bound search that fills one whole bin per step.

Each step takes the largest remaining item and tries the undominated completions of its bin, least waste first.
A branch is pruned once its waste rules out beating the incumbent, which starts as the best-fit-decreasing packing.
Items of equal size are interchangeable, so the search tracks counts per size and packings are lists of lists of sizes.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Packing = list[list[int]]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Packing:
    """Put each item, largest first, into the fullest bin that still has room for it."""
    bins = []
    residuals = []
    bins_by_residual = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        index = bisect_left(residuals, size)
        if index < len(residuals):
            residual = residuals.pop(index)
            target_bin = bins_by_residual[residual].pop()
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        if residual > size:
            insort(residuals, residual - size)
            bins_by_residual[residual - size].append(target_bin)
    return bins


def waste_lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the waste of packing ``counts[size]`` items of each size.

    Every item larger than half the capacity needs its own bin, and residual capacities up to a given size can only
    be filled by items up to that size.
    """
    small_sizes = np.arange((capacity + 1) // 2)
    return int(
        np.cumsum(
            small_sizes * (counts[capacity - small_sizes] - counts[small_sizes])
        ).max()
    )


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins."""
    return -(
        -(
            sum(sizes)
            + waste_lower_bound(np.bincount(sizes, minlength=capacity + 1), capacity)
        )
        // capacity
    )


class _SearchState:
    """Tracks the unpacked items and the remaining budget of search steps."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.counts = np.bincount(sizes, minlength=capacity + 1)
        self.steps = steps
        # Bit n is set while an item of size n remains unpacked.
        self.present = sum(1 << size for size in set(sizes))

    def change(self, size: int, delta: int) -> None:
        self.counts[size] += delta
        self.present = (
            self.present | 1 << size
            if self.counts[size]
            else self.present & ~(1 << size)
        )

    def largest(self, max_size: int) -> int:
        return max((self.present & ((2 << max_size) - 1)).bit_length() - 1, 0)

    def _exact_fillings(
        self, total: int, max_size: int, subset_sums: list[int]
    ) -> Iterator[list[int]]:
        """Yield every subset that sums to ``total``. Its items count as packed until the generator resumes."""
        if not total:
            yield []
        size = self.largest(min(total, max_size))
        while size and subset_sums[size] >> total & 1 and self.steps > 0:
            for count in range(min(self.counts[size], total // size), 0, -1):
                self.steps -= 1
                if subset_sums[size - 1] >> total - count * size & 1:
                    self.change(size, -count)
                    for rest in self._exact_fillings(
                        total - count * size, size - 1, subset_sums
                    ):
                        yield [size] * count + rest
                    self.change(size, count)
            size = self.largest(size - 1)

    def _is_dominated(self, completion: list[int], waste: int) -> bool:
        """Check whether an unpacked item could be added, or could replace a subset that is no larger than it."""
        single_item_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        replaceable_sums = 1 | single_item_sums | multi_item_sums
        dominating_sizes = multi_item_sums
        for increase in range(1, waste + 1):
            dominating_sizes |= replaceable_sums << increase
        return bool(dominating_sizes & self.present)

    def _reachable_sums(self, residual: int) -> list[int]:
        """Return, for each size, a bitset of the subset sums up to ``residual`` using items up to that size."""
        subset_sums = []
        reachable = 1
        mask = (2 << residual) - 1
        for size, count in enumerate(self.counts[: residual + 1].tolist()):
            for _ in range(count):
                previous = reachable
                reachable = reachable | reachable << size & mask
                if reachable == previous:
                    break
            subset_sums.append(reachable)
        return subset_sums

    def completions(self, capacity: int, max_waste: int) -> Iterator[list[int]]:
        """Yield each undominated bin with the largest item. Its items count as packed until the generator resumes."""
        largest_size = self.largest(capacity)
        residual = capacity - largest_size
        self.change(largest_size, -1)
        self.steps -= 1
        if self.present >> residual & 1:
            # A single item that exactly fills the residual capacity dominates every other completion.
            self.change(residual, -1)
            yield [largest_size, residual]
            self.change(residual, 1)
        else:
            subset_sums = self._reachable_sums(residual)
            self.steps -= residual // 16
            for waste in range(min(max_waste, residual) + 1):
                for completion in self._exact_fillings(
                    residual - waste, residual, subset_sums
                ):
                    if not self._is_dominated(completion, waste):
                        yield [largest_size, *completion]
        self.change(largest_size, 1)


def _search(state: _SearchState, capacity: int, allowed_waste: int) -> Packing | None:
    """Search depth-first for a packing within ``allowed_waste``. Return None if none exists or the steps run out."""
    bins = []
    branches = [state.completions(capacity, allowed_waste)]
    while branches and state.steps > 0:
        if len(bins) == len(branches):
            allowed_waste += capacity - sum(bins.pop())
        completed_bin = next(branches[-1], None)
        if completed_bin is None:
            branches.pop()
            continue
        bins.append(completed_bin)
        allowed_waste -= capacity - sum(completed_bin)
        if not state.present:
            return bins
        state.steps -= 4
        if waste_lower_bound(state.counts, capacity) <= allowed_waste:
            branches.append(state.completions(capacity, allowed_waste))
    return None


def pack_sizes(sizes: Sequence[int], capacity: int, steps: int) -> Packing:
    """Pack items with sizes from 1 to ``capacity`` into bins.

    The result is optimal unless the ``steps`` budget runs out, and is never worse than best-fit decreasing.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    while len(incumbent) > lower_bound:
        state = _SearchState(sizes, capacity, steps)
        improved = _search(
            state, capacity, (len(incumbent) - 1) * capacity - sum(sizes)
        )
        if improved is None:
            break
        incumbent, steps = improved, state.steps
    return incumbent
