"""Bin packing on a length histogram: dominance reduction (Martello and Toth, 1990), then best-fit decreasing.

Items of equal length are interchangeable, as are bins with the same contents. Both are processed in
bulk, so runtime and plan size depend on the bin capacity rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """An assignment of ``per_bin`` equal-length items to each of ``bins`` bins, starting at ``first_bin``.

    Items are contiguous from ``offset`` in each bin. They are indexed from 0 per length, here from ``first_item``.
    """

    length: int
    first_item: int
    first_bin: int
    bins: int
    per_bin: int
    offset: int


class BinPackingPlan:
    """A plan for packing ``counts[length]`` items of each length into bins of capacity ``len(counts) - 1``.

    The first ``fixed_bins`` of the ``bins`` are those that the reduction proved to be part of an optimal packing.
    """

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.placements: list[Placement] = []
        self.bins = 0
        self._counts, self._left = counts, counts.copy()
        self._reduce()
        self.fixed_bins = self.bins
        self._best_fit()
        self.placements.sort()

    def _reduce(self) -> None:
        """Repeatedly assign dominating sets to bins, since removing one set can make another dominant."""
        previous_bins = None
        while self.bins != previous_bins:
            previous_bins = self.bins
            for length in np.flatnonzero(self._left)[::-1].tolist():
                while (
                    self._left[length]
                    and (companions := self._dominating_companions(length)) is not None
                ):
                    self._fix(Counter([length, *companions]))

    def _dominating_companions(self, length: int) -> list[int] | None:
        """Return up to two item lengths that form a dominating set with an item of ``length``, or None.

        They dominate if every other feasible set can be partitioned into subsets, each no longer than its matching item.
        """
        free_space = self.capacity - length
        available_counts = self._left[: free_space + 1] - (
            np.arange(free_space + 1) == length
        )
        items = np.repeat(np.arange(free_space + 1), np.minimum(available_counts, 3))
        if not len(items):
            return []
        largest = int(items[-1])
        if largest == free_space or len(items) == 1 or items[0] + items[1] > free_space:
            return [largest]
        if len(items) > 2 and items[:3].sum() <= free_space:
            return None

        pair_indices = (
            np.minimum(
                np.searchsorted(items, free_space - items, "right"),
                np.arange(len(items)),
            )
            - 1
        )
        larger_items = items[pair_indices >= 0]
        smaller_items = items[pair_indices[pair_indices >= 0]]
        undominated = smaller_items[larger_items + smaller_items > largest]
        if not len(undominated):
            return [largest]
        if pair_indices[-1] >= 0 and undominated.max() <= smaller_items[-1]:
            return [largest, int(smaller_items[-1])]
        return None

    def _fix(self, pattern: Counter) -> None:
        """Fill as many bins as possible with ``pattern``. Removing items never invalidates a set's dominance."""
        n_bins = int(
            min(self._left[length] // copies for length, copies in pattern.items())
        )
        offset = 0
        for length, copies in pattern.items():
            self._place(length, self.bins, n_bins, copies, offset)
            offset += length * copies
        self.bins += n_bins

    def _best_fit(self) -> None:
        """Pack the remaining items by best-fit decreasing, grouping identical bins as (free_space, first_bin, n_bins)."""
        open_bins: list[tuple[int, int, int]] = []
        for length in np.flatnonzero(self._left)[::-1].tolist():
            while remaining := int(self._left[length]):
                best_index = bisect_left(open_bins, (length,))
                if best_index < len(open_bins):
                    free_space, first_bin, n_bins = open_bins.pop(best_index)
                else:
                    free_space = self.capacity
                    first_bin = self.bins
                    n_bins = -(-remaining // (self.capacity // length))
                    self.bins += n_bins
                per_bin = min(free_space // length, remaining)
                n_used = min(n_bins, remaining // per_bin)
                self._place(
                    length, first_bin, n_used, per_bin, self.capacity - free_space
                )
                if free_space > per_bin * length:
                    insort(
                        open_bins, (free_space - per_bin * length, first_bin, n_used)
                    )
                if n_used < n_bins:
                    insort(open_bins, (free_space, first_bin + n_used, n_bins - n_used))

    def _place(
        self, length: int, first_bin: int, n_bins: int, per_bin: int, offset: int
    ) -> None:
        first_item = int(self._counts[length] - self._left[length])
        self.placements.append(
            Placement(length, first_item, first_bin, n_bins, per_bin, offset)
        )
        self._left[length] -= n_bins * per_bin
