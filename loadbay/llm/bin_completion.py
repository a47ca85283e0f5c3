"""Bin packing by bin completion (Korf, 2002): branch and bound that fills one whole bin at each step."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

STEPS_PER_ITEM = 40
MIN_SEARCH_STEPS = 50_000

Bin = list[int]


def pack_sizes(
    sizes: Sequence[int], capacity: int, steps: int | None = None
) -> list[Bin]:
    """Pack items with sizes from 1 to `capacity`, minimizing the number of bins.

    Best fit decreasing provides the initial incumbent, and the search replaces it whenever it finds
    a better packing. The result is optimal unless the search exhausts its `steps` budget first.
    """
    incumbent, min_bins = best_fit_decreasing(sizes, capacity), lower_bound(
        sizes, capacity
    )
    search = _SearchState(
        sizes,
        capacity,
        max(MIN_SEARCH_STEPS, STEPS_PER_ITEM * len(sizes)) if steps is None else steps,
    )
    # One stack entry per bin on the current branch: its untried completions and the waste of the preceding bins.
    bins, stack = [], []

    def get_max_waste() -> int:
        return (len(incumbent) - 1) * capacity - search.total

    if len(incumbent) > min_bins:
        stack.append((search.fillings(get_max_waste()), 0))
    while stack and len(incumbent) > min_bins and search.steps > 0:
        completions, waste = stack[-1]
        if len(bins) == len(stack):
            search.put_back(bins.pop())
        completion = next(completions, None) if waste <= get_max_waste() else None
        # Completions are ordered by increasing waste, so prune the branch once one exceeds the limit.
        if (
            completion is None
            or (waste := waste + capacity - sum(completion)) > get_max_waste()
        ):
            stack.pop()
            continue
        search.take(completion)
        bins.append(completion)
        if search.present:
            stack.append((search.fillings(get_max_waste() - waste), waste))
        else:
            incumbent = list(bins)
    return incumbent


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items in descending size order, placing each in the fullest bin that can hold it."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size,))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus unavoidable waste in bins with large items."""
    sorted_sizes = sorted(sizes)
    index = 0
    carry = 0
    waste = 0
    for free_space in (
        capacity - size for size in reversed(sorted_sizes) if 2 * size > capacity
    ):
        while sorted_sizes[index] <= free_space:
            carry = carry + sorted_sizes[index]
            index = index + 1
        carry, waste = max(carry - free_space, 0), waste + max(free_space - carry, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _SearchState:
    """Tracks the items not yet packed. Sets of sizes and subset sums are stored as integer bitsets."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity = capacity
        self.steps = steps
        self.total = sum(sizes)
        self.counts = Counter(sizes)
        self.present = sum(1 << size for size in self.counts)

    def take(self, sizes: Bin) -> None:
        for size in sizes:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.present ^= 1 << size

    def put_back(self, sizes: Bin) -> None:
        for size in sizes:
            self.counts[size] += 1
            self.present |= 1 << size

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated completions of the largest item's bin, fullest first, breaking ties by larger items."""
        largest = self.present.bit_length() - 1
        free_space = self.capacity - largest
        if self.counts[free_space] > (free_space == largest):
            yield [largest, free_space]
            return
        candidates = self._stock_beside(largest, free_space)
        for waste in range(min(max_waste, free_space) + 1):
            for subset in self._adding_up_to(
                free_space - waste, candidates, len(candidates) - 1
            ):
                if not self._dominated(largest, subset, waste):
                    yield [largest, *subset]

    def _stock_beside(
        self, largest: int, free_space: int
    ) -> list[tuple[int, int, int]]:
        """Return (size, count, subset sums of items up to that size) for each size that fits, ascending from 0."""
        mask = (2 << free_space) - 1
        candidates = [(0, 0, 1)]
        subset_sums = 1
        size_bits = self.present & mask
        while size_bits:
            size = (size_bits & -size_bits).bit_length() - 1
            size_bits &= size_bits - 1
            count = min(self.counts[size] - (size == largest), free_space // size)
            for _ in range(count if subset_sums != mask else 0):
                subset_sums |= (subset_sums << size) & mask
            candidates.append((size, count, subset_sums))
        self.steps -= 1 + len(candidates) // 16
        return candidates

    def _adding_up_to(
        self, target: int, candidates: list[tuple[int, int, int]], index: int
    ) -> Iterator[Bin]:
        """Yield the subsets that sum exactly to `target`, using candidates up to and including `index`."""
        if not target:
            yield []
            return
        index = min(index, bisect_left(candidates, (target + 1,)) - 1)
        while candidates[index][2] >> target & 1 and self.steps > 0:
            size, count, _ = candidates[index]
            index, self.steps = index - 1, self.steps - 1
            for copies in range(min(count, target // size), 0, -1):
                if candidates[index][2] >> (remainder := target - copies * size) & 1:
                    yield from (
                        [size] * copies + subset
                        for subset in self._adding_up_to(remainder, candidates, index)
                    )

    def _dominated(self, largest: int, subset: Bin, waste: int) -> bool:
        """Return whether an unpacked item could be added, or replace part of `subset` without lowering the sum."""
        self.take([largest, *subset])
        unpacked = self.present
        self.put_back([largest, *subset])
        single_item_sums = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= (multi_item_sums | single_item_sums) << size
            single_item_sums |= 1 << size
        subset_sums = 1 | single_item_sums | multi_item_sums
        return bool(unpacked & multi_item_sums) or any(
            unpacked & subset_sums << gain for gain in range(1, waste + 1)
        )
