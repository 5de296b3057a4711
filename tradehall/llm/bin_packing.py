"""Bin packing using the Martello-Toth reduction (Knapsack Problems, 1990, section 8.3) and best-fit decreasing.

A set of items *dominates* another if the other can be partitioned into subsets that each fit in place of one of its
items. If a feasible set containing an item dominates all others containing it, some optimal packing uses that set as
a bin. The reduction fixes dominant sets of up to three items, and only the remaining items are packed heuristically.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable


def pack_sizes(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack ``sizes`` into bins, returned as lists of sizes. Each size must be between 1 and ``capacity``."""
    fixed_bins, remaining = reduce_instance(sizes, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_instance(
    sizes: Iterable[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return bins proven to be part of an optimal packing, and the sizes that remain to be packed."""
    remaining, fixed_bins = sorted(sizes), []
    max_size = capacity
    while idx := bisect_right(remaining, max_size):
        size = remaining.pop(idx - 1)
        fill_sizes = _find_dominant_fill(remaining, capacity - size)
        if fill_sizes is None:
            remaining.insert(idx - 1, size)
            max_size = size - 1
            continue
        for fill_size in fill_sizes:
            del remaining[bisect_right(remaining, fill_size) - 1]
        fixed_bins.append([size, *fill_sizes])
    return fixed_bins, remaining


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each size, largest first, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(open_bins, (size, 0))
        if idx == len(open_bins):
            free_space, bin_idx = capacity, len(bins)
            bins.append([])
        else:
            free_space, bin_idx = open_bins.pop(idx)
        bins[bin_idx].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
    return bins


def _find_dominant_fill(sizes: list[int], free_space: int) -> list[int] | None:
    """Return the dominant subset of the ascending ``sizes`` that fits ``free_space``, or None if none is proven."""
    num_fitting = bisect_right(sizes, free_space)
    if num_fitting == 0:
        return []
    largest = sizes[num_fitting - 1]
    if largest == free_space or num_fitting == 1 or sizes[0] + sizes[1] > free_space:
        return [largest]
    if num_fitting > 2 and sum(sizes[:3]) <= free_space:
        return None

    lo, hi = _find_best_fit_pair(sizes, num_fitting, free_space)
    if largest >= sizes[lo] + sizes[hi]:
        return [largest]
    # A pair containing the largest size dominates unless two sizes greater than its smaller item fit together.
    next_idx = bisect_right(sizes, sizes[lo])
    if sizes[hi] == largest and (
        num_fitting - next_idx < 2 or sizes[next_idx] + sizes[next_idx + 1] > free_space
    ):
        return [largest, sizes[lo]]
    return None


def _find_best_fit_pair(
    sizes: list[int], num_fitting: int, free_space: int
) -> tuple[int, int]:
    """Return the indices of the pair with the largest sum within ``free_space``. Ties go to the most unequal pair."""
    best_pair = (0, 1)
    best_sum = 0
    hi = num_fitting - 1
    while hi > 0 and 2 * sizes[hi] > best_sum:
        lo = min(bisect_right(sizes, free_space - sizes[hi]), hi) - 1
        if lo >= 0 and sizes[lo] + sizes[hi] > best_sum:
            best_pair = (lo, hi)
            best_sum = sizes[lo] + sizes[hi]
        hi = bisect_left(sizes, sizes[hi]) - 1
    return best_pair
