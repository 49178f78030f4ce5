"""Build a bin packing plan from item counts by size.

A reduction step first fixes bins that are guaranteed to appear in some optimal packing (Martello and Toth, "Lower
bounds and reduction procedures for the bin packing problem", 1990). The remaining items are packed with best-fit
decreasing. Both steps process equal-sized items and equally filled bins in bulk, so runtime and plan size depend only
on the capacity.
"""

import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PlacementRun(NamedTuple):
    """A run of ``items`` items of one ``size``, placed in consecutive bins starting at ``first_bin``.

    Each bin receives ``per_bin`` items, starting at ``offset`` within the bin.
    """

    size: int
    first_bin: int
    offset: int
    per_bin: int
    items: int


def _max_pair_sum(sizes: np.ndarray, counts: np.ndarray, free_space: int) -> int:
    """Return the largest combined size of two items that fits in ``free_space``, or 0 if no pair fits."""
    idx = np.arange(len(sizes))
    pair_idx = np.searchsorted(sizes, free_space - sizes, side="right") - 1
    pair_idx -= (pair_idx == idx) & (counts == 1)
    return int((sizes + sizes[pair_idx])[pair_idx >= 0].max(initial=0))


def _sum_of_smallest(sizes: np.ndarray, counts: np.ndarray, n_items: int) -> float:
    """Return the total size of the ``n_items`` smallest items, or infinity if there are too few."""
    smallest = np.repeat(sizes[:n_items], np.minimum(counts[:n_items], n_items))[
        :n_items
    ]
    return smallest.sum() if len(smallest) == n_items else np.inf


def find_dominant_bin(size_counts: np.ndarray, size: int) -> list[int] | None:
    """Find a bin containing ``size`` that dominates all other such bins. Return its sizes (at most three), or None.

    ``size_counts[s]`` is the number of items of size ``s``, for sizes up to the capacity. Bin A dominates bin B if B's
    items can be partitioned into subsets that are each no larger than a distinct item of A. Swapping each subset with
    its item never increases the number of bins.
    """
    free_space = len(size_counts) - 1 - size
    candidate_counts = size_counts[: free_space + 1] - (
        np.arange(free_space + 1) == size
    )
    sizes = np.flatnonzero(candidate_counts)
    if not len(sizes):
        return [size]
    counts = candidate_counts[sizes]
    largest = int(sizes[-1])
    if largest == free_space:
        return [size, largest]
    if _sum_of_smallest(sizes, counts, 3) <= free_space:
        return None
    if _max_pair_sum(sizes, counts, free_space) <= largest:
        return [size, largest]
    third_sizes = sizes[(sizes <= free_space - largest) & (counts > (sizes == largest))]
    if (
        len(third_sizes)
        and _sum_of_smallest(
            sizes[sizes > third_sizes[-1]], counts[sizes > third_sizes[-1]], 2
        )
        > free_space
    ):
        return [size, largest, int(third_sizes[-1])]
    return None


def reduce_by_dominance(size_counts: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Yield ``(sizes, n_bins)`` for each dominant bin, removing its items from ``size_counts`` in place.

    A dominant bin stays dominant as items are removed, so it is repeated as many times as the counts allow.
    """
    changed = True
    while changed:
        changed = False
        for size in np.flatnonzero(size_counts)[::-1].tolist():
            while size_counts[size] and (sizes := find_dominant_bin(size_counts, size)):
                n_bins = min(
                    int(size_counts[item_size]) // sizes.count(item_size)
                    for item_size in sizes
                )
                np.subtract.at(size_counts, sizes, n_bins)
                changed = True
                yield sizes, n_bins


def best_fit_decreasing(
    size_counts: np.ndarray, first_bin: int = 0
) -> Iterator[PlacementRun]:
    """Place each item, largest first, in the fullest bin that can hold it.

    That bin remains the best fit for items of the same size until it runs out of space. Bins therefore fill
    sequentially and their free space at least halves each time, which yields only a few runs per size.
    """
    capacity = len(size_counts) - 1
    # Ranges of equally filled bins as (free space, first bin, bin count). The last range holds the empty bins.
    bin_ranges = [(capacity, first_bin, int(size_counts.sum()))]
    for size in np.flatnonzero(size_counts)[::-1].tolist():
        remaining = int(size_counts[size])
        while remaining:
            free_space, start_bin, n_available = bin_ranges.pop(
                bisect.bisect_left(bin_ranges, (size,))
            )
            per_bin = min(free_space // size, remaining)
            n_bins = min(n_available, remaining // per_bin)
            yield PlacementRun(
                size, start_bin, capacity - free_space, per_bin, n_bins * per_bin
            )
            remaining -= n_bins * per_bin
            bisect.insort(bin_ranges, (free_space - per_bin * size, start_bin, n_bins))
            if n_bins < n_available:
                bisect.insort(
                    bin_ranges, (free_space, start_bin + n_bins, n_available - n_bins)
                )


class PackingPlan(NamedTuple):
    """Placement ``runs`` sorted by ascending item size. The first ``fixed_bins`` bins are the dominant bins."""

    runs: list[PlacementRun]
    fixed_bins: int


def plan_bins(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Pack ``counts[size]`` items of each size from 1 to ``capacity`` into zero-indexed bins."""
    if not all(size is not None and 1 <= size <= capacity for size in counts):
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    size_counts, runs, fixed_bins = np.zeros(capacity + 1, np.int64), [], 0
    size_counts[list(counts)] = list(counts.values())
    for sizes, n_bins in reduce_by_dominance(size_counts):
        runs += [
            PlacementRun(size, fixed_bins, sum(sizes[:i]), 1, n_bins)
            for i, size in enumerate(sizes)
        ]
        fixed_bins += n_bins
    return PackingPlan(
        sorted([*runs, *best_fit_decreasing(size_counts, fixed_bins)]), fixed_bins
    )
