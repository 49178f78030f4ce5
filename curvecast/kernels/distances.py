"""Squared distances between two bounded blocks of curves, and sliding-window curves over a series of closes.

A matrix product gives cheap lower and upper bounds on all distances in a block. Only the few pairs that survive
pruning are then computed element-wise, so reported distances are free of the product's cancellation error.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from curvecast.kernels.batches import without_float_warnings
from curvecast.settings import DISTANCE_DECIMALS

# Distances that differ by less than this may be reported, and ranked, as equal.
RESOLUTION = 10.0**-DISTANCE_DECIMALS

# Rows per matrix product, small enough for the result to fit in the CPU cache.
_STRIPE_SIZE = 128


def kth_smallest(values: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Return each row's k-th smallest value (1-based), or infinity if the row has fewer than k non-NaN values."""
    width = int(min(k.max(initial=1), values.shape[1]))
    smallest = np.sort(np.partition(values, width - 1, axis=1)[:, :width], axis=1)
    kth_values = smallest[np.arange(len(k)), np.minimum(k, width) - 1]
    return np.where((k > width) | np.isnan(kth_values), np.inf, kth_values)


def _iter_distance_bounds(
    targets: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple]:
    """Yield each stripe's row slice, lower bounds, and the target and candidate slack to add for upper bounds."""
    relative_error = 4 * (targets.shape[1] + 4) * np.finfo(float).eps
    target_norms = np.vecdot(targets, targets)
    candidate_norms = np.vecdot(candidates, candidates)
    left = np.column_stack(
        [-2 * targets, (1 - relative_error) * target_norms, np.ones(len(targets))]
    )
    right = np.column_stack(
        [candidates, np.ones(len(candidates)), (1 - relative_error) * candidate_norms]
    )
    for start in range(0, len(targets), _STRIPE_SIZE):
        rows = slice(start, start + _STRIPE_SIZE)
        yield rows, left[rows] @ right.T, 2 * relative_error * target_norms[
            rows, None
        ], 2 * relative_error * candidate_norms


@without_float_warnings
def kth_distance_bound(
    targets: np.ndarray, candidates: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each target's distance to its k-th nearest candidate."""
    bound = np.empty(len(targets))
    for rows, lower, target_slack, candidate_slack in _iter_distance_bounds(
        targets, candidates
    ):
        bound[rows] = (
            kth_smallest(lower + candidate_slack, k[rows]) + target_slack[:, 0]
        )
    return np.where(np.isnan(bound), np.inf, np.maximum(bound, 0))


def _rank_keys(distances: np.ndarray) -> np.ndarray:
    """Return sort keys that order a block by reported distance, then by candidate index."""
    return (
        np.floor(distances / RESOLUTION + 0.5)
        + np.arange(distances.shape[1]) / distances.shape[1]
    )


@without_float_warnings
def close_pairs(
    targets: np.ndarray, candidates: np.ndarray, k: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return target indices, candidate indices and distances for a superset of each target's top k within its radius.

    Ties in reported distance are broken in favour of the lower candidate index.
    """
    results = []
    for rows, lower, target_slack, candidate_slack in _iter_distance_bounds(
        targets, candidates
    ):
        keep_mask = ~(lower > radius[rows, None])
        rows_to_prune = np.flatnonzero(
            np.count_nonzero(keep_mask, axis=1) > 2 * k[rows]
        )
        upper = lower[rows_to_prune] + target_slack[rows_to_prune] + candidate_slack
        cutoff = kth_smallest(_rank_keys(upper), k[rows][rows_to_prune])
        keep_mask[rows_to_prune] &= ~(
            _rank_keys(lower[rows_to_prune]) > cutoff[:, None]
        )
        pairs = np.flatnonzero(keep_mask)
        for chunk in np.array_split(pairs, 1 + len(pairs) // 8192):
            target_idx, candidate_idx = np.divmod(chunk, len(candidates))
            difference = targets[rows][target_idx] - candidates[candidate_idx]
            results.append(
                (
                    target_idx + rows.start,
                    candidate_idx,
                    (difference * difference).sum(axis=1),
                )
            )
    return tuple(np.concatenate(column) for column in zip(*results))


def select_top_k_pairs(
    blocks: Iterable[tuple], k: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge :func:`close_pairs` results across candidate blocks, keeping the pairs that may be in a target's top k."""

    def merge_and_prune(
        chunks: list[tuple],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        target_idx, candidate_idx, distance = (
            np.concatenate(column) for column in zip(*chunks)
        )
        counts = np.bincount(target_idx, minlength=len(k))
        cutoff = np.full(len(k), np.inf)
        kth_idx = (np.cumsum(counts) - counts + k - 1)[counts > k]
        if len(kth_idx):
            cutoff[counts > k] = distance[np.lexsort((distance, target_idx))[kth_idx]]
        keep_mask = ~(distance > cutoff[target_idx] + 2 * RESOLUTION)
        return target_idx[keep_mask], candidate_idx[keep_mask], distance[keep_mask]

    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for block in blocks:
        results.append(block)
        if sum(len(target_idx) for target_idx, _, _ in results[1:]) > 2 * k.sum():
            results = [merge_and_prune(results)]
    return merge_and_prune(results)


def find_curve_positions(closes: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the newest bar of each complete return curve in ``closes``, which are ordered newest first."""
    non_finite_counts = np.concatenate([[0], np.cumsum(~np.isfinite(closes))])
    return np.flatnonzero(
        (non_finite_counts[window + 1 :] == non_finite_counts[: -window - 1])
        & (closes[window:] != 0)
    )


@without_float_warnings
def curves_at(
    closes: np.ndarray, positions: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the return curves and mean closes at ``positions`` obtained from :func:`find_curve_positions`."""
    windows = closes[positions[:, None] + np.arange(window)]
    return windows / closes[positions + window, None] - 1, windows.mean(axis=1)
