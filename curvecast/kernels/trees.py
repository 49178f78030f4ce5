"""Regression trees on one feature, grown for a whole batch of tickers at once.

Every array has one row per ticker. Trees grow level by level on histograms, as in Spark MLlib, and the
single and the boosted trees predict what MLlib's do.
"""

from typing import NamedTuple

import numpy as np

from curvecast.kernels.batches import without_float_warnings

# Differences between means below this fraction of the largest absolute label are treated as rounding error.
NOISE_TOLERANCE = 1e-12

# Gains within this relative tolerance are tied. Ties resolve to the lowest threshold.
TIE_TOLERANCE = 1e-9


class Sample(NamedTuple):
    """Training data sorted by x. Each entry holds the label sum, minimum and maximum of ``count`` examples."""

    x: np.ndarray
    count: np.ndarray
    total: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_examples(cls, x: np.ndarray, y: np.ndarray) -> "Sample":
        order = np.argsort(x, axis=1, kind="stable")
        labels = np.take_along_axis(y, order, axis=1)
        return cls(
            np.take_along_axis(x, order, axis=1),
            np.ones_like(labels),
            labels,
            labels,
            labels,
        )


class StepFunctions(NamedTuple):
    """Step functions stored per bin: the lower threshold, a leaf-start flag and the predicted value."""

    cuts: np.ndarray
    starts: np.ndarray
    values: np.ndarray


class Histogram:
    """A sample aggregated into at most ``bins`` roughly equal-frequency bins. Equal x values always share a bin."""

    def __init__(self, sample: Sample, bins: int):
        is_boundary = _find_bin_boundaries(sample, bins)
        self.shape = (len(sample.x), bins)
        bin_idx = np.cumsum(np.pad(is_boundary, ((0, 0), (1, 0))), axis=1)
        self._slots = bin_idx + bins * np.arange(len(bin_idx))[:, None]
        left = sample.x[:, :-1][is_boundary]
        right = sample.x[:, 1:][is_boundary]
        midpoint = left / 2 + right / 2
        self.cuts = np.zeros(self.shape)
        self.cuts.flat[self._slots[:, 1:][is_boundary]] = np.where(
            midpoint < right, midpoint, left
        )
        self.count, self.total = self.per_bin(sample.count), self.per_bin(sample.total)
        self.low = self.per_bin(sample.low, np.minimum, np.inf)
        self.high = self.per_bin(sample.high, np.maximum, -np.inf)
        self.noise = NOISE_TOLERANCE * np.maximum(
            abs(sample.low), abs(sample.high)
        ).max(axis=1, keepdims=True)

    def per_bin(
        self, values: np.ndarray, agg_func: np.ufunc = np.add, initial: float = 0.0
    ) -> np.ndarray:
        """Aggregate ``values``, one per sample entry, by bin."""
        result = np.full(self.shape, initial)
        agg_func.at(result.ravel(), self._slots.ravel(), values.ravel())
        return result


def _find_bin_boundaries(sample: Sample, bins: int) -> np.ndarray:
    """Return a mask of the entries that are followed by a bin boundary.

    Each distinct x gets its own bin if there are enough bins. Otherwise, a boundary is placed where the cumulative
    count is closer to the next quantile target than it would be after the next distinct value.
    """
    x_changes = sample.x[:, :-1] < sample.x[:, 1:]
    cum_count = np.cumsum(sample.count, axis=1)
    count_at_value_end = np.where(
        np.pad(x_changes, ((0, 0), (0, 1)), constant_values=True), cum_count, np.inf
    )
    cum_with_ties = np.minimum.accumulate(count_at_value_end[:, ::-1], axis=1)[:, ::-1]
    bin_size = cum_count[:, -1] / bins
    target = bin_size.copy()
    is_quantile = np.zeros_like(x_changes)
    for i in range(x_changes.shape[1]):
        is_quantile[:, i] = x_changes[:, i] & (
            abs(cum_count[:, i] - target) < abs(cum_with_ties[:, i + 1] - target)
        )
        target += bin_size * is_quantile[:, i]
    return np.where(x_changes.sum(axis=1, keepdims=True) < bins, x_changes, is_quantile)


def _aggregate_by_leaf(
    agg_func: np.ufunc, values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Aggregate ``values`` by leaf and broadcast each result back to the leaf's bins."""
    by_leaf = agg_func.reduceat(values.ravel(), np.flatnonzero(starts))
    return by_leaf[np.cumsum(starts) - 1].reshape(starts.shape)


def _left_right_sums(
    values: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right child sums that result from splitting a leaf just before each bin."""
    prefix_sums = np.cumsum(np.pad(values[:, :-1], ((0, 0), (1, 0))), axis=1)
    left = prefix_sums - _aggregate_by_leaf(
        np.add, np.where(starts, prefix_sums, 0.0), starts
    )
    return left, _aggregate_by_leaf(np.add, values, starts) - left


@without_float_warnings
def _grow_trees(
    histogram: Histogram, count: np.ndarray, total: np.ndarray, depth: int
) -> StepFunctions:
    """Split all leaves of all tickers at once, ``depth`` times, each where its squared error falls most."""
    starts = np.zeros(histogram.shape, dtype=bool)
    starts[:, 0] = True
    bin_idx = np.arange(histogram.shape[1])
    for _ in range(depth):
        (n_left, n_right), (sum_left, sum_right) = _left_right_sums(
            count, starts
        ), _left_right_sums(total, starts)
        gap = abs(sum_left / n_left - sum_right / n_right)
        can_split = (n_left > 0) & (n_right > 0) & (gap > histogram.noise)
        gain = np.where(
            can_split, gap * gap * n_left * n_right / (n_left + n_right), 0.0
        )
        is_best = can_split & (
            gain >= (1 - TIE_TOLERANCE) * _aggregate_by_leaf(np.maximum, gain, starts)
        )
        starts = starts | (
            bin_idx
            == _aggregate_by_leaf(
                np.minimum, np.where(is_best, bin_idx, len(bin_idx)), starts
            )
        )
    means = _aggregate_by_leaf(np.add, total, starts) / np.maximum(
        _aggregate_by_leaf(np.add, count, starts), 1
    )
    return StepFunctions(histogram.cuts, starts, means)


def grow_tree(
    histogram: Histogram, depth: int, resample: Sample | None = None
) -> StepFunctions:
    """Fit a squared-error tree to the sample, or to ``resample`` if given. Each leaf predicts its mean label."""
    count, total = histogram.count, histogram.total
    if resample is not None:
        count = histogram.per_bin(resample.count)
        total = histogram.per_bin(resample.total)
    tree = _grow_trees(histogram, count, total, depth)
    # Clip so that rounding error cannot push a mean outside the range of its labels.
    min_label = _aggregate_by_leaf(np.minimum, histogram.low, tree.starts)
    max_label = _aggregate_by_leaf(np.maximum, histogram.high, tree.starts)
    return tree._replace(values=np.clip(tree.values, min_label, max_label))


def grow_boosted_trees(
    histogram: Histogram, depth: int, weights: list[float]
) -> list[StepFunctions]:
    """Fit the first tree to the labels and each later tree to the negative loss gradient (twice the residual)."""
    trees = [grow_tree(histogram, depth)]
    while len(trees) < len(weights):
        residual = (
            histogram.total - histogram.count * weighted_sum(trees, weights).values
        )
        residual[abs(residual) <= histogram.noise * histogram.count] = 0.0
        trees.append(_grow_trees(histogram, histogram.count, 2 * residual, depth))
    return trees


def weighted_sum(trees: list[StepFunctions], weights: list[float]) -> StepFunctions:
    """Return the weighted sum of trees grown on the same histogram as one step function."""
    values = sum(weight * tree.values for tree, weight in zip(trees, weights))
    return StepFunctions(
        trees[0].cuts, np.any([tree.starts for tree in trees], axis=0), values
    )


def average_trees(trees: list[StepFunctions]) -> StepFunctions:
    """Return the mean of trees grown on the same histogram as one step function."""
    merged = weighted_sum(trees, [1 / len(trees)] * len(trees))
    values = np.array([tree.values for tree in trees])
    return merged._replace(
        values=np.clip(merged.values, values.min(axis=0), values.max(axis=0))
    )
