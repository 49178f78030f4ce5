"""Naive reference implementations of model fitting and peer search, processing one ticker or pair at a time."""

import math
from collections.abc import Callable, Mapping
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import xxhash

Model = Callable[[np.ndarray], np.ndarray]


def rmse(predictions, labels) -> float:
    return math.sqrt(np.mean((predictions - labels) ** 2))


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> float:
    return (x * y).sum() / (x * x).sum() if x.any() else 0.0


def fit_gradient_descent(x: np.ndarray, y: np.ndarray) -> float | None:
    weight = 0.0
    for step in range(1, 100_001):
        with np.errstate(all="ignore"):
            update = 0.001 / math.sqrt(step) * np.mean(x * (weight * x - y))
        weight -= update
        if not abs(weight) <= 1e300:
            return None
        if step > 1 and abs(update) < 0.001 * max(abs(weight), 1):
            break
    return weight


def candidate_splits(x: np.ndarray, max_bins: int) -> list[float]:
    values, counts = np.unique(x, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = np.cumsum(counts)
    if len(midpoints) < max_bins:
        return list(midpoints)
    thresholds, target_count = [], len(x) / max_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += len(x) / max_bins
    return thresholds


def _sum_squared_deviations(y: np.ndarray) -> float:
    return ((y - y.sum() / len(y)) ** 2).sum()


def fit_tree(
    x: np.ndarray, y: np.ndarray, thresholds: list[float], depth: int
) -> Model:
    low, high = x.min(), x.max()
    thresholds = [t for t in thresholds if low <= t < high]
    if depth and thresholds:
        gains = _sum_squared_deviations(y) - np.array(
            [
                _sum_squared_deviations(y[x <= t]) + _sum_squared_deviations(y[x > t])
                for t in thresholds
            ]
        )
        if gains.max() > 1e-12 * _sum_squared_deviations(y):
            threshold = thresholds[np.argmax(gains >= (1 - 1e-9) * gains.max())]
            left, right = (
                fit_tree(x[mask], y[mask], thresholds, depth - 1)
                for mask in (x <= threshold, x > threshold)
            )
            return lambda x_new: np.where(x_new <= threshold, left(x_new), right(x_new))
    return lambda x_new: np.full(len(x_new), y.mean())


def bootstrap_indices(ticker: str, size: int) -> np.ndarray:
    """Return bootstrap sample indices for the three trees in a ticker's forest. Hashing matches Spark's ``xxhash64``."""
    seed = xxhash.xxh64_intdigest(
        (1).to_bytes(4, "little"), xxhash.xxh64_intdigest(ticker.encode(), 42)
    )
    hashes = [
        xxhash.xxh64_intdigest(i.to_bytes(4, "little"), seed) for i in range(3 * size)
    ]
    return np.array(hashes, np.uint64).view(np.int64).reshape(3, size) % size


def fit_multivariate_tree(
    x: np.ndarray, y: np.ndarray, thresholds: list[list[float]], depth: int
) -> Model:
    """Fit a regression tree like :func:`fit_tree`, with one row of ``x`` and one list of ``thresholds`` per feature."""
    splits = [
        (feature, t)
        for feature, candidates in enumerate(thresholds)
        for t in candidates
        if x[feature].min() <= t < x[feature].max()
    ]
    if depth and splits:
        gains = _sum_squared_deviations(y) - np.array(
            [
                _sum_squared_deviations(y[x[feature] <= t])
                + _sum_squared_deviations(y[x[feature] > t])
                for feature, t in splits
            ]
        )
        if gains.max() > 1e-12 * _sum_squared_deviations(y):
            feature, threshold = splits[np.argmax(gains >= (1 - 1e-9) * gains.max())]
            left, right = (
                fit_multivariate_tree(x[:, mask], y[mask], thresholds, depth - 1)
                for mask in (x[feature] <= threshold, x[feature] > threshold)
            )
            return lambda x_new: np.where(
                x_new[feature] <= threshold, left(x_new), right(x_new)
            )
    return lambda x_new: np.full(x_new.shape[1], y.mean())


def fit(name: str, x: np.ndarray, y: np.ndarray, ticker: str = "") -> Model:
    if name == "forest":
        sample_indices = np.argsort(x, kind="stable")[bootstrap_indices(ticker, len(x))]
        trees = [
            fit_tree(x[rows], y[rows], candidate_splits(x, 30), 5)
            for rows in sample_indices
        ]
        return lambda x_new: sum(tree(x_new) for tree in trees) / 3
    if name == "lrm":
        return lambda x_new: fit_least_squares(x, y) * x_new
    if name == "tree":
        return fit_tree(x, y, candidate_splits(x, 30), 5)
    thresholds = candidate_splits(x, 32)
    base_tree = fit_tree(x, y, thresholds, 3)
    residual_trees = []

    def predict_boosted(x_new: np.ndarray) -> np.ndarray:
        return base_tree(x_new) + sum(0.1 * tree(x_new) for tree in residual_trees)

    while len(residual_trees) < 9:
        residual_trees.append(fit_tree(x, 2 * (y - predict_boosted(x)), thresholds, 3))
    return predict_boosted


def ssd(left, right) -> float:
    unrounded = float(((np.asarray(left) - right) ** 2).sum())
    return float(
        Decimal(repr(unrounded)).quantize(
            Decimal("0.00001"), ROUND_HALF_UP, Context(prec=400)
        )
    )


def nearest_neighbors(
    curves: Mapping[str, np.ndarray], target: str, k: int
) -> list[tuple[float, str]]:
    distances = (
        (ssd(curves[target], curve), ticker)
        for ticker, curve in curves.items()
        if ticker != target
    )
    return sorted(distances)[:k]
