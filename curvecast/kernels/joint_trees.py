"""Multi-feature regression trees, fitted for a whole batch of tickers at once.

These trees cannot be stored as single-variable step functions, so the fitted models are discarded. Instead, prediction
rows are routed through the tree alongside the training rows with a sample weight of 0. Binning and splitting follow
:mod:`curvecast.kernels.trees`.
"""

import numpy as np

from curvecast.kernels.batches import without_float_warnings
from curvecast.kernels.trees import NOISE_TOLERANCE, TIE_TOLERANCE, Histogram, Sample
from curvecast.settings import TreeSettings


def _assign_bins(
    features: np.ndarray, is_training: np.ndarray, bins: int
) -> np.ndarray:
    """Return bin indices shaped (feature, ticker, row), using thresholds computed from the training rows only."""
    bin_numbers = np.zeros(features.shape, np.int64)
    for values, feature_bins in zip(features, bin_numbers):
        histogram = Histogram(
            Sample.of_examples(values[:, is_training], values[:, is_training]), bins
        )
        for threshold in np.where(histogram.count > 0, histogram.cuts, np.inf).T[1:]:
            feature_bins += values > threshold[:, None]
    return bin_numbers


@without_float_warnings
def _fit_predict_tree(
    bin_numbers: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    depth: int,
    noise: np.ndarray,
) -> np.ndarray:
    """Fit a squared-error tree per ticker, up to ``depth`` levels deep, and return each row's leaf mean."""
    n_tickers, n_rows = labels.shape
    bin_numbers, labels, weights = (
        bin_numbers.reshape(len(bin_numbers), -1),
        labels.ravel(),
        weights.ravel(),
    )
    bins, leaf, min_gap = (
        bin_numbers.max() + 1,
        np.repeat(np.arange(n_tickers), n_rows),
        noise.ravel(),
    )

    def cumsum_by_bin(values: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(leaf * bins + feature_bins, values, len(min_gap) * bins)
            for feature_bins in bin_numbers
        ]
        return (
            np.reshape(sums, (len(bin_numbers), -1, bins)).swapaxes(0, 1).cumsum(axis=2)
        )

    for _ in range(depth):
        n_left = cumsum_by_bin(weights)
        sum_left = cumsum_by_bin(weights * labels)
        n_right = n_left[..., -1:] - n_left
        sum_right = sum_left[..., -1:] - sum_left
        gap = abs(sum_left / n_left - sum_right / n_right)
        can_split = (n_left > 0) & (n_right > 0) & (gap > min_gap[:, None, None])
        gain = np.where(can_split, gap * gap * n_left * n_right, 0.0).reshape(
            len(min_gap), -1
        )
        feature, split_bin = np.divmod(
            np.argmax(
                gain >= (1 - TIE_TOLERANCE) * gain.max(axis=1, keepdims=True), axis=1
            ),
            bins,
        )
        goes_right = gain.any(axis=1)[leaf] & (
            np.choose(feature[leaf], bin_numbers) > split_bin[leaf]
        )
        children, leaf = np.unique(2 * leaf + goes_right, return_inverse=True)
        min_gap = min_gap[children // 2]
    return (np.bincount(leaf, weights * labels) / np.bincount(leaf, weights))[
        leaf
    ].reshape(n_tickers, n_rows)


@without_float_warnings
def predict_jointly(
    features: np.ndarray,
    train_labels: np.ndarray,
    draws: np.ndarray,
    settings: TreeSettings,
) -> list[np.ndarray]:
    """Return decision tree, random forest and gradient-boosted tree predictions, each shaped (ticker, row).

    ``features`` is shaped (feature, ticker, row), and its last rows correspond to ``train_labels``. ``draws``
    holds each forest tree's bootstrap sample as indices into the training rows.
    """
    n_unlabelled = features.shape[2] - train_labels.shape[1]
    labels, weights = (
        np.pad(arr, ((0, 0), (n_unlabelled, 0)))
        for arr in (train_labels, np.ones_like(train_labels))
    )
    noise = NOISE_TOLERANCE * abs(labels).max(axis=1, keepdims=True)
    label_range = train_labels.min(axis=1, keepdims=True), train_labels.max(
        axis=1, keepdims=True
    )

    binned = _assign_bins(features, weights[0] > 0, settings.bins)
    tree_pred = _fit_predict_tree(binned, labels, weights, settings.depth, noise)
    forest_pred = np.zeros_like(labels)
    for sample_idx in draws:
        sample_counts = np.zeros_like(labels)
        np.add.at(
            sample_counts,
            (np.arange(len(sample_idx))[:, None], n_unlabelled + sample_idx),
            1.0,
        )
        forest_pred += _fit_predict_tree(
            binned, labels, sample_counts, settings.depth, noise
        ) / len(draws)

    binned = _assign_bins(features, weights[0] > 0, settings.boosted_bins)
    gbt_pred = np.clip(
        _fit_predict_tree(binned, labels, weights, settings.boosted_depth, noise),
        *label_range
    )
    for rate in settings.boosted_weights[1:]:
        residual = np.where(abs(labels - gbt_pred) > noise, labels - gbt_pred, 0.0)
        gbt_pred = gbt_pred + rate * _fit_predict_tree(
            binned, 2 * residual, weights, settings.boosted_depth, noise
        )
    # Clip so that rounding error cannot push a mean outside the range of its labels.
    return [
        np.clip(tree_pred, *label_range),
        np.clip(forest_pred, *label_range),
        gbt_pred,
    ]
