"""Per-ticker tree models stored as DataFrame columns.

There are many tickers, each with a tiny training set, so training is parallelized across tickers: each
task fits them in fixed-size batches. Trees are returned as structs of ``cuts`` and ``leaf_values`` that
Spark can store and evaluate natively.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.functions.arrays import (
    mean_centre,
    map_with,
    plus,
    root_mean_square,
    times,
)
from curvecast.functions.regression import argmin_error, rmse, step_value
from curvecast.kernels.batches import (
    apply_to_non_null,
    to_arrow_array,
    to_list_array,
    to_matrix,
)
from curvecast.kernels.joint_trees import predict_jointly
from curvecast.kernels.trees import (
    Histogram,
    Sample,
    StepFunctions,
    average_trees,
    grow_boosted_trees,
    grow_tree,
    weighted_sum,
)
from curvecast.settings import TreeSettings

_TREES_TYPE = "array<struct<cuts: array<double>, leaf_values: array<double>>>"

# Training uses about 30 KB per ticker, far more than its input, so each Arrow batch is processed in chunks.
_TICKERS_PER_BATCH = 1024

# Two-feature trees need a histogram per leaf, so they use a smaller batch size.
_JOINT_TICKERS_PER_BATCH = 512


def _trees_to_arrow(trees: list[StepFunctions]) -> pa.Array:
    """Convert ``trees`` to an Arrow array with one list of tree structs per ticker."""
    leaf_counts = np.column_stack([tree.starts.sum(axis=1) for tree in trees])
    cuts = np.hstack([tree.cuts[:, 1:] for tree in trees])[
        np.hstack([tree.starts[:, 1:] for tree in trees])
    ]
    values = np.hstack([tree.values for tree in trees])[
        np.hstack([tree.starts for tree in trees])
    ]
    fields = [
        to_list_array(cuts, leaf_counts.ravel() - 1),
        to_list_array(values, leaf_counts.ravel()),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["cuts", "leaf_values"]),
        np.full(len(leaf_counts), len(trees)),
    )


def _resample(sample: Sample, indices: np.ndarray) -> Sample:
    """Weight each example by the number of times its index appears in the corresponding row of ``indices``."""
    count = np.zeros(sample.x.shape)
    np.add.at(count, (np.arange(len(indices))[:, None], indices), 1.0)
    return sample._replace(count=count, total=count * sample.total)


def _bootstrap_indices(resamples: int, seed: int) -> Column:
    """Return the training example indices for all of a row's bootstrap resamples as one flat array.

    Indices are generated by hashing the ticker and seed, so they do not depend on row order or partitioning.
    """
    return F.transform(
        F.array_repeat(F.size("train_x"), F.size("train_x") * resamples),
        lambda n, draw_no: F.pmod(F.xxhash64("ticker", F.lit(seed), draw_no), n).cast(
            "int"
        ),
    )


def _reshape_by_resample(
    indices: pa.Array, resamples: int, n_examples: int
) -> np.ndarray:
    return (
        to_matrix(indices).reshape(len(indices), resamples, n_examples).swapaxes(0, 1)
    )


def _fit_trees(
    fit_fn: Callable[[Sample, list[Sample]], list[StepFunctions]],
    resamples: int = 0,
    seed: int = 0,
) -> Column:
    """Apply ``fit_fn`` to each row's training examples and bootstrap resamples. Rows without examples return null."""

    def fit_chunk(features: pa.Array, labels: pa.Array, indices: pa.Array) -> pa.Array:
        sample = Sample.of_examples(to_matrix(features), to_matrix(labels))
        resampled = [
            _resample(sample, idx)
            for idx in _reshape_by_resample(indices, resamples, sample.x.shape[1])
        ]
        return _trees_to_arrow(fit_fn(sample, resampled))

    def fit_in_chunks(*columns: pa.Array) -> pa.Array:
        offsets = range(0, len(columns[0]), _TICKERS_PER_BATCH)
        return pa.concat_arrays(
            [
                fit_chunk(
                    *(column.slice(offset, _TICKERS_PER_BATCH) for column in columns)
                )
                for offset in offsets
            ]
        )

    @F.arrow_udf(_TREES_TYPE)
    def fit_trees_udf(
        features: pa.Array, labels: pa.Array, indices: pa.Array
    ) -> pa.Array:
        return apply_to_non_null(fit_in_chunks, features, labels, indices)

    return fit_trees_udf("train_x", "train_y", _bootstrap_indices(resamples, seed))


def predict_multivariate_trees(settings: TreeSettings) -> Column:
    """Fit each tree model on both open and close, and return its scoring-period then training-period predictions."""

    def fit_predict(
        labels: pa.Array, opens: pa.Array, closes: pa.Array, indices: pa.Array
    ) -> pa.Array:
        features = np.stack([to_matrix(opens), to_matrix(closes)])
        y = to_matrix(labels)
        resample_indices = _reshape_by_resample(
            indices, settings.forest_trees, y.shape[1]
        )
        chunks = [
            slice(offset, offset + _JOINT_TICKERS_PER_BATCH)
            for offset in range(0, len(y), _JOINT_TICKERS_PER_BATCH)
        ]
        preds = np.hstack(
            [
                predict_jointly(
                    features[:, rows], y[rows], resample_indices[:, rows], settings
                )
                for rows in chunks
            ]
        )
        return to_list_array(
            to_arrow_array(preds.swapaxes(0, 1).reshape(-1, preds.shape[2])),
            np.full(len(y), len(preds)),
        )

    @F.arrow_udf("array<array<double>>")
    def fit_predict_udf(
        labels: pa.Array, opens: pa.Array, closes: pa.Array, indices: pa.Array
    ) -> pa.Array:
        return apply_to_non_null(fit_predict, labels, opens, closes, indices)

    opens = F.concat("score_opens", "train_opens")
    closes = F.concat("score_x", "train_x")
    return fit_predict_udf(
        "train_y",
        opens,
        closes,
        _bootstrap_indices(settings.forest_trees, settings.seed),
    )


def grow_tree_models(
    sample: Sample, resamples: list[Sample], settings: TreeSettings
) -> list[StepFunctions]:
    """Fit the decision tree, random forest and boosted trees, returning each model as a single step function."""
    histogram = Histogram(sample, settings.bins)
    weights = settings.boosted_weights
    boosted = grow_boosted_trees(
        Histogram(sample, settings.boosted_bins), settings.boosted_depth, weights
    )
    return [
        grow_tree(histogram, settings.depth),
        average_trees(
            [grow_tree(histogram, settings.depth, resample) for resample in resamples]
        ),
        weighted_sum(boosted, weights),
    ]


def fit_tree_models(settings: TreeSettings) -> Column:
    """Apply :func:`grow_tree_models` to each row's training examples."""
    return _fit_trees(
        partial(grow_tree_models, settings=settings),
        settings.forest_trees,
        settings.seed,
    )


def _tree_rmse(tree: Column, period: str) -> Column:
    return rmse(map_with(f"{period}_x", tree, step_value), f"{period}_y")


def label_stddev() -> Column:
    """Return the standard deviation of the training labels, which equals the RMSE of a tree with no splits."""
    return root_mean_square(mean_centre("train_y"))


def fit_single_trees(
    examples: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit one regression tree per ticker and report its training RMSE."""
    trees = _fit_trees(
        lambda sample, _: [grow_tree(Histogram(sample, settings.bins), settings.depth)]
    )
    return examples.withColumn("tree", trees[0]).select(
        "ticker",
        "tree.*",
        _tree_rmse(F.col("tree"), "train").alias("train_rmse"),
        label_stddev().alias("label_sd"),
    )


def forest_trees(
    examples: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit a random forest per ticker and return one row per tree, with the training RMSE of the whole forest."""

    def fit(sample: Sample, resamples: list[Sample]) -> list[StepFunctions]:
        histogram = Histogram(sample, settings.bins)
        trees = [
            grow_tree(histogram, settings.depth, resample) for resample in resamples
        ]
        return [average_trees(trees), *trees]

    return (
        examples.withColumn(
            "trees", _fit_trees(fit, settings.forest_trees, settings.seed)
        )
        .withColumn("forest_rmse", _tree_rmse(F.col("trees")[0], "train"))
        .select(
            "ticker",
            "forest_rmse",
            F.posexplode(F.slice("trees", 2, settings.forest_trees)),
        )
        .select("ticker", (F.col("pos") + 1).alias("tree_no"), "col.*", "forest_rmse")
    )


def boosted_trees(
    examples: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit boosted trees per ticker and return one row per tree, with the ensemble's training RMSE after that round."""
    weights = settings.boosted_weights

    def fit(sample: Sample, _: list[Sample]) -> list[StepFunctions]:
        return grow_boosted_trees(
            Histogram(sample, settings.boosted_bins), settings.boosted_depth, weights
        )

    def add_stage(staged_preds: Column, stage: Column) -> Column:
        contribution = times(
            map_with("train_x", stage["tree"], step_value), stage["weight"]
        )
        return F.concat(
            staged_preds, F.array(plus(F.element_at(staged_preds, -1), contribution))
        )

    stages = F.zip_with(
        "trees",
        F.lit(weights),
        lambda tree, w: F.struct(w.alias("weight"), tree.alias("tree")),
    )
    zeros = F.array(F.array_repeat(F.lit(0.0), F.size("train_x"))).cast(
        "array<array<double>>"
    )
    errors = F.transform(
        F.aggregate(stages, zeros, add_stage), lambda preds: rmse(preds, "train_y")
    )
    return (
        examples.withColumn("trees", _fit_trees(fit))
        .withColumn("errors", errors)
        .select("ticker", "errors", F.posexplode(stages))
        .withColumn("round_no", F.col("pos") + 1)
        .select(
            "ticker",
            "round_no",
            "col.weight",
            "col.tree.*",
            F.get("errors", "round_no").alias("train_rmse"),
        )
    )


def sweep_tree_depths(
    examples: DataFrame, max_depth: int = 7, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit a tree per ticker at each depth from 0 to ``max_depth`` and flag the one with the lowest test RMSE."""

    def fit(sample: Sample, _: list[Sample]) -> list[StepFunctions]:
        histogram = Histogram(sample, settings.bins)
        return [grow_tree(histogram, depth) for depth in range(max_depth + 1)]

    def evaluate_tree(tree: Column, depth: Column) -> Column:
        return F.struct(
            depth.alias("max_depth"),
            F.size(tree["leaf_values"]).alias("n_leaves"),
            _tree_rmse(tree, "train").alias("train_rmse"),
            _tree_rmse(tree, "score").alias("test_rmse"),
        )

    flagged_trials = map_with(
        "trials",
        argmin_error("trials.test_rmse"),
        lambda trial, best_depth: trial.withField(
            "is_best", trial["max_depth"] == best_depth
        ),
    )
    return (
        examples.withColumn("trees", _fit_trees(fit))
        .withColumn("trials", F.transform("trees", evaluate_tree))
        .select("ticker", F.inline(flagged_trials))
    )
