"""Train one set of the four regressors across all tickers, using returns instead of prices."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.functions.values import is_positive, mid_price
from curvecast.kernels.trees import Sample
from curvecast.operators.series import newest_first_window, numbered_bars
from curvecast.operators.skew import with_prefix_sum
from curvecast.operators.trees import grow_tree_models
from curvecast.session import checkpoint
from curvecast.settings import MODEL_NAMES, SCORE_LEN, TreeSettings

# Clip labels so that unadjusted stock splits cannot dominate the fit.
LABEL_LIMIT = 0.2

# Examples are aggregated into roughly equal-frequency buckets; this is the number of buckets per tree bin.
_CELLS_PER_BIN = 64

# CDF of Poisson(1), which approximates sampling with replacement from a large dataset.
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 8)])).tolist()


def build_return_examples(feed: DataFrame) -> DataFrame:
    """Build one example per pair of consecutive bars with valid prices.

    ``feature`` is the previous bar's open-to-close return. ``label`` is the clipped return from the previous
    close to the current bar's mid price.
    """
    valid_prices = F.when(
        is_positive("open_price") & is_positive("close_price"),
        F.struct("open_price", "close_price"),
    )
    mid_return = (
        mid_price("open_price", "close_price") / F.col("before.close_price") - 1
    )
    return (
        numbered_bars(feed)
        .withColumn("before", F.lead(valid_prices).over(newest_first_window()))
        .filter(valid_prices.isNotNull() & F.col("before").isNotNull())
        .select(
            "ticker",
            "trade_date",
            "r",
            (F.col("before.close_price") / F.col("before.open_price") - 1).alias(
                "feature"
            ),
            F.greatest(
                F.least(mid_return, F.lit(LABEL_LIMIT)), F.lit(-LABEL_LIMIT)
            ).alias("label"),
        )
    )


def _step_function_sql(
    expr: str, thresholds: list[float], values: Sequence[float]
) -> str:
    """Build SQL for a step function of ``expr``, as a binary search that Spark can compile."""
    if not thresholds:
        return f"double('{values[0]}')"
    mid = len(thresholds) // 2
    left_sql = _step_function_sql(expr, thresholds[:mid], values[: mid + 1])
    return f"if({expr} <= double('{thresholds[mid]}'), {left_sql}, {_step_function_sql(expr, thresholds[mid + 1 :], values[mid + 1 :])})"


def _bootstrap_weight(seed: int, tree_idx: int) -> Column:
    uniform_sql = (
        f"xxhash64(ticker, trade_date, {seed:d}, {tree_idx:d}) / pow(2, 64) + 0.5"
    )
    return F.expr(
        _step_function_sql(uniform_sql, _POISSON_CDF, range(len(_POISSON_CDF) + 1))
    )


def _feature_quantiles(examples: DataFrame, n_buckets: int) -> np.ndarray:
    """Return the distinct exact quantiles of ``feature`` in steps of ``1 / n_buckets``. The last is the maximum."""
    n_rows = examples.count()
    value_counts = examples.groupBy("feature").count()
    is_boundary = f"(before + count) * {n_buckets:d} DIV {max(n_rows, 1):d} > before * {n_buckets:d} DIV {max(n_rows, 1):d}"
    upper_bounds = with_prefix_sum(
        value_counts, [], ["feature"], "count", "before"
    ).filter(is_boundary)
    return np.sort(upper_bounds.toArrow()["feature"].to_numpy())


def fit_pooled(
    examples: DataFrame, settings: TreeSettings = TreeSettings()
) -> dict[str, Column]:
    """Fit each model and return its prediction as an expression on ``feature``. With no examples, all predict 0.

    The materialized examples are aggregated into quantile buckets, independent of the feature's scale. The linear
    model and all trees are fitted from those aggregates, avoiding an iterative learner's scan per tree level.
    """
    upper_bounds = _feature_quantiles(
        examples, _CELLS_PER_BIN * max(settings.bins, settings.boosted_bins)
    )
    if not len(upper_bounds):
        return dict.fromkeys(MODEL_NAMES, F.lit(0.0))
    # Features are never below -1; the split at -2 only guarantees the two buckets that Bucketizer requires.
    splits = np.unique(
        [-np.inf, -2, *np.nextafter(upper_bounds, np.inf), np.inf]
    ).tolist()
    bucketed = Bucketizer(splits=splits, inputCol="feature", outputCol="x").transform(
        examples
    )
    weight_cols = {
        f"draws_{tree_idx}": _bootstrap_weight(settings.seed, tree_idx)
        for tree_idx in range(settings.forest_trees)
    }
    x, y = F.col("feature"), F.col("label")
    aggregates = (
        bucketed.withColumns(weight_cols)
        .groupBy("x")
        .agg(
            F.count("*").alias("count"),
            F.sum(y).alias("total"),
            F.min(y).alias("low"),
            F.max(y).alias("high"),
            F.sum(x * y).alias("xy"),
            F.sum(x * x).alias("xx"),
            *[F.sum(name).alias(name) for name in weight_cols],
            *[F.sum(F.col(name) * y).alias(f"{name}_total") for name in weight_cols],
        )
        .toArrow()
        .sort_by("x")
    )
    bucket_stats = {
        name: aggregates[name].to_numpy().astype(float)[None]
        for name in aggregates.column_names
    }
    sample = Sample(*(bucket_stats[name] for name in Sample._fields))
    resamples = [
        sample._replace(count=bucket_stats[name], total=bucket_stats[f"{name}_total"])
        for name in weight_cols
    ]
    slope = (
        float(bucket_stats["xy"].sum() / bucket_stats["xx"].sum())
        if bucket_stats["xx"].any()
        else 0.0
    )
    tree_exprs = []
    for tree in grow_tree_models(sample, resamples, settings):
        # Trees split between bucket IDs, so map each split to the upper bound of the bucket below it.
        thresholds = upper_bounds[
            np.searchsorted(bucket_stats["x"][0], tree.cuts[tree.starts][1:]) - 1
        ]
        tree_exprs.append(
            F.expr(
                _step_function_sql(
                    "feature", thresholds.tolist(), tree.values[tree.starts].tolist()
                )
            )
        )
    return dict(zip(MODEL_NAMES, [x * slope, *tree_exprs]))


def pooled_forecast(
    feed: DataFrame, score_len: int = SCORE_LEN, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train on all tickers' older examples and score each ticker's latest ones, regardless of history length."""
    examples = checkpoint(build_return_examples(feed))
    models = fit_pooled(examples.filter(F.col("r") > score_len), settings)
    predictions = {f"pred_{name}": prediction for name, prediction in models.items()}
    return examples.filter(F.col("r") <= score_len).drop("r").withColumns(predictions)
