"""Backtest the linear forecast with different retraining schedules, training lengths and features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvecast.functions.arrays import (
    slice_by_recency,
    collect_sorted,
    map_with,
    mean,
    subtract,
    plus,
    root_mean_square,
    has_non_null_prefix,
    times,
)
from curvecast.functions.regression import slope_through_origin, rmse
from curvecast.functions.values import (
    ColumnOrName,
    is_finite,
    mid_price,
    divide_or_zero,
)
from curvecast.operators.curves import with_curve
from curvecast.operators.examples import with_examples
from curvecast.operators.peers import find_nearest_peers, build_search_pool
from curvecast.operators.series import (
    SERIES_ARRAYS,
    build_feed_series,
    get_latest_bars,
    newest_first_window,
    numbered_bars,
)
from curvecast.operators.skew import SkewAwareLookup
from curvecast.settings import (
    SCORE_LEN,
    SHORTLIST,
    TRAIN_LEN,
    BarRequirements,
    ForecastSettings,
)

# Errors that match to this many decimals are treated as ties when selecting the best training length.
_ERROR_DECIMALS = 8


def _build_history_examples(feed: DataFrame) -> DataFrame:
    """Pair each bar's mid price ``y`` with the previous close ``x``, where both bars have finite prices."""
    has_finite_prices = is_finite("open_price") & is_finite("close_price")
    return (
        numbered_bars(feed)
        .withColumn(
            "x",
            F.lead(F.when(has_finite_prices, F.col("close_price"))).over(
                newest_first_window()
            ),
        )
        .filter(has_finite_prices & F.col("x").isNotNull())
        .select(
            "ticker",
            "r",
            "trade_date",
            "x",
            mid_price("open_price", "close_price").alias("y"),
        )
    )


def rolling_forecast(feed: DataFrame, train_len: int = TRAIN_LEN) -> DataFrame:
    """Forecast each historical bar with a linear model fitted on the preceding ``train_len`` examples."""
    train_window = Window.partitionBy("ticker").orderBy("r").rangeBetween(1, train_len)
    x, y = F.col("x"), F.col("y")
    rolling_sums = _build_history_examples(feed).withColumns(
        {
            "n": F.count("*").over(train_window),
            "xy": F.sum(x * y).over(train_window),
            "xx": F.sum(x * x).over(train_window),
        }
    )
    weight = divide_or_zero(F.col("xy"), F.col("xx"))
    return rolling_sums.filter(F.col("n") == train_len).select(
        "ticker",
        "trade_date",
        weight.alias("weight"),
        y.alias("trueprice"),
        (weight * x).alias("predictprice"),
    )


def walk_forward(
    feed: DataFrame, fold_len: int = 30, train_folds: int = 3
) -> DataFrame:
    """Run walk-forward validation, fitting each fold's linear model on the preceding ``train_folds`` folds.

    Folds are numbered newest first. ``naive_rmse`` is the baseline error from predicting the previous close,
    which a useful forecast must beat.
    """
    x, y = F.col("x"), F.col("y")
    complete_folds = (
        _build_history_examples(feed)
        .groupBy("ticker", F.ceil(F.col("r") / fold_len).cast("int").alias("fold_no"))
        .agg(
            F.min("trade_date").alias("test_start"),
            F.max("trade_date").alias("test_end"),
            F.sum(x * y).alias("xy"),
            F.sum(x * x).alias("xx"),
            collect_sorted(F.struct(x, y), "r").alias("bars"),
        )
        .filter(F.size("bars") == fold_len)
    )
    train_window = (
        Window.partitionBy("ticker").orderBy("fold_no").rangeBetween(1, train_folds)
    )
    weight = divide_or_zero(
        F.sum("xy").over(train_window), F.sum("xx").over(train_window)
    )
    return (
        complete_folds.withColumns(
            {"n": F.count("*").over(train_window), "weight": weight}
        )
        .filter(F.col("n") == train_folds)
        .withColumn("errors", subtract(times("bars.x", "weight"), "bars.y"))
        .select(
            "ticker",
            "fold_no",
            "test_start",
            "test_end",
            "weight",
            root_mean_square("errors").alias("rmse"),
            mean(F.transform("errors", lambda error: F.abs(error))).alias("mae"),
            rmse("bars.x", "bars.y").alias("naive_rmse"),
        )
    )


def evaluate_training_lengths(
    feed: DataFrame,
    train_lens: Sequence[int] = (30, 60, 90, 120, 180),
    score_len: int = SCORE_LEN,
) -> DataFrame:
    """Fit a linear model per ticker for each training length with enough history, and flag the lowest test RMSE."""
    max_settings = ForecastSettings(max(train_lens), score_len)
    train_len = F.col("train_len")
    required_bars = train_len + score_len + 1
    rank_window = Window.partitionBy("ticker").orderBy(
        F.round("test_rmse", _ERROR_DECIMALS), train_len
    )
    return (
        with_examples(get_latest_bars(feed, max_settings.needs.last), max_settings)
        .withColumn("train_len", F.explode(F.lit(list(train_lens))))
        .filter(
            has_non_null_prefix("opens", required_bars)
            & has_non_null_prefix("closes", required_bars)
        )
        .withColumn(
            "weight",
            slope_through_origin(
                F.slice("train_x", 1, train_len), F.slice("train_y", 1, train_len)
            ),
        )
        .select(
            "ticker",
            "train_len",
            "weight",
            rmse(times("score_x", "weight"), "score_y").alias("test_rmse"),
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def _relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    return F.zip_with(new, old, lambda new_value, old_value: new_value / old_value - 1)


def backtest_peer_forecast(
    feed: DataFrame,
    train_len: int = TRAIN_LEN,
    score_len: int = SCORE_LEN,
    n_peers: int = SHORTLIST,
) -> DataFrame:
    """Backtest forecasting each ticker's return from its peers' mean return on the previous day.

    The baseline predicts the previous close. Peers are selected on the training period only, to avoid data leakage
    from the scoring period.
    """
    settings = ForecastSettings(train_len, score_len)
    full_span = range(1, score_len + train_len + 1)
    series = build_feed_series(feed, BarRequirements(last=len(full_span) + 2))
    positive_series = series.filter(
        F.least(F.array_min("opens"), F.array_min("closes")) > 0
    )
    pool = build_search_pool(
        with_curve(positive_series, train_len, bars_ago=score_len),
        n_peers,
        keep=SERIES_ARRAYS,
    )

    lagged_returns = _relative_change(
        slice_by_recency("closes", full_span, 1),
        slice_by_recency("closes", full_span, 2),
    )
    return_sums = F.aggregate(
        collect_sorted("moves", "place"),
        F.array_repeat(F.lit(0.0), len(full_span)),
        plus,
    )
    signals = (
        SkewAwareLookup(pool.select("ticker", lagged_returns.alias("moves")), "ticker")
        .attach_to(find_nearest_peers(pool), "target")
        .groupBy(F.col("target").alias("ticker"))
        .agg(map_with(return_sums, F.count("*"), lambda total, n: total / n).alias("z"))
    )

    slope = slope_through_origin(
        slice_by_recency("z", settings.train_span),
        _relative_change("train_y", "train_x"),
    )
    expected_returns = times(slice_by_recency("z", settings.score_span), "slope")
    forecast = F.zip_with(
        "score_x",
        expected_returns,
        lambda x, expected_return: x * (1 + expected_return),
    )
    fitted = (
        with_examples(pool, settings).join(signals, "ticker").withColumn("slope", slope)
    )
    return fitted.select(
        "ticker",
        "slope",
        rmse(forecast, "score_y").alias("rmse"),
        rmse("score_x", "score_y").alias("naive_rmse"),
    )
