"""Per-ticker linear regression through the origin: fitting, forecasting and error metrics."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.functions.arrays import dot, subtract, plus, sum_of_squares, times
from curvecast.functions.regression import slope_through_origin, rmse
from curvecast.kernels.batches import apply_to_non_null
from curvecast.kernels.fits import descend
from curvecast.operators.examples import (
    features_at,
    explode_forecasts,
    labels_at,
    with_examples,
)
from curvecast.settings import (
    BOTH_PRICES,
    NEXT_SESSION,
    DescentSettings,
    ForecastSettings,
)

# Two features are treated as collinear if their squared cosine similarity is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-9
_ROUNDING_TOLERANCE = 1e-13


def least_squares_weight() -> Column:
    """Return the least-squares weight for a row of examples."""
    return slope_through_origin("train_x", "train_y")


def fit_gradient_descent(settings: DescentSettings) -> Column:
    """Run gradient descent and return a struct of the final ``status``, ``n_steps`` and ``weight``.

    ``n_steps`` and ``weight`` are null if it diverges. Only two means per ticker are sent to the Python worker.
    """

    def fit_batch(mean_xx: pa.Array, mean_xy: pa.Array) -> pa.Array:
        status, steps, weight = descend(
            mean_xx.to_numpy(), mean_xy.to_numpy(), settings
        )
        diverged = status == "diverged"
        fields = [
            pa.array(status),
            pa.array(steps, mask=diverged),
            pa.array(weight, mask=diverged),
        ]
        return pa.StructArray.from_arrays(fields, ["status", "n_steps", "weight"])

    @F.arrow_udf("status string, n_steps int, weight double")
    def fit(mean_xx: pa.Array, mean_xy: pa.Array) -> pa.Array:
        return apply_to_non_null(fit_batch, mean_xx, mean_xy)

    return fit(
        sum_of_squares("train_x") / F.size("train_x"),
        dot("train_x", "train_y") / F.size("train_x"),
    )


def with_weight(
    examples: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Add the linear model's ``weight`` using the configured solver; null if gradient descent diverges."""
    if settings.feature == BOTH_PRICES:
        raise ValueError("a single weight needs a single feature")
    use_descent = settings.solver == "descent"
    return examples.withColumn(
        "weight",
        (
            fit_gradient_descent(settings.descent)["weight"]
            if use_descent
            else least_squares_weight()
        ),
    )


def with_two_feature_weights(examples: DataFrame) -> DataFrame:
    """Add the least-squares weights for the open (``open_weight``) and the close (``weight``).

    The open is orthogonalized against the close before fitting. Its weight is 0 if only rounding error remains.
    """
    is_rounding_error = sum_of_squares(
        "unexplained"
    ) <= _ROUNDING_TOLERANCE**2 * sum_of_squares("train_opens")
    residuals = subtract("train_y", times("train_x", least_squares_weight()))
    return (
        examples.withColumn(
            "open_on_close", slope_through_origin("train_x", "train_opens")
        )
        .withColumn(
            "unexplained", subtract("train_opens", times("train_x", "open_on_close"))
        )
        .withColumn(
            "open_weight",
            F.when(is_rounding_error, 0.0).otherwise(
                slope_through_origin("unexplained", residuals)
            ),
        )
        .withColumn(
            "weight",
            least_squares_weight() - F.col("open_weight") * F.col("open_on_close"),
        )
        .drop("open_on_close", "unexplained")
    )


def linear_model_report(
    examples: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Report each ticker's training date range, weight, and RMSE over the training and scoring periods."""
    return with_weight(examples, settings).select(
        "ticker",
        F.element_at("dates", settings.train_span[-1]).alias("train_start"),
        F.element_at("dates", settings.train_span[0]).alias("train_end"),
        "weight",
        rmse(times("train_x", "weight"), "train_y").alias("train_rmse"),
        rmse(times("score_x", "weight"), "score_y").alias("test_rmse"),
    )


def gradient_descent_report(
    examples: DataFrame, settings: DescentSettings = DescentSettings()
) -> DataFrame:
    """Compare the gradient descent result with the closed-form least-squares weight.

    Gradient descent stops short of the optimum for low prices and diverges for high prices.
    """
    fitted = examples.select(
        "ticker",
        fit_gradient_descent(settings).alias("fit"),
        least_squares_weight().alias("exact_weight"),
    )
    return fitted.select("ticker", "fit.*", "exact_weight")


def compare_with_legacy(
    series: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Compare each ticker's RMSE under the legacy and leakage-free alignments, over the bars that both score.

    ``reported_rmse`` is the error shown in legacy documents, and ``truth_rmse`` compares their labels with actual
    prices. ``legacy_rmse`` evaluates the legacy predictions against actual prices, and ``honest_rmse`` does the
    same for predictions without look-ahead bias. The legacy model's errors are null if gradient descent diverges.
    """
    legacy_settings = ForecastSettings.as_written(
        settings.train_len, settings.score_len
    )
    leakage_free_weight = slope_through_origin(
        features_at(settings.train_span, settings), labels_at(settings.train_span)
    )
    return (
        with_weight(with_examples(series, legacy_settings), legacy_settings)
        .withColumns(
            {
                "real": labels_at(legacy_settings.score_span),
                "predictions": times("score_x", "weight"),
            }
        )
        .select(
            "ticker",
            rmse("predictions", "score_y").alias("reported_rmse"),
            rmse("score_y", "real").alias("truth_rmse"),
            rmse("predictions", "real").alias("legacy_rmse"),
            rmse(
                times(
                    features_at(legacy_settings.score_span, settings),
                    leakage_free_weight,
                ),
                "real",
            ).alias("honest_rmse"),
        )
    )


def linear_forecast(examples: DataFrame) -> DataFrame:
    """Forecast every bar in the scoring period with the least-squares model."""
    return explode_forecasts(
        examples.withColumn("predictions", times("score_x", least_squares_weight()))
    )


def next_session_linear_forecast(
    series: DataFrame, settings: ForecastSettings = NEXT_SESSION
) -> DataFrame:
    """Fit a linear model on the latest examples and predict ``next_price``; null if a required price is missing."""
    return with_weight(with_examples(series, settings), settings).select(
        "ticker",
        F.get("dates", 0).alias("last_date"),
        F.get("closes", 0).alias("last_close"),
        "weight",
        (F.col("weight") * features_at(range(1), settings)[0]).alias("next_price"),
    )


def forecast_with_intervals(
    examples: DataFrame, coverage_pct: int = 90, tolerance: float = 1e-9
) -> DataFrame:
    """Return linear forecasts with prediction intervals covering ``coverage_pct`` percent of the training errors.

    ``side`` indicates whether each day's actual price is above, below or inside the interval.
    """
    abs_errors = F.transform(
        subtract(times("train_x", "weight"), "train_y"), lambda error: F.abs(error)
    )
    rank = F.ceil(F.size("train_x") * coverage_pct / 100).cast("int")
    forecasts = with_weight(examples).withColumns(
        {
            "half_width": F.element_at(F.sort_array(abs_errors), rank),
            "predictions": times("score_x", "weight"),
        }
    )
    lower = F.col("predictprice") - F.col("half_width")
    upper = F.col("predictprice") + F.col("half_width")
    side = (
        F.when(F.col("trueprice") - upper > tolerance, "above")
        .when(lower - F.col("trueprice") > tolerance, "below")
        .otherwise("inside")
    )
    return explode_forecasts(forecasts, "half_width").select(
        "ticker",
        "trade_date",
        "trueprice",
        "predictprice",
        lower.alias("band_low"),
        upper.alias("band_high"),
        side.alias("side"),
    )


def daily_error_quantiles(
    forecast: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate daily percentiles of the relative error across tickers, using mergeable sketches.

    Each result is an error observed on that day, within 0.05 percentage points of the exact rank.
    """
    relative_error = F.abs(F.col("predictprice") - F.col("trueprice")) / F.col(
        "trueprice"
    )
    quantiles = F.percentile_approx(
        relative_error, [percentile / 100 for percentile in percentiles], accuracy=2000
    )
    return (
        forecast.filter(F.col("trueprice") > 0)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("n_forecasts"),
            *[quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)],
        )
    )


def compare_feature_sets(
    examples: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Fit least-squares models on the previous close, the previous open and both, and report weights and RMSE.

    Opens and closes are nearly collinear, which makes the normal equations ill-conditioned. The joint fit
    therefore orthogonalizes the open against the close. It falls back to the close alone if the residual is
    negligible, and to the open alone if every close is 0.
    """
    prices = examples.select(
        "ticker",
        "train_y",
        "score_y",
        features_at(settings.train_span, settings, "open").alias("o"),
        features_at(settings.train_span, settings, "close").alias("c"),
        features_at(settings.score_span, settings, "open").alias("score_o"),
        features_at(settings.score_span, settings, "close").alias("score_c"),
    )
    univariate_fits = prices.withColumns(
        {
            "open_alone": slope_through_origin("o", "train_y"),
            "close_alone": slope_through_origin("c", "train_y"),
            "open_on_close": slope_through_origin("c", "o"),
        }
    )
    collinear = F.pow(dot("o", "c"), 2) >= (
        1 - _COLLINEARITY_TOLERANCE
    ) * sum_of_squares("o") * sum_of_squares("c")
    collinear &= F.exists("c", lambda close: close != 0)
    joint_open_weight = slope_through_origin(
        subtract("o", times("c", "open_on_close")),
        subtract("train_y", times("c", "close_alone")),
    )
    weights = univariate_fits.withColumn(
        "open_joint", F.when(collinear, 0.0).otherwise(joint_open_weight)
    ).selectExpr(
        "*",
        """stack(3,
            'close', 0D, close_alone,
            'open', open_alone, 0D,
            'open_close', open_joint, close_alone - open_joint * open_on_close
        ) AS (feature_set, w_open, w_close)""",
    )
    return weights.select(
        "ticker",
        "feature_set",
        "w_open",
        "w_close",
        rmse(plus(times("o", "w_open"), times("c", "w_close")), "train_y").alias(
            "train_rmse"
        ),
        rmse(
            plus(times("score_o", "w_open"), times("score_c", "w_close")), "score_y"
        ).alias("test_rmse"),
    )
