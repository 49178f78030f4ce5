"""Train the four regressors for every ticker, compare them and forecast with the best model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.functions.arrays import plus, times
from curvecast.functions.regression import argmin_error, model_value, predict, rmse
from curvecast.kernels.batches import to_list_array, to_matrix
from curvecast.kernels.fits import fit_isotonic
from curvecast.operators.examples import features_at, explode_forecasts, with_examples
from curvecast.operators.linear import with_two_feature_weights, with_weight
from curvecast.operators.series import SERIES_ARRAYS, fault_struct
from curvecast.operators.trees import (
    predict_multivariate_trees,
    label_stddev,
    fit_tree_models,
)
from curvecast.settings import BOTH_PRICES, MODEL_NAMES, NEXT_SESSION, ForecastSettings


def _model_struct(weight: Column, thresholds: Column, leaf_values: Column) -> Column:
    return F.struct(
        weight.alias("weight"),
        thresholds.alias("cuts"),
        leaf_values.alias("leaf_values"),
    )


def _model_name_at(index: Column | str) -> Column:
    return F.get(F.lit(list(MODEL_NAMES)), index)


def _recencies(settings: ForecastSettings) -> Column:
    return F.lit(np.array([*settings.score_span, *settings.train_span], dtype=np.int32))


def _model_errors(period: str) -> Column:
    return F.transform(
        "models", lambda model: rmse(predict(f"{period}_x", model), f"{period}_y")
    )


def _error_columns(errors_col: str) -> list[Column]:
    return [
        F.get(errors_col, index).alias(f"rmse_{name}")
        for index, name in enumerate(MODEL_NAMES)
    ]


def _with_single_feature_models(
    examples: DataFrame, settings: ForecastSettings
) -> DataFrame:
    linear_model = _model_struct(
        F.col("weight"), F.array().cast("array<double>"), F.array(F.lit(0.0))
    )
    tree_models = F.transform(
        "trees",
        lambda tree: _model_struct(F.lit(0.0), tree["cuts"], tree["leaf_values"]),
    )
    return (
        with_weight(examples, settings)
        .withColumn("trees", fit_tree_models(settings.trees))
        .withColumn("models", F.concat(F.array(linear_model), tree_models))
        .withColumn("train_errors", _model_errors("train"))
    )


def _with_two_feature_models(
    examples: DataFrame, settings: ForecastSettings
) -> DataFrame:
    opens = F.concat("score_opens", "train_opens")
    closes = F.concat("score_x", "train_x")
    train_slice = len(settings.score_span) + 1, len(settings.train_span)
    return (
        with_two_feature_weights(examples)
        .withColumn("trees", predict_multivariate_trees(settings.trees))
        .withColumn(
            "values",
            F.concat(
                F.array(plus(times(opens, "open_weight"), times(closes, "weight"))),
                "trees",
            ),
        )
        .withColumn(
            "train_errors",
            F.transform(
                "values", lambda preds: rmse(F.slice(preds, *train_slice), "train_y")
            ),
        )
    )


def with_models(
    examples: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Train and compare the four regressors on every row of examples.

    Adds ``weight``, the arrays ``models`` and ``train_errors`` in the order of ``MODEL_NAMES``, and the index
    (``winner``), name (``regressionmodel``) and ``train_rmse`` of the model with the lowest training error.
    Two-feature models are not stored: ``models`` is replaced by ``values``, which holds their predictions for the
    scoring and training periods.
    """
    train_fn = (
        _with_two_feature_models
        if settings.feature == BOTH_PRICES
        else _with_single_feature_models
    )
    return (
        train_fn(examples, settings)
        .withColumn("winner", argmin_error("train_errors"))
        .withColumns(
            {
                "regressionmodel": _model_name_at("winner"),
                "train_rmse": F.get("train_errors", "winner"),
            }
        )
        .drop("trees")
    )


def train_screened_models(screened: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Train every screened ticker using :func:`with_models`, recording any failure in ``fault``.

    Existing data quality faults are preserved. Training adds ``diverged`` if gradient descent diverges, or
    ``no_model`` if no model's training RMSE is below ``settings.max_rmse``.
    """
    masked_series = screened.withColumns(
        {name: F.when(F.col("fault").isNull(), F.col(name)) for name in SERIES_ARRAYS}
    )
    trained = with_models(
        with_examples(masked_series, settings).drop(*SERIES_ARRAYS), settings
    )
    training_fault = F.when(F.col("weight").isNull(), fault_struct("diverged"))
    if settings.max_rmse is not None:
        training_fault = training_fault.when(
            F.col("train_rmse") >= settings.max_rmse, fault_struct("no_model")
        )
    return trained.withColumn("fault", F.coalesce("fault", training_fault))


def two_feature_predictions(
    trained: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Return each two-feature model's prediction and the best model's name, one row per scoring or training example."""
    columns = {
        "r": _recencies(settings),
        "prev_open": F.concat("score_opens", "train_opens"),
        "prev_close": F.concat("score_x", "train_x"),
        "label": F.concat("score_y", "train_y"),
    } | {
        f"pred_{name}": F.get("values", index) for index, name in enumerate(MODEL_NAMES)
    }
    best_model = F.col("regressionmodel").alias("best_model")
    return trained.withColumns(columns).select(
        "ticker", F.inline(F.arrays_zip(*columns)), best_model
    )


def training_report(trained: DataFrame) -> DataFrame:
    """Report each ticker's label standard deviation, training RMSE per model, and best model with its RMSE."""
    return trained.select(
        "ticker",
        label_stddev().alias("label_sd"),
        *_error_columns("train_errors"),
        F.col("regressionmodel").alias("best_model"),
        "train_rmse",
    )


def holdout_report(trained: DataFrame) -> DataFrame:
    """Compare each model's RMSE on the held-out scoring period with a naive baseline that repeats the feature."""
    return trained.withColumn("test_errors", _model_errors("score")).select(
        "ticker",
        rmse("score_x", "score_y").alias("rmse_naive"),
        *_error_columns("test_errors"),
        _model_name_at(argmin_error("test_errors")).alias("best_model"),
        F.col("regressionmodel").alias("train_winner"),
    )


def _select_forecast_model(
    settings: ForecastSettings, array_col: str = "models"
) -> Column:
    return F.get(
        array_col,
        MODEL_NAMES.index(settings.predict_with) if settings.predict_with else "winner",
    )


def best_predictions(settings: ForecastSettings = ForecastSettings()) -> Column:
    """Return a trained ticker's forecasts over the scoring period, newest first."""
    if settings.feature == BOTH_PRICES:
        return F.slice(
            _select_forecast_model(settings, "values"), 1, len(settings.score_span)
        )
    return predict("score_x", _select_forecast_model(settings))


def best_forecast(
    trained: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast every bar in the scoring period, labelled with the ticker's best model and its training RMSE."""
    return explode_forecasts(
        trained.withColumn("predictions", best_predictions(settings)),
        "regressionmodel",
        "train_rmse",
    )


def forecast_next_session(
    trained: DataFrame, settings: ForecastSettings = NEXT_SESSION
) -> DataFrame:
    """Forecast the next session (recency 0) with both the selected model and the linear model."""
    return trained.withColumn("x", features_at(range(1), settings)[0]).select(
        "ticker",
        F.get("dates", 0).alias("last_date"),
        "regressionmodel",
        "train_rmse",
        F.get("train_errors", 0).alias("rmse_lrm"),
        model_value(F.col("x"), _select_forecast_model(settings)).alias("next_price"),
        (F.col("weight") * F.col("x")).alias("next_lrm"),
    )


def explode_models(trained: DataFrame) -> DataFrame:
    """Explode the models into one row per ``ticker`` and ``model``, with all parameters needed for scoring."""
    return trained.select("ticker", F.posexplode_outer("models")).select(
        "ticker", _model_name_at("pos").alias("model"), "col.*"
    )


def score_examples(
    models: DataFrame,
    examples: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Score both periods with the output of :func:`explode_models`: one row per example, one column per model."""
    model = F.struct("weight", "cuts", "leaf_values")
    models_by_ticker = (
        models.groupBy("ticker").pivot("model", list(MODEL_NAMES)).agg(F.first(model))
    )
    columns = {
        "r": _recencies(settings),
        "feature": F.concat("score_x", "train_x"),
        "label": F.concat("score_y", "train_y"),
    }
    predictions = {f"pred_{name}": predict("feature", name) for name in MODEL_NAMES}
    scored = (
        examples.join(models_by_ticker, "ticker")
        .withColumns(columns)
        .withColumns(predictions)
    )
    return scored.select("ticker", F.inline(F.arrays_zip(*columns, *predictions)))


def isotonic_forecast(examples: DataFrame) -> DataFrame:
    """Forecast with isotonic (non-decreasing) regression.

    Predictions are linearly interpolated between training feature values and constant outside their range.
    """

    @F.arrow_udf("array<double>")
    def fit_and_predict(
        train_x: pa.Array, train_y: pa.Array, score_x: pa.Array
    ) -> pa.Array:
        ticker_rows = zip(to_matrix(train_x), to_matrix(train_y), to_matrix(score_x))
        predictions = [
            np.interp(x_new, *fit_isotonic(x, y)) for x, y, x_new in ticker_rows
        ]
        return to_list_array(
            np.concatenate(predictions), [len(values) for values in predictions]
        )

    return explode_forecasts(
        examples.withColumn(
            "predictions", fit_and_predict("train_x", "train_y", "score_x")
        )
    )
