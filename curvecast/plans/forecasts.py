"""Analyses for training examples, model fitting, forecasts and backtests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.functions.arrays import collect_sorted
from curvecast.functions.text import file_name_to_ticker
from curvecast.jobs.forecast import (
    compare_models,
    publish_forecasts,
    read_forecast_files,
    write_forecast_files,
)
from curvecast.jobs.models import (
    LinearModelStore,
    diff_linear_models,
    load_models,
    save_models,
)
from curvecast.operators import backtests, linear, models, trees
from curvecast.operators.examples import explode_examples, build_feed_examples
from curvecast.operators.pooled import pooled_forecast
from curvecast.operators.series import build_feed_series
from curvecast.plans.inputs import feed, read_feed_before, listed, price_lines
from curvecast.session import checkpoint, new_scratch_path
from curvecast.settings import BOTH_PRICES, NEXT_SESSION, ForecastSettings
from curvecast.sinks.delivery import make_folder_sender
from curvecast.sources.files import read_outbox


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feed_examples(feed(spark, data_dir))


def _flatten_documents(documents: DataFrame) -> DataFrame:
    return documents.select(
        file_name_to_ticker("doc_type").alias("ticker"), "doc_no", "doc.*"
    )


def forecast_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last 90 bars of each listed ticker's price file with its best model and publish the documents."""
    run = publish_forecasts(
        listed(spark, data_dir),
        price_lines(spark, data_dir),
        new_scratch_path(spark, "forecast"),
    )
    return _flatten_documents(run.documents).join(
        run.scores.select("ticker", "train_rmse"), "ticker"
    )


def forecast_as_written_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish forecasts using the legacy alignment: same-day feature, lagged true price and gradient descent."""
    output_dir = new_scratch_path(spark, "forecast")
    run = publish_forecasts(
        listed(spark, data_dir),
        price_lines(spark, data_dir),
        output_dir,
        ForecastSettings.as_written(),
    )
    return _flatten_documents(run.documents)


def forecast_handover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the price files, send the documents to an outbox and report deliveries per listed ticker."""
    output_dir = new_scratch_path(spark, "handover")
    tickers = listed(spark, data_dir)
    publish_forecasts(
        tickers,
        price_lines(spark, data_dir),
        output_dir,
        sender=make_folder_sender(spark, f"{output_dir}/outbox"),
    )
    batches = read_outbox(spark, f"{output_dir}/outbox").groupBy(
        file_name_to_ticker("doc_type").alias("ticker")
    )
    received = batches.agg(F.flatten(collect_sorted("docs", "batch_no")).alias("docs"))
    return tickers.join(received, "ticker", "left").selectExpr(
        "ticker",
        "if(docs IS NULL, 'no_service', 'delivered') AS status",
        "docs[0].regressionmodel AS regressionmodel",
        "docs.date AS dates",
        "docs.trueprice AS trueprices",
        "docs.predictprice AS predictprices",
    )


def forecast_open_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four regressors on the previous open and close, publish forecasts and return all models' predictions."""
    settings = ForecastSettings(feature=BOTH_PRICES)
    run = publish_forecasts(
        None, feed(spark, data_dir), new_scratch_path(spark, "forecast"), settings
    )
    return models.two_feature_predictions(run.trained, settings)


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the four regressors' training errors and the best model for each listed ticker's price file."""
    run = compare_models(
        listed(spark, data_dir),
        price_lines(spark, data_dir),
        new_scratch_path(spark, "comparison"),
    )
    return run.scores.drop("train_rmse")


def export_forecast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the linear forecasts to one CSV file per ticker and read the files back."""
    forecast = linear.linear_forecast(_load_examples(spark, data_dir))
    return read_forecast_files(
        spark, write_forecast_files(forecast, new_scratch_path(spark, "forecast-files"))
    )


def refresh_changed_models(
    spark: SparkSession, data_dir: str, last_refresh: datetime = datetime(2025, 3, 29)
) -> DataFrame:
    """Store the linear models as of ``last_refresh``, refresh them with rows received since and return the diff."""
    store = LinearModelStore(spark, new_scratch_path(spark, "lines"))
    previous_models = store.refresh(read_feed_before(spark, data_dir, last_refresh))
    return diff_linear_models(previous_models, store.refresh(feed(spark, data_dir)))


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each ticker's four models, then apply them to the training and scoring periods."""
    examples = checkpoint(
        _load_examples(spark, data_dir).select(
            "ticker", "train_x", "train_y", "score_x", "score_y"
        )
    )
    path = new_scratch_path(spark, "models")
    save_models(examples, path)
    return models.score_examples(load_models(spark, path), examples)


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and scoring examples with the previous open and close as features and the mid price as the label."""
    return explode_examples(
        build_feed_series(feed(spark, data_dir), ForecastSettings().needs),
        features=["open", "close"],
    )


def training_examples_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and scoring examples using the legacy alignment, showing target leakage from the same-day close."""
    settings = ForecastSettings.as_written()
    return explode_examples(
        build_feed_series(feed(spark, data_dir), settings.needs), settings
    )


def forecast_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the errors in each ticker's legacy documents and compare them with those of a leakage-free forecast."""
    return linear.compare_with_legacy(
        build_feed_series(feed(spark, data_dir), ForecastSettings().needs)
    )


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear model with no intercept per ticker and report its training and test error."""
    return linear.linear_model_report(_load_examples(spark, data_dir))


def fit_linear_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per ticker by gradient descent and report where it diverges or stops before converging."""
    return linear.gradient_descent_report(_load_examples(spark, data_dir))


def fit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression tree per ticker and return its split thresholds and leaf values."""
    return trees.fit_single_trees(_load_examples(spark, data_dir))


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a reproducible random forest per ticker and return its three trees."""
    return trees.forest_trees(_load_examples(spark, data_dir))


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten boosted trees per ticker and report the training error after each round."""
    return trees.boosted_trees(_load_examples(spark, data_dir))


def fit_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's last 90 bars with isotonic regression."""
    return models.isotonic_forecast(_load_examples(spark, data_dir)).drop("doc_no")


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate tree depths 0 to 7 for each ticker and flag the one with the lowest test error."""
    return trees.sweep_tree_depths(_load_examples(spark, data_dir))


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three feature sets for each ticker: previous close, previous open, and both."""
    return linear.compare_feature_sets(_load_examples(spark, data_dir))


def holdout_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each ticker's model on holdout data, since training error is biased towards the tree models."""
    return models.holdout_report(models.with_models(_load_examples(spark, data_dir)))


def next_session_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's next trading session with the best of four models trained on its latest bars."""
    return models.forecast_next_session(
        models.with_models(
            build_feed_examples(feed(spark, data_dir), NEXT_SESSION), NEXT_SESSION
        )
    )


def pooled_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four regressors once on all tickers' pooled returns, so that new listings also get forecasts."""
    return pooled_forecast(feed(spark, data_dir))


def forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 90 percent prediction interval to the linear forecast and flag the days that fall outside it."""
    return linear.forecast_with_intervals(_load_examples(spark, data_dir))


def forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily median and tail quantiles of the linear forecast's relative error across tickers."""
    return linear.daily_error_quantiles(
        linear.linear_forecast(_load_examples(spark, data_dir))
    )


def rolling_refit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each historical bar with a linear model refitted on the preceding 90 examples."""
    return backtests.rolling_forecast(feed(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model over successive 30-bar folds against a naive previous-close baseline."""
    return backtests.walk_forward(feed(spark, data_dir))


def training_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the training window length with the lowest forecast error on each ticker's last 90 bars."""
    return backtests.evaluate_training_lengths(feed(spark, data_dir))


def peer_assisted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the previous-day returns of a ticker's peers improve its forecast."""
    return backtests.backtest_peer_forecast(feed(spark, data_dir))
