"""Train and compare models, and publish forecasts for all tickers."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.functions.text import PRICE_FILE_SUFFIX, format_csv_line
from curvecast.jobs.index import hand_over, open_index
from curvecast.operators.documents import (
    FORECAST_INDEX,
    to_documents,
    build_bulk_requests,
)
from curvecast.operators.models import (
    best_forecast,
    train_screened_models,
    training_report,
)
from curvecast.operators.price_forms import screen_prices
from curvecast.operators.series import skipped, filter_usable
from curvecast.session import checkpoint
from curvecast.settings import ForecastSettings
from curvecast.sinks.delivery import Sender
from curvecast.sinks.files import write_named_files
from curvecast.sinks.tables import FileSet, Table
from curvecast.sources.files import read_ticker_files

FORECAST_FILE_HEADER = "Date,Trueprice,Predictprice"


class ModelComparisonResult(NamedTuple):
    """Trained models for the usable tickers, plus the stored score and skipped-ticker reports."""

    trained: DataFrame
    scores: DataFrame
    skipped: DataFrame


class ForecastPublishResult(NamedTuple):
    """Stored outputs and trained models of a forecast run. ``deliveries`` is None if no sender was given."""

    documents: DataFrame
    batches: DataFrame
    deliveries: DataFrame | None
    trained: DataFrame
    scores: DataFrame
    skipped: DataFrame


def compare_models(
    tickers: DataFrame | None,
    prices: DataFrame,
    out: str,
    settings: ForecastSettings = ForecastSettings(),
) -> ModelComparisonResult:
    """Train the four regressors for each of ``tickers``, or for all tickers if it is None.

    ``prices`` may be in any supported format. Writes each ticker's errors and best model to ``<out>/scores``,
    and the skipped tickers, with the reason, to ``<out>/skipped``.
    """
    spark = prices.sparkSession
    models = checkpoint(
        train_screened_models(screen_prices(prices, settings.needs, tickers), settings)
    )
    return ModelComparisonResult(
        trained=filter_usable(models),
        scores=Table(spark, f"{out}/scores").replace(
            training_report(filter_usable(models))
        ),
        skipped=Table(spark, f"{out}/skipped").replace(skipped(models)),
    )


def publish_forecasts(
    tickers: DataFrame | None,
    prices: DataFrame,
    out: str,
    settings: ForecastSettings = ForecastSettings(),
    index_name: str = FORECAST_INDEX,
    sender: Sender | None = None,
) -> ForecastPublishResult:
    """Run :func:`compare_models`, then forecast the scoring period and publish the results as search documents.

    The documents are atomically upserted into ``<out>/index`` and also written as bulk requests to
    ``<out>/batches``. If a ``sender`` is given, the batches are sent in the same run and each one's status is
    recorded in ``<out>/deliveries``; a rerun sends any batch not recorded as delivered.
    """
    spark = prices.sparkSession
    comparison = compare_models(tickers, prices, out, settings)
    forecast = best_forecast(comparison.trained, settings)
    documents = open_index(spark, f"{out}/index").upsert(
        to_documents(forecast, index_name)
    )
    batches = Table(spark, f"{out}/batches").replace(
        build_bulk_requests(documents, "doc_no")
    )
    return ForecastPublishResult(
        documents, batches, sender and hand_over(batches, sender, out), *comparison
    )


def write_forecast_files(forecast: DataFrame, out: str) -> str:
    """Overwrite the export at ``out`` with one ``<ticker>.csv`` per ticker, oldest date first; return its directory."""
    lines = forecast.withColumns(
        {
            "line_no": F.col("doc_no"),
            "line_text": format_csv_line("trade_date", "trueprice", "predictprice"),
        }
    )
    return FileSet(forecast.sparkSession, out).replace(
        lambda folder: write_named_files(
            lines, folder, "ticker", PRICE_FILE_SUFFIX, FORECAST_FILE_HEADER
        )
    )


def read_forecast_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data rows from files written by :func:`write_forecast_files`."""
    return read_ticker_files(
        spark, folder, "trade_date date, trueprice double, predictprice double"
    )
