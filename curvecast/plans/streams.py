"""Plans that run the streaming jobs over all data currently available in a data directory.

Given the ``out`` directory of a previous run, each job resumes from that run and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from curvecast.operators.examples import with_examples
from curvecast.operators.linear import with_weight
from curvecast.operators.price_files import screen_files
from curvecast.operators.series import filter_usable
from curvecast.plans import DEFAULT_TARGET
from curvecast.plans.inputs import load_curves, listed, price_lines
from curvecast.session import new_scratch_path
from curvecast.settings import ForecastSettings
from curvecast.sources.tables import stream_table
from curvecast.streaming.bars import (
    BarScorer,
    CurrentBars,
    NextForecasts,
    ReturnProfiles,
    TargetRecommendations,
)
from curvecast.streaming.files import PriceFileLoader
from curvecast.streaming.index import ForecastErrors, IndexUpserts
from curvecast.streaming.requests import RequestResponder, RequestCounts


def stream_price_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest incoming price lines, quarantine invalid ones and maintain a status row per ticker."""
    job = PriceFileLoader(spark, out or new_scratch_path(spark, "price-lines"))
    return job.catch_up(stream_table(spark, data_dir, "price_lines"))


def stream_current_bars(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain a table of current bars, handling provisional versions, corrections and duplicates."""
    job = CurrentBars(spark, out or new_scratch_path(spark, "current-bars"))
    return job.catch_up(stream_table(spark, data_dir, "price_bars"))


def stream_return_profiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update each ticker's return curve as bars arrive."""
    job = ReturnProfiles(spark, out or new_scratch_path(spark, "profiles"))
    return job.catch_up(stream_table(spark, data_dir, "price_bars"))


def stream_next_forecast(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update each ticker's linear forecast for the next session as bars arrive."""
    job = NextForecasts(spark, out or new_scratch_path(spark, "next-forecasts"))
    return job.catch_up(stream_table(spark, data_dir, "price_bars"))


def stream_forecast_scoring(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score each incoming bar version with a linear model pretrained on its ticker's price file."""
    series_df = filter_usable(
        screen_files(price_lines(spark, data_dir), ForecastSettings().needs)
    )
    job = BarScorer(
        spark,
        out or new_scratch_path(spark, "scoring"),
        with_weight(with_examples(series_df)),
    )
    return job.catch_up(stream_table(spark, data_dir, "price_bars"))


def stream_target_recommendations(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Update the target's six recommendations as bars arrive for any ticker."""
    job = TargetRecommendations(spark, out or new_scratch_path(spark, "target"), target)
    return job.catch_up(stream_table(spark, data_dir, "price_bars"))


def stream_request_answers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Respond once to each incoming request, using the stored bars."""
    job = RequestResponder(
        spark, out or new_scratch_path(spark, "answers"), load_curves(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "rec_requests"))


def stream_request_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count incoming requests per hour and symbol, separating out rejected requests."""
    job = RequestCounts(
        spark, out or new_scratch_path(spark, "request-counts"), listed(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "rec_requests"))


def stream_index_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert a stream of document writes into a stored index, with last-write-wins semantics per key."""
    job = IndexUpserts(spark, out or new_scratch_path(spark, "index"))
    return job.catch_up(stream_table(spark, data_dir, "index_writes"))


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track each ticker's published forecast error as documents and corrected bars arrive."""
    job = ForecastErrors(spark, out or new_scratch_path(spark, "forecast-errors"))
    return job.catch_up(
        job.interleave(
            stream_table(spark, data_dir, "index_writes"),
            stream_table(spark, data_dir, "price_bars"),
        )
    )
