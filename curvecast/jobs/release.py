"""The nightly release: recommendations and next-session forecasts built from the same price snapshot."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from curvecast.operators.actions import (
    adjusted_bars,
    build_adjustment_timeline,
    unusable_splits,
)
from curvecast.operators.curves import with_curve
from curvecast.operators.examples import with_examples
from curvecast.operators.models import (
    forecast_next_session,
    training_report,
    with_models,
)
from curvecast.operators.peers import build_search_pool
from curvecast.operators.price_forms import screen_prices
from curvecast.operators.recommend import build_peer_lists
from curvecast.operators.series import skipped, filter_usable
from curvecast.session import checkpoint
from curvecast.settings import (
    BarRequirements,
    ForecastSettings,
    RecommendSettings,
    TreeSettings,
)
from curvecast.sinks.tables import FileSet


class Release(NamedTuple):
    """The tables of one release.

    Attributes:
        outlook: each usable listed ticker's ``peers``, best model and next-session forecasts.
        scores: each usable listed ticker's four training errors and best model.
        prices: the full split-adjusted feed, from which the other tables are derived.
        quarantine: the split notices that were not applied, with the reason.
        skipped: the unusable listed tickers, with the reason.
    """

    outlook: DataFrame
    scores: DataFrame
    prices: DataFrame
    quarantine: DataFrame
    skipped: DataFrame


def read_release(spark: SparkSession, out: str) -> Release:
    """Read the current release at ``out``. It stays readable after later releases are published."""
    folder = FileSet(spark, out).folder()
    return Release(
        *(spark.read.parquet(f"{folder}/{name}") for name in Release._fields)
    )


def publish_release(
    listed: DataFrame,
    feed: DataFrame,
    notices: DataFrame,
    out: str,
    settings: RecommendSettings = RecommendSettings(),
    tree_settings: TreeSettings = TreeSettings(),
) -> Release:
    """Build a release from the raw feed and notices, publish its tables atomically, and read it back.

    Curves are compared and models trained over the same ``settings.window`` bars, and a ticker is included only if it
    qualifies for both. An interrupted run leaves the previous release intact, and the output is deterministic.
    """
    spark = feed.sparkSession
    forecast_settings = ForecastSettings(
        settings.window, score_len=0, trees=tree_settings
    )

    def write_tables(folder: str) -> None:
        adjusted_bars(
            build_adjustment_timeline(feed, notices.filter("kind = 'split'"))
        ).write.parquet(f"{folder}/prices")
        unusable_splits(notices).write.parquet(f"{folder}/quarantine")
        requirements = BarRequirements(last=settings.window + 1, nonzero_base=True)
        screened = checkpoint(
            screen_prices(spark.read.parquet(f"{folder}/prices"), requirements, listed)
        )
        skipped(screened).write.parquet(f"{folder}/skipped")

        trained = checkpoint(
            with_models(
                with_examples(filter_usable(screened), forecast_settings),
                forecast_settings,
            )
        )
        training_report(trained).write.parquet(f"{folder}/scores")
        pool = build_search_pool(
            with_curve(trained, settings.window), settings.shortlist
        )
        peers = build_peer_lists(pool, settings.limit).selectExpr(
            "target AS ticker", "peers"
        )
        forecasts = forecast_next_session(trained, forecast_settings).select(
            "ticker", "regressionmodel", "next_price", "next_lrm"
        )
        peers.join(forecasts, "ticker").write.parquet(f"{folder}/outlook")

    FileSet(spark, out).replace(write_tables)
    return read_release(spark, out)
