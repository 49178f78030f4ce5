"""Backtest trading strategies on the feed and store the results. A rerun overwrites the tables."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvecast.operators import trading
from curvecast.operators.examples import with_examples
from curvecast.operators.models import with_models
from curvecast.operators.price_forms import screen_prices
from curvecast.operators.series import fault_struct, skipped, filter_usable
from curvecast.operators.trading import PairSettings
from curvecast.session import checkpoint
from curvecast.settings import BOTH_PRICES, ForecastSettings
from curvecast.sinks.tables import Table


class ForecastTradingResult(NamedTuple):
    """The output tables of a forecast backtest, each stored under its field name."""

    trades: DataFrame
    tickers: DataFrame
    portfolio: DataFrame
    skipped: DataFrame


class PairTradingResult(NamedTuple):
    """The output tables of a pairs trading backtest, each stored under its field name."""

    pairs: DataFrame
    trades: DataFrame
    skipped: DataFrame


def _overwrite_table(df: DataFrame, out: str, name: str) -> DataFrame:
    return Table(df.sparkSession, f"{out}/{name}").replace(df)


def trade_forecasts(
    prices: DataFrame, out: str, settings: ForecastSettings = ForecastSettings()
) -> ForecastTradingResult:
    """Backtest every ticker with positive ``prices`` (any supported format), using models trained only on earlier bars."""
    if (
        settings.feature_lag < 1
        or not settings.score_span
        or settings.feature == BOTH_PRICES
    ):
        raise ValueError(
            "trading needs a scoring period and one feature that is known before the open"
        )
    screened = checkpoint(screen_prices(prices, replace(settings.needs, positive=True)))
    trained = checkpoint(
        with_models(with_examples(filter_usable(screened), settings), settings)
    )
    trades = _overwrite_table(
        trading.backtest_forecasts(trained, settings), out, "trades"
    )
    return ForecastTradingResult(
        trades=trades,
        tickers=_overwrite_table(
            trading.summarize_ticker_performance(trades), out, "tickers"
        ),
        portfolio=_overwrite_table(trading.portfolio(trades), out, "portfolio"),
        skipped=_overwrite_table(skipped(screened), out, "skipped"),
    )


def trade_pairs(
    prices: DataFrame, out: str, settings: PairSettings = PairSettings()
) -> PairTradingResult:
    """Backtest pairs trading for every ticker with positive ``prices`` (any supported format) and its nearest neighbour.

    Pairs that never trade are stored too. A ticker whose trading days match no other's is skipped as ``unpaired``.
    """
    screened = checkpoint(screen_prices(prices, settings.needs))
    pairs = checkpoint(trading.form_pairs(filter_usable(screened), settings))
    paired_tickers = pairs.select(
        F.explode(F.array("ticker_a", "ticker_b")).alias("ticker")
    ).distinct()
    fault = F.coalesce("fault", fault_struct("unpaired"))
    unpaired = screened.join(paired_tickers, "ticker", "left_anti").withColumn(
        "fault", fault
    )
    return PairTradingResult(
        pairs=_overwrite_table(
            pairs.select("ticker_a", "ticker_b", "ssd", "sd"), out, "pairs"
        ),
        trades=_overwrite_table(trading.backtest_pairs(pairs, settings), out, "trades"),
        skipped=_overwrite_table(skipped(unpaired), out, "skipped"),
    )
