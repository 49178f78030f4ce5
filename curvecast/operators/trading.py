"""Backtests for forecast-based and pairs trading strategies, excluding transaction costs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvecast.functions.arrays import (
    slice_by_recency,
    mean_centre,
    hash_arrays,
    subtract,
    sum_of_squares,
    times,
)
from curvecast.functions.curves import return_curve
from curvecast.operators.curves import with_curve
from curvecast.operators.models import best_predictions
from curvecast.operators.peers import SearchSettings, find_nearest_peers_by_space
from curvecast.operators.skew import SkewAwareLookup
from curvecast.settings import SCORE_LEN, WINDOW, BarRequirements, ForecastSettings

# Absolute tolerance for comparing prices and spreads.
TOLERANCE = 1e-9


def with_equity_and_drawdown(
    daily_returns: DataFrame, keys: list[str], *prefixes: str
) -> DataFrame:
    """Add ``equity`` and ``drawdown`` columns computed from ``day_return`` for each strategy prefix in ``prefixes``.

    Equity starts at 1 and compounds. Drawdown is the fractional loss from the running peak, including the initial value.
    Window partition size is bounded by the number of trading days.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    equities = {
        f"{prefix}equity": F.product(1 + F.col(f"{prefix}day_return")).over(
            running_window
        )
        for prefix in prefixes
    }
    drawdowns = {
        f"{prefix}drawdown": 1
        - F.col(equity) / F.greatest(F.max(equity).over(running_window), F.lit(1.0))
        for prefix, equity in zip(prefixes, equities)
    }
    return daily_returns.withColumns(equities).withColumns(drawdowns)


def backtest_forecasts(
    trained: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Backtest open-to-close trades over the scoring period: long if the forecast is above the open, short if below.

    Returns one row per ticker and day with the best model's ``predictprice``, ``position``, ``day_return`` (floored
    at -100%), ``equity`` and ``drawdown``. As baselines, ``lrm_equity`` and ``lrm_drawdown`` use the linear model,
    and ``hold_equity`` is buy-and-hold from the first open.
    """

    def position(forecast_col: str) -> Column:
        expected_move = F.col(forecast_col) - F.col("open")
        return (
            F.when(expected_move > TOLERANCE, 1)
            .when(expected_move < -TOLERANCE, -1)
            .otherwise(0)
        )

    def day_return(forecast_col: str) -> Column:
        return F.greatest(
            position(forecast_col) * (F.col("close") / F.col("open") - 1), F.lit(-1.0)
        )

    bar_columns = {
        "trade_date": F.col("score_dates"),
        "open": slice_by_recency("opens", settings.score_span),
        "close": slice_by_recency("closes", settings.score_span),
        "predictprice": best_predictions(settings),
        "lrm_price": times("score_x", "weight"),
    }
    first_open = F.element_at("open", -1).alias("first_open")
    bars = trained.withColumns(bar_columns).select(
        "ticker", "regressionmodel", first_open, *bar_columns
    )
    daily_returns = bars.select(
        "ticker", "regressionmodel", "first_open", F.inline(F.arrays_zip(*bar_columns))
    ).withColumns(
        {
            "day_return": day_return("predictprice"),
            "lrm_day_return": day_return("lrm_price"),
        }
    )
    return with_equity_and_drawdown(daily_returns, ["ticker"], "", "lrm_").select(
        "ticker",
        "trade_date",
        "regressionmodel",
        "predictprice",
        position("predictprice").alias("position"),
        "day_return",
        "equity",
        "drawdown",
        "lrm_equity",
        "lrm_drawdown",
        (F.col("close") / F.col("first_open")).alias("hold_equity"),
    )


def summarize_ticker_performance(trades: DataFrame) -> DataFrame:
    """Return each ticker's final equity values and maximum drawdowns from the output of :func:`backtest_forecasts`."""
    final_equities = [
        F.max_by(name, "trade_date").alias(name)
        for name in ("equity", "lrm_equity", "hold_equity")
    ]
    max_drawdowns = [
        F.max(name).alias(f"max_{name}") for name in ("drawdown", "lrm_drawdown")
    ]
    return trades.groupBy("ticker", "regressionmodel").agg(
        *final_equities, *max_drawdowns
    )


def portfolio(trades: DataFrame) -> DataFrame:
    """Compute daily return, equity and drawdown for an equal-weighted portfolio of :func:`backtest_forecasts` trades."""
    daily_returns = trades.groupBy("trade_date").agg(
        F.count("*").alias("n_tickers"), F.avg("day_return").alias("day_return")
    )
    return with_equity_and_drawdown(daily_returns, [], "")


@dataclass(frozen=True)
class PairSettings:
    """Pairs trading settings: a formation period of ``formation_len`` bars precedes the latest ``trading_len`` bars.

    A trade opens when the absolute spread exceeds ``entry_sds`` times its formation-period standard deviation (see
    Gatev, Goetzmann and Rouwenhorst, "Pairs Trading: Performance of a Relative-Value Arbitrage Rule", 2006).
    """

    formation_len: int = WINDOW
    trading_len: int = SCORE_LEN
    entry_sds: float = 2.0

    def __post_init__(self) -> None:
        if min(self.formation_len, self.trading_len) < 2 or self.entry_sds < 0:
            raise ValueError(
                "both periods must hold at least 2 bars, and entry_sds must not be negative"
            )

    @property
    def needs(self) -> BarRequirements:
        return BarRequirements(
            last=self.trading_len + self.formation_len + 1, opens=False, positive=True
        )


def form_pairs(
    series: DataFrame,
    settings: PairSettings = PairSettings(),
    search_settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Pair each ticker with its nearest neighbour over the formation period, among tickers with the same trading dates.

    Expects a materialized ``series``. Returns one row per pair, with ``ticker_a`` < ``ticker_b``, their ``ssd``, the
    ``sd`` of their spread, and their ``dates``, ``closes_a`` and ``closes_b``.
    """
    calendar_hash = hash_arrays(F.slice("dates", 1, settings.trading_len + 1))
    curves = with_curve(
        series, settings.formation_len, bars_ago=settings.trading_len
    ).withColumn("space", calendar_hash)
    pair_key = F.least("target", "ticker").alias("ticker_a"), F.greatest(
        "target", "ticker"
    ).alias("ticker_b")
    pairs = (
        find_nearest_peers_by_space(curves, 1, search_settings)
        .groupBy(*pair_key)
        .agg(F.min("ssd").alias("ssd"))
    )
    # Tickers with identical curves all pair with the one that sorts first, so either join key may be skewed.
    for side, extra_columns in (("a", ["dates"]), ("b", [])):
        prices = series.selectExpr(
            f"ticker AS ticker_{side}", f"closes AS closes_{side}", *extra_columns
        )
        pairs = SkewAwareLookup(prices, f"ticker_{side}").attach_to(
            pairs, "ticker_b" if side == "a" else "ticker_a", "inner"
        )
    formation_closes = (
        F.slice(f"closes_{side}", settings.trading_len + 1, settings.formation_len + 1)
        for side in "ab"
    )
    spreads = subtract(
        *(return_curve(closes, settings.formation_len) for closes in formation_closes)
    )
    sd = F.sqrt(
        sum_of_squares(mean_centre("gaps")) / (settings.formation_len - 1)
    ).alias("sd")
    return pairs.withColumn("gaps", spreads).select(
        "ticker_a", "ticker_b", "ssd", sd, "dates", "closes_a", "closes_b"
    )


def backtest_pairs(
    pairs: DataFrame, settings: PairSettings = PairSettings()
) -> DataFrame:
    """Return one row per trade for the pairs from :func:`form_pairs`: long the underperformer, short the outperformer.

    A trade closes when the spread reaches or crosses zero (``converged``), or otherwise on the latest bar. A pair has
    at most one open trade and cannot re-enter on an exit bar. ``profit`` is the difference between the legs' returns.
    """

    def spread_at(recency: Column) -> Column:
        return F.get("spreads", recency - 1)

    def update_state(state: Column, recency: Column) -> Column:
        entry, spread = state["entry"], spread_at(recency)
        converged = spread * F.signum(spread_at(entry)) <= TOLERANCE
        should_exit = entry.isNotNull() & (converged | (recency == 1))
        should_enter = F.abs(spread) - settings.entry_sds * F.col("sd") > TOLERANCE
        trade = F.struct(
            entry.alias("entry"), recency.alias("exit"), converged.alias("converged")
        )
        trades = F.when(should_exit, F.array_append(state["trades"], trade)).otherwise(
            state["trades"]
        )
        return F.struct(
            F.when(
                ~should_exit, F.coalesce(entry, F.when(should_enter, recency))
            ).alias("entry"),
            trades.alias("trades"),
        )

    def gross_return(closes_col: str) -> Column:
        return F.element_at(closes_col, F.col("exit")) / F.element_at(
            closes_col, F.col("entry")
        )

    empty_trades_sql = (
        "CAST(array() AS array<struct<entry: int, exit: int, converged: boolean>>)"
    )
    initial_state = F.expr(
        f"named_struct('entry', CAST(NULL AS int), 'trades', {empty_trades_sql})"
    )
    trades = F.aggregate(
        F.sequence(F.lit(settings.trading_len), F.lit(1)), initial_state, update_state
    )["trades"]
    spreads = subtract(
        *(return_curve(f"closes_{side}", settings.trading_len) for side in "ab")
    )
    a_leads = spread_at(F.col("entry")) > 0
    a_excess_return = gross_return("closes_a") - gross_return("closes_b")
    return (
        pairs.withColumn("spreads", spreads)
        .select("*", F.inline(trades))
        .select(
            "ticker_a",
            "ticker_b",
            F.element_at("dates", F.col("entry")).alias("entry_date"),
            F.element_at("dates", F.col("exit")).alias("exit_date"),
            F.when(a_leads, F.col("ticker_b"))
            .otherwise(F.col("ticker_a"))
            .alias("long_ticker"),
            "converged",
            "ssd",
            "sd",
            F.when(a_leads, -a_excess_return)
            .otherwise(a_excess_return)
            .alias("profit"),
        )
    )
