"""Normalize the three supported price formats: price-file lines, the bar feed and the adjusted price table.

The format is inferred from the input columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvecast.operators.price_files import bars_by_position
from curvecast.operators.series import newest_first_window, numbered_bars, screen_series
from curvecast.operators.versions import BAR_KEY
from curvecast.settings import BarRequirements


def bars_by_recency(prices: DataFrame, max_bars: int) -> DataFrame:
    """Return bars ranked by recency, including at least those ranked up to ``max_bars``.

    The output columns are ``ticker``, ``r``, ``trade_date``, ``open_price`` and ``close_price``.
    """
    if "line_text" in prices.columns:
        return bars_by_position(prices, max_bars)
    if "adj_close" in prices.columns:
        bars = prices.selectExpr(
            *BAR_KEY, "adj_open AS open_price", "adj_close AS close_price"
        )
        return bars.withColumn("r", F.row_number().over(newest_first_window())).filter(
            F.col("r") <= max_bars
        )
    return numbered_bars(prices).filter(F.col("r") <= max_bars)


def screen_prices(
    prices: DataFrame, requirements: BarRequirements, tickers: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`~curvecast.operators.series.screen_series` to prices in any supported format."""
    return screen_series(
        bars_by_recency(prices, requirements.last), requirements, tickers
    )
