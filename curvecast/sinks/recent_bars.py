"""State for incremental jobs: the most recent bars of each ticker."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.operators.series import screen_feed
from curvecast.settings import ForecastSettings, RecommendSettings
from curvecast.sinks.tables import KeyedTable


class RecentBars:
    """One screened series per ticker, updated incrementally without rereading the feed's history.

    Dates are never deleted, so a bar that has left the window cannot re-enter it, and the state per ticker stays
    bounded even with late or out-of-order rows. Updates are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: ForecastSettings | RecommendSettings,
    ):
        self._table = KeyedTable(spark, path, ["ticker"], bucket_by="ticker")
        self._needs = settings.needs
        self._settings = asdict(settings)
        if self._needs.first != 1:
            raise ValueError("a stored window must begin at the newest bar")
        if self._table.mark not in (None, self._settings):
            raise ValueError(
                f"{path} was built with other settings; start afresh in a new folder"
            )

    def read(self, tickers: DataFrame | None = None) -> DataFrame:
        """Return the screened series of every ticker that has bars, optionally filtered to ``tickers``."""
        return self._table.read(only=tickers)

    def update(self, new_bars: DataFrame) -> DataFrame:
        """Merge new feed rows into the state and return the screened series of the affected tickers."""
        array_columns = {
            "trade_date": "dates",
            "bar_id": "bar_ids",
            "close_price": "closes",
        }
        if self._needs.opens:
            array_columns["open_price"] = "opens"
        versions = new_bars.select("ticker", *array_columns)
        if self._table.exists():
            stored = self.read(new_bars.select("ticker").distinct())
            if new_bars.isEmpty():
                return stored
            versions = versions.union(
                stored.select("ticker", F.inline(F.arrays_zip(*array_columns.values())))
            )
        return self._table.upsert(
            screen_feed(versions, self._needs, bar_ids=F.col("bar_id")),
            mark=self._settings,
        )
