"""Streaming jobs that consume the bar feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.functions.arrays import hash_arrays
from curvecast.functions.values import finite_or_null, is_finite
from curvecast.operators.curves import compare_with_target, with_curve
from curvecast.operators.linear import next_session_linear_forecast
from curvecast.operators.recommend import recommend_from_report
from curvecast.operators.series import skipped, filter_usable
from curvecast.operators.skew import SkewAwareLookup
from curvecast.operators.versions import BAR_KEY, current_bars
from curvecast.session import checkpoint
from curvecast.settings import NEXT_SESSION, ForecastSettings, RecommendSettings
from curvecast.sinks.recent_bars import RecentBars
from curvecast.sinks.tables import Journal, KeyedTable, Table
from curvecast.streaming.base import LookupJob, StreamJob

# Number of extra candidate tickers stored for a target beyond its shortlist.
SPARE_PEERS = 1000


class CurrentBars(StreamJob):
    """Keep the bar with the highest ``bar_id`` for each ticker and day, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = Table(spark, f"{folder}/bars", current_bars, keys=BAR_KEY)

    def apply(self, batch: DataFrame) -> None:
        self.output.add(
            current_bars(
                batch.select(*BAR_KEY, "bar_id", "open_price", "close_price", "volume")
            )
        )


class ReturnProfiles(StreamJob):
    """Maintain each ticker's return curve, recomputing only the tickers in each batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: RecommendSettings = RecommendSettings(),
    ):
        super().__init__(spark, folder)
        self.output = KeyedTable(spark, f"{folder}/profiles", ["ticker"])
        self._windows = RecentBars(spark, f"{folder}/windows", settings)
        self._window = settings.window

    def apply(self, batch: DataFrame) -> None:
        updated = self._windows.update(batch)
        profiles = with_curve(filter_usable(updated), self._window).select(
            "ticker",
            F.get("dates", self._window).alias("base_date"),
            F.get("dates", 0).alias("last_date"),
            "mean_close",
            "ratios",
        )
        self.output.upsert(profiles, delete=skipped(updated).select("ticker"))

    def result(self) -> DataFrame:
        """Return the profiles with ``ratios`` in chronological order for charting."""
        return self.output.read().withColumn("ratios", F.reverse("ratios"))


class TargetRecommendations(StreamJob):
    """Rebuild one target's recommendations after each batch from a stored cache of its nearest tickers.

    The cache holds every ticker up to a distance cutoff, ``edge``. Distances are computed only for the tickers in a
    batch. A full recompute is needed only if the target's curve changes or too few tickers remain within the cutoff.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target: str,
        settings: RecommendSettings = RecommendSettings(),
    ):
        super().__init__(spark, folder)
        self.output = Table(spark, f"{folder}/recommendations")
        self._windows = RecentBars(spark, f"{folder}/windows", settings)
        self._reserve = Table(spark, f"{folder}/reserve")
        self._target, self._settings = target, settings

    def apply(self, batch: DataFrame) -> None:
        updated = self._windows.update(batch)
        target_df = filter_usable(
            self._windows.read(
                self.spark.sql("SELECT ? AS ticker", args=[self._target])
            )
        )
        cache_key = [
            self._target,
            *(row[0] for row in target_df.select(hash_arrays("closes")).take(1)),
        ]
        mark, is_valid = self._reserve.mark, False
        if mark and mark["against"] == cache_key:
            unchanged = self._reserve.read().join(updated, "ticker", "left_anti")
            is_valid = self._restock(
                self._measured(updated, target_df).unionByName(unchanged),
                cache_key,
                mark["edge"],
            )
        if not is_valid:
            self._restock(
                self._measured(self._windows.read(), target_df), cache_key, edge=None
            )
        nearest = self._reserve.read()
        ranked = recommend_from_report(nearest, self._settings).join(
            nearest.select("ticker", "last_date"), "ticker"
        )
        self.output.replace(
            ranked.select("rank", "ticker", "ssd", "price_gap", "last_date")
        )

    def _restock(
        self, distances: DataFrame, cache_key: list[str], edge: list | None
    ) -> bool:
        """Cache the nearest tickers in ``distances``, which must be complete up to the cutoff ``edge``.

        Return False without writing if the cutoff leaves too few tickers to fill the shortlist.
        """
        order = F.struct("ssd", "ticker")
        limit = self._settings.shortlist + SPARE_PEERS
        if edge:
            distances = distances.filter(
                order
                <= F.struct(F.lit(edge[0]).alias("ssd"), F.lit(edge[1]).alias("ticker"))
            )
        nearest = checkpoint(distances.orderBy("ssd", "ticker").limit(limit))
        count, farthest = nearest.agg(F.count("*"), F.max(order)).first()
        if has_enough := not edge or count >= self._settings.shortlist:
            self._reserve.replace(
                nearest,
                {
                    "against": cache_key,
                    "edge": list(farthest) if count == limit else edge,
                },
            )
        return has_enough

    def _measured(self, screened: DataFrame, target_df: DataFrame) -> DataFrame:
        series = (
            filter_usable(screened)
            .filter(F.col("ticker") != self._target)
            .union(target_df)
        )
        curves = with_curve(series, self._settings.window).withColumn(
            "last_date", F.get("dates", 0)
        )
        report = compare_with_target(curves, self._target, "last_date")
        return report.select("target", "ticker", "ssd", "price_gap", "last_date")


class NextForecasts(StreamJob):
    """Maintain each ticker's next-session forecast, refitting whenever one of its bars arrives."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ForecastSettings = NEXT_SESSION,
    ):
        super().__init__(spark, folder)
        self.output = KeyedTable(spark, f"{folder}/forecasts", ["ticker"])
        self._windows = RecentBars(spark, f"{folder}/windows", settings)
        self._settings = settings

    def apply(self, batch: DataFrame) -> None:
        updated = self._windows.update(batch)
        forecasts = next_session_linear_forecast(filter_usable(updated), self._settings)
        self.output.upsert(forecasts, delete=skipped(updated).select("ticker"))


class BarScorer(LookupJob):
    """Score each bar version once, predicting the next price with pre-fitted linear models.

    The ``models`` (``ticker`` and ``weight``) are persisted on the first start; a resumed job uses the stored ones.
    """

    def __init__(self, spark: SparkSession, folder: str, models: DataFrame):
        super().__init__(spark, folder)
        self.output = Journal(spark, f"{folder}/scored", "bar_id")
        self._lines = models

    def load_lookup(self) -> SkewAwareLookup:
        model_table = Table(self.spark, f"{self.folder}/lines")
        if not model_table.exists():
            model_table.replace(self._lines.select("ticker", "weight"))
        return SkewAwareLookup(model_table.read(), "ticker")

    def apply(self, batch: DataFrame) -> None:
        new_bars = self.output.unseen(batch.select("bar_id", *BAR_KEY, "close_price"))
        status = F.when(F.col("weight").isNull(), "no_model").when(
            ~is_finite("close_price"), "bad_price"
        )
        self.output.append(
            self.lookup.attach_to(new_bars, "bar_id").select(
                "bar_id",
                *BAR_KEY,
                status.otherwise("ok").alias("status"),
                (F.col("weight") * finite_or_null("close_price")).alias("next_price"),
            )
        )
