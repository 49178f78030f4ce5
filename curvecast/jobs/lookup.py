"""A recommendation lookup table that is updated incrementally from the feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvecast.functions.arrays import hash_arrays
from curvecast.operators.curves import with_curve
from curvecast.operators.peers import (
    find_nearest_peers,
    find_peers_among,
    build_search_pool,
)
from curvecast.operators.recommend import rank_by_price_gap
from curvecast.operators.series import filter_usable
from curvecast.operators.skew import SkewAwareLookup
from curvecast.session import checkpoint
from curvecast.settings import RecommendSettings
from curvecast.sinks.recent_bars import RecentBars
from curvecast.sinks.tables import KeyedTable
from curvecast.sinks.taken_bars import ProcessedBarIds

_CURVE_COLUMNS = ["ticker", "fingerprint", "ratios", "mean_close"]
_PAIR_COLUMNS = ["target", "ssd", "ticker", "price_gap"]


def _explode_peers(lookup: DataFrame) -> DataFrame:
    return lookup.select(F.col("ticker").alias("target"), F.inline("peers"))


class LookupStore:
    """Stores each listed ticker's curve and peer shortlist. An incremental refresh matches a full recompute.

    A target needs a full search only if its own curve or one on its shortlist has changed. For any other target,
    unchanged curves cannot enter the shortlist, so it is compared with the changed curves only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: RecommendSettings = RecommendSettings(),
    ):
        self._taken = ProcessedBarIds(spark, f"{folder}/taken")
        self._windows = RecentBars(spark, f"{folder}/windows", settings)
        self._lookup = KeyedTable(spark, f"{folder}/lookup", ["ticker"])
        self._settings = settings

    def read(self) -> DataFrame:
        """Return all recommendations as ``target``, ``rank``, ``ticker``, ``ssd`` and ``price_gap``."""
        return rank_by_price_gap(
            _explode_peers(self._lookup.read()), self._settings.limit, ["target"]
        )

    def refresh(self, listed: DataFrame, feed: DataFrame) -> DataFrame:
        """Apply new feed rows and ticker list changes, and return all recommendations.

        Curves and shortlists are updated atomically, and rows are marked as processed only afterwards, so an
        interrupted refresh is safe to retry.
        """
        with self._taken.take(feed) as new_bars:
            updated_tickers = self._windows.update(new_bars).select("ticker")
            if self._lookup.exists():
                self._merge(self._changes(listed, updated_tickers))
            else:
                curves = checkpoint(self._curves(listed))
                self._store(curves, self._searched(curves))
        return self.read()

    def _curves(self, tickers: DataFrame) -> DataFrame:
        """Return each ticker's current curve. Tickers without a curve have nulls in all other columns."""
        curves = with_curve(
            filter_usable(self._windows.read(tickers)), self._settings.window
        )
        return tickers.join(
            curves.withColumn("fingerprint", hash_arrays("closes")), "ticker", "left"
        ).select(*_CURVE_COLUMNS)

    def _changes(self, listed: DataFrame, updated_tickers: DataFrame) -> DataFrame:
        """Return the curves of new and changed tickers, plus removed tickers flagged as ``delisted``."""
        existing = self._lookup.read().selectExpr(
            "ticker", "fingerprint AS stored", "true AS is_known"
        )
        candidates = listed.join(updated_tickers, "ticker", "left_semi").union(
            listed.join(existing, "ticker", "left_anti")
        )
        current = self._curves(checkpoint(candidates.distinct())).join(
            existing, "ticker", "left"
        )
        changed = current.filter(
            "is_known IS NULL OR fingerprint IS DISTINCT FROM stored"
        ).select(*_CURVE_COLUMNS)
        delisted = existing.join(listed, "ticker", "left_anti").selectExpr(
            "ticker", "true AS delisted"
        )
        return checkpoint(
            changed.withColumn("delisted", F.lit(False)).unionByName(
                delisted, allowMissingColumns=True
            )
        )

    def _searched(
        self, curves: DataFrame, targets: DataFrame | None = None
    ) -> DataFrame:
        pool = build_search_pool(
            curves.filter("ratios IS NOT NULL"), self._settings.shortlist, targets
        )
        return find_nearest_peers(pool).select(*_PAIR_COLUMNS)

    def _merge(self, changes: DataFrame) -> None:
        if changes.isEmpty():
            return
        changed = changes.filter("NOT delisted").select(*_CURVE_COLUMNS)
        shortlist_size = self._settings.shortlist
        unchanged = (
            self._lookup.read()
            .filter("ratios IS NOT NULL")
            .join(changes, "ticker", "left_anti")
        )
        stale_pairs = SkewAwareLookup(changes.select("ticker"), "ticker").attach_to(
            _explode_peers(unchanged), "target", "inner"
        )
        stale_flags = stale_pairs.selectExpr(
            "target AS ticker", "true AS is_stale"
        ).distinct()
        unchanged = checkpoint(unchanged.join(stale_flags, "ticker", "left"))
        stale = changed.union(unchanged.filter("is_stale").select(*_CURVE_COLUMNS))
        valid = unchanged.filter("is_stale IS NULL")

        max_ssd = F.get("peers", shortlist_size - 1)["ssd"]
        new_pairs = find_peers_among(
            valid.withColumn("max_ssd", max_ssd),
            changed.filter("ratios IS NOT NULL"),
            shortlist_size,
        )
        new_pairs = checkpoint(new_pairs.select(*_PAIR_COLUMNS))
        affected_targets = valid.join(
            new_pairs.selectExpr("target AS ticker"), "ticker", "left_semi"
        )
        recomputed_pairs = self._searched(
            changed.union(unchanged.select(*_CURVE_COLUMNS)), stale.select("ticker")
        )
        pairs = recomputed_pairs.union(new_pairs).union(
            _explode_peers(affected_targets)
        )
        self._store(
            stale.union(affected_targets.select(*_CURVE_COLUMNS)),
            pairs,
            changes.filter("delisted").select("ticker"),
        )

    def _store(
        self, curves: DataFrame, pairs: DataFrame, delisted: DataFrame | None = None
    ) -> None:
        rank = F.row_number().over(
            Window.partitionBy("target").orderBy("ssd", "ticker")
        )
        closest = pairs.withColumn("place", rank).filter(
            F.col("place") <= self._settings.shortlist
        )
        peer_lists = closest.groupBy("target").agg(
            F.sort_array(F.collect_list(F.struct(*_PAIR_COLUMNS[1:])))
        )
        self._lookup.upsert(
            curves.join(peer_lists.toDF("ticker", "peers"), "ticker", "left"), delisted
        )
