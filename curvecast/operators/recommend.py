"""Build recommendations by shortlisting peers on curve distance and re-ranking them by price gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvecast.functions.arrays import mean_centre, collect_sorted, times
from curvecast.functions.curves import min_max_scale
from curvecast.functions.values import finite_or_null
from curvecast.operators.curves import with_curve
from curvecast.operators.linear import next_session_linear_forecast
from curvecast.operators.peers import find_nearest_peers, build_search_pool
from curvecast.operators.series import SERIES_ARRAYS, build_feed_series
from curvecast.operators.skew import SkewAwareLookup
from curvecast.settings import (
    LIMIT,
    PRICE_GAP_DECIMALS,
    ForecastSettings,
    RecommendSettings,
)


def rank_by_price_gap(
    shortlists: DataFrame, limit: int = LIMIT, keys: Sequence[str] = ("target", "space")
) -> DataFrame:
    """Add a 1-based ``rank`` by ascending mean price gap and keep the top ``limit`` peers per shortlist."""
    by_price = Window.partitionBy(*keys).orderBy(
        F.round("price_gap", PRICE_GAP_DECIMALS), "ssd", "ticker"
    )
    ranked = shortlists.select(
        *keys, F.row_number().over(by_price).alias("rank"), "ticker", "ssd", "price_gap"
    )
    return ranked.filter(F.col("rank") <= limit)


def recommend_from_report(
    report: DataFrame, settings: RecommendSettings = RecommendSettings()
) -> DataFrame:
    """Return one target's recommendations from its :func:`~curvecast.operators.curves.compare_with_target` report."""
    return rank_by_price_gap(
        report.orderBy("ssd", "ticker").limit(settings.shortlist),
        settings.limit,
        ["target"],
    )


def recommend_many(
    curves: DataFrame,
    settings: RecommendSettings = RecommendSettings(),
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return ``target``, ``rank``, ``ticker``, ``ssd`` and ``price_gap`` for the given targets (default: all)."""
    pool = build_search_pool(curves, settings.shortlist, targets)
    return rank_by_price_gap(find_nearest_peers(pool), settings.limit).drop("space")


def peers_or_empty() -> Column:
    """Return the ``peers`` column with null replaced by an empty array."""
    return F.coalesce("peers", F.array().cast("array<string>")).alias("peers")


def build_peer_lists(pool: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Return ``space``, ``target`` and ranked ``peers`` for every target in the pool, including those with no peers."""
    peer_lists = (
        rank_by_price_gap(find_nearest_peers(pool), limit)
        .groupBy("target", "space")
        .agg(collect_sorted("ticker", "rank").alias("peers"))
    )
    targets = pool.filter("shortlist > 0").select(
        "space", F.col("ticker").alias("target")
    )
    return targets.join(peer_lists, ["target", "space"], "left").select(
        "space", "target", peers_or_empty()
    )


def requested_tickers(requests: DataFrame) -> DataFrame:
    """Return the distinct requested tickers, without normalization."""
    return requests.select(F.col("q").alias("ticker")).dropna().distinct()


def watched_tickers(watchlist: DataFrame) -> DataFrame:
    """Return the distinct tickers in a watchlist, without normalization."""
    return watchlist.select("ticker").dropna().distinct()


def build_response_table(
    curves: DataFrame,
    settings: RecommendSettings = RecommendSettings(),
    targets: DataFrame | None = None,
) -> DataFrame:
    """Precompute ``q``, ``status`` and ``peers`` once per target with a curve, regardless of request volume."""
    peer_lists = build_peer_lists(
        build_search_pool(curves, settings.shortlist, targets), settings.limit
    )
    return peer_lists.select(
        F.col("target").alias("q"), F.lit("ok").alias("status"), "peers"
    )


def answer(
    requests: DataFrame, response_lookup: SkewAwareLookup, default_status: str
) -> DataFrame:
    """Look up ``status`` and ``peers`` for each request, using ``default_status`` for unmatched tickers.

    The request text is only used as a join key, so it cannot be injected into a path or a query string.
    """
    status = F.when(F.col("q").isNull(), "missing_target").otherwise(
        F.coalesce("status", F.lit(default_status))
    )
    responses = response_lookup.attach_to(
        requests.select("request_id", "q"), "request_id"
    )
    return responses.select("request_id", "q", status.alias("status"), peers_or_empty())


def shortlists_by_metric(
    curves: DataFrame,
    settings: RecommendSettings = RecommendSettings(),
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return each target's nearest tickers under each of the four curve metrics.

    The variance of the difference between two curves is the squared distance of the centred curves divided by n - 1.
    Every metric is therefore a distance between transformed curves, and a single search covers all four.
    """

    def scale_for_variance(curve_col: str) -> Column:
        return times(mean_centre(curve_col), F.lit((settings.window - 1) ** -0.5))

    metric_curves = {
        "ssd": F.col("ratios"),
        "ssd_norm": F.col("scaled"),
        "diff_var": scale_for_variance("ratios"),
        "diff_var_norm": scale_for_variance("scaled"),
    }
    metric_map = F.map_from_arrays(
        F.lit(list(metric_curves)), F.array(*metric_curves.values())
    )
    transformed_curves = curves.withColumn("scaled", min_max_scale("ratios")).select(
        "ticker", "mean_close", F.explode(metric_map).alias("space", "ratios")
    )
    return find_nearest_peers(
        build_search_pool(transformed_curves, settings.shortlist, targets)
    ).selectExpr("target", "space AS metric", "place AS rank", "ticker", "ssd AS score")


def recommend_with_outlook(
    feed: DataFrame,
    settings: RecommendSettings = RecommendSettings(),
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return recommendations with each peer's ``last_close`` and next-session linear forecast, ``next_price``."""
    series = build_feed_series(feed, settings.needs, opens=finite_or_null("open_price"))
    pool = build_search_pool(
        with_curve(series, settings.window),
        settings.shortlist,
        targets,
        keep=SERIES_ARRAYS,
    )
    forecasts = next_session_linear_forecast(
        pool, ForecastSettings(train_len=settings.window, score_len=0)
    )
    forecast_lookup = SkewAwareLookup(
        forecasts.select("ticker", "last_close", "next_price"), "ticker"
    )
    ranked_peers = rank_by_price_gap(find_nearest_peers(pool), settings.limit).drop(
        "space"
    )
    return forecast_lookup.attach_to(ranked_peers, "target").select(
        *ranked_peers.columns, "last_close", "next_price"
    )
