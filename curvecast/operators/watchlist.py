"""Peer recommendations with per-target window and shortlist lengths.

A *query* consists of a ``ticker``, a window length (``space``) and a ``shortlist`` length. Queries are user input,
so an extreme value in one query must not drive up the cost of the others.
"""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvecast.functions.arrays import collect_sorted
from curvecast.functions.curves import has_curve
from curvecast.functions.values import is_finite
from curvecast.operators.curves import with_curve
from curvecast.operators.peers import (
    LONGEST_TRIMMED,
    find_nearest_peers,
    build_search_pool,
)
from curvecast.operators.price_forms import bars_by_recency
from curvecast.operators.recommend import rank_by_price_gap, peers_or_empty
from curvecast.operators.series import screen_series
from curvecast.operators.skew import SkewAwareLookup, broadcast_if_small
from curvecast.session import checkpoint
from curvecast.settings import BarRequirements, RecommendSettings

_QUERY_KEY = ["ticker", "space", "shortlist"]


def parse_watchlist_entries(
    watchlist: DataFrame, defaults: RecommendSettings = RecommendSettings()
) -> DataFrame:
    """Return the query for each ``watch_id`` with defaults applied, and a rejection ``reason`` if it is invalid."""
    window_len = F.coalesce("window_len", F.lit(defaults.window))
    shortlist_len = F.coalesce("shortlist_len", F.lit(defaults.shortlist))
    reason = F.when((window_len < 2) | (shortlist_len < 1), "bad_settings").when(
        F.col("ticker").isNull(), "missing_target"
    )
    columns = [
        window_len.alias("space"),
        shortlist_len.alias("shortlist"),
        reason.alias("reason"),
    ]
    return watchlist.select("watch_id", "ticker", *columns)


def validate_queries(queries: DataFrame, prices: DataFrame) -> DataFrame:
    """Validate materialized ``queries`` using only their targets' bars, setting ``reason`` if no curve can be built."""
    max_bars = (queries.agg(F.max("space")).first()[0] or 0) + 1
    targets = broadcast_if_small(queries.select("ticker").distinct())
    running_window = Window.partitionBy("ticker").orderBy("r")
    bars = checkpoint(
        bars_by_recency(prices, max_bars)
        .join(targets, "ticker", "left_semi")
        .select("ticker", "r", "close_price")
        .withColumn("n_bars", F.count("*").over(running_window))
        .withColumn(
            "n_priced", F.count_if(is_finite("close_price")).over(running_window)
        )
    )
    reason = (
        F.when(F.col("has_bars").isNull(), "no_data")
        .when(~F.col("n_bars").eqNullSafe(F.col("r")), "short_history")
        .when(F.col("n_priced") < F.col("r"), "bad_price")
        .when(F.col("close_price") == 0, "zero_base")
    )
    return (
        queries.withColumn("r", F.col("space").cast("bigint") + 1)
        .join(
            bars.filter("n_bars = 1").selectExpr("ticker", "true AS has_bars"),
            "ticker",
            "left",
        )
        .join(bars, ["ticker", "r"], "left")
        .select(*_QUERY_KEY, reason.alias("reason"))
    )


def build_curves_per_window(
    prices: DataFrame, window_lengths: list[int], listed: DataFrame | None = None
) -> DataFrame:
    """Build a curve per ticker and window length (``space``), restricted to ``listed`` tickers if given.

    Very long windows use a separate read, so shorter windows only need each ticker's latest bars.
    """

    def build_curves(lengths: list[int]) -> DataFrame:
        requirements = BarRequirements(last=max(lengths, default=0) + 1, opens=False)
        series = screen_series(
            bars_by_recency(prices, requirements.last),
            requirements,
            listed,
            recencies=F.col("r"),
        )
        # Price files may have missing lines, so check that a bar's array position matches its recency.
        valid_lengths = F.filter(
            F.lit(lengths).cast("array<int>"),
            lambda length: (F.get("recencies", length) == length + 1)
            & has_curve("closes", length),
        )
        return with_curve(
            series.select("ticker", "closes", F.explode(valid_lengths).alias("space")),
            F.col("space"),
        )

    long_windows = [length for length in window_lengths if length > LONGEST_TRIMMED]
    short_windows = [length for length in window_lengths if length <= LONGEST_TRIMMED]
    return functools.reduce(
        DataFrame.union,
        map(
            build_curves,
            [short_windows, long_windows] if long_windows else [short_windows],
        ),
    )


def find_peers_for_queries(
    queries: DataFrame, prices: DataFrame, limit: int, listed: DataFrame | None = None
) -> DataFrame:
    """Return ``peers`` or a failure ``reason`` for each of the distinct ``queries``, using one search for all windows."""
    validated = checkpoint(validate_queries(checkpoint(queries), prices))
    valid_queries = validated.filter("reason IS NULL").drop("reason")
    # Valid window lengths cannot exceed a target's history, so the collected list is bounded regardless of user input.
    window_lengths = sorted(valid_queries.agg(F.collect_set("space")).first()[0])
    max_shortlists = valid_queries.groupBy("space", "ticker").agg(
        F.max("shortlist").alias("shortlist")
    )
    peers = find_nearest_peers(
        build_search_pool(
            build_curves_per_window(prices, window_lengths, listed),
            targets=max_shortlists,
        )
    )

    query_lookup = SkewAwareLookup(
        valid_queries.withColumnRenamed("ticker", "target"), "space", "target"
    )
    shortlists = query_lookup.attach_to(peers, "ticker", "inner").filter(
        "place <= shortlist"
    )
    keys = ["target", "space", "shortlist"]
    results = (
        rank_by_price_gap(shortlists, limit, keys)
        .groupBy(*keys)
        .agg(collect_sorted("ticker", "rank"))
    )
    return validated.join(results.toDF(*_QUERY_KEY, "peers"), _QUERY_KEY, "left")


def recommend_for_watchlist(
    watchlist: DataFrame,
    prices: DataFrame,
    defaults: RecommendSettings = RecommendSettings(),
) -> DataFrame:
    """Return ``status`` and ``peers`` for each watchlist entry. Duplicate queries are computed only once."""
    entries = parse_watchlist_entries(watchlist, defaults).withColumnRenamed(
        "reason", "refusal"
    )
    results = find_peers_for_queries(
        entries.filter("refusal IS NULL").select(*_QUERY_KEY).distinct(),
        prices,
        defaults.limit,
    )
    status = F.coalesce(
        "refusal", F.when(F.col("reason").isNull(), "ok").otherwise("no_service")
    )
    entries_with_results = SkewAwareLookup(checkpoint(results), *_QUERY_KEY).attach_to(
        entries, "watch_id"
    )
    return entries_with_results.select(
        "watch_id", status.alias("status"), peers_or_empty()
    )


def recommend_for_listed_and_watchlist(
    listed: DataFrame,
    watchlist: DataFrame,
    prices: DataFrame,
    defaults: RecommendSettings = RecommendSettings(),
) -> DataFrame:
    """Recommend peers for each listed ticker using ``defaults``, and for each distinct watchlist query.

    Only listed tickers are searched. ``status`` is ``ok``, ``unknown_target``, or ``no_service`` with a ``reason``.
    """
    default_queries = listed.select(
        "ticker",
        F.lit(defaults.window).alias("space"),
        F.lit(defaults.shortlist).alias("shortlist"),
    )
    watchlist_queries = (
        parse_watchlist_entries(watchlist, defaults)
        .filter("reason IS NULL")
        .select(*_QUERY_KEY)
        .distinct()
    )
    queries = default_queries.union(
        watchlist_queries.join(listed, "ticker", "left_semi")
    ).distinct()
    unlisted_queries = watchlist_queries.join(listed, "ticker", "left_anti").withColumn(
        "reason", F.lit("unlisted")
    )
    reason = F.col("reason")
    status = (
        F.when(reason.isNull(), "ok")
        .when(reason == "unlisted", "unknown_target")
        .otherwise("no_service")
    )
    return (
        find_peers_for_queries(queries, prices, defaults.limit, listed)
        .unionByName(unlisted_queries, allowMissingColumns=True)
        .select(*_QUERY_KEY, status, peers_or_empty(), reason)
        .toDF("target", "window_len", "shortlist_len", "status", "peers", "reason")
    )
