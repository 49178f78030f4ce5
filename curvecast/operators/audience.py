"""Visitor request metrics and their relationship to peer recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvecast.operators.peers import find_nearest_peers, build_search_pool
from curvecast.operators.skew import SkewAwareLookup, with_lag
from curvecast.session import checkpoint
from curvecast.settings import SHORTLIST

HOUR_KEY = ["request_date", "request_hour", "status", "ticker"]


def most_requested(requests: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return request and visitor counts for raw query symbols with at least ``min_share`` of all requests.

    Request counts are exact. Visitor counts are estimated to about 1% by HLL sketches merged before the shuffle.
    """
    approx_visitors = F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", 13))
    totals = checkpoint(
        requests.filter(F.col("q").isNotNull())
        .select("request_id", "q", "visitor_id")
        .distinct()
        .groupBy("q")
        .agg(F.count("*").alias("n_requests"), approx_visitors.alias("n_visitors"))
    )
    return totals.filter(
        F.col("n_requests") >= min_share * totals.agg(F.sum("n_requests")).scalar()
    )


def compute_ticker_exposure(
    curves: DataFrame, requests: DataFrame, shortlist_size: int = SHORTLIST
) -> DataFrame:
    """Count how often each ticker is a peer, is a mutual peer, appears in a response, and is requested directly."""
    request_counts = requests.groupBy(F.col("q").alias("ticker")).agg(
        F.count_distinct("request_id").alias("n_asked")
    )
    pool = build_search_pool(
        curves.join(request_counts, "ticker", "left"), shortlist_size, keep=["n_asked"]
    )
    demand = pool.select("ticker", "n_asked")
    pair_window = Window.partitionBy(
        F.least("target", "ticker"), F.greatest("target", "ticker")
    )
    peer_stats = (
        find_nearest_peers(pool)
        .join(demand.withColumnRenamed("ticker", "target"), "target")
        .withColumn("is_mutual", F.count("*").over(pair_window) == 2)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_targets"),
            F.count_if("is_mutual").alias("n_mutual"),
            F.sum("n_asked").alias("n_shown"),
        )
    )
    return (
        demand.join(peer_stats, "ticker", "left")
        .select(*peer_stats.columns, "n_asked")
        .fillna(0)
    )


def compute_follow_rates(
    curves: DataFrame,
    requests: DataFrame,
    shortlist_size: int = SHORTLIST,
    within_seconds: int = 1800,
) -> DataFrame:
    """Compute, per target, how often a visitor's next request is for one of its peers within ``within_seconds``."""
    visitor_requests = requests.filter(F.col("visitor_id").isNotNull()).distinct()
    lagged = with_lag(
        visitor_requests,
        ["visitor_id"],
        ["requested_at", "request_id"],
        ["q", "requested_at"],
    )
    in_session = F.col("requested_at") - F.col(
        "previous.requested_at"
    ) <= F.make_dt_interval(secs=F.lit(within_seconds))
    previous_query = F.when(in_session, F.col("previous.q"))
    transitions = checkpoint(
        lagged.groupBy(
            previous_query.alias("target"), F.col("q").alias("ticker")
        ).count()
    )

    request_counts = transitions.groupBy("ticker").agg(
        F.sum("count").alias("n_answered")
    )
    pool = build_search_pool(curves, shortlist_size, request_counts.select("ticker"))
    peer_transitions = transitions.join(find_nearest_peers(pool), ["target", "ticker"])
    return (
        request_counts.join(pool, "ticker", "left_semi")
        .withColumnRenamed("ticker", "target")
        .join(
            peer_transitions.groupBy("target").agg(F.sum("count").alias("n_followed")),
            "target",
            "left",
        )
        .fillna(0, "n_followed")
        .withColumn("follow_rate", F.col("n_followed") / F.col("n_answered"))
    )


def listing_lookup(listed_tickers: DataFrame) -> SkewAwareLookup:
    """Build a lookup that adds ``ticker`` to requests whose ``q`` is a listed symbol."""
    return SkewAwareLookup(
        checkpoint(listed_tickers.select(F.col("ticker").alias("q"), "ticker")), "q"
    )


def classify_requests(requests: DataFrame, listings: SkewAwareLookup) -> DataFrame:
    """Return each ``request_id`` with its aggregation key: date, hour, status and ticker."""
    status = F.when(F.col("q").isNull(), "missing_target").when(
        F.col("ticker").isNull(), "unknown_target"
    )
    return listings.attach_to(requests, "request_id").select(
        "request_id",
        F.to_date("requested_at").alias("request_date"),
        F.hour("requested_at").alias("request_hour"),
        status.otherwise("listed").alias("status"),
        F.coalesce("ticker", F.lit("")).alias("ticker"),
    )
