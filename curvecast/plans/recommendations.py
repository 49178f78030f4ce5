"""Plans for return curves, similarity search, recommendations and usage analytics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curvecast.jobs import recommend as jobs
from curvecast.jobs.lookup import LookupStore
from curvecast.operators import actions, audience, landscape, peers, recommend, replay
from curvecast.operators.curves import (
    align_with_target,
    compare_with_target,
    explode_profiles,
    rank_on_target_dates,
)
from curvecast.operators.documents import RECOMMENDATION_FIELDS
from curvecast.operators.visitors import recommend_to_visitors
from curvecast.plans import DEFAULT_TARGET
from curvecast.plans.inputs import (
    load_curves,
    feed,
    read_feed_before,
    listed,
    notices,
    price_lines,
    requests,
)
from curvecast.session import new_scratch_path
from curvecast.sources.files import read_bulk_files
from curvecast.sources.tables import table


def _load_watched_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.watched_tickers(table(spark, data_dir, "watch_targets"))


def recommend_target_job(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Recommend the six listed tickers most similar to the target from the price files, ordered by price gap."""
    output_dir = new_scratch_path(spark, "recommendation")
    return jobs.recommend_for_target(
        listed(spark, data_dir), price_lines(spark, data_dir), target, output_dir
    ).recommendations


def recommend_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all logged requests from the price files, with a status for those that cannot be served."""
    output_dir = new_scratch_path(spark, "answers")
    return jobs.answer_requests(
        requests(spark, data_dir),
        listed(spark, data_dir),
        price_lines(spark, data_dir),
        output_dir,
    )


def recommend_watchlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendations for each watchlist target using its own window and shortlist size."""
    watchlist_df = table(spark, data_dir, "watch_targets")
    return jobs.run_watchlist(
        watchlist_df, feed(spark, data_dir), new_scratch_path(spark, "watchlist")
    )


def recommend_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute every listed ticker's six recommendations into a lookup table."""
    return jobs.build_lookup_table(
        listed(spark, data_dir),
        feed(spark, data_dir),
        new_scratch_path(spark, "lookup"),
    )


def lookup_from_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one lookup table from the price files for all listed tickers and watchlist targets with their settings."""
    watchlist_df = table(spark, data_dir, "watch_targets")
    output_dir = new_scratch_path(spark, "lookup")
    return jobs.build_answer_table(
        listed(spark, data_dir), price_lines(spark, data_dir), watchlist_df, output_dir
    )


def refresh_changed_recommendations(
    spark: SparkSession, data_dir: str, last_refresh: datetime = datetime(2025, 3, 29)
) -> DataFrame:
    """Build the lookup table as of ``last_refresh``, refresh it incrementally, and return the old and new ranks."""
    store = LookupStore(spark, new_scratch_path(spark, "lookup"))
    tickers_df = listed(spark, data_dir)
    previous_df = store.refresh(
        tickers_df, read_feed_before(spark, data_dir, last_refresh)
    )
    refreshed_df = store.refresh(tickers_df, feed(spark, data_dir)).withColumnRenamed(
        "rank", "new_rank"
    )
    return previous_df.selectExpr("target", "ticker", "rank AS old_rank").join(
        refreshed_df, ["target", "ticker"], "full"
    )


def publish_recommendation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listed ticker's recommendations from the price files as bulk documents, and read them back."""
    output_dir = new_scratch_path(spark, "recommendation-documents")
    bulk_dir, _ = jobs.publish_recommendations(
        listed(spark, data_dir), price_lines(spark, data_dir), output_dir
    )
    return read_bulk_files(spark, bulk_dir, RECOMMENDATION_FIELDS).select(
        "index_name", "doc_key", "body.*"
    )


def export_recommendation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a recommendation file for each requested ticker, and read the files back."""
    targets_df = recommend.requested_tickers(requests(spark, data_dir))
    output_dir = new_scratch_path(spark, "recommendation-files")
    files_dir = jobs.write_recommendation_files(
        load_curves(spark, data_dir), output_dir, targets=targets_df
    )
    return jobs.read_recommendation_files(spark, files_dir)


def return_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's 90-bar cumulative return curve, raw and scaled, with its mean close."""
    return explode_profiles(load_curves(spark, data_dir))


def split_adjusted_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's split-adjusted return curve, so that splits do not cause spurious matches."""
    return actions.split_adjusted_profiles(
        feed(spark, data_dir), notices(spark, data_dir)
    )


def aligned_returns(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Align each curve with the target's by position to show where they diverge."""
    return align_with_target(load_curves(spark, data_dir), target)


def similarity_report(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Compute all five similarity metrics between the target and every other ticker."""
    return compare_with_target(load_curves(spark, data_dir), target)


def recommend_from_feed(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Recommend the six tickers most similar to the target from the feed's current bars, ordered by price gap."""
    return recommend.recommend_from_report(similarity_report(spark, data_dir, target))


def recommend_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each watchlist ticker's six nearest neighbors under each of the four curve metrics."""
    return recommend.shortlists_by_metric(
        load_curves(spark, data_dir), targets=_load_watched_tickers(spark, data_dir)
    )


def recommend_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist ticker's recommendations with their next-session forecasts."""
    return recommend.recommend_with_outlook(
        feed(spark, data_dir), targets=_load_watched_tickers(spark, data_dir)
    )


def recommend_all_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's six approximate nearest neighbors at a fraction of the cost of an exact search."""
    neighbors_df = peers.find_nearest_peers(
        peers.build_search_pool(load_curves(spark, data_dir)), peers.APPROXIMATE_SEARCH
    )
    return neighbors_df.selectExpr("target", "place AS rank", "ticker", "ssd")


def recommend_date_aligned(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Rank all tickers on the target's trading dates, so that holidays and halts do not misalign curves."""
    return rank_on_target_dates(feed(spark, data_dir), target)


def recommend_history(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Replay the target's recommendations for every past trading day and flag newly recommended tickers."""
    return replay.daily_recommendations(feed(spark, data_dir), target)


def recommend_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time responses to each day's requests, using only bars received before that day."""
    return replay.point_in_time_responses(
        requests(spark, data_dir), feed(spark, data_dir)
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether the tickers recommended 90 bars ago continued to track their target."""
    return replay.peer_stability_report(feed(spark, data_dir))


def past_pattern_search(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Find each ticker's 90-bar window that best matches the target's current curve, with subsequent performance."""
    return replay.find_best_historical_matches(feed(spark, data_dir), target)


def similar_pairs(
    spark: SparkSession, data_dir: str, max_ssd: float = 0.02
) -> DataFrame:
    """Find all ticker pairs whose curve distance is within ``max_ssd``."""
    return peers.find_pairs_within_distance(load_curves(spark, data_dir), max_ssd)


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into connected components of the mutual recommendation graph."""
    return landscape.mutual_peer_groups(load_curves(spark, data_dir))


def recommendation_reach(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return each ticker's hop count and path back to the target in the recommendation graph."""
    return landscape.find_reachable_tickers(load_curves(spark, data_dir), target)


def curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all tickers into 12 clusters by curve similarity."""
    return landscape.cluster_curves(load_curves(spark, data_dir))


def ssd_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of pairwise curve distances as a baseline for match quality."""
    return landscape.distance_quantiles(load_curves(spark, data_dir))


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendations and impressions per ticker to identify hubs and tickers with no exposure."""
    return audience.compute_ticker_exposure(
        load_curves(spark, data_dir), requests(spark, data_dir)
    )


def recommendation_follow_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a visitor's next request is for one of the tickers just recommended."""
    return audience.compute_follow_rates(
        load_curves(spark, data_dir), requests(spark, data_dir)
    )


def top_targets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested symbols and their audience size, to decide which responses to precompute."""
    return audience.most_requested(requests(spark, data_dir))


def visitor_recommendations(
    spark: SparkSession, data_dir: str, before: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Recommend six new tickers per visitor, based on all visitors' requests before the cutoff."""
    return recommend_to_visitors(
        requests(spark, data_dir), listed(spark, data_dir), before
    )
