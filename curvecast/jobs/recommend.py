"""Recommendation jobs for a single target, a request log, a watchlist or all listed tickers.

Every job accepts ``prices`` as price-file lines, the bar feed or the adjusted price table.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.functions.text import extract_file_stem
from curvecast.jobs.index import hand_over
from curvecast.operators import recommend
from curvecast.operators.curves import compare_with_target, with_curve
from curvecast.operators.documents import (
    RECOMMENDATION_INDEX,
    batch_entries,
    build_recommendation_entries,
)
from curvecast.operators.price_forms import screen_prices
from curvecast.operators.series import skipped, filter_usable
from curvecast.operators.skew import SkewAwareLookup
from curvecast.operators.watchlist import (
    recommend_for_listed_and_watchlist,
    recommend_for_watchlist,
    parse_watchlist_entries,
)
from curvecast.session import checkpoint
from curvecast.settings import RecommendSettings
from curvecast.sinks.delivery import Sender
from curvecast.sinks.files import write_named_files
from curvecast.sinks.tables import FileSet, Journal, Table
from curvecast.sources.files import read_lines

RECOMMENDATION_SUFFIX = ".rec"

log = logging.getLogger(__name__)


class RecommendationResult(NamedTuple):
    """The outputs of one run. ``status`` is ``ok``, ``unlisted`` or the reason why the target has no curve."""

    status: str
    recommendations: DataFrame
    report: DataFrame
    skipped: DataFrame
    folder: str


def _checkpoint_closes(screened: DataFrame) -> DataFrame:
    return checkpoint(screened.select("ticker", "fault", "closes"))


def _export_recommendations(recommendations: DataFrame, out: str) -> str:
    lines = recommendations.selectExpr(
        "target", "rank AS line_no", "ticker AS line_text"
    )
    return FileSet(lines.sparkSession, out).replace(
        lambda folder: write_named_files(lines, folder, "target", RECOMMENDATION_SUFFIX)
    )


def recommend_for_target(
    listed: DataFrame,
    prices: DataFrame,
    target: str,
    out: str,
    settings: RecommendSettings = RecommendSettings(),
) -> RecommendationResult:
    """Compare every listed ticker's prices with the target's and recommend the closest.

    Writes all five metrics for every candidate to ``<out>/report``, skipped tickers (possibly including the
    target) to ``<out>/skipped``, and ``<target>.rec`` under ``<out>/files``.
    """
    spark = prices.sparkSession
    series = _checkpoint_closes(screen_prices(prices, settings.needs, listed))
    target_row = series.filter(F.col("ticker") == target).select("fault.reason").first()
    status = (target_row["reason"] or "ok") if target_row else "unlisted"
    skipped_tickers = skipped(series)
    if not target_row:
        skipped_tickers = skipped_tickers.union(
            spark.range(1, numPartitions=1).select(
                F.lit(target), F.lit(status), F.lit(None)
            )
        )
    if status != "ok":
        log.warning("no recommendations for %r: %s", target, status)

    curves = with_curve(filter_usable(series), settings.window)
    report = Table(spark, f"{out}/report").replace(compare_with_target(curves, target))
    recommendations = recommend.recommend_from_report(report, settings)
    return RecommendationResult(
        status=status,
        recommendations=recommendations,
        report=report,
        skipped=Table(spark, f"{out}/skipped").replace(skipped_tickers),
        folder=_export_recommendations(recommendations, f"{out}/files"),
    )


def answer_requests(
    requests: DataFrame,
    listed: DataFrame,
    prices: DataFrame,
    out: str,
    settings: RecommendSettings = RecommendSettings(),
) -> DataFrame:
    """Append one response to ``<out>/answers`` for each unanswered request, and return all responses.

    The status is ``ok``, ``missing_target``, ``unknown_target`` for a symbol that is not listed, or
    ``no_service`` for a listed one without usable prices.
    """
    curves = with_curve(
        filter_usable(screen_prices(prices, settings.needs, listed)), settings.window
    )
    responses = recommend.build_response_table(
        curves, settings, recommend.requested_tickers(requests)
    )
    lookup = (
        listed.toDF("q").join(responses, "q", "left").fillna("no_service", "status")
    )
    journal = Journal(requests.sparkSession, f"{out}/answers", "request_id")
    journal.append(
        recommend.answer(
            journal.unseen(requests),
            SkewAwareLookup(checkpoint(lookup), "q"),
            "unknown_target",
        )
    )
    return journal.read()


def run_watchlist(
    watchlist: DataFrame,
    prices: DataFrame,
    out: str,
    defaults: RecommendSettings = RecommendSettings(),
) -> DataFrame:
    """Overwrite ``<out>/answers`` with the status and peers of every watchlist entry."""
    return Table(prices.sparkSession, f"{out}/answers").replace(
        recommend_for_watchlist(watchlist, prices, defaults)
    )


def build_lookup_table(
    listed: DataFrame,
    prices: DataFrame,
    out: str,
    settings: RecommendSettings = RecommendSettings(),
) -> DataFrame:
    """Overwrite ``<out>/lookup`` with every listed ticker's recommendations; unusable tickers go to ``<out>/skipped``."""
    spark = prices.sparkSession
    series = _checkpoint_closes(screen_prices(prices, settings.needs, listed))
    recommendations = recommend.recommend_many(
        with_curve(filter_usable(series), settings.window), settings
    )
    lookup = Table(spark, f"{out}/lookup").replace(recommendations)
    Table(spark, f"{out}/skipped").replace(skipped(series))
    return lookup


def build_answer_table(
    listed: DataFrame,
    prices: DataFrame,
    watchlist: DataFrame,
    out: str,
    defaults: RecommendSettings = RecommendSettings(),
) -> DataFrame:
    """Overwrite ``<out>/lookup`` with the peers of every listed ticker and of every watchlist target under its settings.

    Invalid watchlist entries go to ``<out>/omitted``, and targets without a curve for their window go to
    ``<out>/skipped``. Both tables include the reason.
    """
    spark = prices.sparkSession
    responses = checkpoint(
        recommend_for_listed_and_watchlist(listed, watchlist, prices, defaults)
    )
    invalid_entries = (
        parse_watchlist_entries(watchlist, defaults)
        .filter("reason IS NOT NULL")
        .select("watch_id", "ticker", "reason")
    )
    Table(spark, f"{out}/omitted").replace(invalid_entries)
    skipped_targets = (
        responses.filter("reason IS NOT NULL")
        .selectExpr("target AS ticker", "window_len", "reason")
        .distinct()
    )
    Table(spark, f"{out}/skipped").replace(skipped_targets)
    return Table(spark, f"{out}/lookup").replace(responses.drop("reason"))


def publish_recommendations(
    listed: DataFrame,
    prices: DataFrame,
    out: str,
    settings: RecommendSettings = RecommendSettings(),
    index_name: str = RECOMMENDATION_INDEX,
    sender: Sender | None = None,
) -> tuple[str, DataFrame | None]:
    """Run :func:`build_lookup_table`, then overwrite ``<out>/files`` with one bulk document per recommendation.

    If given, ``sender`` receives each target's documents in rank order. Returns the output folder and delivery results.
    """
    entries = build_recommendation_entries(
        build_lookup_table(listed, prices, out, settings), index_name
    )
    folder = FileSet(prices.sparkSession, f"{out}/files").replace(
        entries.select("entry").write.text
    )
    return folder, sender and hand_over(batch_entries(entries, "rank"), sender, out)


def write_recommendation_files(
    curves: DataFrame,
    out: str,
    settings: RecommendSettings = RecommendSettings(),
    targets: DataFrame | None = None,
) -> str:
    """Overwrite the export at ``out`` with one ``<target>.rec`` per target that has a curve, and return its folder.

    File names come from the curves' tickers, never from the text in ``targets``.
    """
    peer_lists = recommend.build_response_table(curves, settings, targets)
    return _export_recommendations(
        peer_lists.selectExpr(
            "q AS target", "posexplode_outer(peers) AS (rank, ticker)"
        ),
        out,
    )


def read_recommendation_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line of a folder's ``.rec`` files as ``target``, 1-based ``line_no`` and ``ticker``."""
    return read_lines(spark, folder, RECOMMENDATION_SUFFIX).select(
        extract_file_stem("file_name", RECOMMENDATION_SUFFIX).alias("target"),
        (F.col("line_no") + 1).alias("line_no"),
        F.col("line_text").alias("ticker"),
    )
