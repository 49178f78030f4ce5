"""Recommend new tickers to each visitor using collaborative filtering on the request log."""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvecast.functions.arrays import sum_of_squares, times
from curvecast.functions.values import divide_or_zero, to_utc_timestamp_ntz
from curvecast.kernels.batches import to_matrix
from curvecast.kernels.distances import kth_smallest
from curvecast.operators.audience import listing_lookup
from curvecast.operators.skew import apply_to_tiles
from curvecast.operators.tastes import fit_latent_factors
from curvecast.session import checkpoint
from curvecast.settings import SHORTLIST

HEAD_TICKERS = 512

# Scores are rounded to multiples of this value for comparison and output.
_SCORE_UNIT = 1e-5
_TILE_ROWS = (2048, 1024)


def _compute_scores(
    visitor_factors: pa.Array, ticker_factors: np.ndarray
) -> np.ndarray:
    return np.rint(to_matrix(visitor_factors) @ ticker_factors.T / _SCORE_UNIT)


def score_top_candidates(
    visitors: DataFrame, tickers: DataFrame, head_tickers: int = HEAD_TICKERS
) -> DataFrame:
    """Return a superset of each visitor's exact top ``wanted`` tickers by inner product of the ``taste`` vectors.

    The ``head_tickers`` tickers with the largest norms give a lower bound on each visitor's top-k scores.
    Tickers are bucketed by norm, and since a score cannot exceed the product of the two norms, buckets that
    cannot reach the bound are pruned (Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries
    in a Matrix Product", 2015). Each bucket spans a factor of sqrt(2), so there are at most a few hundred.
    """
    norm = F.sqrt(sum_of_squares("taste"))
    bucketed_tickers = checkpoint(
        tickers.withColumn(
            "band", F.ceil(2 * F.log2(F.greatest(norm, F.lit(2.0**-40))))
        )
    )
    head_factors = to_matrix(
        bucketed_tickers.orderBy(norm.desc(), "ticker")
        .limit(head_tickers)
        .toArrow()["taste"]
    )
    buckets = F.lit(bucketed_tickers.agg(F.collect_set("band")).first()[0]).cast(
        "array<bigint>"
    )

    @F.arrow_udf("double")
    def min_score_udf(factors: pa.Array, k: pa.Array) -> pa.Array:
        return pa.array(
            -kth_smallest(-_compute_scores(factors, head_factors), k.to_numpy()) - 1
        )

    def select_top_k_in_tile(visitor_tile: pa.Table, ticker_tile: pa.Table) -> pa.Table:
        ticker_tile = ticker_tile.sort_by("ticker")
        scores = _compute_scores(visitor_tile["taste"], to_matrix(ticker_tile["taste"]))
        sort_keys = np.arange(len(ticker_tile)) / len(ticker_tile) - scores
        is_top_k = (
            sort_keys
            <= kth_smallest(sort_keys, visitor_tile["wanted"].to_numpy())[:, None]
        )
        rows, cols = np.nonzero(
            is_top_k & (scores >= visitor_tile["floor"].to_numpy()[:, None])
        )
        arrays = [
            visitor_tile["visitor_id"].take(rows),
            ticker_tile["ticker"].take(cols),
            scores[rows, cols] * _SCORE_UNIT,
        ]
        return pa.table(arrays, ["visitor_id", "ticker", "score"])

    visitors_with_bounds = checkpoint(
        visitors.withColumns(
            {"floor": min_score_udf("taste", "wanted"), "length": norm}
        )
    )
    candidate_buckets = F.filter(
        buckets,
        lambda bucket: F.pow(2, bucket / 2) * F.col("length")
        >= F.col("floor") * _SCORE_UNIT,
    )
    return apply_to_tiles(
        visitors_with_bounds.withColumn("band", F.explode(candidate_buckets)),
        bucketed_tickers,
        ["band"],
        ("visitor_id", "ticker"),
        select_top_k_in_tile,
        "visitor_id bigint, ticker string, score double",
        _TILE_ROWS,
    )


def recommend_to_visitors(
    requests: DataFrame,
    listed: DataFrame,
    before: datetime | None = None,
    top_k: int = SHORTLIST,
    seed: int = 1,
) -> DataFrame:
    """Recommend the ``top_k`` listed tickers for each visitor, from those requested only by other visitors.

    If ``before`` is set, requests at or after that time are held out for evaluation.
    """
    train_requests = requests.dropna(subset=["visitor_id", "q"])
    if before is not None:
        train_requests = train_requests.filter(
            F.col("requested_at") < to_utc_timestamp_ntz(before)
        )
    requested_tickers = listing_lookup(listed).attach_to(
        train_requests.select("visitor_id", "q").distinct(), "visitor_id"
    )
    interactions = checkpoint(requested_tickers.select("visitor_id", "ticker").dropna())
    if interactions.isEmpty():
        scored = interactions.withColumn("score", F.lit(0.0))
    else:
        visitors, tickers = fit_latent_factors(interactions, seed)
        # Normalize visitor vectors so that rounded scores have the same resolution regardless of vector magnitude.
        normalized = times(
            "taste", divide_or_zero(F.lit(1.0), F.sqrt(sum_of_squares("taste")))
        )
        scored = score_top_candidates(
            visitors.withColumns(
                {"taste": normalized, "wanted": F.col("n_interests") + top_k}
            ),
            tickers,
        )
    rank_window = Window.partitionBy("visitor_id").orderBy(F.desc("score"), "ticker")
    return (
        scored.join(interactions, ["visitor_id", "ticker"], "left_anti")
        .select(
            "visitor_id",
            F.row_number().over(rank_window).alias("rank"),
            "ticker",
            "score",
        )
        .filter(F.col("rank") <= top_k)
    )
