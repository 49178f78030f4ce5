"""Validate approximate and model-based results against exact results or held-out requests."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from curvecast.operators.landscape import (
    cluster_curves,
    distance_quantiles,
    sample_pairwise_distances,
)
from curvecast.operators.tastes import fit_latent_factors
from curvecast.operators.visitors import score_top_candidates
from curvecast.plans.catalog import ANALYSES
from curvecast.plans.sql import build_statement
from curvecast.session import checkpoint
from tests.compare import (
    assert_same_rows,
    column_values,
    grouped,
    rows_of,
    run_duckdb_query,
)
from tests.market import make_curves_df, random_curves


def assert_quantiles_within_tolerance(
    quantiles: list[dict], distances: np.ndarray
) -> None:
    assert sorted(column_values(quantiles, "pct")) == [1, 5, 10, 25, 50, 75, 90, 95, 99]
    for row in quantiles:
        assert row["n_pairs"] == len(distances)
        assert 100 * np.mean(distances < row["ssd"]) <= row["pct"] + 0.5
        assert 100 * np.mean(distances <= row["ssd"]) >= row["pct"] - 0.5


def test_distance_quantiles_match_exact_distribution(run, data_dir):
    pairs = run_duckdb_query(
        data_dir,
        f"SELECT ssd FROM ({build_statement('curve_pairs')}) WHERE target < ticker",
    )
    assert_quantiles_within_tolerance(
        run("ssd_quantiles_approx", data_dir), column_values(pairs, "ssd")
    )


@pytest.mark.parametrize("count", [2, 4, 1500])
def test_distance_quantiles_for_small_and_sampled_universes(spark, count):
    curves = random_curves(count, 5)
    matrix = np.array(list(curves.values()))
    distances = (
        ((matrix[:, None] - matrix) ** 2)
        .sum(axis=2)[np.triu_indices(count, 1)]
        .round(5)
    )
    assert_quantiles_within_tolerance(
        rows_of(distance_quantiles(make_curves_df(spark, curves))), distances
    )


def test_pair_sampling_covers_every_curve_with_small_sample_size(spark):
    curves = random_curves(200, 5)
    pairs = rows_of(sample_pairwise_distances(make_curves_df(spark, curves), pairs=10))
    assert Counter(row[side] for row in pairs for side in "ab") == dict.fromkeys(
        curves, 2
    )


def test_approximate_neighbors_have_exact_distances(run, data_dir):
    pairs = grouped(
        run_duckdb_query(data_dir, build_statement("curve_pairs")), "target", "ssd"
    )
    actual = grouped(run("recommend_all_approx", data_dir), "target", "rank")
    assert actual.keys() == pairs.keys()
    for target, rows in actual.items():
        neighbors = [(row["ssd"], row["ticker"]) for row in rows]
        assert len(set(neighbors)) == 6 and neighbors == sorted(neighbors)
        exact_ssd = {pair["ticker"]: pair["ssd"] for pair in pairs[target]}
        assert column_values(rows, "ssd") == pytest.approx(
            [exact_ssd[ticker] for _, ticker in neighbors], rel=1e-12
        )
    hits = [
        row["ssd"] <= pairs[target][5]["ssd"]
        for target, rows in actual.items()
        for row in rows
    ]
    assert np.mean(hits) >= 0.9


def test_extreme_ratios_form_singleton_clusters(spark):
    def make_flat_curve(value: float) -> np.ndarray:
        return np.full(20, value)

    outliers = {
        "A": make_flat_curve(1e120),
        "B": make_flat_curve(1e150),
        "C": make_flat_curve(-1e300),
        "D": make_flat_curve(1e300),
        "E": make_flat_curve(np.inf),
    }
    actual = grouped(
        rows_of(cluster_curves(make_curves_df(spark, random_curves(40) | outliers))),
        "ticker",
    )
    assert [
        (actual[ticker][0]["cluster_size"], actual[ticker][0]["distance"])
        for ticker in "ABCD"
    ] == [(1, 0)] * 4
    assert actual["E"][0]["cluster_size"] == 1


def test_clusters_are_compact_and_converged(run, data_dir):
    profiles = grouped(
        run_duckdb_query(data_dir, build_statement("return_profiles")), "ticker", "r"
    )
    curves = {ticker: column_values(rows, "ratio") for ticker, rows in profiles.items()}
    rows = run("curve_clusters", data_dir)
    clusters = grouped(rows, "cluster_ticker", "ticker")
    assert len(clusters) == 12 and sorted(column_values(rows, "ticker")) == sorted(
        curves
    )
    centroids = {
        name: np.mean([curves[row["ticker"]] for row in members], axis=0)
        for name, members in clusters.items()
    }
    is_nearest = []
    for row in rows:
        members = clusters[row["cluster_ticker"]]
        assert (row["cluster_ticker"], row["cluster_size"]) == (
            members[0]["ticker"],
            len(members),
        )
        distances = {
            name: ((curves[row["ticker"]] - centroid) ** 2).sum()
            for name, centroid in centroids.items()
        }
        assert row["distance"] == pytest.approx(
            distances[row["cluster_ticker"]], abs=1e-9
        )
        is_nearest.append(row["distance"] <= min(distances.values()) + 1e-9)
    matrix = np.array(list(curves.values()))
    assert np.mean(is_nearest) >= 0.95
    assert (
        column_values(rows, "distance").sum()
        <= 0.4 * ((matrix - matrix.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 5, 13])
def test_clusters_are_nonempty_and_identical_curves_share_a_cluster(spark, distinct):
    shapes = [np.full(3, 100.0**level) for level in range(distinct)]
    curves = {
        f"T{level}-{copy}": shape
        for level, shape in enumerate(shapes)
        for copy in range(14)
    }
    rows = rows_of(cluster_curves(make_curves_df(spark, curves)))
    assert len(set(column_values(rows, "cluster_ticker"))) == min(distinct, 12)
    assert (
        len({(row["ticker"].split("-")[0], row["cluster_ticker"]) for row in rows})
        == distinct
    )


def test_frequent_symbols_have_exact_request_and_approximate_visitor_counts(
    run, data_dir
):
    exact = run_duckdb_query(
        data_dir,
        """SELECT q, count(DISTINCT request_id) AS n_requests, count(DISTINCT visitor_id) AS n_visitors
           FROM rec_requests WHERE q IS NOT NULL GROUP BY q""",
    )
    total = column_values(exact, "n_requests").sum()
    frequent = {row["q"]: row for row in exact if row["n_requests"] >= 0.0015 * total}
    actual = run("top_targets_approx", data_dir)
    assert sorted(row["q"] for row in actual) == sorted(frequent)
    for row in actual:
        assert row["n_requests"] == frequent[row["q"]]["n_requests"]
        assert row["n_visitors"] == pytest.approx(
            frequent[row["q"]]["n_visitors"], rel=0.05
        )


def get_tickers_by_visitor(data_dir: str, comparison_op: str) -> dict[int, set[str]]:
    rows = run_duckdb_query(
        data_dir,
        f"""SELECT visitor_id, list(q) AS tickers
            FROM rec_requests JOIN ({build_statement("listed_tickers")}) ON q = ticker
            WHERE visitor_id IS NOT NULL AND requested_at {comparison_op} TIMESTAMP '2025-03-15'
            GROUP BY visitor_id""",
    )
    return {row["visitor_id"]: set(row["tickers"]) for row in rows}


def test_recommends_up_to_six_unseen_tickers_per_visitor(run, data_dir):
    seen = get_tickers_by_visitor(data_dir, "<")
    known_tickers = set().union(*seen.values())
    recommendations = grouped(
        run("visitor_recommendations", data_dir), "visitor_id", "rank"
    )
    assert recommendations.keys() == {
        visitor for visitor in seen if known_tickers - seen[visitor]
    }
    for visitor, rows in recommendations.items():
        unseen = known_tickers - seen[visitor]
        assert (
            len(unseen.intersection(column_values(rows, "ticker")))
            == len(rows)
            == min(6, len(unseen))
        )
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["ticker"]))


def test_visitor_recommendations_beat_popularity_baseline_on_holdout(run):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    seen = get_tickers_by_visitor(data_dir, "<")
    holdout = get_tickers_by_visitor(data_dir, ">=")
    visitor_counts = Counter(ticker for tickers in seen.values() for ticker in tickers)
    popular = sorted(
        visitor_counts, key=lambda ticker: (-visitor_counts[ticker], ticker)
    )
    recommendations = grouped(run("visitor_recommendations", data_dir), "visitor_id")
    returning = seen.keys() & holdout.keys()
    hits = sum(
        not holdout[v].isdisjoint(column_values(recommendations[v], "ticker"))
        for v in returning
    )
    baseline = sum(
        not holdout[v].isdisjoint([t for t in popular if t not in seen[v]][:6])
        for v in returning
    )
    assert hits >= 1.4 * baseline


def test_salting_hot_keys_preserves_latent_factors(spark):
    cohorts = spark.range(900).selectExpr(
        "id % 300 AS visitor_id", "concat(id % 2, ':', pmod(hash(id), 20)) AS ticker"
    )
    hot_key_rows = spark.range(300).selectExpr("id", "'HOT'")
    interactions = checkpoint(cohorts.union(hot_key_rows).distinct())
    visitors, tickers = map(rows_of, fit_latent_factors(interactions, rows_per_lane=20))
    for salted, unsalted in zip(
        (visitors, tickers), map(rows_of, fit_latent_factors(interactions))
    ):
        assert_same_rows(salted, unsalted, tolerance=0)
    assert (
        len(visitors),
        len(tickers),
        column_values(tickers, "n_interests").max(),
    ) == (300, 41, 300)
    scores = column_values(visitors, "taste") @ column_values(tickers, "taste").T
    cohort = np.array([row["ticker"][0] for row in tickers])
    in_cohort = (column_values(visitors, "visitor_id") % 2).astype(str)[
        :, None
    ] == cohort
    assert (
        scores[:, cohort == "H"].mean()
        > scores[in_cohort].mean()
        > 2 * scores[~in_cohort & (cohort != "H")].mean()
    )


def test_pruned_scoring_retains_all_top_k_tickers(spark):
    rng = np.random.default_rng(3)
    visitor_factors = rng.normal(size=(200, 4))
    ticker_factors = rng.normal(size=(1500, 4)) * rng.lognormal(0, 1, (1500, 1))
    visitor_factors[0], top_k = 0, rng.integers(1, 40, 200)
    names = np.array([f"T{i:04d}" for i in range(len(ticker_factors))])
    visitors = spark.createDataFrame(
        pa.table(
            {"visitor_id": range(200), "taste": list(visitor_factors), "wanted": top_k}
        )
    )
    tickers = spark.createDataFrame(
        pa.table({"ticker": names, "taste": list(ticker_factors)})
    )
    candidates = grouped(
        rows_of(score_top_candidates(visitors, tickers, head_tickers=30)), "visitor_id"
    )
    assert sum(map(len, candidates.values())) < 0.2 * len(visitor_factors) * len(
        ticker_factors
    )
    for visitor, scores in enumerate((visitor_factors @ ticker_factors.T).round(5)):
        top_tickers = names[np.argsort(-scores, kind="stable")[: top_k[visitor]]]
        assert set(top_tickers) <= set(column_values(candidates[visitor], "ticker"))


@pytest.mark.parametrize(
    "name",
    [
        "curve_clusters",
        "pooled_forecast_models",
        "recommend_all_approx",
        "ssd_quantiles_approx",
        "visitor_recommendations",
    ],
)
def test_results_are_independent_of_partitioning(
    spark, run, sample_dir, configured, name
):
    expected = run(name, sample_dir)
    configured(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(
        rows_of(ANALYSES[name](spark, sample_dir)), expected, tolerance=1e-12
    )
