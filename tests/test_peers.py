"""Tests that the peer search matches a brute-force comparison regardless of partitioning."""

import itertools
import re
from dataclasses import replace
from datetime import timedelta
from unittest.mock import Mock

import numpy as np
import pytest

from curvecast import RecommendSettings
from curvecast.operators.curves import compare_with_target, build_feed_curves
from curvecast.operators.peers import (
    APPROXIMATE_SEARCH,
    SearchSettings,
    count_comparisons,
    count_comparisons_among,
    find_nearest_peers_by_space,
    find_nearest_peers,
    find_pairs_within_distance,
    find_peers_among,
    build_search_pool,
)
from curvecast.operators.recommend import (
    build_response_table,
    recommend_from_report,
    recommend_many,
)
from curvecast.operators.replay import (
    find_best_historical_matches,
    point_in_time_curves,
    daily_recommendations,
)
from curvecast.operators.skew import apply_to_tiles
from curvecast.operators.watchlist import build_curves_per_window, validate_queries
from curvecast.sources.tables import table
from tests import naive
from tests.compare import assert_same_rows, column_values, grouped, rows_of
from tests.market import (
    LAST_DAY,
    TARGET,
    bars,
    make_curves_df,
    make_table_df,
    random_curves,
    random_walk,
)

SMALL_CELLS = SearchSettings(min_cell=16, max_cell=16)
OVERSIZED_CELLS = SearchSettings(min_cell=16, max_cell=16, max_sample=60, tile_rows=40)


def make_skewed_curves(noise: float) -> dict[str, np.ndarray]:
    """Generate curves where a third of the tickers are identical apart from Gaussian noise."""
    curves = random_curves(300)
    rng = np.random.default_rng(0)
    return curves | {ticker: rng.normal(0, noise, 20) for ticker in list(curves)[::3]}


def share_classes(count: int, cheapest: float = 5.0) -> dict[str, np.ndarray]:
    """Ordinary curves, and a crowd of proportional prices rounded to four decimals whose tickers sort last."""
    levels = np.geomspace(cheapest, 500, count)[
        np.random.default_rng(count).permutation(count)
    ]
    prices = np.outer(levels, np.array(random_walk("shared", 21)) / 30).round(4)
    return random_curves(100) | {
        f"Z{i:05d}": row[:20] / row[20] - 1 for i, row in enumerate(prices)
    }


def collect_shortlists(peers_df) -> dict[str, list[tuple[float, str]]]:
    by_target = grouped(rows_of(peers_df), "target", "place")
    return {
        target: [(row["ssd"], row["ticker"]) for row in rows]
        for target, rows in by_target.items()
    }


@pytest.mark.parametrize(
    ("curves", "settings"),
    [
        pytest.param(random_curves(300), SMALL_CELLS, id="many cells"),
        pytest.param(random_curves(300), OVERSIZED_CELLS, id="cells in tiles"),
        pytest.param(make_skewed_curves(0), SMALL_CELLS, id="a crowd of copies"),
        pytest.param(
            make_skewed_curves(1e-16), SMALL_CELLS, id="a crowd of proportional prices"
        ),
        pytest.param(
            make_skewed_curves(4e-4), SMALL_CELLS, id="a crowd that ties when rounded"
        ),
        pytest.param(
            share_classes(200), SMALL_CELLS, id="a crowd of rounded proportional prices"
        ),
        pytest.param(
            share_classes(200, 0.005), SMALL_CELLS, id="a crowd with a ragged edge"
        ),
    ],
)
def test_search_is_exact(spark, curves, settings):
    peers_df = find_nearest_peers(
        build_search_pool(make_curves_df(spark, curves)), settings
    ).checkpoint()
    assert collect_shortlists(peers_df) == {
        target: naive.nearest_neighbors(curves, target, 6) for target in curves
    }
    means = dict(zip(curves, np.arange(len(curves)) / 2))
    assert all(
        row["price_gap"] == abs(means[row["target"]] - means[row["ticker"]])
        for row in rows_of(peers_df)
    )


@pytest.mark.parametrize(
    "curves", [random_curves(1500), share_classes(400, 0.005)], ids=["no crowd", "ties"]
)
def test_target_replication_is_bounded_regardless_of_cells_probed(
    spark, monkeypatch, curves
):
    tiles_spy = Mock(wraps=apply_to_tiles)
    monkeypatch.setattr("curvecast.operators.peers.apply_to_tiles", tiles_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    shortlists = collect_shortlists(
        find_nearest_peers(
            build_search_pool(make_curves_df(spark, curves)), SMALL_CELLS
        )
    )
    assert tiles_spy.call_args.args[0].count() <= 8 * len(curves) and len(
        shortlists
    ) == len(curves)
    assert all(
        shortlists[target] == naive.nearest_neighbors(curves, target, 6)
        for target in list(curves)[::7]
    )


def test_skips_deduplication_shuffle_when_few_curves_are_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        "curvecast.operators.peers._search_once_per_curve",
        Mock(side_effect=AssertionError),
    )
    curves = random_curves(900) | flat_curves(70)
    shortlists = collect_shortlists(
        find_nearest_peers(
            build_search_pool(make_curves_df(spark, curves)), SMALL_CELLS
        )
    )
    assert len(shortlists) == len(curves)
    assert all(
        shortlists[target] == naive.nearest_neighbors(curves, target, 6)
        for target in list(curves)[::5]
    )


@pytest.mark.parametrize("halted", [0, 60])
def test_packed_daily_curves_are_compact_and_preserve_peers(spark, halted):
    closes = {f"T{i}": random_walk(i, 91) for i in range(100)} | {
        f"H{i}": [5.0 + i] * 91 for i in range(halted)
    }
    closes["THIRDS"] = [close / 3 for close in closes["T0"]]
    days = [LAST_DAY + timedelta(1), LAST_DAY + timedelta(2)]
    queries_df = spark.createDataFrame(
        [(days[0], t) for t in closes] + [(days[1], "?")], "space date, ticker string"
    )
    daily_df = point_in_time_curves(
        make_table_df(spark, "price_bars", bars(closes)), queries_df
    )
    pool_df = build_search_pool(daily_df, targets=daily_df["is_asked"])
    ratios = pool_df.toArrow()["ratios"]
    assert len(ratios) == 2 * len(closes) and ratios.nbytes < 2 * 90 * len(ratios)
    curves = {
        ticker: np.array(prices[:90]) / prices[90] - 1
        for ticker, prices in closes.items()
    }
    expected = {target: naive.nearest_neighbors(curves, target, 6) for target in curves}
    assert collect_shortlists(find_nearest_peers(pool_df, SMALL_CELLS)) == expected


def test_comparisons_scale_linearly_with_near_duplicates(spark):
    settings = SearchSettings(min_cell=64, max_cell=64)
    baseline, doubled = (
        count_comparisons(
            build_search_pool(make_curves_df(spark, share_classes(n))), settings
        )
        for n in (5000, 10_000)
    )
    assert doubled < 2.3 * baseline < 2.3 * 0.05 * 5000**2


def flat_curves(count: int) -> dict[str, np.ndarray]:
    return {f"Z{i:05d}": np.zeros(20) for i in range(count)}


@pytest.mark.parametrize("crowd", [flat_curves, share_classes])
def test_comparisons_scale_linearly_with_duplicate_targets_and_candidates(spark, crowd):
    def count_comparisons_for_size(count: int) -> int:
        curves_df = make_curves_df(spark, crowd(2 * count)).selectExpr(
            "*", "0D AS max_ssd"
        )
        sides = curves_df.filter("mean_close % 1 = 0"), curves_df.filter(
            "mean_close % 1 > 0"
        )
        return count_comparisons_among(
            *sides, 6, SearchSettings(min_cell=64, max_cell=64)
        )

    baseline = count_comparisons_for_size(4000)
    doubled = count_comparisons_for_size(8000)
    assert doubled < 2.3 * baseline < 2.3 * 0.05 * 4000**2


def test_search_by_space_is_exact_for_small_and_large_groups(spark):
    curves = make_skewed_curves(0)
    space_by_ticker = {
        ticker: 0 if index < 120 else int((index - 119) ** 0.5)
        for index, ticker in enumerate(curves)
    }
    curves_df = make_curves_df(spark, curves).selectExpr(
        "*", "int(sqrt(greatest(2 * mean_close - 119, 0))) AS space"
    )
    by_target = grouped(
        rows_of(find_nearest_peers_by_space(curves_df, 2, SMALL_CELLS)), "target"
    )
    for target, space in space_by_ticker.items():
        candidates = {
            ticker: curve
            for ticker, curve in curves.items()
            if space_by_ticker[ticker] == space
        }
        assert sorted(
            (row["ssd"], row["ticker"]) for row in by_target.get(target, [])
        ) == naive.nearest_neighbors(candidates, target, 2)


@pytest.mark.parametrize(
    "curves",
    [random_curves(300), make_skewed_curves(0), share_classes(200)],
    ids=["no crowd", "copies", "ties"],
)
def test_search_among_given_candidates_is_exact_within_max_distance(spark, curves):
    targets = dict(list(curves.items())[-40:])
    candidates = dict(list(curves.items())[:-40])
    targets_df = make_curves_df(spark, targets).selectExpr(
        "*", "if(mean_close < 10, 0.02D, NULL) AS max_ssd"
    )
    by_target = grouped(
        rows_of(
            find_peers_among(
                targets_df, make_curves_df(spark, candidates), 6, SMALL_CELLS
            )
        ),
        "target",
    )
    for index, (target, curve) in enumerate(targets.items()):
        max_ssd = 0.02 if index < 20 else np.inf
        in_range = sorted(
            (row["ssd"], row["ticker"])
            for row in by_target.get(target, [])
            if row["ssd"] <= max_ssd
        )
        nearest = naive.nearest_neighbors(candidates | {target: curve}, target, 6)
        assert in_range[:6] == [peer for peer in nearest if peer[0] <= max_ssd]


def test_very_long_shortlist_is_ranked_separately_across_partitions(
    spark, capsys, configured
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    curves = random_curves(1500, 5)
    targets_df = spark.createDataFrame(
        list(zip(curves, [6, 10**6])), "ticker string, shortlist int"
    )
    peers_df = find_nearest_peers(
        build_search_pool(make_curves_df(spark, curves), targets=targets_df)
    )
    peers_df.explain()
    assert re.search(r"WindowGroupLimit .* 6, Partial", capsys.readouterr().out)
    partition_ids = column_values(
        rows_of(peers_df.selectExpr("spark_partition_id() AS task")), "task"
    )
    assert len(partition_ids) == 6 + 1499 and np.bincount(partition_ids).max() < 500


def test_windows_without_enough_history_are_rejected_and_long_windows_are_read_separately(
    spark, capsys
):
    feed_df = make_table_df(
        spark,
        "price_bars",
        bars({"A": random_walk(1, 100), "LONG": random_walk(2, 1200)}),
    )
    queries = [("A", 90, 6), ("A", 5000, 6), ("B", 9, 6)]
    queries_df = spark.createDataFrame(
        queries, "ticker string, space int, shortlist int"
    )
    reasons = {
        row["space"]: row["reason"]
        for row in rows_of(validate_queries(queries_df, feed_df))
    }
    assert reasons == {90: None, 5000: "short_history", 9: "no_data"}
    build_curves_per_window(feed_df, [90, 1100]).explain()
    assert re.search(r"WindowGroupLimit .* 91, Partial", capsys.readouterr().out)


@pytest.mark.parametrize("longest_trimmed", [999, 10])
def test_respects_per_target_shortlist_length(spark, monkeypatch, longest_trimmed):
    monkeypatch.setattr("curvecast.operators.peers.LONGEST_TRIMMED", longest_trimmed)
    curves = make_skewed_curves(0)
    lengths = dict(zip(curves, [1, 40, 3, 150, 6, 1000, 2]))
    targets_df = spark.createDataFrame(
        list(lengths.items()), "ticker string, shortlist int"
    )
    peers_df = find_nearest_peers(
        build_search_pool(make_curves_df(spark, curves), targets=targets_df),
        SMALL_CELLS,
    )
    assert collect_shortlists(peers_df) == {
        target: naive.nearest_neighbors(curves, target, length)
        for target, length in lengths.items()
    }


def test_overflowing_curves_do_not_affect_other_targets(spark):
    curves = random_curves(100)
    outliers = {"HUGE": np.full(20, 1e200), "ENDLESS": np.full(20, np.inf)}
    shortlists = collect_shortlists(
        find_nearest_peers(
            build_search_pool(make_curves_df(spark, curves | outliers)), SMALL_CELLS
        )
    )
    assert [len(shortlists.pop(ticker)) for ticker in outliers] == [6, 6]
    assert shortlists == {
        target: naive.nearest_neighbors(curves, target, 6) for target in curves
    }


def test_each_pair_within_distance_is_returned_once(spark):
    curves = make_skewed_curves(0)
    actual = rows_of(
        find_pairs_within_distance(
            make_curves_df(spark, curves), 0.02, replace(SMALL_CELLS, tile_rows=50)
        )
    )
    distances = {
        (a, b): naive.ssd(curves[a], curves[b])
        for a, b in itertools.combinations(sorted(curves), 2)
    }
    expected = [(*pair, ssd) for pair, ssd in distances.items() if ssd <= 0.02]
    assert (
        sorted((row["ticker_a"], row["ticker_b"], row["ssd"]) for row in actual)
        == expected
    )


def test_approximate_search_has_high_recall(spark):
    curves = random_curves(4000, 90)
    shortlists = collect_shortlists(
        find_nearest_peers(
            build_search_pool(make_curves_df(spark, curves)), APPROXIMATE_SEARCH
        )
    )
    assert {len({ticker for _, ticker in peers}) for peers in shortlists.values()} == {
        6
    } and len(shortlists) == len(curves)
    matrix = np.array(list(curves.values()))
    norms = (matrix**2).sum(axis=1)
    kth_distances = np.partition(
        norms[:, None] + norms - 2 * matrix @ matrix.T, 6, axis=1
    )[:, 6]
    assert (
        np.mean(
            [
                ssd <= limit + 1e-5
                for target, limit in zip(curves, kth_distances)
                for ssd, _ in shortlists[target]
            ]
        )
        > 0.95
    )


def test_distance_metrics_match_hand_computed_values(spark):
    oldest_first = {
        "T": [10, 11, 12, 13],
        "SCALED": [100, 110, 120, 130],
        "NEAR": [10, 11, 12, 14],
        "FLAT": [12, 12, 12, 12],
        "INV": [10, 9, 8, 7],
    }
    feed_df = make_table_df(
        spark,
        "price_bars",
        bars({ticker: closes[::-1] for ticker, closes in oldest_first.items()}),
    )
    report_df = compare_with_target(
        build_feed_curves(feed_df, RecommendSettings(window=3)), "T"
    ).checkpoint()
    metrics = {row["ticker"]: list(row.values())[2:] for row in rows_of(report_df)}
    assert metrics == {
        "SCALED": [0, 0, 0, 0, 108],
        "NEAR": [0.01, 0.02778, 0.00333, 0.00926, pytest.approx(1 / 3)],
        "FLAT": [0.14, 1.25, 0.01, 0.25, 0],
        "INV": [0.56, 2, 0.04, 1, 4],
    }
    for shortlist, expected in {
        2: ["NEAR", "SCALED"],
        6: ["FLAT", "NEAR", "INV", "SCALED"],
    }.items():
        ranked = grouped(
            rows_of(recommend_from_report(report_df, RecommendSettings(3, shortlist))),
            "target",
            "rank",
        )
        assert column_values(ranked["T"], "ticker").tolist() == expected


def test_single_and_batch_recommendations_match_and_are_capped_at_ten(spark):
    curves_df = make_curves_df(spark, random_curves(40))
    settings = RecommendSettings(window=20, shortlist=12)
    single_target_rows = rows_of(
        recommend_from_report(compare_with_target(curves_df, "T0"), settings)
    )
    assert len(single_target_rows) == 10
    assert_same_rows(
        rows_of(recommend_many(curves_df, settings).filter("target = 'T0'")),
        single_target_rows,
    )


def test_single_ticker_returns_ok_with_no_peers(spark):
    assert rows_of(build_response_table(make_curves_df(spark, random_curves(1)))) == [
        {"q": "T0", "status": "ok", "peers": []}
    ]


def test_history_results_are_independent_of_segment_size(spark, run, quirky_dir):
    feed_df = table(spark, quirky_dir, "price_bars")
    history_df = daily_recommendations(feed_df, TARGET, segment_bars=37)
    assert_same_rows(rows_of(history_df), run("recommend_history", quirky_dir))
    assert_same_rows(
        rows_of(find_best_historical_matches(feed_df, TARGET, segment_bars=37)),
        run("past_pattern_search", quirky_dir),
    )
