"""Tests for the tree models and model selection, using examples derived in SQL as the reference."""

import itertools
import statistics
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curvecast.operators.pooled import fit_pooled
from curvecast.operators.trees import grow_tree_models, fit_tree_models
from curvecast.plans.sql import build_statement
from curvecast.settings import MODEL_NAMES, TreeSettings
from tests import naive
from tests.compare import column_values, grouped, rows_of, run_duckdb_query

TOLERANCE = {"rel": 1e-9, "abs": 1e-9}


class Examples:
    """Training and holdout examples for one ticker, ordered newest first."""

    def __init__(self, x, y, holdout_size: int = 90):
        self.x = np.array(x[holdout_size:])
        self.y = np.array(y[holdout_size:])
        self.score_x = np.array(x[:holdout_size])
        self.score_y = np.array(y[:holdout_size])
        self.weight = naive.fit_least_squares(self.x, self.y)
        self.line_rmse = naive.rmse(self.weight * self.x, self.y)
        self.varies = self.y.min() < self.y.max()


@pytest.fixture
def examples(data_dir) -> dict[str, Examples]:
    by_ticker = grouped(
        run_duckdb_query(data_dir, build_statement("weighted_examples")), "ticker", "r"
    )
    return {
        ticker: Examples(column_values(rows, "x"), column_values(rows, "y"))
        for ticker, rows in by_ticker.items()
    }


def load_valid_files(data_dir: str, first: int = 1) -> dict[str, list[dict]]:
    """Return lines ``first`` to 181 for each listed ticker whose file has valid prices on all of those lines."""
    lines = run_duckdb_query(
        data_dir,
        f"""SELECT *, (open_price + close_price) / 2 AS mid
            FROM ({build_statement("parsed_lines")}) JOIN ({build_statement("listed_tickers")}) USING (ticker)
            WHERE line_no BETWEEN {first} AND 181 AND priced""",
    )
    return {
        ticker: rows
        for ticker, rows in grouped(lines, "ticker", "line_no").items()
        if len(rows) == 182 - first
    }


def build_file_examples(lines: list[dict]) -> Examples:
    return Examples(
        column_values(lines, "close_price")[1:], column_values(lines, "mid")[:-1]
    )


def validated_leaf_indices(tree: dict, x: np.ndarray, max_splits: int) -> np.ndarray:
    """Assert that the tree is well-formed with no empty leaves, and return the leaf index for each value in ``x``."""
    assert len(tree["leaf_values"]) == len(tree["cuts"]) + 1 <= max_splits + 1
    assert all(a < b for a, b in itertools.pairwise(tree["cuts"]))
    leaves = np.searchsorted(tree["cuts"], x)
    assert set(leaves) == set(range(len(tree["leaf_values"])))
    return leaves


def apply(tree: dict, x: np.ndarray) -> np.ndarray:
    return np.array(tree["leaf_values"])[np.searchsorted(tree["cuts"], x)]


def best_model_name(row: dict) -> str:
    return min(MODEL_NAMES, key=lambda name: row[f"rmse_{name}"])


def test_tree_leaf_values_equal_label_means(run, data_dir, examples):
    trees = {row["ticker"]: row for row in run("fit_tree", data_dir)}
    assert trees.keys() == examples.keys()
    for ticker, tree in trees.items():
        e = examples[ticker]
        leaves = validated_leaf_indices(tree, e.x, 29)
        assert tree["leaf_values"] == pytest.approx(
            np.bincount(leaves, e.y) / np.bincount(leaves), **TOLERANCE
        )
        assert tree["train_rmse"] == pytest.approx(
            naive.rmse(apply(tree, e.x), e.y), **TOLERANCE
        )
        assert tree["label_sd"] == pytest.approx(e.y.std(), **TOLERANCE)
    assert (
        statistics.median(
            trees[t]["train_rmse"] / e.line_rmse
            for t, e in examples.items()
            if e.varies
        )
        < 1.1
    )


def test_forest_trees_differ_and_predict_within_label_range(run, data_dir, examples):
    forests = grouped(run("fit_forest", data_dir), "ticker", "tree_no")
    assert forests.keys() == examples.keys()
    for ticker, trees in forests.items():
        e = examples[ticker]
        assert column_values(trees, "tree_no").tolist() == [1, 2, 3]
        for tree in trees:
            leaves = validated_leaf_indices(tree, e.x, 29)
            for leaf, value in enumerate(tree["leaf_values"]):
                assert e.y[leaves == leaf].min() <= value <= e.y[leaves == leaf].max()
        expected = naive.rmse(
            np.mean([apply(tree, e.x) for tree in trees], axis=0), e.y
        )
        assert column_values(trees, "forest_rmse") == pytest.approx(
            expected, **TOLERANCE
        )
        assert len({tuple(tree["leaf_values"]) for tree in trees}) == (
            3 if e.varies else 1
        )
    assert (
        statistics.median(
            forests[t][0]["forest_rmse"] / e.line_rmse
            for t, e in examples.items()
            if e.varies
        )
        < 1.3
    )


def test_each_boosted_tree_fits_twice_the_residual(run, data_dir, examples):
    boosted = grouped(run("fit_boosted", data_dir), "ticker", "round_no")
    assert boosted.keys() == examples.keys()
    for ticker, trees in boosted.items():
        e = examples[ticker]
        assert column_values(trees, "weight").tolist() == [1.0] + [0.1] * 9
        predictions, targets = 0.0, e.y
        for tree in trees:
            leaves = validated_leaf_indices(tree, e.x, 7)
            assert tree["leaf_values"] == pytest.approx(
                np.bincount(leaves, targets) / np.bincount(leaves), **TOLERANCE
            )
            predictions = predictions + tree["weight"] * apply(tree, e.x)
            targets = 2 * (e.y - predictions)
            assert tree["train_rmse"] == pytest.approx(
                naive.rmse(predictions, e.y), **TOLERANCE
            )
        assert (np.diff(column_values(trees, "train_rmse")) <= 1e-12).all()
    rmse_ratios = [
        boosted[t][-1]["train_rmse"] / boosted[t][0]["train_rmse"]
        for t, e in examples.items()
        if e.varies
    ]
    assert statistics.median(rmse_ratios) < 0.97


def test_reloaded_model_predictions_match_standalone_fits(run, data_dir, examples):
    scored = grouped(run("score_saved_models", data_dir), "ticker", "r")
    fits = {
        name: grouped(run(f"fit_{name}", data_dir), "ticker")
        for name in ("tree", "forest", "boosted")
    }
    assert scored.keys() == examples.keys()
    for ticker, rows in scored.items():
        e = examples[ticker]
        x = np.concatenate([e.score_x, e.x])
        expected = {
            "r": np.arange(1, 181),
            "feature": x,
            "label": np.concatenate([e.score_y, e.y]),
            "pred_lrm": e.weight * x,
            "pred_tree": apply(fits["tree"][ticker][0], x),
            "pred_forest": np.mean(
                [apply(tree, x) for tree in fits["forest"][ticker]], axis=0
            ),
            "pred_gradient": sum(
                tree["weight"] * apply(tree, x) for tree in fits["boosted"][ticker]
            ),
        }
        for name, values in expected.items():
            np.testing.assert_allclose(column_values(rows, name), values, rtol=1e-12)
        assert (
            e.y.min()
            <= column_values(rows, "pred_forest").min()
            <= column_values(rows, "pred_forest").max()
            <= e.y.max()
        )


def test_holdout_selection_evaluates_saved_models(run, data_dir):
    scored = grouped(run("score_saved_models", data_dir), "ticker", "r")
    report = run("holdout_model_selection", data_dir)
    assert sorted(column_values(report, "ticker")) == sorted(scored)
    for row in report:
        test, train = scored[row["ticker"]][:90], scored[row["ticker"]][90:]
        for name, pred_col in {
            "naive": "feature",
            **{name: f"pred_{name}" for name in MODEL_NAMES},
        }.items():
            assert row[f"rmse_{name}"] == pytest.approx(
                naive.rmse(column_values(test, pred_col), column_values(test, "label"))
            )
        assert row["best_model"] == best_model_name(row)
        errors = {
            f"rmse_{m}": naive.rmse(
                column_values(train, f"pred_{m}"), column_values(train, "label")
            )
            for m in MODEL_NAMES
        }
        assert row["train_winner"] == best_model_name(errors)
    assert (
        Counter(column_values(report, "best_model"))["lrm"]
        > Counter(column_values(report, "train_winner"))["lrm"]
    )


def test_documents_contain_predictions_of_best_training_model(run, data_dir):
    scored = grouped(run("score_saved_models", data_dir), "ticker", "r")
    documents = grouped(run("forecast_documents", data_dir), "_type", "_id")
    assert len(documents) == len(scored)
    for row in run("holdout_model_selection", data_dir):
        actions, oldest_first = (
            documents[f"{row['ticker']}.csv"],
            scored[row["ticker"]][89::-1],
        )
        sources = [action["_source"] for action in actions]
        assert column_values(actions, "_id").tolist() == list(range(1, 91))
        assert column_values(sources, "date").tolist() == sorted(
            column_values(sources, "date")
        )
        assert set(column_values(sources, "regressionmodel")) == {row["train_winner"]}
        assert (
            column_values(sources, "trueprice") == column_values(oldest_first, "label")
        ).all()
        assert (
            column_values(sources, "predictprice")
            == column_values(oldest_first, f"pred_{row['train_winner']}")
        ).all()


def test_deeper_trees_refine_shallower_ones(run, data_dir, examples):
    trials = grouped(run("tune_tree_depth", data_dir), "ticker", "max_depth")
    assert trials.keys() == examples.keys()
    for tree in run("fit_tree", data_dir):
        rows = trials[tree["ticker"]]
        e = examples[tree["ticker"]]
        assert (
            column_values(rows, "n_leaves") <= np.minimum(2 ** np.arange(8), 30)
        ).all()
        assert (np.diff(column_values(rows, "n_leaves")) >= 0).all() and (
            np.diff(column_values(rows, "train_rmse")) <= 1e-12
        ).all()
        assert rows[0]["train_rmse"] == pytest.approx(e.y.std(), **TOLERANCE)
        assert rows[5]["test_rmse"] == pytest.approx(
            naive.rmse(apply(tree, e.score_x), e.score_y), **TOLERANCE
        )
        assert np.flatnonzero(column_values(rows, "is_best")).tolist() == [
            column_values(rows, "test_rmse").argmin()
        ]


def test_next_session_forecast_uses_latest_close(run, data_dir):
    latest_bars = run_duckdb_query(
        data_dir,
        f"SELECT * FROM ({build_statement('numbered_bars')}) WHERE r <= 91 AND priced",
    )
    full_windows = {
        ticker: rows
        for ticker, rows in grouped(latest_bars, "ticker", "r").items()
        if len(rows) == 91
    }
    forecasts = run("next_session_forecast", data_dir)
    assert sorted(column_values(forecasts, "ticker")) == sorted(full_windows)
    for row in forecasts:
        bars = full_windows[row["ticker"]][:90]
        e = Examples(column_values(bars, "x"), column_values(bars, "y"), 0)
        close = bars[0]["close_price"]
        assert row["last_date"] == bars[0]["trade_date"]
        assert (
            row["train_rmse"]
            <= row["rmse_lrm"]
            == pytest.approx(e.line_rmse, **TOLERANCE)
        )
        assert row["next_lrm"] == pytest.approx(e.weight * close)
        model = naive.fit(row["regressionmodel"], e.x, e.y, row["ticker"])
        assert row["next_price"] == pytest.approx(
            model(np.array([close]))[0], **TOLERANCE
        )


def test_comparison_reports_training_error_per_model(run, data_dir):
    files = load_valid_files(data_dir)
    report = run("compare_models_job", data_dir)
    assert sorted(column_values(report, "ticker")) == sorted(files)
    for row in report:
        e = build_file_examples(files[row["ticker"]])
        assert row["label_sd"] == pytest.approx(e.y.std(), **TOLERANCE)
        assert row["best_model"] == best_model_name(row)
        for name in MODEL_NAMES:
            model = naive.fit(name, e.x, e.y, row["ticker"])
            assert row[f"rmse_{name}"] == pytest.approx(
                naive.rmse(model(e.x), e.y), **TOLERANCE
            )
    non_constant = [row for row in report if row["label_sd"] > 1e-9]
    for name in MODEL_NAMES:
        assert (
            0.6
            < np.median(
                column_values(non_constant, f"rmse_{name}")
                / column_values(non_constant, "rmse_lrm")
            )
            < 1.3
        )
    assert np.mean(column_values(report, "best_model") == "lrm") < 0.8


def test_published_forecast_uses_best_model(run, data_dir):
    files = load_valid_files(data_dir)
    published = grouped(run("forecast_publish_job", data_dir), "ticker", "doc_no")
    assert published.keys() == files.keys()
    for scores in run("compare_models_job", data_dir):
        rows, lines, best_model = (
            published[scores["ticker"]][::-1],
            files[scores["ticker"]],
            scores["best_model"],
        )
        e = build_file_examples(lines)
        assert column_values(rows, "doc_no").tolist() == list(range(90, 0, -1))
        assert (
            column_values(rows, "date") == column_values(lines, "date_text")[:90]
        ).all()
        assert (column_values(rows, "trueprice") == e.score_y).all()
        assert {(row["regressionmodel"], row["train_rmse"]) for row in rows} == {
            (best_model, scores[f"rmse_{best_model}"])
        }
        model = naive.fit(best_model, e.x, e.y, scores["ticker"])
        assert column_values(rows, "predictprice") == pytest.approx(
            model(e.score_x), **TOLERANCE
        )


def test_legacy_forecast_preserves_row_offsets_and_gradient_descent(run, data_dir):
    published = grouped(run("forecast_as_written_job", data_dir), "ticker", "doc_no")
    for ticker, lines in load_valid_files(data_dir, first=2).items():
        close = column_values(lines, "close_price")
        mid = column_values(lines, "mid")
        weight = naive.fit_gradient_descent(close[90:179], mid[90:179])
        if weight is None:
            continue
        rows = published.pop(ticker)[::-1]
        assert column_values(rows, "doc_no").tolist() == list(range(89, 0, -1))
        assert (
            column_values(rows, "date") == column_values(lines, "date_text")[:89]
        ).all()
        assert (column_values(rows, "trueprice") == mid[90:179]).all()
        assert column_values(rows, "predictprice") == pytest.approx(
            weight * close[:89], **TOLERANCE
        )
        x, y = close[90:179], mid[90:179]
        errors = {
            name: naive.rmse(naive.fit(name, x, y, ticker)(x), y)
            for name in MODEL_NAMES[1:]
        }
        errors["lrm"] = naive.rmse(weight * x, y)
        best_model = next(
            name for name in MODEL_NAMES if errors[name] <= min(errors.values()) + 1e-12
        )
        assert set(column_values(rows, "regressionmodel")) == {best_model}
    assert not published


def test_handover_matches_published_forecasts_and_covers_all_listed_tickers(
    run, data_dir
):
    published = grouped(run("forecast_publish_job", data_dir), "ticker", "doc_no")
    received = run("forecast_handover_job", data_dir)
    listed = run_duckdb_query(data_dir, build_statement("listed_tickers"))
    assert sorted(column_values(received, "ticker")) == sorted(
        column_values(listed, "ticker")
    )
    for row in received:
        expected = ["no_service", None, None, None, None]
        if documents := published.get(row["ticker"]):
            columns = [
                column_values(documents, name).tolist()
                for name in ("date", "trueprice", "predictprice")
            ]
            expected = ["delivered", documents[0]["regressionmodel"], *columns]
        assert list(row.values())[1:] == expected


def test_open_close_models_match_reference_implementation(run, data_dir, examples):
    forecasts = grouped(run("forecast_open_close_job", data_dir), "ticker", "r")
    assert forecasts.keys() == examples.keys()
    for index, (ticker, rows) in enumerate(sorted(forecasts.items())):
        x, e = (
            np.array(
                [column_values(rows, "prev_open"), column_values(rows, "prev_close")]
            ),
            examples[ticker],
        )
        assert column_values(rows, "r").tolist() == list(range(1, 181))
        assert (x[1, 90:] == e.x).all() and column_values(rows, "label").tolist() == [
            *e.score_y,
            *e.y,
        ]
        errors = {
            name: naive.rmse(column_values(rows, f"pred_{name}")[90:], e.y)
            for name in MODEL_NAMES
        }
        assert errors[rows[0]["best_model"]] == pytest.approx(
            min(errors.values()), **TOLERANCE
        )
        train = x[:, 90:]
        assert errors["lrm"] == pytest.approx(
            naive.rmse(np.linalg.lstsq(train.T, e.y)[0] @ train, e.y), abs=1e-7
        )
        if index % 4:
            continue
        splits, boosted_splits = (
            [naive.candidate_splits(prices, bins) for prices in train]
            for bins in (30, 32)
        )
        forest = [
            naive.fit_multivariate_tree(train[:, indices], e.y[indices], splits, 5)(x)
            for indices in naive.bootstrap_indices(ticker, 90)
        ]
        boosted = naive.fit_multivariate_tree(train, e.y, boosted_splits, 3)(x)
        for _ in range(9):
            boosted = boosted + 0.1 * naive.fit_multivariate_tree(
                train, 2 * (e.y - boosted[90:]), boosted_splits, 3
            )(x)
        for name, values in zip(
            MODEL_NAMES[1:],
            [
                naive.fit_multivariate_tree(train, e.y, splits, 5)(x),
                sum(forest) / 3,
                boosted,
            ],
        ):
            assert column_values(rows, f"pred_{name}") == pytest.approx(
                values, **TOLERANCE
            )


def test_pooled_models_are_shared_across_tickers_and_beat_zero_return_baseline(
    run, data_dir
):
    expected = run_duckdb_query(
        data_dir,
        f"""SELECT ticker, trade_date, r, x / previous_open - 1 AS feature,
                greatest(-0.2, least(0.2, y / x - 1)) AS label
            FROM ({build_statement("numbered_bars")})
            WHERE priced AND isfinite(x) AND isfinite(previous_open)
                AND least(open_price, close_price, x, previous_open) > 0""",
    )
    training = [row for row in expected if row["r"] > 90]
    rows, holdout = (
        sorted(records, key=lambda row: (row["ticker"], row["trade_date"]))
        for records in (
            run("pooled_forecast_models", data_dir),
            [row for row in expected if row["r"] <= 90],
        )
    )
    x = column_values(holdout, "feature")
    y = column_values(holdout, "label")
    np.testing.assert_allclose(
        [column_values(rows, "feature"), column_values(rows, "label")],
        [x, y],
        atol=1e-12,
    )
    weight = naive.fit_least_squares(
        column_values(training, "feature"), column_values(training, "label")
    )
    np.testing.assert_allclose(column_values(rows, "pred_lrm"), weight * x, atol=1e-12)
    assert len(set(column_values(rows, "pred_tree"))) <= 30
    for name in MODEL_NAMES:
        assert len(set(zip(x, column_values(rows, f"pred_{name}")))) == len(set(x))
        assert len(rows) < 5000 or naive.rmse(
            column_values(rows, f"pred_{name}"), y
        ) < 0.98 * naive.rmse(0, y)


@pytest.mark.parametrize(
    ("low", "high"),
    [(-0.00004, 0.00004), (1.5, 9.0)],
    ids=["tiny moves", "moves above 100%"],
)
def test_pooled_trees_fit_at_any_feature_scale(spark, low, high):
    fraction = F.col("id") / 20_000
    examples_df = spark.range(20_000).select(
        F.col("id").alias("ticker"),
        F.lit(0).alias("trade_date"),
        (low + (high - low) * fraction).alias("feature"),
        ((fraction - 0.5) * min(high, 0.2)).alias("label"),
    )
    rows = rows_of(examples_df.withColumns(fit_pooled(examples_df)))
    for name in MODEL_NAMES[1:]:
        assert naive.rmse(
            column_values(rows, name), column_values(rows, "label")
        ) < 0.15 * naive.rmse(0, column_values(rows, "label"))


def test_daily_error_quantiles_are_within_one_percentile(run, data_dir):
    errors = run_duckdb_query(
        data_dir,
        f"""SELECT trade_date, abs(predictprice - trueprice) / trueprice AS error
            FROM ({build_statement("export_forecast_files")}) WHERE trueprice > 0""",
    )
    by_day = grouped(errors, "trade_date")
    quantiles = run("forecast_error_quantiles", data_dir)
    assert {row["trade_date"]: row["n_forecasts"] for row in quantiles} == {
        day: len(v) for day, v in by_day.items()
    }
    for row, percentile in itertools.product(quantiles, (50, 90, 99)):
        diffs = (
            column_values(by_day[row["trade_date"]], "error") - row[f"p{percentile}"]
        )
        assert abs(diffs).min() < 1e-9
        assert (
            100 * np.mean(diffs < -1e-9) <= percentile + 1
            and 100 * np.mean(diffs <= 1e-9) >= percentile - 1
        )


def test_large_batch_is_fitted_in_chunks_with_identical_trees(
    spark, configured, monkeypatch
):
    x, y = np.random.default_rng(0).normal(30, 2, (2, 2500, 12))
    arrow_table = pa.table(
        {
            "ticker": [f"T{i}" for i in range(len(x))],
            "train_x": [None, *x[1:]],
            "train_y": list(y),
        }
    )
    training_df = spark.createDataFrame(arrow_table).coalesce(1)

    def grow_with_size_limit(sample, resamples, settings):
        if len(sample.x) > 1024:
            raise MemoryError(f"{len(sample.x)} tickers at once")
        return grow_tree_models(sample, resamples, settings)

    def fit_models(batch_size: int) -> list[dict]:
        configured({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)})
        return rows_of(
            training_df.select("ticker", fit_tree_models(TreeSettings()).alias("trees"))
        )

    monkeypatch.setattr(
        "curvecast.operators.trees.grow_tree_models", grow_with_size_limit
    )
    assert fit_models(10_000) == fit_models(300)
