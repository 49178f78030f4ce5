"""Forecast tests on small, hand-checkable inputs, plus parity checks against Spark ML estimators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    IsotonicRegression,
    LinearRegression,
)
from pyspark.sql import functions as F

from curvecast import DescentSettings, ForecastSettings, RecommendSettings, TreeSettings
from curvecast.operators.examples import build_feed_examples
from curvecast.operators.linear import gradient_descent_report, linear_forecast
from curvecast.operators.models import (
    best_forecast,
    isotonic_forecast,
    explode_models,
    score_examples,
    with_models,
)
from curvecast.operators.trees import forest_trees
from tests.compare import assert_same_rows, column_values, grouped, rows_of
from tests.market import make_bar, bars, make_table_df, random_walk, weekdays


def make_training_df(spark, **training_sets):
    x, y = zip(*training_sets.values())
    double_list_type = pa.list_(pa.float64())
    columns = {
        "ticker": list(training_sets),
        "train_x": pa.array(x, double_list_type),
        "train_y": pa.array(y, double_list_type),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def ramp(spark):
    """Return a feed whose prices rise by 0.1 per bar, so that offset errors are detectable."""
    rows = [
        make_bar(r, "RAMP", day, 40 - r / 10, 40.4 - r / 10)
        for r, day in enumerate(weekdays(181), 1)
    ]
    return make_table_df(spark, "price_bars", rows)


@pytest.mark.parametrize(
    ("settings", "count", "weight", "first", "last"),
    [
        (
            ForecastSettings(predict_with="lrm"),
            90,
            1.011276,
            (30.9, 31.2),
            (39.8, 40.1),
        ),
        (ForecastSettings.as_written(), 89, 1.003704, (31.0, 22.2), (39.8, 31.0)),
        (
            ForecastSettings(10, 5, feature="open", predict_with="lrm"),
            5,
            0.997452,
            (39.8, 39.7),
            (40.2, 40.1),
        ),
    ],
)
def test_forecast_on_linear_price_trend(ramp, settings, count, weight, first, last):
    forecast_df = best_forecast(
        with_models(build_feed_examples(ramp, settings), settings), settings
    )
    rows = grouped(rows_of(forecast_df), "ticker", "doc_no")["RAMP"]
    assert len(rows) == count
    for row, (feature, label) in ((rows[0], first), (rows[-1], last)):
        assert (row["predictprice"], row["trueprice"]) == pytest.approx(
            (weight * feature, label), rel=1e-6
        )


def test_model_selection_breaks_ties_by_model_order(spark):
    examples_df = make_training_df(
        spark, STEP=([10, 11, 20, 21], [12, 12, 18, 18]), FLAT=([0.1] * 4, [0.1] * 4)
    )
    fits = {row["ticker"]: row for row in rows_of(with_models(examples_df))}
    linear, tree, _, boosted = fits["STEP"]["models"]
    assert (linear["weight"], fits["STEP"]["train_errors"][0]) == pytest.approx(
        (0.932203, 1.810983), abs=1e-6
    )
    assert tree == boosted == {"weight": 0, "cuts": [15.5], "leaf_values": [12, 18]}
    assert (fits["STEP"]["regressionmodel"], fits["FLAT"]["regressionmodel"]) == (
        "tree",
        "lrm",
    )
    assert fits["FLAT"]["train_errors"] == [0, 0, 0, 0]


def test_gradient_descent_convergence_depends_on_price_scale(spark):
    examples_df = make_training_df(
        spark, **{f"AT{price}": ([price] * 9,) * 2 for price in (5, 30, 700)}
    )
    fits = {row["ticker"]: row for row in rows_of(gradient_descent_report(examples_df))}
    assert (fits["AT5"]["weight"], fits["AT30"]["weight"]) == pytest.approx(
        (0.47, 0.998), abs=0.005
    )
    assert (
        fits["AT700"]["status"],
        fits["AT700"]["weight"],
        fits["AT700"]["n_steps"],
    ) == ("diverged", None, None)
    step_limited_fits = rows_of(
        gradient_descent_report(examples_df, DescentSettings(max_steps=3))
    )
    assert {(row["status"], row["n_steps"]) for row in step_limited_fits} == {
        ("max_steps", 3)
    }


def test_forecast_has_no_same_day_leakage(spark):
    closes = random_walk(1)
    feed_df = make_table_df(
        spark,
        "price_bars",
        [make_bar(r, "A", day, closes[r]) for r, day in enumerate(weekdays(200))],
    )
    perturbed_df = feed_df.union(
        make_table_df(spark, "price_bars", [make_bar(999, "A", weekdays(1)[0], 500.0)])
    )
    before, after = (
        rows_of(linear_forecast(build_feed_examples(df)).drop("trueprice"))
        for df in (feed_df, perturbed_df)
    )
    assert_same_rows(after, before, tolerance=0)


def test_random_forests_depend_on_seed_but_not_row_order(spark):
    rows = bars({f"T{i}": random_walk(i) for i in range(5)})
    feed_df = make_table_df(spark, "price_bars", rows)
    shuffled_df = make_table_df(spark, "price_bars", rows[::-1]).repartition(5)
    forests = rows_of(forest_trees(build_feed_examples(feed_df)))
    assert_same_rows(
        rows_of(forest_trees(build_feed_examples(shuffled_df).repartition(3))),
        forests,
        tolerance=0,
    )
    reseeded_forests = rows_of(
        forest_trees(build_feed_examples(feed_df), TreeSettings(seed=2))
    )
    assert set(column_values(reseeded_forests, "forest_rmse")).isdisjoint(
        column_values(forests, "forest_rmse")
    )


def test_predictions_match_spark_ml(spark):
    examples_df = build_feed_examples(
        make_table_df(spark, "price_bars", bars({"A": random_walk("parity")}))
    ).checkpoint()
    scored_examples = (
        score_examples(explode_models(with_models(examples_df)), examples_df)
        .toArrow()
        .sort_by("r")
    )
    features_df = (
        spark.createDataFrame(scored_examples)
        .withColumn("features", array_to_vector(F.array("feature")))
        .coalesce(1)
    )
    isotonic_predictions = (
        isotonic_forecast(examples_df)
        .toArrow()
        .sort_by([("doc_no", "descending")])["predictprice"]
    )
    for estimator, predictions in [
        (LinearRegression(fitIntercept=False), scored_examples["pred_lrm"]),
        (DecisionTreeRegressor(maxDepth=5, maxBins=30), scored_examples["pred_tree"]),
        (
            GBTRegressor(maxIter=10, maxDepth=3, maxBins=32),
            scored_examples["pred_gradient"],
        ),
        (IsotonicRegression(), isotonic_predictions),
    ]:
        expected = (
            estimator.fit(features_df.filter("r > 90"))
            .transform(features_df)
            .select("r", "prediction")
            .toArrow()
            .sort_by("r")
        )
        np.testing.assert_allclose(
            predictions, expected["prediction"][: len(predictions)], rtol=1e-10
        )


@pytest.mark.parametrize(
    ("make", "values"),
    [
        (ForecastSettings, {"train_len": 0}),
        (ForecastSettings, {"solver": "newton"}),
        (ForecastSettings, {"predict_with": "net"}),
        (ForecastSettings, {"feature_lag": -1}),
        (RecommendSettings, {"window": 1}),
        (RecommendSettings, {"shortlist": 0}),
        (TreeSettings, {"bins": 1}),
    ],
)
def test_rejects_invalid_settings(make, values):
    with pytest.raises(ValueError):
        make(**values)
