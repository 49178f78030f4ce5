"""Tests for the physical plan properties that determine scalability."""

import re

import pytest

from curvecast.plans.catalog import ANALYSES


@pytest.fixture
def plan(spark, quirky_dir, capsys, configured):
    """Return a function that captures an analysis's physical plan with automatic broadcast joins disabled."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(name: str) -> str:
        ANALYSES[name](spark, quirky_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "fit_linear",
        "forecast_documents",
        "holdout_model_selection",
        "return_profiles",
        "rolling_refit_forecast",
        "training_length_sweep",
        "walk_forward_backtest",
    ],
)
def test_per_ticker_analyses_shuffle_once_to_deduplicate_and_once_by_ticker(plan, name):
    assert plan(name).count("Exchange") == 2


def test_column_pruning_partial_aggregation_and_group_limit_precede_shuffle(plan):
    plan_text = plan("return_profiles")
    assert (
        "ReadSchema: struct<bar_id:bigint,ticker:string,trade_date:date,close_price:double>"
        in plan_text
    )
    assert "partial_max_by" in plan_text and re.search(
        r"WindowGroupLimit .* 91, Partial", plan_text
    )


def test_single_target_filter_is_pushed_down_and_comparison_runs_in_jvm(plan):
    plan_text = plan("recommend_from_feed")
    assert (
        re.search(r"[\[ ]EqualTo\(ticker,ZQXV\)", plan_text)
        and "TakeOrderedAndProject" in plan_text
    )
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan_text)


@pytest.mark.parametrize(
    "name", ["fit_boosted", "fit_forest", "forecast_documents", "tune_tree_depth"]
)
def test_tree_training_udf_is_evaluated_once(plan, name):
    assert plan(name).count("grow_batch(") == 1


def test_peer_search_uses_only_equi_joins(plan):
    plan_text = plan("recommend_all_approx")
    assert "FlatMapCoGroupsInArrow" in plan_text and not re.search(
        "NestedLoop|Cartesian|SinglePartition", plan_text
    )


def test_split_reconciliation_sorts_history_once_and_filters_before_aggregating(plan):
    plan_text = plan("reconcile_splits_with_feed")
    last_stage = re.findall(
        r"- (HashAggregate|Filter|Window|Sort)\b",
        plan_text[: plan_text.index("Exchange")],
    )
    assert last_stage == [
        "Filter",
        "HashAggregate",
        "HashAggregate",
        "Filter",
        "Window",
        "Sort",
    ]
