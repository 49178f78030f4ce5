"""Test backtests, indicators and the nightly release against plain Python references and hand-computed values."""

import itertools
import math
from statistics import mean, stdev

import pytest

from curvecast import ForecastSettings, RecommendSettings
from curvecast.jobs.prices import write_indicators
from curvecast.jobs.release import publish_release, read_release
from curvecast.jobs.trading import trade_forecasts, trade_pairs
from curvecast.operators.examples import build_feed_examples
from curvecast.operators.models import best_forecast, forecast_next_session, with_models
from curvecast.operators.recommend import recommend_many
from curvecast.operators.curves import build_feed_curves
from curvecast.operators.trading import PairSettings
from tests.compare import assert_same_rows, column_values, grouped, rows_of
from tests.market import (
    LAST_DAY,
    make_bar,
    bars,
    make_table_df,
    make_tickers_df,
    make_corporate_actions,
    random_walk,
    weekdays,
)


def compute_equity_and_drawdown(
    returns: list[float],
) -> tuple[list[float], list[float]]:
    equity_curve = list(
        itertools.accumulate(
            returns, lambda equity, day_return: equity * (1 + day_return), initial=1.0
        )
    )
    return (
        equity_curve[1:],
        [
            1 - equity / peak
            for equity, peak in zip(
                equity_curve, itertools.accumulate(equity_curve, max)
            )
        ][1:],
    )


def collect_reasons(df) -> dict[str, str]:
    return {row["ticker"]: row["reason"] for row in rows_of(df)}


def test_forecast_backtest_matches_python_reference(spark, tmp_path):
    closes = {ticker: random_walk(ticker, 181) for ticker in "ABC"} | {
        "FLAT": [7.0] * 181,
        "SHORT": random_walk(0, 180),
    }
    bar_rows = bars(closes | {"ZERO": [*random_walk(1, 180), 0.0]})
    # A's latest bar opens far above any forecast and then triples, so a short position loses all its equity.
    bar_rows.append(make_bar(10**9, "A", LAST_DAY, 3000.0, 1000.0))
    prices = {(row[1], row[2]): (row[3], row[6]) for row in bar_rows}
    backtest = trade_forecasts(
        make_table_df(spark, "price_bars", bar_rows), str(tmp_path)
    )
    assert collect_reasons(backtest.skipped) == {
        "SHORT": "short_history",
        "ZERO": "bad_price",
    }

    trades = grouped(rows_of(backtest.trades), "ticker", "trade_date")
    summaries = grouped(rows_of(backtest.tickers), "ticker")
    forecasts = rows_of(
        best_forecast(
            with_models(
                build_feed_examples(make_table_df(spark, "price_bars", bar_rows))
            )
        )
    )
    assert trades.keys() == {*"ABC", "FLAT"}
    for ticker, trade_rows in trades.items():
        history = [prices[ticker, day] for day in weekdays(181)[::-1]]
        x, y = [close for _, close in history[:90]], list(map(mean, history[1:91]))
        weight = math.fsum(a * b for a, b in zip(x, y)) / math.fsum(a * a for a in x)
        best_predictions = column_values(
            grouped(forecasts, "ticker", "trade_date")[ticker], "predictprice"
        )
        assert column_values(trade_rows, "predictprice") == pytest.approx(
            best_predictions
        )
        for prefix, predictions in (
            ("", best_predictions),
            ("lrm_", [weight * close for _, close in history[90:180]]),
        ):
            positions = [
                int(pred - open_ > 1e-9) - int(open_ - pred > 1e-9)
                for pred, (open_, _) in zip(predictions, history[91:])
            ]
            equity_curve, drawdowns = compute_equity_and_drawdown(
                [
                    max(position * (c / o - 1), -1)
                    for position, (o, c) in zip(positions, history[91:])
                ]
            )
            assert column_values(trade_rows, f"{prefix}equity") == pytest.approx(
                equity_curve
            )
            assert column_values(trade_rows, f"{prefix}drawdown") == pytest.approx(
                drawdowns
            )
            summary_metrics = (
                summaries[ticker][0][f"{prefix}equity"],
                summaries[ticker][0][f"max_{prefix}drawdown"],
            )
            assert summary_metrics == pytest.approx((equity_curve[-1], max(drawdowns)))
        assert column_values(trade_rows, "hold_equity") == pytest.approx(
            [close / history[91][0] for _, close in history[91:]]
        )
    assert [
        trades["A"][-1][name]
        for name in ("position", "day_return", "equity", "drawdown")
    ] == [-1, -1, 0, 1]
    assert set(column_values(trades["FLAT"], "position")) == {0}

    equity_curve, drawdowns = compute_equity_and_drawdown(
        [
            mean(row["day_return"] for row in day_trades)
            for day_trades in zip(*trades.values())
        ]
    )
    portfolio = rows_of(backtest.portfolio.orderBy("trade_date"))
    assert [
        *column_values(portfolio, "equity"),
        *column_values(portfolio, "drawdown"),
    ] == pytest.approx([*equity_curve, *drawdowns])


def test_forecast_backtest_rejects_settings_with_lookahead_bias(spark):
    with pytest.raises(ValueError, match="known before the open"):
        trade_forecasts(
            make_table_df(spark, "price_bars", []),
            "unused",
            ForecastSettings.as_written(),
        )


def test_pair_trades_match_hand_computed_values(spark, tmp_path):
    flat = [10.0] * 10
    rising_then_flat = [30.0] * 7 + [30.0, 20.0, 10.0]
    # After the formation period, A rises above B, crosses below it, converges exactly, then stays above it until the end.
    closes = {
        "A": [13.0, 12.0, 10.0, 8.0, 9.0, 12.0, 11.0, *flat[:3]],
        "B": flat,
        "C": rising_then_flat,
        "D": rising_then_flat,
    }
    unpaired_bars = [
        make_bar(10**6 + i, "LONE", day, 10.0)
        for i, day in enumerate(weekdays(11))
        if i != 3
    ]
    bars_df = make_table_df(
        spark, "price_bars", [*bars(closes | {"BAD": [-1.0, *flat]}), *unpaired_bars]
    )
    backtest = trade_pairs(bars_df, str(tmp_path), PairSettings(2, 7))
    dates = dict(enumerate(weekdays(7), 1))
    assert sorted(tuple(row.values()) for row in rows_of(backtest.pairs)) == [
        ("A", "B", 0, 0),
        ("C", "D", 0, 0),
    ]
    assert collect_reasons(backtest.skipped) == {"BAD": "bad_price", "LONE": "unpaired"}
    assert sorted(tuple(row.values())[2:] for row in rows_of(backtest.trades)) == [
        (dates[7], dates[5], "B", True, 0, 0, pytest.approx(1 - 9 / 11)),
        (dates[4], dates[3], "A", True, 0, 0, pytest.approx(10 / 8 - 1)),
        (dates[2], dates[1], "B", False, 0, 0, pytest.approx(1 - 13 / 12)),
    ]


def test_indicators_match_hand_computed_values_and_overwrite_previous_run(
    spark, tmp_path
):
    write_indicators(
        make_table_df(spark, "price_bars", bars({"OLD": [1.0]})), str(tmp_path)
    )
    closes = {"A": [9.0, None, 12.0, 0.0, math.nan, 10.0, 10.0], "ONE": [5.0]}
    result = write_indicators(
        make_table_df(spark, "price_bars", bars(closes)), str(tmp_path), window=3
    )
    assert sorted(column_values(rows_of(result.quarantine), "reason")) == [
        "no_close",
        "not_finite",
        "not_positive",
    ]
    assert [
        list(row.values())[2:]
        for row in rows_of(result.prices.orderBy("ticker", "trade_date"))
    ] == [
        [None, 10, None, None],
        [None, 10, None, None],
        [pytest.approx(32 / 3), 11, None, 100],
        pytest.approx([31 / 3, 10, stdev([0, 0.2, -0.25]), 100 * 26 / (26 + 42)]),
        [None, 5, None, None],
    ]


def test_release_adjusts_for_stock_splits_and_publishes_atomically(
    spark, tmp_path, stopping
):
    adjusted_closes = {ticker: random_walk(ticker, 30) for ticker in "ABCDE"}
    raw_closes = adjusted_closes | {
        "A": [
            *adjusted_closes["A"][:10],
            *(2 * close for close in adjusted_closes["A"][10:]),
        ],
        "UNLISTED": adjusted_closes["B"],
    }
    ex_date = weekdays(10)[-1]
    recommend_settings = RecommendSettings(window=20, shortlist=3)
    actions = [
        ("A", ex_date, (2, 1)),
        ("B", ex_date, (0, 1)),
        ("C", ex_date, (3, 1), "withdrawn"),
        ("D", ex_date, 1.0),
    ]

    def make_bars_df(closes: dict):
        return (
            make_table_df(spark, "price_bars", bars(closes))
            .drop("open_price")
            .selectExpr("*", "close_price AS open_price")
        )

    def publish(closes: dict) -> list[dict]:
        inputs = (
            make_tickers_df(spark, [*"ABCDE", "NONE"]),
            make_bars_df(closes),
            make_table_df(spark, "corporate_actions", make_corporate_actions(*actions)),
        )
        return rows_of(
            publish_release(*inputs, str(tmp_path), recommend_settings).outlook
        )

    peers = grouped(
        rows_of(
            recommend_many(
                build_feed_curves(make_bars_df(adjusted_closes), recommend_settings),
                recommend_settings,
            )
        ),
        "target",
        "rank",
    )
    forecast_settings = ForecastSettings(20, 0)
    expected = [
        {
            "ticker": row["ticker"],
            "peers": column_values(peers[row["ticker"]], "ticker").tolist(),
        }
        | {name: row[name] for name in ("regressionmodel", "next_price", "next_lrm")}
        for row in rows_of(
            forecast_next_session(
                with_models(
                    build_feed_examples(
                        make_bars_df(adjusted_closes), forecast_settings
                    ),
                    forecast_settings,
                ),
                forecast_settings,
            )
        )
    ]
    assert_same_rows(publish(raw_closes), expected)

    with stopping(tmp_path.name):
        publish({"E": adjusted_closes["E"]})
    release = read_release(spark, str(tmp_path))
    assert_same_rows(rows_of(release.outlook), expected)
    assert (release.scores.count(), release.prices.count()) == (5, 180)
    assert collect_reasons(release.quarantine) | collect_reasons(release.skipped) == {
        "B": "bad_shares",
        "C": "withdrawn",
        "NONE": "no_data",
    }
    assert [
        (row["ticker"], row["peers"]) for row in publish({"E": adjusted_closes["E"]})
    ] == [("E", [])]
