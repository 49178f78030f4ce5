"""Boundary tests for each analysis, using small synthetic inputs and hand-computed expected results."""

import itertools
import math
from datetime import date, datetime, timedelta

import pytest

from curvecast.plans.catalog import ANALYSES
from tests.compare import rows_of, approx_equal
from tests.market import (
    HEADER,
    TARGET,
    make_bar,
    make_corporate_actions,
    weekdays,
    write_market,
)

DAYS = weekdays(200)
NOON = datetime(2025, 3, 29, 12)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that asserts an analysis's output for the given tables, optionally filtered by ``where``."""

    def assert_analysis_rows(
        name: str, expected: list[tuple], where: str = "true", **tables
    ) -> None:
        write_market(tmp_path, tables)
        actual = [
            list(row.values())
            for row in rows_of(ANALYSES[name](spark, str(tmp_path)).filter(where))
        ]
        assert [
            row
            for row in expected
            if not any(approx_equal(list(row), actual_row) for actual_row in actual)
        ] == [], actual
        assert len(actual) == len(expected)

    return assert_analysis_rows


def feed(**series: list) -> list[tuple]:
    """Build price bars from each ticker's entries, ordered newest first.

    Each entry is a single price used as both open and close, an ``(open, close)`` pair, or ``...`` for a missing bar.
    """
    ids = itertools.count(1000, 1000)
    return [
        make_bar(
            next(ids),
            ticker,
            day,
            *(entry[::-1] if isinstance(entry, tuple) else [entry]),
        )
        for ticker, entries in series.items()
        for day, entry in zip(DAYS, entries)
        if entry is not ...
    ]


def make_spike_closes(latest_return: float, base: float = 10.0) -> list[float]:
    """Build closes whose return curve is zero except at the latest bar.

    The SSD between two such curves is the squared difference of their ``latest_return`` values.
    """
    return [base * (1 + latest_return)] + [base] * 90


def opening(close: float, *runs: tuple[int, float]) -> list[tuple]:
    """Expand ``(length, open_price)`` runs into ``(open, close)`` pairs with a constant close."""
    return [(open_price, close) for length, open_price in runs for _ in range(length)]


def make_file_rows(**lines_by_ticker: list[str | None]) -> list[tuple]:
    numbered_lines = (
        (ticker, line_no, text)
        for ticker, lines in lines_by_ticker.items()
        for line_no, text in enumerate([HEADER, *lines])
    )
    return [
        (f"{ticker}.csv", line_no, text)
        for ticker, line_no, text in numbered_lines
        if text is not None
    ]


def make_csv_lines(closes: list) -> list[str]:
    return [f"{day},{close},0,0,{close}" for day, close in zip(DAYS, closes)]


def writes(*documents: tuple) -> list[tuple]:
    """Build index write rows, in order and one day apart, from ``(ticker, doc_no, *fields)`` tuples."""
    fields = ["date", "trueprice", "predictprice", "regressionmodel"]
    return [
        (
            i,
            "forecasts",
            f"{ticker}.csv",
            doc_no,
            dict(zip(fields, doc)) or None,
            NOON + timedelta(i),
        )
        for i, (ticker, doc_no, *doc) in enumerate(documents)
    ]


def test_two_feature_fit_falls_back_to_one_feature_only_when_singular(check):
    bars = feed(
        ZERO=opening(0.0, (181, 4.0)),
        FLAT=[10.0] * 181,
        SWING=opening(10.0, (1, 8.0), (1, 12.0)) * 91,
    )
    expected = [
        ("ZERO", "close", 0.0, 0.0, 2.0, 2.0),
        ("ZERO", "open", 0.5, 0.0, 0.0, 0.0),
    ]
    joint_weights = {"ZERO": (0.5, 0.0), "FLAT": (0.0, 1.0), "SWING": (-0.5, 1.5)}
    expected += [
        (ticker, "open_close", *weights, 0.0, 0.0)
        for ticker, weights in joint_weights.items()
    ]
    check(
        "feature_set_comparison",
        expected,
        "ticker = 'ZERO' OR feature_set = 'open_close'",
        price_bars=bars,
    )


def test_forecast_band_uses_81st_smallest_error_with_inclusive_bounds(check):
    errors = [1, 1.5, -1, -1.5] + [0] * 166 + [1, 2, -3, 4, -4, 5, -5, 6, 7, -13] + [0]
    sides = ["inside", "above", "inside", "below"]
    expected = [
        ("A", day, 100.0 + error, 100.0, 99.0, 101.0, side)
        for day, error, side in zip(DAYS, errors, sides)
    ]
    bars = feed(A=[(100.0 + 2 * error, 100.0) for error in errors])
    check("forecast_bands", expected, "trueprice <> 100", price_bars=bars)


def test_rolling_refit_trains_only_on_earlier_bars(check):
    expected = [
        ("A", DAYS[1], 1.0, 20.0, 10.0),
        ("A", DAYS[0], 91 / 90, 7.0, 20 * 91 / 90),
    ]
    bars = feed(
        A=[7.0, 20.0] + [10.0] * 91, SHORT=[10.0] * 91, BAD=[10.0] * 91 + [None]
    )
    check("rolling_refit_forecast", expected, price_bars=bars)


def test_walk_forward_fold_requires_121_bars(check):
    bars = opening(10.0, (15, 20.0), (15, 12.0), (91, 14.0))
    expected = [("A", 1, DAYS[29], DAYS[0], 1.2, math.sqrt(5), 2.0, math.sqrt(13))]
    check("walk_forward_backtest", expected, price_bars=feed(A=bars, SHORT=bars[:120]))


def test_training_length_sweep_breaks_ties_by_shortest_period(check):
    bars = feed(
        A=opening(10.0, (90, 12.0), (30, 10.0), (31, 14.0)),
        FLAT=[10.0] * 180,
        SHORT=[10.0] * 120,
    )
    expected = [("A", 30, 1.0, 1.0, False), ("A", 60, 1.1, 0.0, True)]
    expected += [("FLAT", 30, 1.0, 0.0, True), ("FLAT", 60, 1.0, 0.0, False)]
    check("training_length_sweep", expected, price_bars=bars)


def test_peer_assisted_forecast_recovers_lagged_peer_coefficient(check):
    bars = feed(
        A=opening(10.0, (1, 8.0), (1, 14.0)) * 91,
        B=[20.0, 10.0] * 91,
        SHORT=[10.0] * 181,
    )
    check(
        "peer_assisted_forecast",
        [("A", 0.2, 0.0, math.sqrt(2.5)), ("B", 0.0, 10.0, 10.0)],
        price_bars=bars,
    )


def test_legacy_forecast_errors_after_price_increase(check):
    # At this price, gradient descent reaches a weight of 1 in its first step.
    price = math.sqrt(1000)
    expected = [("A", 6.0, 4.0, 2.0, math.sqrt((88 * 4 + 16) / 89))]
    check(
        "forecast_mode_comparison",
        expected,
        price_bars=feed(A=[(price + 2, price + 6)] * 90 + [price] * 91),
    )


WATCHLIST_ENTRIES = [("A", None, None), ("A", 90, 1), ("A", 2, 1), ("A", 1, 6)]
WATCHLIST_ENTRIES += [(None, 9, 0), (None, 9, 1), ("a", 9, 1), ("D", 3, 1)]
WATCHLIST_CLOSES = {
    "A": make_spike_closes(0.1),
    "B": make_spike_closes(0.2, 100.0),
    "C": make_spike_closes(0.4),
    "D": [11.0, 10.0, 10.0],
}


def test_watchlist_applies_settings_per_entry(check):
    results = [
        ("ok", ["C", "B"]),
        ("ok", ["B"]),
        ("ok", ["D"]),
        ("bad_settings", []),
        ("bad_settings", []),
    ]
    results += [("missing_target", []), ("no_service", []), ("no_service", [])]
    watch_targets = [(i, *entry) for i, entry in enumerate(WATCHLIST_ENTRIES)]
    expected = [(i, *result) for i, result in enumerate(results)]
    check(
        "recommend_watchlist_job",
        expected,
        price_bars=feed(**WATCHLIST_CLOSES),
        watch_targets=watch_targets,
    )


def test_file_lookup_requires_listed_tickers_and_complete_windows(check):
    lines_by_ticker = {
        ticker: make_csv_lines(closes) for ticker, closes in WATCHLIST_CLOSES.items()
    }
    lines_by_ticker |= {
        "UNLISTED": lines_by_ticker["A"],
        "GAP": [*lines_by_ticker["A"][:2], None, *lines_by_ticker["A"][2:]],
    }
    expected = [
        ("A", 90, 6, "ok", ["C", "B"]),
        ("A", 90, 1, "ok", ["B"]),
        ("A", 2, 1, "ok", ["D"]),
    ]
    expected += [
        ("B", 90, 6, "ok", ["C", "A"]),
        ("C", 90, 6, "ok", ["A", "B"]),
        ("a", 9, 1, "unknown_target", []),
    ]
    expected += [
        (*lookup_key, "no_service", [])
        for lookup_key in [("D", 90, 6), ("D", 3, 1), ("GAP", 90, 6)]
    ]
    watch_targets = [(i, *entry) for i, entry in enumerate(WATCHLIST_ENTRIES)]
    ticker_lines = list(enumerate([*WATCHLIST_CLOSES, "GAP"]))
    check(
        "lookup_from_files_job",
        expected,
        price_lines=make_file_rows(**lines_by_ticker),
        watch_targets=watch_targets,
        ticker_lines=ticker_lines,
    )


def test_metrics_rank_scaled_and_shifted_curves_differently(check):
    bars = feed(
        T=make_spike_closes(0.1),
        STEEP=make_spike_closes(0.4),
        UP=[12.0] + [11.0] * 89 + [10.0],
    )
    peers_by_metric = {
        "ssd": [("STEEP", 0.09), ("UP", 0.9)],
        "diff_var": [("UP", 0.0), ("STEEP", 0.001)],
    }
    peers_by_metric |= dict.fromkeys(
        ["ssd_norm", "diff_var_norm"], [("STEEP", 0.0), ("UP", 0.0)]
    )
    expected = [
        ("T", metric, rank, *peer)
        for metric, peers in peers_by_metric.items()
        for rank, peer in enumerate(peers, 1)
    ]
    check(
        "recommend_by_metric", expected, price_bars=bars, watch_targets=[(1, "T", 0, 0)]
    )


def test_peer_with_missing_open_has_null_forecast(check):
    bars = feed(
        T=[10.0] * 91,
        P=opening(20.0, (90, 24.0), (1, None)),
        Q=opening(11.0, (89, 11.0), (2, None)),
    )
    expected = [
        ("T", 1, "Q", 0.0, 1.0, 11.0, None),
        ("T", 2, "P", 0.0, 10.0, 20.0, 22.0),
    ]
    check(
        "recommend_with_forecast",
        expected,
        price_bars=bars,
        watch_targets=[(1, "T", None, None)],
    )


def test_date_alignment_forward_fills_closes_up_to_seven_days(check):
    series = {
        TARGET: [10.0] * 91,
        "SAME": [5.0] * 91,
        "WEEK": [...] * 5 + make_spike_closes(0.1),
        "STALE": [...] * 6 + make_spike_closes(0),
    }
    check(
        "recommend_date_aligned",
        [("SAME", 0.0, 0, 1), ("WEEK", 0.06, 5, 2)],
        price_bars=feed(**series),
    )


def test_peer_is_flagged_new_only_on_first_day(check):
    bars = feed(
        **{TARGET: [10.0] * 92, "OLD": [12.0] * 92, "YOUNG": make_spike_closes(0.9)}
    )
    expected = [
        (DAYS[1], 1, "OLD", 0.0, 2.0, True),
        (DAYS[0], 2, "OLD", 0.0, 2.0, False),
    ]
    check(
        "recommend_history",
        [*expected, (DAYS[0], 1, "YOUNG", 0.81, 0.1, True)],
        price_bars=bars,
    )


def test_past_pattern_must_end_at_least_twenty_bars_ago(check):
    series = {
        TARGET: make_spike_closes(0.1),
        "P": [22.0] + [5.0] * 19 + make_spike_closes(0.1),
        "FLAT": [3.0] * 115,
        "SHORT": [3.0] * 110,
    }
    check(
        "past_pattern_search",
        [("P", DAYS[20], 0.0, 1.0), ("FLAT", DAYS[20], 0.01, 0.0)],
        price_bars=feed(**series),
    )


def test_as_of_lookup_excludes_bar_received_at_midnight_until_next_day(check):
    bars = [
        *feed(A=[10.0] * 91, B=[12.0] * 91, C=[...] + [11.0] * 90),
        make_bar(1, "C", DAYS[0], 11.0, days_late=1 / 8),
    ]
    requests = [(1, NOON, 1, "A")] * 2 + [
        (2, NOON, 1, "A"),
        (3, NOON, 1, "C"),
        (4, NOON + timedelta(1), 1, "A"),
    ]
    expected = [
        (date(2025, 3, 29), "A", 2, ["B"]),
        (date(2025, 3, 30), "A", 1, ["C", "B"]),
    ]
    check("recommend_requests_as_of", expected, price_bars=bars, rec_requests=requests)


def test_backtest_detects_drift_of_former_nearest_peer(check):
    series = {
        f"T{i}": make_spike_closes(5 if i == 1 else i / 10)
        + make_spike_closes(i / 10)[:90]
        for i in range(8)
    }
    expected = [("T0", "T1", 0.01, 25.0, False)]
    expected += [("T0", f"T{i}", i * i / 100, i * i / 100, True) for i in range(2, 7)]
    check(
        "recommendation_backtest", expected, "target = 'T0'", price_bars=feed(**series)
    )


def test_outlier_is_requested_but_never_recommended(check):
    bars = feed(
        FAR=make_spike_closes(5),
        **{f"T{i}": make_spike_closes(i / 10) for i in range(7)},
    )
    requests = [
        (i, NOON, None, query)
        for i, query in [(1, "FAR"), (1, "FAR"), (2, "FAR"), (3, "T0"), (4, "t0")]
    ]
    expected = [
        ("FAR", 0, 0, 0, 2),
        ("T0", 6, 6, 0, 1),
        *((f"T{i}", 7, 6, 3, 0) for i in range(1, 7)),
    ]
    check("recommendation_exposure", expected, price_bars=bars, rec_requests=requests)


def test_follow_rate_counts_only_next_request_within_1800_seconds(check):
    events = [
        (0, 1, "A"),
        (1800, 1, "B"),
        (3600.000001, 1, "A"),
        (3601, 1, "x"),
        (3602, 1, "B"),
    ]
    events += [(0, None, "A"), (1, None, "B")]
    requests = [
        (i, NOON + timedelta(seconds=offset), *fields)
        for i, (offset, *fields) in enumerate(events)
    ]
    bars = feed(A=make_spike_closes(0), B=make_spike_closes(0.1))
    check(
        "recommendation_follow_rate",
        [("A", 2, 1, 0.5), ("B", 2, 0, 0.0)],
        price_bars=bars,
        rec_requests=requests * 2,
    )


def test_returns_align_by_position_when_dates_differ(check):
    expected = [
        ("LATE", 1, DAYS[0], DAYS[1], 0.3, 1.0),
        ("LATE", 2, DAYS[1], DAYS[2], 0.0, -1.0),
    ]
    check(
        "aligned_returns",
        expected,
        "r <= 2",
        price_bars=feed(
            **{TARGET: make_spike_closes(0.1), "LATE": [..., *make_spike_closes(-0.2)]}
        ),
    )


def test_universe_coverage_matches_symbols_exactly(check):
    ticker_lines = list(
        enumerate(["BOTH", "BOTH,Twice, Inc.", "FILE", "FEED", "both", ",Nameless"])
    )
    expected = [
        ("BOTH", 2, 2, 1, "covered"),
        ("FILE", 1, 1, 0, "file_only"),
        ("FEED", 1, 0, 2, "feed_only"),
    ]
    expected += [("both", 1, 0, 0, "no_data"), ("STRAY", 0, 0, 0, "unlisted")]
    price_lines = make_file_rows(BOTH=["", "x"], FILE=["x"], STRAY=[])
    bars = feed(BOTH=[1.0], FEED=[1.0, None]) * 2
    check(
        "universe_coverage",
        expected,
        ticker_lines=ticker_lines,
        price_lines=price_lines,
        price_bars=bars,
    )


def test_symbol_byte_order_mark_is_preserved_on_first_line(check):
    check(
        "universe_coverage",
        [("\ufeffA", 1, 0, 0, "no_data")],
        ticker_lines=[(0, "\ufeffA")],
    )


def test_each_job_reports_first_rejection_reason_within_its_window(check):
    valid_closes = [1] * 181
    lines_by_ticker = {
        "OK": [*make_csv_lines(valid_closes), ""],
        "SHORT": make_csv_lines(valid_closes[:180]),
        "BASE": make_csv_lines([*valid_closes[:90], 0, "nan", *valid_closes]),
    }
    lines_by_ticker |= {
        "GAP": ["", None, *make_csv_lines(valid_closes)],
        "OPEN": ["day,N/A,0,0,1", *make_csv_lines(valid_closes)],
    }
    expected = [
        ("SHORT", "forecast", "short_history", None),
        ("OPEN", "forecast", "bad_price", 1),
    ]
    expected += [
        ("BASE", "forecast", "bad_price", 92),
        ("BASE", "recommend", "zero_base", None),
    ]
    for job in ("forecast", "recommend"):
        expected += [
            ("GAP", job, "short_history", None),
            ("NONE", job, "no_data", None),
        ]
    check(
        "rejected_tickers",
        expected,
        ticker_lines=list(enumerate([*lines_by_ticker, "NONE"])),
        price_lines=make_file_rows(**lines_by_ticker),
    )


def test_price_file_audit_counts_each_issue_type(check):
    lines = [
        "2024-01-05,1,0,0,1",
        " ",
        "2024-02-30,x",
        " 2024-01-08 ,+1e1,0,0,1",
        "2024-01-08,1",
        "2024-01-02,1,0,0,1",
    ]
    expected = [
        ("A.csv", True, 6, 1, 1, 2, 1, 1, date(2024, 1, 8)),
        ("B.bak", False, 0, 0, 0, 0, 0, 0, None),
    ]
    check(
        "price_file_audit",
        expected,
        price_lines=[*make_file_rows(A=lines), ("B.bak", 0, "dates")],
    )


def test_files_and_feed_are_compared_only_where_they_overlap(check):
    lines = make_csv_lines([1] * 7)
    lines[0] = lines[4] = None
    expected = [
        ("A", DAYS[2], "differs", 1.0, 1.00006),
        ("A", DAYS[3], "only_file", 1.0, None),
    ]
    expected += [
        ("A", DAYS[4], "only_feed", None, 1.0),
        ("A", DAYS[5], "differs", 1.0, None),
    ]
    bars = feed(A=[9.0, 1.00004, 1.00006, ..., 1.0, math.nan])
    check(
        "reconcile_files_with_feed",
        expected,
        price_lines=make_file_rows(A=lines),
        price_bars=bars,
    )


def test_calendar_gap_is_outside_window_after_91_trading_days(check):
    series = {
        "IN": [1.0] * 90 + [..., ..., 1.0],
        "OUT": [1.0] * 91 + [..., 1.0],
        "GONE": [..., ..., *[1.0] * 91],
    }
    expected = [
        ("IN", DAYS[91], DAYS[90], 2, False, True),
        ("OUT", DAYS[91], DAYS[91], 1, False, False),
    ]
    bars = feed(**series, FULL=[1.0] * 93, EARLY=[1.0] * 93 + [..., 1.0])
    check(
        "calendar_gaps",
        [*expected, ("GONE", DAYS[1], DAYS[0], 2, True, True)],
        price_bars=bars,
    )


def test_jumps_are_measured_from_last_valid_close(check):
    bars = feed(A=[..., 9.0, 0.0, 15.0, 10.0])
    bars += [
        (9, "A", DAYS[0], 5.0, 4.0, 4.0, 5.0, 1, NOON),
        make_bar(1, "A", DAYS[1], 0.0),
    ]
    expected = [
        ("A", DAYS[2], "bad_price", 2000, 15.0),
        ("A", DAYS[0], "bad_range", 9, 9.0),
    ]
    check("suspect_bars", [*expected, ("A", DAYS[0], "jump", 9, 9.0)], price_bars=bars)


def test_bar_revisions_count_close_changes_and_calendar_days_late(check):
    closes = [1.0, 1.0, None, math.nan, 2.0]
    versions = [
        make_bar(i, "A", DAYS[0], close, days_late=i * 0.45 / 86400)
        for i, close in enumerate(closes)
    ]
    late_bars = [
        make_bar(8, "LATE", DAYS[0], 1.0, days_late=1 / 8),
        make_bar(9, "JUST", DAYS[0], 1.0, days_late=0.1249),
    ]
    expected = [
        ("A", DAYS[0], 5, 2, 1.0, 2.0, 1, 0),
        ("LATE", DAYS[0], 1, 0, 1.0, 1.0, 0, 1),
    ]
    check("bar_revisions", expected, price_bars=(versions + late_bars) * 2)


def test_duplicate_series_match_on_latest_91_closes(check):
    series = {"a": make_spike_closes(0.1), "B": [..., *make_spike_closes(0.1), 3.0]}
    series |= {
        "DOUBLE": make_spike_closes(0.1, 20.0),
        "BASE": [*make_spike_closes(0.1)[:90], 3.0],
    }
    expected = [
        ("a", "B", 2, False),
        ("B", "B", 2, False),
        ("PLUS", "MINUS", 2, True),
        ("MINUS", "MINUS", 2, True),
    ]
    check(
        "duplicate_series",
        expected,
        price_bars=feed(**series, PLUS=[0.0] * 91, MINUS=[-0.0] * 91),
    )


DOCUMENTS = writes(
    ("A", 1, "2025-03-28", 0.0, 0.0, "overwritten"),
    ("A", 1, "2025-03-28", 10.000009, 11.0, "lrm"),
    ("A", 2, "2025-02-28", 10.000011, 7.0, "lrm"),
    ("A", 3, "2025-03-26", 10.0, 10.0, None),
    ("A", 4, "03/26/2025", None, 10.0, "tree"),
    ("A", 5, "2025-03-28", None, math.nan, "tree"),
    ("A", 6),
    ("A", 7, "2025-03-29", math.nan, 1.0, "tree"),
    ("A", 8, " 2025-03-25", 10.0, 1.0, "tree"),
    ("A", 9, "02/30/2025", 10.0, 1.0, "tree"),
)
DOCUMENT_TABLES = {
    "index_writes": DOCUMENTS,
    "price_bars": feed(A=opening(12.0, (30, 8.0))),
}


def test_index_audit_counts_each_issue_type(check):
    check("index_audit", [("forecasts", "A.csv", 9, 5, 2, 2, 2, 9)], **DOCUMENT_TABLES)


def test_forecast_accuracy_is_measured_against_bars_with_subtotals(check):
    expected = [
        ("month", "lrm", "2025-03", 1, 1.0, 0.1, 0.1),
        ("month", "lrm", "2025-02", 1, 3.0, 0.3, -0.3),
    ]
    expected += [
        ("month", "unknown", "2025-03", 1, 0.0, 0.0, 0.0),
        ("model", "unknown", "all", 1, 0.0, 0.0, 0.0),
    ]
    expected += [("model", "lrm", "all", 2, math.sqrt(5), 0.2, -0.1)]
    expected += [("total", "all", "all", 3, math.sqrt(10 / 3), 0.4 / 3, -0.2 / 3)]
    check("published_forecast_accuracy", expected, **DOCUMENT_TABLES)


def test_index_repair_keeps_latest_valid_document_per_day(check):
    expected_by_doc_no = {
        1: ("kept", "2025-03-28", 10.000009, 11.0, "lrm"),
        2: ("updated", "2025-02-28", 10.0, 7.0, "lrm"),
    }
    expected_by_doc_no |= {
        4: ("updated", "2025-03-26", 10.0, 10.0, "tree"),
        7: ("kept", "2025-03-29", math.nan, 1.0, "tree"),
    }
    expected_by_doc_no |= {
        doc_no: ("repeated" if doc_no == 3 else "unusable", *[None] * 4)
        for doc_no in (3, 5, 6, 8, 9)
    }
    expected = [
        ("forecasts", "A.csv", doc_no, *fields)
        for doc_no, fields in expected_by_doc_no.items()
    ]
    check("repair_forecast_index", expected, **DOCUMENT_TABLES)


def test_model_switches_pair_runs_per_ticker_and_skip_null_models(check):
    runs = [
        ("A", 1, "lrm"),
        ("B", 1, "lrm"),
        ("A", 2, "forest"),
        ("A", 1, None),
        ("A", 1, "tree"),
        ("B", 1, "lrm"),
    ]
    runs += [("B", 1, "tree")]
    index_writes = writes(
        *((ticker, doc_no, None, None, None, model) for ticker, doc_no, model in runs)
    )
    expected = [
        ("forecasts", "lrm", "tree", 2, 2, 2 / 3),
        ("forecasts", "lrm", "lrm", 1, 1, 1 / 3),
    ]
    check("model_switches", expected, index_writes=index_writes * 2)


def test_corporate_actions_apply_after_first_bar_through_last_bar(check):
    actions = make_corporate_actions(
        ("A", DAYS[0] + timedelta(1), (9, 1)),
        ("A", DAYS[0], (3, 1)),
        ("A", DAYS[0], (2, 1), None),
        ("A", DAYS[1], 5.0),
        ("A", DAYS[2], 20.0),
        ("A", DAYS[2], (9, 1)),
        ("A", DAYS[2], (9, 1), "withdrawn"),
        ("A", DAYS[3], (9, 1)),
    )
    adjusted = [
        (1.0, 1.0, 8.0, 100.0),
        (0.5, 1.0, 7.5, 200.0),
        (0.5, 0.75, None, 200.0),
        (0.5, 0.75, 7.5, 200.0),
    ]
    expected = [
        ("A", day, *factors, *[price] * 4, volume)
        for day, (*factors, price, volume) in zip(DAYS, adjusted)
    ]
    bars = feed(A=[8.0, 15.0, math.nan, 20.0])
    check(
        "adjust_price_history_job", expected, price_bars=bars, corporate_actions=actions
    )


def test_split_only_series_is_flat_after_adjustment(check):
    sunday = DAYS[4] - timedelta(1)
    tomorrow = DAYS[0] + timedelta(1)
    actions = make_corporate_actions(
        ("A", sunday, (3, 1)), ("A", tomorrow, (2, 1)), ("A", DAYS[2], 0.01)
    )
    expected = [
        ("A", 5, DAYS[4], 1.0, 0.1, 0.0, 0.0, 0.1),
        ("A", 6, DAYS[5], 1 / 3, 0.1, 0.0, 0.0, 0.1),
    ]
    bars = feed(A=[0.1] * 5 + [0.3] * 86)
    check(
        "split_adjusted_profiles",
        expected,
        "r IN (5, 6)",
        price_bars=bars,
        corporate_actions=actions,
    )


def test_splits_are_reconciled_against_next_valid_bar(check):
    series = {"EDGE": [15.0, 10.0], "JUMP": [16.0, 10.0], "OK": [6.25, None, 20.0]}
    series |= {"WRONG": [3.0, 10.0], "CALM": [9.0] * 2}
    actions = make_corporate_actions(
        *[(ticker, DAYS[0], (2, 1)) for ticker in ("OK", "WRONG", "CALM")],
        ("OK", DAYS[1], (2, 1)),
    )
    expected = [
        ("JUMP", DAYS[0], 0, 1.6, 1.0, "unannounced"),
        ("OK", DAYS[0], 2, 0.3125, 0.25, "consistent"),
    ]
    expected += [
        ("WRONG", DAYS[0], 1, 0.3, 0.5, "wrong_ratio"),
        ("CALM", DAYS[0], 1, 1.0, 0.5, "no_jump"),
    ]
    check(
        "reconcile_splits_with_feed",
        expected,
        price_bars=feed(**series),
        corporate_actions=actions,
    )
