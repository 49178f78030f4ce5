"""Adjust prices for splits and dividends, and reconcile corporate action notices against prices.

Each ticker's bars and actions are merged into one timeline, where an action sorts just before its ex-date's bar.
Only current versions are included, so timeline size is bounded by the calendar no matter how often rows were resent.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curvecast.functions.values import finite_or_null, is_positive
from curvecast.operators.curves import explode_profiles, with_curve
from curvecast.operators.series import numbered_bars, screen_series, filter_usable
from curvecast.operators.versions import BAR_KEY, current_bars, get_latest_records
from curvecast.settings import RecommendSettings

PRICE_COLUMNS = ("open", "high", "low", "close")

# A ratio of close to previous close outside this range counts as a price jump.
JUMP_LIMITS = (0.6, 1.5)
# A move is consistent with its splits if the ratio of actual to expected move is within this range.
AGREEMENT_LIMITS = (0.8, 1.25)

_LIMIT_DECIMALS = 8
# Split-adjusting a flat series leaves floating-point noise of this size, which scaling must not amplify into a curve.
_FLAT_RANGE_TOLERANCE = 1e-12


def get_current_actions(notices: DataFrame) -> DataFrame:
    """Return the latest notice per ticker, ex-date and kind, unless it withdraws the action."""
    return get_latest_records(
        notices, ["ticker", "ex_date", "kind"], "action_id"
    ).filter("status IS DISTINCT FROM 'withdrawn'")


def _split_multiplier() -> Column:
    is_valid_split = (
        (F.col("kind") == "split")
        & (F.col("old_shares") > 0)
        & (F.col("new_shares") > 0)
    )
    return F.when(is_valid_split, F.try_divide("old_shares", "new_shares"))


def _build_timeline(bars: DataFrame, actions: DataFrame) -> DataFrame:
    bar_events = bars.withColumns({"day": F.col("trade_date"), "is_bar": F.lit(True)})
    action_events = actions.withColumns(
        {"day": F.col("ex_date"), "is_bar": F.lit(False)}
    )
    return bar_events.unionByName(action_events, allowMissingColumns=True)


def _latest_to_current_window() -> WindowSpec:
    """Return a window from a ticker's latest event back to the current row, inclusive."""
    latest_first = Window.partitionBy("ticker").orderBy(F.desc("day"), F.desc("is_bar"))
    return latest_first.rowsBetween(Window.unboundedPreceding, 0)


def _preceding_window() -> WindowSpec:
    return (
        Window.partitionBy("ticker")
        .orderBy("day", "is_bar")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _next_bar_date() -> Column:
    return F.min("trade_date").over(_latest_to_current_window())


def _reverse_cumulative_product(multiplier: Column) -> Column:
    return F.coalesce(
        F.product(multiplier).over(_latest_to_current_window()), F.lit(1.0)
    )


def build_adjustment_timeline(feed: DataFrame, notices: DataFrame) -> DataFrame:
    """Return all current bars with adjustment factors, plus the actions between each ticker's first and last bar.

    Actions that cannot be applied get a ``reason``. Dividend multipliers use the last valid close before the ex-date.
    """
    previous_close = F.last(
        F.when(is_positive("close_price"), F.col("close_price")), ignorenulls=True
    ).over(_preceding_window())
    is_between_bars = (
        F.bool_or("is_bar").over(_preceding_window()) & _next_bar_date().isNotNull()
    )
    is_valid_dividend = (
        (F.col("kind") == "dividend")
        & (F.col("cash_amount") > 0)
        & (F.col("cash_amount") < F.col("price"))
    )
    dividend_multiplier = F.when(
        is_valid_dividend, 1 - F.try_divide("cash_amount", "price")
    )
    reason = (
        F.when(
            F.col("is_bar")
            | F.coalesce(_split_multiplier(), dividend_multiplier).isNotNull(),
            None,
        )
        .when(F.col("kind") == "split", "bad_shares")
        .when(F.col("kind") != "dividend", "unknown_kind")
        .when(~is_positive("cash_amount"), "bad_amount")
        .when(F.col("price").isNull(), "no_price")
        .otherwise("amount_reaches_price")
    )
    factors = {
        "split_factor": _reverse_cumulative_product(_split_multiplier()),
        "dividend_factor": _reverse_cumulative_product(dividend_multiplier),
    }
    return (
        _build_timeline(current_bars(feed), get_current_actions(notices))
        .withColumns(
            {"price": previous_close, "counts": F.col("is_bar") | is_between_bars}
        )
        .filter("counts")
        .withColumns(factors | {"reason": reason})
    )


def adjusted_bars(timeline: DataFrame) -> DataFrame:
    """Return the bars from :func:`build_adjustment_timeline`, back-adjusted relative to each ticker's latest bar."""
    split_factor = F.col("split_factor")
    dividend_factor = F.col("dividend_factor")
    prices = [
        finite_or_null(F.col(f"{name}_price") * split_factor * dividend_factor).alias(
            f"adj_{name}"
        )
        for name in PRICE_COLUMNS
    ]
    volume = F.try_divide("volume", split_factor).alias("adj_volume")
    return timeline.filter("is_bar").select(
        *BAR_KEY, split_factor, dividend_factor, *prices, volume
    )


def unusable_actions(timeline: DataFrame) -> DataFrame:
    """Return the actions from :func:`build_adjustment_timeline` that were not applied, with the ``reason``."""
    action_columns = [
        "action_id",
        "ticker",
        "ex_date",
        "kind",
        "new_shares",
        "old_shares",
        "cash_amount",
    ]
    return timeline.filter("reason IS NOT NULL").select(*action_columns, "reason")


def unusable_splits(notices: DataFrame) -> DataFrame:
    """Return each split's latest notice if it is withdrawn or has invalid share counts, with the ``reason``."""
    reason = F.when(F.col("status") == "withdrawn", "withdrawn").when(
        _split_multiplier().isNull(), "bad_shares"
    )
    splits = get_latest_records(
        notices.filter("kind = 'split'"), ["ticker", "ex_date"], "action_id"
    )
    split_columns = ["action_id", "ticker", "ex_date", "new_shares", "old_shares"]
    return splits.select(*split_columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def split_adjusted_profiles(
    feed: DataFrame,
    notices: DataFrame,
    settings: RecommendSettings = RecommendSettings(),
) -> DataFrame:
    """Return one row per ticker and bar of its return curve, adjusted for splits up to its latest bar."""
    bars = numbered_bars(feed).filter(F.col("r") <= settings.needs.last)
    bars_with_factors = (
        _build_timeline(bars, get_current_actions(notices.filter("kind = 'split'")))
        .withColumn(
            "multiplier", F.when(_next_bar_date().isNotNull(), _split_multiplier())
        )
        .withColumn("factor", _reverse_cumulative_product(F.col("multiplier")))
        .filter("is_bar")
    )
    series = filter_usable(
        screen_series(bars_with_factors, settings.needs, factors=F.col("factor"))
    )
    adjusted = series.withColumn(
        "closes", F.zip_with("closes", "factors", lambda close, factor: close * factor)
    )
    per_bar_columns = {"split_factor": "factors", "adj_close": "closes"}
    return explode_profiles(
        with_curve(adjusted, settings.window), per_bar_columns, _FLAT_RANGE_TOLERANCE
    )


def reconcile_splits(feed: DataFrame, notices: DataFrame) -> DataFrame:
    """Return each valid bar that follows a split or has a price jump, with ``move``, ``expected_move`` and ``finding``.

    A jump without a split is ``unannounced``. A split is ``consistent`` if it matches the move; otherwise it is
    ``wrong_ratio`` if the price jumped and ``no_jump`` if not. A misdated split yields ``unannounced`` and ``no_jump``.
    """

    def is_within(value: Column, limits: tuple[float, float]) -> Column:
        return F.round(value, _LIMIT_DECIMALS).between(*limits)

    bars = current_bars(feed).filter(is_positive("close_price"))
    move = F.col("move")
    expected_move = F.col("expected_move")
    is_unannounced = F.col("n_splits") == 0
    finding = (
        F.when(is_unannounced, "unannounced")
        .when(
            is_within(F.try_divide(move, expected_move), AGREEMENT_LIMITS), "consistent"
        )
        .when(~is_within(move, JUMP_LIMITS), "wrong_ratio")
        .otherwise("no_jump")
    )
    lookback_columns = {
        "previous_date": F.last("trade_date", ignorenulls=True).over(
            _preceding_window()
        ),
        "move": F.col("close_price")
        / F.last("close_price", ignorenulls=True).over(_preceding_window()),
        "follows_bar": F.last("is_bar").over(_preceding_window()),
    }
    is_normal_bar = (
        F.col("is_bar") & F.col("follows_bar") & is_within(move, JUMP_LIMITS)
    )
    # Sort the history once and drop bars with no split or jump. A bar and its splits share the key previous_date.
    return (
        _build_timeline(bars, get_current_actions(notices.filter("kind = 'split'")))
        .withColumns(lookback_columns)
        .filter(F.col("previous_date").isNotNull() & ~is_normal_bar)
        .groupBy("ticker", "previous_date")
        .agg(
            F.max("trade_date").alias("trade_date"),
            F.max("move").alias("move"),
            F.count(_split_multiplier()).cast("int").alias("n_splits"),
            F.coalesce(F.product(_split_multiplier()), F.lit(1.0)).alias(
                "expected_move"
            ),
        )
        .filter(move.isNotNull() & ~(is_unannounced & is_within(move, JUMP_LIMITS)))
        .select(*BAR_KEY, "n_splits", move, expected_move, finding.alias("finding"))
    )
