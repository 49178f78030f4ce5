"""Rank each ticker's bars by recency, validate the latest ones and collect them into one row per ticker.

A *series* has the columns ``ticker``, ``dates``, ``closes`` and, if required, ``opens``. The arrays are sorted
newest first, so element r (1-based) is the bar with recency rank r. Non-finite prices are stored as null.
Downstream computations on a series need no further shuffle.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curvecast.functions.arrays import collect_sorted
from curvecast.functions.values import finite_or_null, is_finite, is_positive
from curvecast.operators.versions import current_bars
from curvecast.settings import BarRequirements

SERIES_ARRAYS = ["dates", "opens", "closes"]
SEGMENT_BARS = 1024


def newest_first_window() -> WindowSpec:
    """Return a window over each ticker's current bars, newest first.

    Current bars are deduplicated, so a partition has at most one row per date, however often bars were resent.
    """
    return Window.partitionBy("ticker").orderBy(F.desc("trade_date"))


def numbered_bars(feed: DataFrame) -> DataFrame:
    """Return the current bars with recency rank ``r``. Invalid bars are ranked too, so windows do not shift."""
    return current_bars(feed).withColumn(
        "r", F.row_number().over(newest_first_window())
    )


def fault_struct(reason: str, first_bad_line: Column | None = None) -> Column:
    """Build a struct for the ``fault`` column, which records why a ticker failed validation."""
    return F.struct(
        F.lit(reason).alias("reason"),
        F.lit(first_bad_line).cast("int").alias("first_bad_line"),
    )


def fault(needs: BarRequirements) -> Column:
    """Aggregate a ticker's ranked bars to ``reason`` and ``first_bad_line``, or null if they meet the requirements."""
    is_required = F.col("r").between(needs.first, needs.last)
    is_valid_price = is_positive if needs.positive else is_finite
    has_valid_prices = is_valid_price("close_price")
    if needs.opens:
        has_valid_prices = has_valid_prices & is_valid_price("open_price")
    first_invalid_rank = F.min(F.when(is_required & ~has_valid_prices, F.col("r")))
    fault_expr = F.when(
        F.count_if(is_required) <= needs.last - needs.first,
        fault_struct("short_history"),
    )
    fault_expr = fault_expr.when(
        first_invalid_rank.isNotNull(), fault_struct("bad_price", first_invalid_rank)
    )
    if needs.nonzero_base:
        is_zero_base = (F.col("r") == needs.last) & (F.col("close_price") == 0)
        fault_expr = fault_expr.when(F.bool_or(is_zero_base), fault_struct("zero_base"))
    return fault_expr


def screen_series(
    ranked_bars: DataFrame,
    needs: BarRequirements,
    listed_tickers: DataFrame | None = None,
    **extra_arrays: Column,
) -> DataFrame:
    """Build and validate each ticker's series, recording any failure in ``fault``.

    If ``listed_tickers`` is given, the result has exactly those tickers; any without bars get the fault ``no_data``.
    """
    array_exprs = {
        "dates": F.col("trade_date"),
        "closes": finite_or_null("close_price"),
        **extra_arrays,
    }
    if needs.opens:
        array_exprs["opens"] = finite_or_null("open_price")
    bar = F.struct(*[value.alias(name) for name, value in array_exprs.items()])
    bars = collect_sorted(bar, "r", where=F.col("r").between(needs.first, needs.last))
    if needs.first > 1:
        # Pad the skipped leading bars with nulls so that element r is still bar r.
        bars = F.concat(F.array_repeat(F.lit(None), needs.first - 1), bars)
    series = ranked_bars.groupBy("ticker").agg(
        fault(needs).alias("fault"), bars.alias("bars")
    )
    if listed_tickers is not None:
        series = listed_tickers.join(series, "ticker", "left").withColumn(
            "fault",
            F.when(F.col("bars").isNull(), fault_struct("no_data")).otherwise(
                F.col("fault")
            ),
        )
    return series.select("ticker", "fault", *[f"bars.{name}" for name in array_exprs])


def filter_usable(screened: DataFrame) -> DataFrame:
    """Return the series that passed validation."""
    return screened.filter(F.col("fault").isNull()).drop("fault")


def skipped(screened: DataFrame) -> DataFrame:
    """Return ``ticker``, ``reason`` and ``first_bad_line`` for tickers that failed validation and must be skipped."""
    return screened.filter(F.col("fault").isNotNull()).select("ticker", "fault.*")


def screen_feed(
    feed: DataFrame,
    needs: BarRequirements,
    listed_tickers: DataFrame | None = None,
    **extra_arrays: Column,
) -> DataFrame:
    """Apply :func:`screen_series` to a bar feed. The filter on ``r`` lets Spark drop older bars early."""
    return screen_series(
        numbered_bars(feed).filter(F.col("r") <= needs.last),
        needs,
        listed_tickers,
        **extra_arrays,
    )


def build_feed_series(
    feed: DataFrame, needs: BarRequirements, **extra_arrays: Column
) -> DataFrame:
    """Build a series for each ticker in the feed that meets the requirements."""
    return filter_usable(screen_feed(feed, needs, **extra_arrays))


def get_latest_bars(feed: DataFrame, max_bars: int) -> DataFrame:
    """Return a series of up to ``max_bars`` latest bars per ticker, including tickers that fail validation."""
    return screen_feed(feed, BarRequirements(last=max_bars)).drop("fault")


def build_history_segments(
    feed: DataFrame, span: int, segment_bars: int = SEGMENT_BARS
) -> DataFrame:
    """Split full histories into overlapping segments to keep row size bounded.

    Every window of ``span`` consecutive bars is fully contained in exactly one segment. Each segment has
    newest-first ``dates`` and ``closes``, the recency rank ``r`` of its newest bar, and ``next_date``, the
    date of the bar after that one, if any.
    """
    last_segment = F.floor((F.col("r") - 1) / segment_bars)
    first_segment = F.greatest(F.floor((F.col("r") - span) / segment_bars), F.lit(0))
    return (
        numbered_bars(feed)
        .withColumn("next_date", F.lag("trade_date").over(newest_first_window()))
        .withColumn("segment", F.explode(F.sequence(first_segment, last_segment)))
        .groupBy("ticker", "segment")
        .agg(
            collect_sorted("trade_date", "r").alias("dates"),
            collect_sorted(finite_or_null("close_price"), "r").alias("closes"),
            F.min("r").alias("r"),
            F.min_by("next_date", "r").alias("next_date"),
        )
        .drop("segment")
    )
