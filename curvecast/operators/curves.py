"""Build cumulative return curves and compare them with a target ticker's curve."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvecast.functions.arrays import mean_centre, mean, subtract, sum_of_squares
from curvecast.functions.curves import return_curve, round_distance, min_max_scale
from curvecast.functions.values import is_finite
from curvecast.operators.series import build_feed_series
from curvecast.operators.skew import with_row_number
from curvecast.operators.versions import current_bars
from curvecast.session import checkpoint
from curvecast.settings import WINDOW, RecommendSettings


def with_curve(
    series: DataFrame, window: Column | int = WINDOW, bars_ago: Column | int = 0
) -> DataFrame:
    """Add ``ratios`` (the newest-first return curve) and ``mean_close``, computed over the same window of bars."""
    closes = F.slice("closes", bars_ago + 1, window + 1)
    return series.withColumns(
        {
            "ratios": return_curve(closes, window),
            "mean_close": mean(F.slice(closes, 1, window)),
        }
    )


def build_feed_curves(
    feed: DataFrame, settings: RecommendSettings = RecommendSettings()
) -> DataFrame:
    """Build the price series and return curve for each ticker with enough usable bars."""
    return with_curve(build_feed_series(feed, settings.needs), settings.window)


def explode_profiles(
    curves: DataFrame, array_cols: dict[str, str] | None = None, min_range: float = 0.0
) -> DataFrame:
    """Explode curves into one row per ticker and bar, with raw and min-max scaled returns.

    ``array_cols`` maps extra output columns to their source arrays and defaults to the close price. A curve whose
    range is below ``min_range`` is treated as flat when scaling.
    """
    return (
        curves.withColumn("scaled", min_max_scale("ratios", min_range))
        .select("*", F.posexplode_outer("ratios").alias("pos", "ratio"))
        .select(
            "ticker",
            (F.col("pos") + 1).alias("r"),
            F.get("dates", "pos").alias("trade_date"),
            *[
                F.get(array, "pos").alias(name)
                for name, array in (array_cols or {"close_price": "closes"}).items()
            ],
            "ratio",
            F.get("scaled", "pos").alias("ratio_norm"),
            "mean_close",
        )
    )


def align_with_target(curves: DataFrame, target: str) -> DataFrame:
    """Return per-bar differences between the target's curve and every other curve, joined by position, not date."""
    points = explode_profiles(curves)
    target_points = points.filter(F.col("ticker") == target).toDF(
        *[f"target_{name}" for name in points.columns]
    )
    # The broadcast side is a single curve, and its scan is filtered to the target ticker.
    aligned = points.filter(F.col("ticker") != target).join(
        F.broadcast(target_points), F.col("r") == F.col("target_r")
    )
    return aligned.selectExpr(
        "ticker",
        "r",
        "target_trade_date AS target_date",
        "trade_date AS ticker_date",
        "target_ratio - ratio AS diff",
        "target_ratio_norm - ratio_norm AS diff_norm",
    )


def compare_with_target(curves: DataFrame, target: str, *extra_cols: str) -> DataFrame:
    """Compute five similarity metrics between the target and every other ticker, passing through ``extra_cols``.

    ``ssd`` is the sum of squared differences between two curves and ``diff_var`` the sample variance of the
    differences. The ``_norm`` variants use scaled curves to compare shape only. ``price_gap`` is the absolute
    difference between mean closes.
    """

    def sample_variance(diff_col: str) -> Column:
        return F.try_divide(sum_of_squares(mean_centre(diff_col)), F.size(diff_col) - 1)

    scaled = curves.select(
        "ticker",
        "ratios",
        min_max_scale("ratios").alias("scaled"),
        "mean_close",
        *extra_cols,
    )
    target_curve = (
        scaled.filter(F.col("ticker") == target).select(F.array(F.struct("*"))).scalar()
    )
    return (
        scaled.filter(F.col("ticker") != target)
        .withColumn("own", F.explode(target_curve))
        .withColumns(
            {
                "diff": subtract("own.ratios", "ratios"),
                "diff_norm": subtract("own.scaled", "scaled"),
            }
        )
        .select(
            F.col("own.ticker").alias("target"),
            "ticker",
            round_distance(sum_of_squares("diff")).alias("ssd"),
            round_distance(sum_of_squares("diff_norm")).alias("ssd_norm"),
            round_distance(sample_variance("diff")).alias("diff_var"),
            round_distance(sample_variance("diff_norm")).alias("diff_var_norm"),
            F.abs(F.col("own.mean_close") - F.col("mean_close")).alias("price_gap"),
            *extra_cols,
        )
    )


def rank_on_target_dates(
    feed: DataFrame, target: str, window: int = WINDOW, max_stale_days: int = 7
) -> DataFrame:
    """Rank tickers by their distance from the target, measured on the target's trading days.

    Missing closes are forward-filled for up to ``max_stale_days`` days, so holidays and trading halts
    do not shift a curve. Only the required date range is read from the feed.
    """
    bars = current_bars(feed).filter(is_finite("close_price"))
    target_bars = (
        bars.filter(F.col("ticker") == target)
        .orderBy(F.desc("trade_date"))
        .limit(window + 1)
    )
    date_spine = checkpoint(
        target_bars.selectExpr(
            "ticker AS target", "trade_date AS day", "close_price AS own"
        )
    )
    first_day, last_day, target_base = date_spine.agg(
        F.min("day"), F.max("day"), F.min_by("own", "day")
    ).first()

    ticker_window = Window.partitionBy("ticker")
    next_date = F.lead("trade_date").over(ticker_window.orderBy("trade_date"))
    filled_bars = (
        bars.filter(F.col("ticker") != target)
        .filter(
            F.col("trade_date").between(
                F.date_sub(F.lit(first_day), max_stale_days), last_day
            )
        )
        .withColumn(
            "until",
            F.least(F.date_sub(next_date, 1), F.date_add("trade_date", max_stale_days)),
        )
        .withColumn("day", F.explode(F.sequence("trade_date", "until")))
        .join(F.broadcast(date_spine), "day")
        .withColumn("base", F.min_by("close_price", "day").over(ticker_window))
    )
    diff = (F.try_divide("own", F.lit(target_base)) - 1) - (
        F.try_divide("close_price", "base") - 1
    )
    distances = (
        filled_bars.groupBy("target", "ticker")
        .agg(
            F.count(diff).alias("n_days"),
            round_distance(F.sum(diff * diff)).alias("ssd"),
            F.count_if(F.col("day") > F.col("trade_date"))
            .cast("int")
            .alias("n_filled"),
        )
        .filter(F.col("n_days") == window + 1)
    )
    ranked = with_row_number(distances, ["target"], ["ssd", "ticker"], "rank")
    return ranked.select("ticker", "ssd", "n_filled", F.col("rank").cast("int"))
