"""Per-bar moving averages, volatility and momentum, computed without look-ahead."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvecast.functions.arrays import collect_sorted
from curvecast.functions.values import is_finite, is_positive
from curvecast.kernels.batches import to_list_array
from curvecast.operators.versions import BAR_KEY
from curvecast.settings import WINDOW

MOMENTUM_LEN = 14


def exponential_moving_average(series: Column, alpha: float) -> Column:
    """Compute the EMA of an array without nulls, seeded with its first value and using smoothing factor ``alpha``."""

    @F.arrow_udf("array<double>")
    def ema_udf(arrays: pa.Array) -> pa.Array:
        lengths = arrays.value_lengths().to_numpy()
        averages = arrays.flatten().to_numpy().copy()
        offsets = lengths.cumsum() - lengths
        for step in range(1, lengths.max(initial=0)):
            indices = offsets[lengths > step] + step
            averages[indices] = (
                alpha * averages[indices] + (1 - alpha) * averages[indices - 1]
            )
        return to_list_array(averages, lengths)

    return ema_udf(series)


def unpriced_bars(bars: DataFrame) -> DataFrame:
    """Return the current bars excluded from indicators because of an invalid close, with the ``reason``."""
    close = F.col("close_price")
    reason = (
        F.when(close.isNull(), "no_close")
        .when(~is_finite(close), "not_finite")
        .otherwise("not_positive")
    )
    return bars.filter(~is_positive(close)).select(
        *BAR_KEY, "bar_id", close, reason.alias("reason")
    )


def compute_indicators(
    bars: DataFrame, window: int = WINDOW, momentum_len: int = MOMENTUM_LEN
) -> DataFrame:
    """Compute indicators for each current bar with a positive close, skipping other bars and missing days.

    ``sma`` is the mean of ``window`` closes and ``volatility`` the sample standard deviation of ``window`` daily
    returns; both are null until the window is full. ``ema`` is the exponential moving average over the full history
    with span ``window``. ``rsi`` is the relative strength index with Wilder's smoothing, and is null until the
    price first changes.
    """
    date_window = Window.partitionBy("ticker").orderBy("trade_date")
    close = F.col("close_price")
    rolling_window = date_window.rowsBetween(1 - window, 0)
    row_num = F.row_number().over(date_window)
    rolling_stats = (
        bars.filter(is_positive(close))
        .withColumn("before", F.lag(close).over(date_window))
        .withColumn("sma", F.when(row_num >= window, F.avg(close).over(rolling_window)))
        .withColumn(
            "volatility",
            F.when(
                row_num > window,
                F.stddev_samp(close / F.col("before") - 1).over(rolling_window),
            ),
        )
    )
    bar = F.struct(
        "trade_date",
        close,
        (close - F.col("before")).alias("move"),
        "sma",
        "volatility",
    )
    # Array size is bounded: a ticker has at most one current bar per date, however often it was resent.
    histories = rolling_stats.groupBy("ticker").agg(
        collect_sorted(bar, "trade_date").alias("bars")
    )

    def smooth_changes(sign: int) -> Column:
        changes = F.transform(
            F.array_compact("bars.move"),
            lambda change: F.greatest(sign * change, F.lit(0.0)),
        )
        return exponential_moving_average(changes, 1 / momentum_len)

    emas = exponential_moving_average(F.col("bars.close_price"), 2 / (window + 1))
    smoothed = histories.withColumns(
        {"emas": emas, "gains": smooth_changes(1), "losses": smooth_changes(-1)}
    )
    avg_gain, avg_loss = (
        F.get(name, F.col("place") - 1) for name in ("gains", "losses")
    )
    return smoothed.select(
        "*", F.posexplode_outer("bars").alias("place", "bar")
    ).select(
        "ticker",
        "bar.trade_date",
        "bar.sma",
        F.get("emas", "place").alias("ema"),
        "bar.volatility",
        (100 * F.try_divide(avg_gain, avg_gain + avg_loss)).alias("rsi"),
    )
