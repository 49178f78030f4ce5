"""Split price series into labelled training and scoring examples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.functions.arrays import slice_by_recency
from curvecast.functions.values import mid_price
from curvecast.operators.series import build_feed_series
from curvecast.settings import BOTH_PRICES, ForecastSettings

_SERIES_COLUMN = {"open": "opens", "close": "closes"}


def features_at(
    span: range, settings: ForecastSettings, feature: str | None = None
) -> Column:
    """Return the feature values for the examples whose labels are at the recency ranks in ``span``."""
    return slice_by_recency(
        _SERIES_COLUMN[feature or settings.feature], span, settings.feature_lag
    )


def labels_at(span: range, lag: int = 0) -> Column:
    """Return the mid prices at the recency ranks in ``span``, lagged by ``lag`` bars."""
    return F.zip_with(
        slice_by_recency("opens", span, lag),
        slice_by_recency("closes", span, lag),
        mid_price,
    )


def with_examples(
    series: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Add the newest-first arrays ``train_x``, ``train_y``, ``score_x``, ``score_y`` and ``score_dates``.

    When both prices are features, the ``_x`` arrays hold the closes, and ``train_opens`` and ``score_opens`` the opens.
    """
    feature = settings.feature
    if feature == BOTH_PRICES:
        feature = "close"
        spans = {"train_opens": settings.train_span, "score_opens": settings.score_span}
        series = series.withColumns(
            {name: features_at(span, settings, "open") for name, span in spans.items()}
        )
    return series.withColumns(
        {
            "train_x": features_at(settings.train_span, settings, feature),
            "train_y": labels_at(settings.train_span),
            "score_x": features_at(settings.score_span, settings, feature),
            "score_y": labels_at(settings.score_span, settings.truth_lag),
            "score_dates": slice_by_recency("dates", settings.score_span),
        }
    )


def build_feed_examples(
    feed: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Build one row of example arrays for each ticker with enough usable bars."""
    return with_examples(build_feed_series(feed, settings.needs), settings)


def explode_examples(
    series: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
    features: Sequence[str] = ("close",),
) -> DataFrame:
    """Return one row per example with ``ticker``, ``r``, ``trade_date``, ``split``, ``features`` and ``label``."""
    recency = F.col("r")
    feature_values = [
        F.element_at(_SERIES_COLUMN[name], recency + settings.feature_lag)
        for name in features
    ]
    return (
        series.withColumn(
            "r",
            F.explode(
                F.sequence(F.lit(1 + settings.trim), F.lit(settings.train_span[-1]))
            ),
        )
        .filter(
            (recency <= settings.score_len) | (recency >= settings.train_span.start)
        )
        .select(
            "ticker",
            "r",
            F.element_at("dates", recency).alias("trade_date"),
            F.when(recency <= settings.score_len, "score")
            .otherwise("train")
            .alias("split"),
            F.array(*feature_values).alias("features"),
            mid_price(
                F.element_at("opens", recency), F.element_at("closes", recency)
            ).alias("label"),
        )
    )


def explode_forecasts(forecasts: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the scoring period's ``predictions`` array into one row per ticker and bar.

    The output columns are ``ticker``, ``doc_no`` (1-based, oldest bar first), ``trade_date``, ``trueprice``,
    ``predictprice`` and any ``extra_cols``.
    """
    oldest_first = F.reverse(F.arrays_zip("score_dates", "score_y", "predictions"))
    return forecasts.select(
        "ticker", *extra_cols, F.posexplode(oldest_first).alias("place", "bar")
    ).select(
        "ticker",
        (F.col("place") + 1).alias("doc_no"),
        F.col("bar.score_dates").alias("trade_date"),
        F.col("bar.score_y").alias("trueprice"),
        F.col("bar.predictions").alias("predictprice"),
        *extra_cols,
    )
