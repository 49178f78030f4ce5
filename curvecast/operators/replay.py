"""Recommendations and look-alike searches as of earlier days."""

from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvecast.functions.arrays import collect_sorted
from curvecast.functions.curves import round_distance, squared_distance
from curvecast.functions.values import finite_or_null
from curvecast.kernels.distances import find_curve_positions, curves_at
from curvecast.kernels.packed_curves import pack_curves
from curvecast.operators.curves import build_feed_curves, with_curve
from curvecast.operators.peers import find_nearest_peers, build_search_pool
from curvecast.operators.recommend import rank_by_price_gap, build_peer_lists
from curvecast.operators.series import (
    SEGMENT_BARS,
    build_feed_series,
    build_history_segments,
)
from curvecast.operators.skew import SkewAwareLookup
from curvecast.operators.versions import BAR_KEY, current_bars, get_latest_records
from curvecast.session import checkpoint
from curvecast.settings import WINDOW, BarRequirements, RecommendSettings

_HISTORIES_PER_BATCH = 64


def _expand_histories(
    histories: DataFrame, expand: Callable[..., dict[str, np.ndarray]], schema: str
) -> DataFrame:
    """Turn every ticker's row into the many rows that ``expand`` makes of its other columns.

    Sliding a window along a history costs an order of magnitude less in NumPy than in array expressions.
    Lists arrive as arrays with NaN for null, and a matrix of closes in the result becomes packed curves.
    """
    fields = histories.drop("ticker").columns

    def expand_part(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [
            expand(*row)
            for row in zip(
                *(part[name].to_numpy(zero_copy_only=False) for name in fields)
            )
        ]
        source = np.repeat(
            np.arange(len(found)),
            [len(next(iter(columns.values()))) for columns in found],
        )
        stacked = {
            name: np.concatenate([columns[name] for columns in found])
            for name in found[0]
        }
        packed = {
            name: pack_curves(values)
            for name, values in stacked.items()
            if values.ndim > 1
        }
        return pa.record_batch(
            {"ticker": part["ticker"].take(source), **stacked, **packed}
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _HISTORIES_PER_BATCH):
                yield expand_part(batch.slice(start, _HISTORIES_PER_BATCH))

    return histories.mapInArrow(expand_batches, f"ticker string, {schema}")


def _daily_distances(
    feed: DataFrame, target: str, window: int, segment_bars: int
) -> DataFrame:
    """Every other ticker's distance and price gap on each day on which it and the target had a curve.

    The target's closes, at most one per calendar day, are broadcast; all other histories stay where they are.
    """
    own = (
        current_bars(feed.filter(F.col("ticker") == target))
        .select("trade_date", "close_price")
        .toArrow()
    )
    own_dates, own_closes = (
        column.to_numpy()
        for column in own.sort_by([("trade_date", "descending")]).columns
    )
    own_positions = find_curve_positions(own_closes, window)
    shared = feed.sparkSession.sparkContext.broadcast(
        (own_dates[own_positions], own_positions, own_closes)
    )

    def measure(
        dates: np.ndarray, closes: np.ndarray, next_date: np.datetime64
    ) -> dict[str, np.ndarray]:
        days, target_positions, target_closes = shared.value
        newest_then = len(dates) - np.searchsorted(dates[::-1], days, side="right")
        comparable = np.isin(newest_then, find_curve_positions(closes, window)) & ~(
            days >= next_date
        )
        target_curves, target_means = curves_at(
            target_closes, target_positions[comparable], window
        )
        curves, means = curves_at(closes, newest_then[comparable], window)
        return {
            "as_of": days[comparable],
            "ssd": ((target_curves - curves) ** 2).sum(axis=1),
            "price_gap": abs(target_means - means),
        }

    others = build_history_segments(
        feed.filter(F.col("ticker") != target), window + 1, segment_bars
    )
    return _expand_histories(
        others.select("ticker", "dates", "closes", "next_date"),
        measure,
        "as_of date, ssd double, price_gap double",
    ).withColumn("ssd", round_distance("ssd"))


def daily_recommendations(
    feed: DataFrame,
    target: str,
    settings: RecommendSettings = RecommendSettings(),
    segment_bars: int = SEGMENT_BARS,
) -> DataFrame:
    """The target's recommendations on each of its trading days; ``is_new`` marks those not in the list before."""
    by_distance = Window.partitionBy("as_of").orderBy("ssd", "ticker")
    shortlists = (
        _daily_distances(feed, target, settings.window, segment_bars)
        .withColumn("place", F.row_number().over(by_distance))
        .filter(F.col("place") <= settings.shortlist)
    )
    lists = checkpoint(rank_by_price_gap(shortlists, settings.limit, ["as_of"]))
    days = lists.agg(F.sort_array(F.collect_set("as_of"))).scalar()
    last_listed = F.lag("day_no").over(Window.partitionBy("ticker").orderBy("day_no"))
    return lists.withColumn("day_no", F.array_position(days, F.col("as_of"))).select(
        *lists.columns, (~last_listed.eqNullSafe(F.col("day_no") - 1)).alias("is_new")
    )


def find_best_historical_matches(
    feed: DataFrame,
    target: str,
    window: int = WINDOW,
    horizon: int = 20,
    segment_bars: int = SEGMENT_BARS,
) -> DataFrame:
    """The stretch of each ticker's history that is most like the target's present curve, and what followed.

    A stretch needs ``horizon`` bars after it, over which ``next_return`` is taken. The target's own
    stretches must not overlap its present one. Of equally close stretches the newest wins.
    """
    own = (
        build_feed_curves(
            feed.filter(F.col("ticker") == target), RecommendSettings(window)
        )
        .select("ratios")
        .first()
    )
    pattern = np.array(own["ratios"] if own else [])

    def measure(dates: np.ndarray, closes: np.ndarray, r: int) -> dict[str, np.ndarray]:
        positions = horizon + find_curve_positions(closes[horizon:], window)
        curves, _ = curves_at(closes, positions, window)
        return {
            "r": r + positions,
            "end_date": dates[positions],
            "ssd": ((curves - pattern) ** 2).sum(axis=1),
            "end_close": closes[positions],
            "later_close": closes[positions - horizon],
        }

    segments = build_history_segments(
        feed if own else feed.limit(0), horizon + window + 1, segment_bars
    )
    schema = "r bigint, end_date date, ssd double, end_close double, later_close double"
    best = (
        _expand_histories(
            segments.select("ticker", "dates", "closes", "r"), measure, schema
        )
        .withColumn("ssd", round_distance("ssd"))
        .filter((F.col("ticker") != target) | (F.col("r") > window))
        .groupBy("ticker")
        .agg(
            F.min(F.struct("ssd", "r", "end_date", "end_close", "later_close")).alias(
                "best"
            )
        )
    )
    next_return = finite_or_null(F.try_divide("best.later_close", "best.end_close") - 1)
    return best.select(
        "ticker", "best.end_date", "best.ssd", next_return.alias("next_return")
    )


def _effective_versions(feed: DataFrame, days: list[date], window: int) -> DataFrame:
    """Per ticker, newest bar first, the closes in force during ``days``, each with ``since`` and ``until``.

    Bars that had left the window before the first day are dropped.
    """
    first_day, last_day = (
        F.lit(pick(days, default=None)).cast("date") for pick in (min, max)
    )
    since = F.greatest(F.date_add(F.to_date("received_at"), 1), first_day)
    arrivals = feed.filter(F.col("received_at") < last_day.cast("timestamp_ntz"))
    newer_bars = Window.partitionBy("ticker").orderBy(F.unix_date("trade_date").desc())
    later_versions = Window.partitionBy(*BAR_KEY).orderBy(F.desc("bar_id"))
    pushed_back = F.count_if(F.col("since") == first_day).over(
        newer_bars.rangeBetween(Window.unboundedPreceding, -1)
    )
    superseded_on = F.min("since").over(
        later_versions.rowsBetween(Window.unboundedPreceding, -1)
    )
    version = F.struct("since", "until", "close_price")
    return (
        get_latest_records(
            arrivals.withColumn("since", since), [*BAR_KEY, "since"], "bar_id"
        )
        .withColumn("pushed_back", pushed_back)
        .filter(F.col("pushed_back") <= window)
        .withColumn("until", F.coalesce(superseded_on, F.date_add(last_day, 1)))
        .filter(F.col("since") < F.col("until"))
        .groupBy("ticker")
        .agg(F.reverse(collect_sorted(version, "trade_date")).alias("versions"))
        .select("ticker", "versions.since", "versions.until", "versions.close_price")
    )


def point_in_time_curves(
    feed: DataFrame, asked: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Every ticker's curve on each day in the ``space`` of ``asked``, from the rows received before that day began.

    ``is_asked`` marks the tickers that ``asked`` names for the day. The feed is reduced once, not once per day. A
    history makes as many curves as there are days, so it is joined before it is expanded, and the curves are packed.
    """
    days = asked.agg(F.collect_set("space")).first()[0]
    calendar = np.array(days, dtype="datetime64[D]")

    def daily_curves(
        starts: np.ndarray, ends: np.ndarray, closes: np.ndarray, asked_on: np.ndarray
    ) -> dict[str, np.ndarray]:
        in_force = (starts <= calendar[:, None]) & (calendar[:, None] < ends)
        recency = np.cumsum(in_force, axis=1)
        long_enough = recency[:, -1] > window
        # The days' windows one after the other, each with its base close.
        windows = closes[
            np.nonzero((in_force & (recency <= window + 1))[long_enough])[1]
        ]
        positions = np.arange(0, len(windows), window + 1)
        whole = np.isin(positions, find_curve_positions(windows, window))
        _, means = curves_at(windows, positions[whole], window)
        spaces = calendar[long_enough][whole]
        spans = windows.reshape(-1, window + 1)[whole]
        return {
            "space": spaces,
            "ratios": spans,
            "mean_close": means,
            "is_asked": np.isin(spaces, asked_on),
        }

    histories = (
        _effective_versions(feed, days, window)
        .join(
            asked.groupBy("ticker").agg(F.collect_set("space").alias("asked_on")),
            "ticker",
            "left",
        )
        .withColumn("asked_on", F.coalesce("asked_on", F.array().cast("array<date>")))
    )
    return _expand_histories(
        histories,
        daily_curves,
        "space date, ratios binary, mean_close double, is_asked boolean",
    )


def point_in_time_responses(
    requests: DataFrame,
    feed: DataFrame,
    settings: RecommendSettings = RecommendSettings(),
) -> DataFrame:
    """What each day's requests should have been told, from the bars that had arrived before that day."""
    asked = checkpoint(
        requests.filter(F.col("q").isNotNull())
        .groupBy(F.to_date("requested_at").alias("space"), F.col("q").alias("ticker"))
        .agg(F.count_distinct("request_id").alias("n_requests"))
    )
    pool = build_search_pool(
        point_in_time_curves(feed, asked, settings.window),
        settings.shortlist,
        F.col("is_asked"),
    )
    return (
        build_peer_lists(pool, settings.limit)
        .join(asked.withColumnRenamed("ticker", "target"), ["space", "target"])
        .select(F.col("space").alias("request_date"), "target", "n_requests", "peers")
    )


def peer_stability_report(
    feed: DataFrame, settings: RecommendSettings = RecommendSettings()
) -> DataFrame:
    """Each ticker's peers of one window ago, their distance since, and whether they are still its peers."""
    window = settings.window
    series = build_feed_series(
        feed, BarRequirements(last=2 * window + 1, opens=False, nonzero_base=True)
    )
    periods = series.filter(F.get("closes", window) != 0).withColumn(
        "space", F.explode(F.lit([0, window]))
    )
    pool = build_search_pool(
        with_curve(periods, window, bars_ago=F.col("space")), settings.shortlist
    )
    is_now = F.col("space") == 0
    pairs = (
        find_nearest_peers(pool)
        .groupBy("target", "ticker")
        .agg(
            F.max(F.when(~is_now, F.col("ssd"))).alias("ssd_then"),
            F.bool_or(is_now).alias("still_peer"),
        )
        .filter(F.col("ssd_then").isNotNull())
    )
    now = pool.filter(is_now).select("ticker", "ratios")
    with_curves = SkewAwareLookup(now, "ticker").attach_to(
        pairs.join(now.toDF("target", "target_ratios"), "target"), "target"
    )
    ssd_now = round_distance(squared_distance("target_ratios", "ratios"))
    return with_curves.select(
        "target", "ticker", "ssd_then", ssd_now.alias("ssd_now"), "still_peer"
    )
