"""Expressions that build and compare cumulative return curves."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curvecast.functions.arrays import (
    map_with,
    subtract,
    has_non_null_prefix,
    sum_of_squares,
)
from curvecast.functions.values import ColumnOrName, divide_or_zero
from curvecast.settings import DISTANCE_DECIMALS


def has_curve(closes: ColumnOrName, window: Column | int) -> Column:
    """Check that newest-first ``closes`` cover the full window and have a nonzero close just before it."""
    return has_non_null_prefix(closes, window) & (F.get(closes, window) != 0)


def return_curve(closes: ColumnOrName, window: Column | int) -> Column:
    """Compute the cumulative return of each close in the window, relative to the last close before the window."""
    return map_with(
        F.slice(closes, 1, window),
        F.get(closes, window),
        lambda close, base: F.try_divide(close, base) - 1,
    )


def min_max_scale(curve: ColumnOrName, min_range: float = 0.0) -> Column:
    """Scale the curve to [0, 1]. Return all zeros if it is constant or its range is below ``min_range``."""
    value_range = F.array_max(curve) - F.array_min(curve)
    value_range = F.when(value_range < min_range, 0.0).otherwise(value_range)
    stats = F.struct(F.array_min(curve).alias("low"), value_range.alias("range"))
    return map_with(
        curve, stats, lambda value, s: divide_or_zero(value - s["low"], s["range"])
    )


def round_distance(distance: ColumnOrName) -> Column:
    """Round a distance half-up to the precision used for reporting and ranking."""
    return F.round(distance, DISTANCE_DECIMALS)


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the squared Euclidean distance between two curves."""
    return sum_of_squares(subtract(left, right))
