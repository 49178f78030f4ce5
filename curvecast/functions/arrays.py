"""Arithmetic on arrays of doubles, each holding one ticker's window in a single row.

Sums are computed in array order, so results do not depend on partitioning.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from curvecast.functions.values import ColumnOrName, as_column


def collect_sorted(
    value: ColumnOrName, order_by: ColumnOrName, where: Column | None = None
) -> Column:
    """Aggregate a group's values, nulls included, into an array sorted by ``order_by``."""
    entry = F.struct(
        as_column(order_by).alias("order"), as_column(value).alias("value")
    )
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )["value"]


def map_with(
    values: ColumnOrName,
    shared_arg: ColumnOrName,
    f: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``f(value, shared_arg)`` to every element.

    Spark evaluates expressions captured by a lambda once per element; ``shared_arg`` is evaluated once per array.
    """
    return F.zip_with(values, F.array_repeat(shared_arg, F.size(values)), f)


def slice_by_recency(values: ColumnOrName, span: range, lag: int = 0) -> Column:
    """Slice a newest-first array at the 1-based positions in ``span``, shifted ``lag`` bars earlier."""
    return F.slice(values, span.start + lag, len(span))


def total(values: ColumnOrName) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def mean(values: ColumnOrName) -> Column:
    return F.try_divide(total(values), F.size(values))


def sum_of_squares(values: ColumnOrName) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value * value)


def root_mean_square(values: ColumnOrName) -> Column:
    return F.sqrt(F.try_divide(sum_of_squares(values), F.size(values)))


def plus(left: ColumnOrName, right: ColumnOrName) -> Column:
    return F.zip_with(left, right, lambda a, b: a + b)


def subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    return F.zip_with(left, right, lambda a, b: a - b)


def times(values: ColumnOrName, factor: ColumnOrName) -> Column:
    return map_with(values, factor, lambda value, multiplier: value * multiplier)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return total(F.zip_with(left, right, lambda a, b: a * b))


def mean_centre(values: ColumnOrName) -> Column:
    return map_with(values, mean(values), lambda value, mean_value: value - mean_value)


def has_non_null_prefix(values: ColumnOrName, length: Column | int) -> Column:
    """Check that the first ``length`` elements exist and are non-null."""
    return F.size(F.array_compact(F.slice(values, 1, length))) == length


def hash_arrays(*arrays: ColumnOrName) -> Column:
    """Return a 128-bit hash to shuffle instead of the arrays. Numerically equal, null-free arrays hash the same."""
    return F.concat_ws(
        "-", *[F.hex(F.xxhash64(F.lit(seed), *arrays)) for seed in (1, 2)]
    )
