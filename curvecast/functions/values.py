"""Scalar column expressions."""

import math
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinities. Spark orders NaN above infinity, so one comparison is enough."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def is_positive(value: ColumnOrName) -> Column:
    """Check that the value is finite and greater than 0. Never returns null."""
    return is_finite(value) & (as_column(value) > 0)


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(F.abs(value) < math.inf, as_column(value))


def mid_price(open_price: ColumnOrName, close_price: ColumnOrName) -> Column:
    """Return the midpoint of a bar's open and close, which is the forecast target."""
    return (as_column(open_price) + as_column(close_price)) / 2


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0. Otherwise, nulls propagate."""
    return F.when(denominator == 0, 0.0).otherwise(F.try_divide(numerator, denominator))


def pushdown_barrier(*columns: ColumnOrName) -> Column:
    """Select the given columns while blocking predicate pushdown on them.

    Spark pushes a filter below a projection by duplicating its expressions, regardless of their cost. It does
    not do so for a generator's output, so the columns are wrapped in a single-row generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def to_utc_timestamp_ntz(timestamp: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal to compare with table columns. A naive ``timestamp`` is assumed UTC."""
    naive_utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return F.lit(naive_utc.isoformat()).cast("timestamp_ntz")
