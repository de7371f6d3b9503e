"""Helpers for numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    covar_pop,
    greatest,
    least,
    lit,
    nanvl,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, which is exact for all 64-bit values."""
    return call_function("div", as_column(dividend), lit(divisor))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    return nanvl(as_column(value), lit(None).cast("double"))


def clamp(value: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    return least(greatest(value, low), high)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def root_mean_square(value: ColumnOrName) -> Column:
    """Compute the root mean square (RMS) of the values in a group."""
    return sqrt(avg(as_column(value) * as_column(value)))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute a group's Pearson correlation; null for a constant column, where ``corr`` raises."""
    denominator = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), denominator),
    )
