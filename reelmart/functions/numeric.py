"""Expressions for rounding, range checks and binning.

Spark sorts NaN above every number, so ``NaN > 5`` is true. The predicates here treat NaN as neither above nor
below any bound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnan,
    least,
    length,
    lit,
    rpad,
    when,
)


def round_half_up_sql(value_sql: str, digits: int) -> str:
    """Build SQL that scales a double, rounds half away from zero and scales it back.

    Spark's ``round(x, digits)`` rounds the double's decimal representation instead, which differs for values
    such as 1.005.
    """
    scale = 10**digits
    return f"round(({value_sql}) * {scale}) / {scale}"


def round_half_up(value_sql: str, digits: int) -> Column:
    """Return :func:`round_half_up_sql` as a column expression."""
    return expr(round_half_up_sql(value_sql, digits))


def is_finite(column: str) -> Column:
    """Check that a number is neither NaN nor infinite."""
    return F.abs(column) < float("inf")


def is_out_of_range(column: str, low: float, high: float) -> Column:
    """Check whether a number is below ``low`` or above ``high``. Never true for null or NaN."""
    return ~col(column).between(low, high) & ~isnan(column)


def clip_to_range(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to the closed interval ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def magnitude_band(column: str) -> Column:
    """Round a count down to a power of ten, or return 0 for 0. Counting digits avoids an inexact logarithm."""
    num_digits = length(col(column).cast("string"))
    return when(
        col(column) > 0, rpad(lit("1"), num_digits, "0").cast("bigint")
    ).otherwise(0)
