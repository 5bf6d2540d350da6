"""Date and time expressions.

Event times are ``timestamp_ntz`` values in UTC, so nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    dayofweek,
    dayofyear,
    expr,
    floor,
    lit,
    month,
    trunc,
    when,
    year,
)

_YEAR_MONTH_DAY = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"


def parse_strict_date(column: str) -> Column:
    """Parse a year-month-day date, or return null. A plain cast would also accept ``2023`` or a trailing time."""
    return when(col(column).rlike(_YEAR_MONTH_DAY), col(column).try_cast("date"))


def day_of(column: str) -> Column:
    """Cast a timestamp to a date."""
    return col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(column), "month")


def year_and_month(column: str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date or timestamp."""
    date = day_of(column)
    return [
        year(date).cast("bigint").alias("year"),
        month(date).cast("bigint").alias("month"),
    ]


def sunday_week(column: str) -> Column:
    """Return the week of the year, 0 to 53. Weeks start on Sunday, and days before the first Sunday are week 0."""
    return floor((dayofyear(column) + 7 - dayofweek(column)) / 7)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20, 6)")


def time_slot(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window of length ``duration`` that contains ``timestamp``."""
    elapsed = timestamp - expr("TIMESTAMP_NTZ '-100000-01-01 00:00:00'")
    return call_function("div", elapsed, lit(duration))
