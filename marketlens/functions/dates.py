"""Date helpers that keep predicates pushable to the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """The calendar date of ``value``; a time with an offset gives its date in UTC."""
    if isinstance(value, dt.datetime):
        return as_timestamp(value).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    """``value`` as a naive timestamp in UTC; a time without an offset is in UTC already."""
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    time = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return time if time.tzinfo is None else time.astimezone(dt.timezone.utc).replace(tzinfo=None)


def utc_now() -> dt.datetime:
    """The current time in UTC, as a naive timestamp (the session zone is UTC)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def in_year(col: Column | str, year: int) -> Column:
    """``col`` falls in calendar ``year``, as a half-open date range that the
    Parquet reader can use for row-group skipping (``year(col) = y`` cannot)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def between_dates(col: Column | str, start, end) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(as_date(start))) & (c <= F.lit(as_date(end)))
