"""Date parsing and calendar arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridgeline.functions._util import ColumnOrName, col


def parse_int_date(c: ColumnOrName, strict: bool = False) -> Column:
    """Turn a ``yyyymmdd`` integer into a date.

    NULL, zero, any value whose decimal text (minus sign included) is not
    8 characters long, and any 8-character value that is no real calendar date
    give NULL. With ``strict=True`` an impossible 8-character date raises
    instead, as the source database does.

    The default path splits the integer arithmetically, which is several
    times cheaper per row than a date formatter.
    """
    v = col(c)
    if strict:
        s = v.cast("string")
        return F.when((v != 0) & (F.length(s) == 8), F.to_date(s, "yyyyMMdd"))
    year = F.call_function("div", v, F.lit(10000)).cast("int")
    month = (F.call_function("div", v, F.lit(100)) % 100).cast("int")
    day = (v % 100).cast("int")
    # Positive 8-digit values with a real month; the day is checked against
    # the month's length before the date is built.
    plausible = v.between(10000101, 99991231) & month.between(1, 12)
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(plausible, F.when(day.between(1, month_days), F.make_date(year, month, day)))


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col(c), "month")


def month_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``.

    ``12 * (year difference) + (month difference)``, so 31 January to
    1 February counts 1. NULL when either date is NULL.
    """
    s, e = col(start), col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def null_future_dates(c: ColumnOrName, as_of: dt.date) -> Column:
    """NULL for dates after ``as_of``; very old dates stay."""
    c = col(c)
    return F.when(c <= F.lit(as_of), c)
