"""Calendar months of a sale date, month exclusion and active-day counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The month the chain's analyses leave out by default: the data stops part way
# through August 2005, so that month is incomplete.
SKIPPED_MONTH = (2005, 8)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(date: str | Column = "saledate") -> Column:
    return F.year(_col(date))


def month_of(date: str | Column = "saledate") -> Column:
    return F.month(_col(date))


def _month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_month(date: str | Column, year: int, month: int) -> Column:
    """True when ``date`` falls in the given calendar month.

    Written as a date range so that the predicate reaches the Parquet scan.
    """
    start, end = _month_bounds(year, month)
    d = _col(date)
    return (d >= F.lit(start)) & (d < F.lit(end))


def in_months(date: str | Column, *months: int, years=range(2000, 2010)) -> Column:
    """True when ``date`` falls in one of the calendar ``months`` of any year.

    A month number alone does not reach the Parquet scan.  So the months of
    ``years``, the chain's time, are given as date ranges too, with which the scan
    skips files and row groups of other months; dates before and after those
    years are always read.
    """
    d = _col(date)
    ranges = (d < F.lit(dt.date(years[0], 1, 1))) | (d >= F.lit(dt.date(years[-1] + 1, 1, 1)))
    for year in years:
        for month in months:
            ranges = ranges | in_month(d, year, month)
    return ranges & F.month(d).isin(*months)


def outside_months(date: str | Column, months=(SKIPPED_MONTH,)) -> Column:
    """Keep-predicate that drops the given year-months; rows with a NULL date stay.

    Written as NULL-or-outside-the-range comparisons, which Spark pushes to
    the Parquet scan; line files in load order are nearly sorted by sale
    date, so the scan can skip whole row groups.
    """
    d = _col(date)
    keep = F.lit(True)
    for year, month in months:
        start, end = _month_bounds(year, month)
        keep = keep & (d.isNull() | (d < F.lit(start)) | (d >= F.lit(end)))
    return keep


def day_mask(date: str | Column = "saledate", when: Column | None = None) -> Column:
    """Aggregate: a bit for each day of month among the group's dates; masks of one month can be OR-ed."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(_col(date)) - 1)
    if when is not None:
        bit = F.when(when, bit)
    return F.bit_or(bit)


def active_days(date: str | Column = "saledate", when: Column | None = None) -> Column:
    """Aggregate: the number of distinct days of month among the group's dates.

    Each date sets one bit of a 31-bit mask and the masks are OR-ed, so the
    count needs a single shuffle instead of the two of ``count(DISTINCT)``.
    It is exact only when the group fixes both year and month.
    """
    return F.coalesce(F.bit_count(day_mask(date, when)), F.lit(0)).cast("long")


def days_in_month(date: str | Column = "saledate") -> Column:
    """Calendar length of the month of ``date``."""
    return F.dayofmonth(F.last_day(_col(date)))
