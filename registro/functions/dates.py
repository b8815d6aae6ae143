"""Integer ``yyyyMMdd`` dates, sliced as text the way the reports group them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits(date: Column, start: int, length: int) -> Column:
    """Characters ``start..start+length-1`` of the date written in decimal.

    No calendar check: 20100132 gives year '2010'.  Zero gives '0' for the year
    and '' for the month; NULL stays NULL.
    """
    return F.substring(date.cast("string"), start, length)


def year(date: Column) -> Column:
    return digits(date, 1, 4)


def month(date: Column) -> Column:
    return digits(date, 5, 2)


def year_month(date: Column) -> Column:
    return digits(date, 1, 6)


def is_eight_digit(date: Column) -> Column:
    """True for 8-digit values (10000101 to 99991231), the only ones periods use."""
    return date.between(10000101, 99991231)


def _parts(date: Column) -> tuple[Column, Column, Column]:
    y = F.floor(date / 10000)
    m = F.pmod(F.floor(date / 100), F.lit(100))
    d = F.pmod(date, F.lit(100))
    return y, m, d


def is_real_day(date: Column, min_year: int = 1000, max_year: int = 9999) -> Column:
    """True when an integer ``yyyyMMdd`` is a day of the Gregorian calendar.

    Pure arithmetic (no string parsing), so it is NULL-safe, ANSI-safe and
    runs inside generated code.
    """
    y, m, d = _parts(date)
    leap = ((F.pmod(y, F.lit(4)) == 0) & (F.pmod(y, F.lit(100)) != 0)) | (F.pmod(y, F.lit(400)) == 0)
    last = (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    return (
        date.isNotNull()
        & y.between(min_year, max_year)
        & m.between(1, 12)
        & d.between(1, last)
    )


def to_day(date: Column) -> Column:
    """The calendar day of a real ``yyyyMMdd`` value, else NULL."""
    y, m, d = _parts(date)
    return F.when(is_real_day(date), F.make_date(y.cast("int"), m.cast("int"), d.cast("int")))
