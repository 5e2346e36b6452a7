"""Date expressions used by the cleansing rules and the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiermart.functions._cols import ColumnOrName, col


def parse_int_date(c: ColumnOrName) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    Only values with exactly eight digits that name a real calendar day parse;
    0, short or long values and impossible days such as month 13 give NULL
    instead of failing the load.
    """
    c = col(c)
    year = F.call_function("div", c, F.lit(10_000))
    month = F.pmod(F.call_function("div", c, F.lit(100)), F.lit(100))
    day = F.pmod(c, F.lit(100))
    # Integer arithmetic only, no text formatting or parsing per value; an
    # impossible day such as 31 April or month 13 gives NULL.
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.between(10_000_000, 99_999_999), midnight.cast("date"))


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end``.

    31 January to 1 February counts as one month, the way business users count
    months, unlike ``months_between``.
    """
    start, end = col(start), col(end)
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def year_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Year boundaries crossed from ``start`` to ``end`` (not full years)."""
    return F.year(col(end)) - F.year(col(start))


def first_of_month(c: ColumnOrName) -> Column:
    """First day of the month, kept as a date."""
    return F.trunc(col(c), "month")


def month_label(c: ColumnOrName) -> Column:
    """Label such as ``2013-Jan``: four-digit year, dash, English month abbreviation."""
    return F.date_format(col(c), "yyyy-MMM")


def date_literal(value: dt.date) -> Column:
    """A date parameter as a typed literal."""
    return F.lit(value).cast("date")


def load_stamp(as_of: dt.date) -> Column:
    """Midnight of ``as_of`` as a timestamp without time zone.

    Casting the date avoids any dependence on the session or driver time zone.
    """
    return F.lit(as_of).cast("date").cast("timestamp_ntz")


def years_before(as_of: dt.date, years: int) -> Column:
    """The date ``years`` calendar years before ``as_of``."""
    return F.add_months(date_literal(as_of), -12 * years)
