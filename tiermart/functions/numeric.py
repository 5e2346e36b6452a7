"""Integer arithmetic with the warehouse's rounding rules.

Money and counts are whole numbers. Means and ratios truncate toward zero,
which Spark's ``div`` does; ``/`` and ``avg`` would give doubles instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiermart.functions._cols import ColumnOrName, col


def int_div(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator div denominator`` truncated toward zero; NULL when dividing by 0.

    ANSI mode raises on a zero divisor, so the divisor is wrapped in ``nullif``.
    """
    return F.call_function(
        "div", col(numerator).cast("long"), F.nullif(col(denominator).cast("long"), F.lit(0))
    )


def int_mean(values: ColumnOrName) -> Column:
    """Aggregate: sum of the non-NULL values divided by their number, truncated.

    NULL when no value exists. Both parts are partial aggregates, so the mean
    combines map-side like ``sum`` and ``count``.
    """
    c = col(values)
    return int_div(F.sum(c.cast("long")), F.count(c))


def long_sum(values: ColumnOrName) -> Column:
    """Aggregate: sum widened to ``bigint`` so that int money cannot overflow."""
    return F.sum(col(values).cast("long"))


def div_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator div denominator``, 0 when the denominator is 0.

    A NULL denominator still gives NULL.
    """
    d = col(denominator)
    return F.when(d == 0, F.lit(0).cast("long")).otherwise(int_div(numerator, d))


def percent_text(ratio_percent: ColumnOrName) -> Column:
    """A percentage rounded half away from zero to 3 decimals, without trailing zeros, then ``%``.

    ``12.5%``, ``50%``, ``33.333%``.
    """
    rounded = F.round(col(ratio_percent), 3)
    return F.concat(F.call_function("format_number", rounded, F.lit("0.###")), F.lit("%"))
