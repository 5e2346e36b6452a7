"""Data-quality operators. Each returns the offending rows of any table.

Checks are plain filters, anti joins or grouped counts, so they run as one
distributed pass over the table they inspect; none collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.functions import join_key, years_before
from tiermart.operators.cleansing import repair_sales


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, and the NULL key if any row has one.

    ``row_count`` counts rows with that value; exact repeats count each time.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return counts.filter((F.col("row_count") > 1) | any_null)


def check_whitespace(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` has leading or trailing spaces; NULL values pass."""
    c = F.col(column)
    return df.filter(c != F.trim(c)).select(*keep, column)


def check_non_negative(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` is negative or missing."""
    c = F.col(column)
    return df.filter(c.isNull() | (c < 0)).select(*keep, column)


def value_domain(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a coded column, NULL included."""
    return df.select(column).distinct()


def check_validity_order(
    df: DataFrame, start: str, end: str, order_by: Sequence[str], limit: int | None = 5
) -> DataFrame:
    """Rows whose ``end`` lies before ``start``: the first ``limit`` by ``order_by``, or all."""
    bad = df.filter(F.col(end) < F.col(start))
    if limit is None:
        return bad
    return bad.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(limit)


# Plausible raw yyyyMMdd dates lie inside this inclusive range.
FIRST_PLAUSIBLE_INT_DATE = 19000101
LAST_PLAUSIBLE_INT_DATE = 20500101


def check_int_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Raw integer dates that are not positive, not eight digits, or out of range.

    One row per (row, column): ``column_name`` and ``raw_value`` (0 shown as
    NULL). NULLs are not reported. A per-row explode: no shuffle.
    """
    def bad(c: str):
        v = F.col(c)
        return (
            (v <= 0)
            | (v < 10_000_000)
            | (v > 99_999_999)
            | (v < FIRST_PLAUSIBLE_INT_DATE)
            | (v > LAST_PLAUSIBLE_INT_DATE)
        )

    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.nullif(F.col(c), F.lit(0)).alias("raw_value"),
            F.coalesce(bad(c), F.lit(False)).alias("bad"),
        )
        for c in cols
    ])
    return (
        df.select(F.explode(F.filter(entries, lambda e: e["bad"])).alias("e"))
        .select(F.col("e.column_name").alias("column_name"), F.col("e.raw_value").cast("int").alias("raw_value"))
    )


def check_date_sequence(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows whose ``first`` date lies after any of the ``later`` dates."""
    cond = F.lit(False)
    for c in later:
        cond = cond | F.coalesce(F.col(first) > F.col(c), F.lit(False))
    return df.filter(cond)


# Birth dates before this day are implausibly old.
OLDEST_PLAUSIBLE_BIRTH = dt.date(1924, 1, 1)


def check_date_range(
    df: DataFrame, column: str, as_of: dt.date, recent_years: int = 12,
    oldest: dt.date = OLDEST_PLAUSIBLE_BIRTH,
) -> DataFrame:
    """Distinct rows dated before ``oldest`` or within ``recent_years`` of ``as_of`` or later."""
    c = F.col(column)
    return df.filter((c < F.lit(oldest)) | (c > years_before(as_of, recent_years))).distinct()


def check_sales_consistency(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) that do not agree, or hold a NULL or non-positive value."""
    a, q, p = F.col(amount), F.col(quantity), F.col(price)
    bad = (
        (a.cast("long") != q.cast("long") * p.cast("long"))
        | a.isNull() | q.isNull() | p.isNull()
        | (a <= 0) | (q <= 0) | (p <= 0)
    )
    return df.filter(F.coalesce(bad, F.lit(True))).select(amount, quantity, price).distinct()


def preview_sales_repair(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Distinct raw and repaired amount and price side by side."""
    old = df.select(
        F.col(amount).alias(f"old_{amount}"), F.col(quantity), F.col(price).alias(f"old_{price}"),
        F.col(amount), F.col(price),
    )
    repaired = repair_sales(old, amount, quantity, price)
    return repaired.select(f"old_{amount}", amount, quantity, f"old_{price}", price).distinct()


def check_unmatched_keys(
    df: DataFrame, key: str, normalized: str, ref: DataFrame, ref_key: str
) -> DataFrame:
    """Rows whose ``normalized`` key matches no ``ref_key``, ignoring case and trailing spaces.

    An anti join, so NULL reference keys never hide a result.
    """
    refs = ref.select(join_key(ref_key).alias("__ref")).filter(F.col("__ref").isNotNull()).distinct()
    return df.join(refs, join_key(normalized) == F.col("__ref"), "left_anti")


def check_join_fanout(joined: DataFrame, key: str) -> DataFrame:
    """Keys that a join turned into more than one row, with their row counts."""
    return joined.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)


def check_foreign_keys(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fact rows missing any of the dimension ``keys``."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return fact.filter(cond)


def quality_report(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Check name, violation count and pass flag per check: one aggregate each, stacked."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("violation_count")).select(
            F.lit(name).alias("check_name"), F.col("violation_count").cast("long")
        )
        for name, df in checks.items()
    ]
    stacked = rows[0]
    for r in rows[1:]:
        stacked = stacked.unionByName(r)
    return stacked.select(
        "check_name", "violation_count", (F.col("violation_count") == 0).alias("passed")
    )
