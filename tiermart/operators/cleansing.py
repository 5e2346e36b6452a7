"""Cleansing operators: pure ``DataFrame -> DataFrame`` steps for the silver layer.

Each takes column names and parameters and composes through
``DataFrame.transform``. All but ``keep_latest`` and
``close_validity_ranges`` are narrow projections that run without a shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tiermart.functions import (
    UNKNOWN,
    decode,
    int_div,
    load_stamp,
    parse_int_date,
    remove_all,
    standardize,
    strip_prefix as strip_prefix_expr,
    years_before,
)
from tiermart.operators.ordering import next_in_order


def _replace(df: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place, all computed from the input row (one projection)."""
    return df.select([updates[c].alias(c) if c in updates else F.col(c) for c in df.columns])


def _descending_key(df: DataFrame, column: str) -> Column:
    """A value that sorts ascending in the descending order of ``column``."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return -F.timestamp_diff("MICROSECOND", epoch, c)
    return -c


def stamp_load_time(df: DataFrame, at: dt.date, column: str = "dwh_create_date") -> DataFrame:
    """Add the load stamp: midnight of ``at`` as a timestamp without time zone."""
    return df.withColumn(column, load_stamp(at))


def keep_latest(
    df: DataFrame, keys: Sequence[str], latest: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Newest row per key: rows with a NULL key are dropped.

    The winner has the largest ``latest`` value, a NULL value losing to any
    value; equal candidates are ordered by ``tie_break`` ascending with NULLs
    first, then by the remaining columns, so exact repeated rows count once.
    The choice is a ``min`` over an ordering struct, which Spark combines
    map-side: a key that holds a large share of the rows never has to fit into
    one task, and the result does not depend on input order.
    """
    rest = [c for c in df.columns if c not in keys and c != latest and c not in tie_break]
    ordering = F.struct(
        F.col(latest).isNull().alias("__missing"),
        _descending_key(df, latest).alias("__newest"),
        *[F.col(c).alias(f"__tie{i}") for i, c in enumerate(tie_break)],
        *[F.col(c).alias(f"__rest{i}") for i, c in enumerate(rest)],
        F.struct(*[F.col(c) for c in df.columns]).alias("__row"),
    )
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (
        df.filter(present)
        .groupBy(*keys)
        .agg(F.min(ordering).alias("__winner"))
        .select([F.col(f"__winner.__row.{c}").alias(c) for c in df.columns])
    )


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove leading and trailing spaces from ``cols``."""
    return _replace(df, {c: F.trim(F.col(c)) for c in cols})


def decode_codes(
    df: DataFrame, column: str, mapping: Mapping[str, str], default: str = UNKNOWN
) -> DataFrame:
    """Replace a code by its label; trimmed, upper-cased codes are looked up."""
    return _replace(df, {column: decode(column, mapping, default)})


def standardize_values(
    df: DataFrame, column: str, aliases: Mapping[str, str], blank: str = UNKNOWN
) -> DataFrame:
    """Known aliases take their canonical name; blank or NULL becomes ``blank``."""
    return _replace(df, {column: standardize(column, aliases, blank)})


def split_composite_key(
    df: DataFrame, column: str, prefix_col: str, prefix_len: int = 5, rest_from: int = 7
) -> DataFrame:
    """Split a key into a category prefix and the remainder.

    ``prefix_col`` gets the first ``prefix_len`` characters with every ``-``
    turned into ``_``; ``column`` keeps the characters from ``rest_from`` on.
    ``prefix_col`` is placed right before ``column``.
    """
    raw = F.col(column)
    prefix = F.replace(F.substring(raw, 1, prefix_len), F.lit("-"), F.lit("_"))
    rest = F.substring(raw, rest_from, 2_147_483_647)
    out = []
    for c in df.columns:
        if c == prefix_col:
            continue
        if c == column:
            out.extend([prefix.alias(prefix_col), rest.alias(column)])
        else:
            out.append(F.col(c))
    return df.select(out)


def fill_defaults(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs in the given columns by their defaults."""
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def close_validity_ranges(
    df: DataFrame, keys: Sequence[str], start: str, end: str, tie_break: Sequence[str]
) -> DataFrame:
    """Rebuild ``end`` of each version: the next version's start minus one day.

    Versions of one entity share ``keys`` (NULL keys form one group) and are
    ordered by ``start`` (NULL first) then ``tie_break``; the last version is
    open-ended (NULL). The end date sent by the source is ignored. ``start`` is
    reduced to its date part.
    """
    order = [F.col(start).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    with_next = next_in_order(df, keys, order, start, "__next_start")
    return _replace(
        with_next,
        {
            start: F.to_date(F.col(start)),
            end: F.date_sub(F.to_date(F.col("__next_start")), 1),
        },
    ).drop("__next_start")


def parse_int_dates(df: DataFrame, cols: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Parse ``yyyyMMdd`` integers to dates; invalid values become NULL.

    ``cols`` lists columns parsed in place, or maps each output column to the
    raw column it is parsed from.
    """
    sources = dict(cols) if isinstance(cols, Mapping) else {c: c for c in cols}
    return _replace(df, {out: parse_int_date(src) for out, src in sources.items()})


def repair_sales(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Derive a missing or inconsistent amount or price from the other values.

    Amount becomes ``quantity * |price|`` when it is NULL, not positive, or
    differs from that product; price becomes ``amount div quantity`` when it is
    NULL or not positive. Both rules read the raw values only, so they are
    computed in one projection. A value beyond the int range becomes NULL.
    """
    a, q, p = F.col(amount), F.col(quantity), F.col(price)
    expected = q.cast("long") * F.abs(p.cast("long"))
    new_amount = F.when(
        a.isNull() | (a <= 0) | (a.cast("long") != expected), expected
    ).otherwise(a.cast("long"))
    new_price = F.when(p.isNull() | (p <= 0), int_div(a, q)).otherwise(p.cast("long"))
    return _replace(df, {amount: new_amount.try_cast("int"), price: new_price.try_cast("int")})


def strip_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix``, matched without regard to case."""
    return _replace(df, {column: strip_prefix_expr(column, prefix)})


def strip_separator(df: DataFrame, column: str, sep: str) -> DataFrame:
    """Remove every ``sep`` from ``column``."""
    return _replace(df, {column: remove_all(column, sep)})


def null_recent_dates(df: DataFrame, column: str, as_of: dt.date, years: int = 12) -> DataFrame:
    """NULL dates later than ``years`` before ``as_of`` (future dates included)."""
    c = F.col(column)
    return _replace(df, {column: F.when(c <= years_before(as_of, years), c)})
