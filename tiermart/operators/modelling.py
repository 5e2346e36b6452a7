"""Dimensional modelling operators: surrogate keys, master data, lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermart.functions import UNKNOWN
from tiermart.functions._cols import ColumnOrName, col
from tiermart.operators.joins import left_lookup
from tiermart.operators.ordering import with_row_number


def surrogate_key(df: DataFrame, name: str, order: Sequence[Column]) -> DataFrame:
    """Prepend ``name``: a dense ``bigint`` key 1..N in the total order ``order``.

    Computed by range buckets and broadcast offsets, never by a
    single-partition window, so the key does not depend on partitioning and
    no task has to hold the whole table.
    """
    numbered = with_row_number(df, order, name)
    return numbered.select(name, *df.columns)


def prefer_master(master: ColumnOrName, fallback: ColumnOrName, unknown: str = UNKNOWN) -> Column:
    """The master value unless it is unknown or NULL, then the fallback, then ``unknown``."""
    m = col(master)
    return F.when(m != F.lit(unknown), m).otherwise(F.coalesce(col(fallback), F.lit(unknown)))


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Open-ended versions: rows whose ``end`` is NULL."""
    return df.filter(F.col(end).isNull())


def lookup_keys(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    key: str,
    max_broadcast_rows: int | None = None,
    key_counts_from: DataFrame | None = None,
    dim_rows: int | None = None,
) -> DataFrame:
    """Attach the dimension's surrogate ``key`` to each fact row.

    Unmatched rows stay, with a NULL key; repeated natural keys in the
    dimension multiply rows. Heavy natural keys are salted (see ``left_lookup``).
    """
    return left_lookup(
        fact, dim, fact_key, dim_key, [key], max_broadcast_rows, key_counts_from, dim_rows
    )
