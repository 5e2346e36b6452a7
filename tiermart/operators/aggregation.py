"""Grouped-aggregate and ranking operators shared by the analyses.

Fact lines are first aggregated by the dimension's surrogate key, which
Spark combines map-side, so a key holding a large share of the lines never
reaches one task whole. Only then are dimension attributes attached (one row
per key, so the join neither multiplies nor skews) and the per-key partial
results merged into the groups the analysis asks for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermart.operators.joins import broadcast_limit


def per_key(fact: DataFrame, key: str, aggregates: Mapping[str, Column]) -> DataFrame:
    """One row per ``key`` value (NULL being one value) with the named aggregates."""
    return fact.groupBy(key).agg(*[expr.alias(name) for name, expr in aggregates.items()])


def with_attributes(
    partials: DataFrame,
    dim: DataFrame,
    key: str,
    attributes: Sequence[str],
    dim_rows: int | None = None,
) -> DataFrame:
    """Attach dimension ``attributes`` to per-key rows; unmatched keys get NULLs.

    Rows are already totals per key, so no key is heavy and a plain join does.
    The dimension is broadcast if its known row count ``dim_rows`` is small.
    """
    lookup = dim.select(F.col(key).alias("__key"), *attributes)
    if dim_rows is not None and dim_rows <= broadcast_limit(partials.sparkSession):
        lookup = F.broadcast(lookup)
    return partials.join(lookup, F.col(key) == F.col("__key"), "left").drop("__key")


def magnitude(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    by: Sequence[str],
    measures: Mapping[str, tuple[Column, Column]],
    dim_rows: int | None = None,
) -> DataFrame:
    """Additive measures of fact lines grouped by dimension attributes ``by``.

    ``measures`` maps an output name to (per-key partial aggregate, merge
    aggregate over the partial column of the same name). Lines without a
    dimension row fall into the group whose attributes are NULL.
    """
    partials = per_key(fact, key, {name: partial for name, (partial, _) in measures.items()})
    attributed = with_attributes(partials, dim, key, [c for c in by if c != key], dim_rows)
    return attributed.groupBy(*by).agg(
        *[merge.alias(name) for name, (_, merge) in measures.items()]
    )


def sum_measure(source: str, name: str) -> tuple[Column, Column]:
    """Sum of ``source`` merged over the partial column ``name``."""
    return F.sum(F.col(source).cast("long")), F.sum(F.col(name))


def count_measure(source: str, name: str) -> tuple[Column, Column]:
    """Count of non-NULL ``source`` values merged over the partial column ``name``."""
    return F.count(F.col(source)), F.sum(F.col(name)).cast("long")


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``: each task keeps its own ``n`` best rows."""
    return df.orderBy(*order).limit(n)


def ranked(df: DataFrame, order: Sequence[Column], n: int, rank_name: str) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n (no shared ranks)."""
    best = top_n(df, order, n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), *df.columns
    )
