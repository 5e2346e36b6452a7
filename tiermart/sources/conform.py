"""Holding rows to a declared table contract.

A row conforms when every text value fits the 50-character limit of the feed
contract. Conforming rows pass on in declared column order and types; each
over-long value of a misfit row is reported once in a rejects frame, so the
row can be quarantined with its feed name instead of being silently cut.
Both outputs are narrow, per-row projections: no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiermart.functions import text_length
from tiermart.sources.schemas import BRONZE, TEXT_LIMIT, text_columns


@dataclass(frozen=True)
class Conformed:
    """Rows that meet the contract and one row per offending value of the others."""

    rows: DataFrame
    rejects: DataFrame


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def fits(schema: StructType, limit: int = TEXT_LIMIT):
    """Predicate: every text column of ``schema`` is NULL or at most ``limit`` characters."""
    cond = F.lit(True)
    for name in text_columns(schema):
        cond = cond & F.coalesce(text_length(name) <= limit, F.lit(True))
    return cond


def conform_schema(
    df: DataFrame, schema: StructType, table_name: str, limit: int = TEXT_LIMIT
) -> Conformed:
    """Split ``df`` into conforming rows and the offending text values of the rest."""
    typed = _typed(df, schema)
    texts = text_columns(schema)
    rows = typed.filter(fits(schema, limit))
    if not texts:
        rejects = typed.limit(0).select(
            F.lit(table_name).alias("table_name"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("value"),
            F.lit(None).cast("int").alias("value_length"),
        )
        return Conformed(rows, rejects)
    offending = F.filter(
        F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("value"),
                text_length(c).cast("int").alias("value_length"),
            )
            for c in texts
        ]),
        lambda v: v["value_length"] > limit,
    )
    rejects = (
        typed.filter(~fits(schema, limit))
        .select(F.explode(offending).alias("v"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("v.column_name").alias("column_name"),
            F.col("v.value").alias("value"),
            F.col("v.value_length").alias("value_length"),
        )
    )
    return Conformed(rows, rejects)


def conform_feed(df: DataFrame, name: str) -> Conformed:
    """``conform_schema`` against the declared contract of feed ``name``."""
    return conform_schema(df, BRONZE[name], name)
