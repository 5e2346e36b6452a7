"""Column profiles of tables: position, type and NULL count of every column.

One aggregate per table counts the NULLs of all its columns in a single
pass; the one-row result is unpivoted into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, position, data_type, null_count`` for each column of ``df``."""
    fields = df.schema.fields
    counts = df.agg(*[
        F.count(F.when(F.col(f"`{f.name}`").isNull(), F.lit(1))).alias(f"c{i}")
        for i, f in enumerate(fields)
    ])
    stacked = counts.unpivot([], [f"c{i}" for i in range(len(fields))], "slot", "null_count")
    described = F.create_map(*[
        x
        for i, f in enumerate(fields)
        for x in (
            F.lit(f"c{i}"),
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            ),
        )
    ])
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        described[F.col("slot")]["column_name"].alias("column_name"),
        described[F.col("slot")]["position"].cast("int").alias("position"),
        described[F.col("slot")]["data_type"].alias("data_type"),
        F.col("null_count").cast("long").alias("null_count"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, stacked."""
    frames = [column_profile(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
