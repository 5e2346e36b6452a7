"""Reading the six feeds from a folder of Parquet tables.

Each feed is one Parquet table named after it. Columns are taken by name and
cast to the declared contract, so a projection later in the plan still prunes
the scan down to the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.sources.schemas import BRONZE, FEEDS


def feed_path(source_dir: str, name: str) -> str:
    """Location of feed ``name`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Feed ``name`` with its declared column order and types."""
    if name not in BRONZE:
        raise ValueError(f"unknown feed {name!r}; expected one of {', '.join(FEEDS)}")
    return typed(spark.read.parquet(feed_path(source_dir, name)), name)


def typed(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the columns of feed ``name``, in its declared order and types; others are left out."""
    return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE[name].fields])
