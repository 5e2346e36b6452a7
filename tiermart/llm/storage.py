"""Intermediate tables that outlive executors.

Steps that several later steps read are written once as Parquet in the shared
checkpoint folder: a lost executor then costs a few tasks, not the lineage, and
columns a reader doesn't need are not read. The files count on Spark's own
clean-up policy for that folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tiermart.operators.ordering import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the session's checkpoint folder, and read from it."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
