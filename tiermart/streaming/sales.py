"""Incremental sales loads with Structured Streaming.

Sales files that land in a folder are read as a stream in arrival order.
Each line is held to the feed contract and cleansed exactly like the batch
silver load; cleansing is per row, so the stream needs no state.

* ``stream_sales_to_silver`` appends the cleansed lines to the silver sales
  table through the file sink, whose commit log and the query's checkpoint
  make a restart resume where it stopped: no line is lost or written twice.
* ``stream_monthly_sales`` keeps running monthly totals. There is no
  watermark: a late line updates its own month however late it arrives,
  and the state holds one row per calendar month, so it stays small. Each
  micro-batch writes the complete totals as a numbered snapshot; replaying
  a batch rewrites the same snapshot, and readers take the newest one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tiermart.functions import first_of_month
from tiermart.plans.silver import DEFAULT_AS_OF, silver_sales
from tiermart.sources.conform import fits
from tiermart.sources.schemas import BRONZE

SALES = "crm_sales_details"


def read_files(spark: SparkSession, schema: StructType, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream; a backlog is one batch unless limited."""
    stream = spark.readStream.schema(schema)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(source_dir)


def read_sales_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Sales files arriving in ``source_dir`` as a stream of conforming rows."""
    schema = BRONZE[SALES]
    return read_files(spark, schema, source_dir, files_per_trigger).filter(fits(schema))


def stream_sales_to_silver(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_location: str,
    as_of: dt.date = DEFAULT_AS_OF,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the incremental silver sales load; it stops once all present files are processed."""
    cleansed = silver_sales(read_sales_stream(spark, source_dir, files_per_trigger), as_of)
    return (
        cleansed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start(table_dir)
    )


def monthly_totals(cleansed_sales: DataFrame) -> DataFrame:
    """Sales, units and lines per month of the order date, over dated lines."""
    return (
        cleansed_sales.filter(F.col("sls_order_dt").isNotNull())
        .groupBy(first_of_month("sls_order_dt").alias("order_month"))
        .agg(
            F.sum(F.col("sls_sales").cast("long")).alias("total_sales"),
            F.sum(F.col("sls_quantity").cast("long")).alias("total_quantity"),
            F.count(F.lit(1)).alias("total_lines"),
        )
    )


def stream_monthly_sales(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_location: str,
    as_of: dt.date = DEFAULT_AS_OF,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the monthly totals stream; each batch writes a complete snapshot under ``out_dir``."""
    totals = monthly_totals(silver_sales(read_sales_stream(spark, source_dir, files_per_trigger), as_of))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete snapshot written by ``stream_monthly_sales``."""
    snapshots = spark.read.parquet(out_dir)
    newest = snapshots.agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(F.broadcast(newest), "batch_id").drop("batch_id")
