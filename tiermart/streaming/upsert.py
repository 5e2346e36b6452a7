"""Merging customer feed batches into the silver customer table.

The table is partitioned into hash buckets of ``cst_id``. A batch is reduced
to its newest row per customer, then merged only into the buckets it
touches: their stored rows and the batch rows compete under the silver rule
(latest create date, NULL dates losing, then the source values in order),
and just those buckets are rewritten. The winner is a minimum over a total
order, so merging is associative, commutative and idempotent: the table ends
the same whatever the batch sizes or their order, and replaying a batch after
a restart changes nothing. The table keeps the source values of the tie-break
columns beside the cleansed ones, so later batches compare like with like.

Merged buckets are first written aside and noted in the table's ``_merges``
log. Replacing the table's buckets comes after that, and a stop in between is
made good by the next merge, so no customer is lost.

``stream_customer_batches`` applies batch files as they land through
``foreachBatch``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiermart.operators.cleansing import keep_latest
from tiermart.operators.ordering import bucket_count, checkpoint_dir
from tiermart.plans.silver import CUSTOMER_TIE_BREAK, DEFAULT_AS_OF, cleanse_customers
from tiermart.sources.conform import fits
from tiermart.sources.schemas import BRONZE, SILVER
from tiermart.streaming.sales import read_files

CUSTOMERS = "crm_cust_info"
TIE_BREAK = CUSTOMER_TIE_BREAK
_SOURCE = {c: f"src_{c}" for c in ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")}
BUCKET = "bucket"
MERGES = "merged string, finished boolean"


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("cst_id")), F.lit(buckets)).cast("int")


def _as_source(stored: DataFrame) -> DataFrame:
    """Stored rows back in feed form, for competing with new feed rows."""
    return stored.select(
        *[F.col(_SOURCE.get(f.name, f.name)).alias(f.name) for f in BRONZE[CUSTOMERS].fields]
    )


def _as_stored(winners: DataFrame, as_of: dt.date, buckets: int) -> DataFrame:
    """Feed-form winners as table rows: silver columns, source columns and bucket."""
    with_sources = winners.select("*", *[F.col(c).alias(s) for c, s in _SOURCE.items()])
    cleansed = cleanse_customers(with_sources, as_of, keep=tuple(_SOURCE.values()))
    return cleansed.withColumn(BUCKET, _bucket(buckets))


def _bucket_count(spark: SparkSession, table_dir: str, requested: int | None) -> int:
    """The table's bucket count, fixed when the table is created.

    It is kept in ``_bucketing`` beside the data (Spark skips folders starting
    with ``_`` when it reads the table), so a later merge with another session
    setting still sends each id to the bucket that holds it.
    """
    path = f"{table_dir.rstrip('/')}/_bucketing"
    try:
        return int(spark.read.parquet(path).first()["buckets"])
    except AnalysisException:
        n = requested or bucket_count(spark)
        spark.createDataFrame([(n,)], "buckets int").coalesce(1).write.parquet(path)
        return n


def read_customer_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged silver customer table, in the silver schema."""
    return spark.read.parquet(table_dir).select(*SILVER[CUSTOMERS].names)


def _note(spark: SparkSession, table_dir: str, merged: str, finished: bool) -> None:
    spark.createDataFrame([(merged, finished)], MERGES).coalesce(1).write.mode("append").parquet(f"{table_dir.rstrip('/')}/_merges")


def _replace_buckets(spark: SparkSession, table_dir: str, merged: str) -> None:
    """Put the merged buckets in place of the table's; repeating it changes nothing."""
    (
        spark.read.parquet(merged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(table_dir)
    )
    _note(spark, table_dir, merged, finished=True)


def _finish_stopped_merge(spark: SparkSession, table_dir: str) -> None:
    try:
        log = spark.read.schema(MERGES).parquet(f"{table_dir.rstrip('/')}/_merges")
    except AnalysisException:
        return
    # Merges run one after the other, so at most the last one is unfinished.
    for row in log.groupBy("merged").agg(F.max("finished").alias("done")).filter("NOT done").collect():
        _replace_buckets(spark, table_dir, row.merged)


def merge_customers(
    spark: SparkSession,
    table_dir: str,
    batch: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    buckets: int | None = None,
) -> None:
    """Merge one batch of feed rows into the table at ``table_dir`` (created on first use).

    Rows with a NULL id or over-long text are skipped. Only the buckets that
    the batch touches are read and rewritten. ``buckets`` applies when the
    table is created; later merges keep the table's own count.
    """
    n = _bucket_count(spark, table_dir, buckets)
    _finish_stopped_merge(spark, table_dir)
    rows = batch.select(*BRONZE[CUSTOMERS].names).filter(fits(BRONZE[CUSTOMERS]))
    # At most one number per bucket; as literals they prune the table's folders.
    touched = [r[0] for r in rows.filter(F.col("cst_id").isNotNull()).select(_bucket(n)).distinct().collect()]
    try:
        current = _as_source(spark.read.parquet(table_dir).filter(F.col(BUCKET).isin(touched)))
    except AnalysisException:
        current = rows.limit(0)
    # The newest row per id is a minimum over a total order, so reducing the
    # stored winners and the raw batch rows together gives the same table as
    # reducing the batch first.
    merged = keep_latest(current.unionByName(rows), ["cst_id"], "cst_create_date", TIE_BREAK)
    aside = f"{checkpoint_dir(spark).rstrip('/')}/customer-merge-{uuid.uuid4().hex}"
    _as_stored(merged, as_of, n).write.parquet(aside)
    _note(spark, table_dir, aside, finished=False)
    _replace_buckets(spark, table_dir, aside)


def stream_customer_batches(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_location: str,
    as_of: dt.date = DEFAULT_AS_OF,
    buckets: int | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge the customer files landing in ``source_dir``; the result doesn't depend on how they are batched."""
    stream = read_files(spark, BRONZE[CUSTOMERS], source_dir, files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_customers(spark, table_dir, batch, as_of, buckets)

    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
