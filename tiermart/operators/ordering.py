"""Global order without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
the rows are range-partitioned into buckets instead, sorted inside each bucket
and checkpointed, so that the bucket contents are fixed even if a task is
retried. A second, tiny job counts the rows per bucket; the running sums of
those counts (one row per bucket, so their size is bounded by the bucket
count) are broadcast and added to each row's position inside its bucket.

The same numbering gives ``next_in_order``: the row that follows another in a
group is found by an equi-join on position, which spreads even a group that
holds a large share of all rows across every task.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_LOCAL = "__local"
_OFFSET = "__offset"
_SIZE = "__size"
_POSITION = "__position"
# monotonically_increasing_id keeps the partition index in the bits above 33.
_PARTITION_SHIFT = 1 << 33


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode
    session, whose executors share the driver's machine, gets a fresh local
    folder when the setting is missing; on a cluster a missing setting is an
    error, never a machine-local folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiermart-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
    )


def bucket_count(spark: SparkSession) -> int:
    """The cluster's task slots: how many parts keep every core busy."""
    return max(1, spark.sparkContext.defaultParallelism)


def with_row_number(
    df: DataFrame, order: Sequence[Column], name: str, buckets: int | None = None
) -> DataFrame:
    """Add ``name``: 1..N without gaps in the total order ``order``.

    ``order`` holds sort expressions such as ``F.col("a").asc_nulls_first()``.
    Rows equal under ``order`` receive consecutive numbers in an unspecified
    order, so callers order by enough columns to make ties identical rows.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    columns = df.columns
    # Without an explicit count, adaptive execution sizes the range buckets
    # from the data; coalescing keeps adjacent ranges together, so bucket
    # order stays the global order.
    ranged = (df.repartitionByRange(buckets, *order) if buckets else df.repartitionByRange(*order))
    ranged = ranged.sortWithinPartitions(*order)
    tagged = ranged.select(
        *columns,
        F.spark_partition_id().alias(_BUCKET),
        (
            F.monotonically_increasing_id()
            - F.spark_partition_id().cast("long") * F.lit(_PARTITION_SHIFT)
        ).alias(_LOCAL),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias(_SIZE))
    offsets = sizes.select(
        _BUCKET,
        (F.sum(_SIZE).over(Window.orderBy(_BUCKET)) - F.col(_SIZE)).alias(_OFFSET),
    )
    return tagged.join(F.broadcast(offsets), _BUCKET).select(
        *columns, (F.col(_OFFSET) + F.col(_LOCAL) + F.lit(1)).cast("long").alias(name)
    )


def next_in_order(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same group, NULL on the last row.

    Groups are the values of ``partition_by`` (NULL forms one group); ``order``
    orders rows inside a group and must make the order total. This is
    ``lead(value)`` without a window: no group has to fit into one task.
    """
    keyed = [F.col(c).asc_nulls_first() for c in partition_by]
    numbered = with_row_number(df, [*keyed, *order], _POSITION)
    following = numbered.select(
        (F.col(_POSITION) - 1).alias(_POSITION),
        *[F.col(c).alias(f"__next_{c}") for c in partition_by],
        F.col(value).alias("__next_value"),
    )
    same_group = F.lit(True)
    for c in partition_by:
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"__next_{c}"))
    return numbered.join(following, _POSITION, "left").select(
        *df.columns, F.when(same_group, F.col("__next_value")).alias(name)
    )
