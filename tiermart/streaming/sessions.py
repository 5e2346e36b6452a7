"""Sessions of users, cut from a stream of events by inactivity.

Spark keeps the open and closed sessions of every user as state, so an event may
come in any order and however late: it extends its session, or joins two into
one. There is no watermark, as nothing is ever final; the state holds one row
per session, and one per event to recognise events that are sent again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiermart.streaming.sales import read_files

GAP = "8 hours"
EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
# Events of one user are merged into sessions before the shuffle, so a user with very many is no burden to one task.
_MERGE_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def user_sessions(events: DataFrame, gap: str = GAP) -> DataFrame:
    """One row per session; an event more than ``gap`` after the one before starts a new one.

    Events without a user or time are left out, and events equal in all columns count once.
    """
    known = events.filter("user_id IS NOT NULL AND ts IS NOT NULL").dropDuplicates()
    bought = F.col("event_type") == "purchase"
    return (
        known.groupBy("user_id", F.session_window("ts", gap).alias("session"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(bought).alias("purchase_count"),
            F.sum(F.when(bought, F.col("value"))).alias("purchase_value"),
        )
        .drop("session")
    )


def stream_user_sessions(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_location: str, gap: str = GAP, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Process the event files that are present, then stop; a later run goes on from the checkpoint.

    Each micro-batch writes all sessions as a numbered snapshot under
    ``out_dir``; ``latest_snapshot`` reads the newest. A replayed batch
    rewrites its own snapshot.
    """

    def write_snapshot(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={number}")

    sessions = user_sessions(read_files(spark, spark.createDataFrame([], EVENTS).schema, source_dir, files_per_trigger), gap)
    before = spark.conf.get(_MERGE_FIRST, None)
    spark.conf.set(_MERGE_FIRST, "true")  # a query keeps the settings it starts with
    try:
        return (
            sessions.writeStream.outputMode("complete")
            .foreachBatch(write_snapshot)
            .option("checkpointLocation", checkpoint_location)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.unset(_MERGE_FIRST) if before is None else spark.conf.set(_MERGE_FIRST, before)
