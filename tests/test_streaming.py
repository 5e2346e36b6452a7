"""Streaming loads and customer merges, with restarts, against the batch results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tiermart.plans.layers import bronze_rows, silver_table
from tiermart.streaming import upsert
from tiermart.streaming.arrivals import stream_arrivals
from tiermart.streaming.sales import latest_snapshot, monthly_totals, stream_monthly_sales, stream_sales_to_silver
from tiermart.streaming.sessions import EVENTS, stream_user_sessions, user_sessions
from tiermart.streaming.upsert import merge_customers, read_customer_table
from tiermart.warehouse import loads
from tiermart.warehouse.storage import Warehouse


def _split(spark, path: str, parts: int):
    rows = spark.read.parquet(path).withColumn("__part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    return rows.checkpoint(eager=True)


def _rows(df):
    return sorted((tuple(repr(v) for v in r) for r in df.collect()))


def test_sales_stream_survives_restart(spark, tiny_dir, scratch):
    parts = _split(spark, f"{tiny_dir}/crm_sales_details.parquet", 4)
    for rounds in ((0, 1), (2, 3)):
        for i in rounds:
            parts.filter(F.col("__part") == i).drop("__part").write.parquet(f"{scratch}/in/part-{i}")
        stream_sales_to_silver(spark, f"{scratch}/in/part-*", f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    # Running again with nothing new must not repeat any line.
    stream_sales_to_silver(spark, f"{scratch}/in/part-*", f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    expected = silver_table(spark, tiny_dir, "crm_sales_details")
    assert _rows(spark.read.parquet(f"{scratch}/out")) == _rows(expected)


def test_monthly_stream_counts_late_lines(spark, tiny_dir, scratch):
    parts = _split(spark, f"{tiny_dir}/crm_sales_details.parquet", 3)
    for i in range(3):
        parts.filter(F.col("__part") == i).drop("__part").write.parquet(f"{scratch}/in/part-{i}")
        stream_monthly_sales(spark, f"{scratch}/in/part-*", f"{scratch}/monthly", f"{scratch}/cp").awaitTermination()
    expected = monthly_totals(silver_table(spark, tiny_dir, "crm_sales_details"))
    assert _rows(latest_snapshot(spark, f"{scratch}/monthly")) == _rows(expected)


def test_customer_merge_is_order_independent(spark, tiny_dir, scratch):
    feed = bronze_rows(spark, tiny_dir, "crm_cust_info")
    parts = feed.withColumn("__part", F.pmod(F.xxhash64(*feed.columns), F.lit(3))).checkpoint(eager=True)
    for order, table in (((0, 1, 2), "a"), ((2, 0, 1), "b")):
        for i in order:
            merge_customers(spark, f"{scratch}/{table}", parts.filter(F.col("__part") == i).drop("__part"), buckets=4)
    expected = _rows(silver_table(spark, tiny_dir, "crm_cust_info"))
    assert _rows(read_customer_table(spark, f"{scratch}/a")) == expected
    assert _rows(read_customer_table(spark, f"{scratch}/b")) == expected
    # Replaying a batch, even with another bucket setting, changes nothing.
    merge_customers(spark, f"{scratch}/a", parts.filter(F.col("__part") == 1).drop("__part"), buckets=7)
    assert _rows(read_customer_table(spark, f"{scratch}/a")) == expected


def test_merge_stopped_before_it_replaces_buckets_is_finished_by_the_next(spark, tiny_dir, scratch, monkeypatch):
    feed = bronze_rows(spark, tiny_dir, "crm_cust_info")
    half = lambda i: feed.filter(F.pmod(F.xxhash64(*feed.columns), F.lit(2)) == i)
    merge_customers(spark, f"{scratch}/t", half(0), buckets=2)

    def stopped(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(upsert, "_replace_buckets", stopped)
        with pytest.raises(OSError):
            merge_customers(spark, f"{scratch}/t", half(1))
    merge_customers(spark, f"{scratch}/t", half(0).limit(1))
    assert _rows(read_customer_table(spark, f"{scratch}/t")) == _rows(silver_table(spark, tiny_dir, "crm_cust_info"))


def test_streamed_sales_reach_the_star_and_misfits_the_quarantine(spark, tiny_dir, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", namespace_prefix="arrivals_")
    loads.refresh(wh, tiny_dir)
    before = wh.row_count("gold", "fact_sales"), wh.row_count("quarantine", "crm_sales_details")
    line = spark.read.parquet(f"{tiny_dir}/crm_sales_details.parquet").limit(1)
    # Two lines made up for the test: one fits, the other's order number is too long.
    new = line.withColumn("sls_ord_num", F.explode(F.array(F.lit("SO-NEW"), F.lit("x" * 60))))
    new.write.parquet(f"{scratch}/in/part-0")
    for _ in range(2):
        stream_arrivals(wh, "crm_sales_details", f"{scratch}/in/part-*", f"{scratch}/cp").awaitTermination()
    assert wh.table("gold", "fact_sales").filter("order_number = 'SO-NEW'").count() == 1
    assert wh.table("quarantine", "crm_sales_details").filter(F.length("sls_ord_num") == 60).count() == 1
    assert (wh.row_count("gold", "fact_sales"), wh.row_count("quarantine", "crm_sales_details")) == (before[0] + 1, before[1] + 1)


def test_sessions_do_not_depend_on_arrival_or_restarts(spark, scratch):
    start = dt.datetime(2024, 1, 1)
    at = lambda hours, more=0: start + dt.timedelta(hours=hours, microseconds=more)
    events = [
        (1, at(0), 1, "purchase", 2.0, None), (1, at(0), 1, "purchase", 2.0, None),  # sent twice
        (1, at(0), 1, "purchase", 3.0, None), (2, at(8), 1, "view", 9.0, None),  # the same id, and just within the gap
        (3, at(16, 1), 1, "purchase", None, None), (4, at(30), 1, "view", None, "x"), (5, at(1), 2, None, None, None),
        (6, None, 1, "view", None, None), (7, at(1), None, "view", None, None), (8, at(23), 1, "late", 1.0, None),  # joins two sessions
    ]
    for i, event in enumerate(events):
        spark.createDataFrame([event], EVENTS).write.parquet(f"{scratch}/in/part-{i}")
        if i in (4, 9):
            stream_user_sessions(spark, f"{scratch}/in/part-*", f"{scratch}/out", f"{scratch}/cp", files_per_trigger=3).awaitTermination()
    columns = ["user_id", "session_start", "session_end", "event_count", "purchase_count", "purchase_value"]
    expected = [(1, at(0), at(8), 3, 2, 5.0), (1, at(16, 1), at(30), 3, 1, None), (2, at(1), at(1), 1, 0, None)]
    assert sorted(map(tuple, latest_snapshot(spark, f"{scratch}/out").select(columns).collect())) == expected
    assert sorted(map(tuple, user_sessions(spark.createDataFrame(events, EVENTS)).collect())) == expected
