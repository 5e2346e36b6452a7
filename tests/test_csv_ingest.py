"""Positional CSV ingest: padding kept, empty fields NULL, malformed lines reported."""

from __future__ import annotations

import os

from tiermart.sources.csv import csv_ingest
from tiermart.sources.schemas import BRONZE


def test_csv_ingest_by_position(spark, scratch):
    # Order numbers and product keys below are made up for the test.
    lines = [
        "ORDER,PRODUCT,CUSTOMER,ORDERED,SHIPPED,DUE,AMOUNT,QTY,PRICE",
        "SO1, BK-1 ,7,20200101,20200108,20200113,20,2,10",
        "SO2,BK-2,,0,20200108,,,1,",
        "SO3,BK-3,8,20200101,20200108,20200113,x,1,5",
        "SO4,BK-4,9",
        "SO5,BK-5,9,20200101,20200108,20200113,5,1,5",
    ]
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w", newline="") as f:
        f.write("\r\n".join(lines))
    feed = csv_ingest(spark, path, BRONZE["crm_sales_details"])
    rows = sorted(tuple(r) for r in feed.rows.collect())
    assert rows == [
        ("SO1", " BK-1 ", 7, 20200101, 20200108, 20200113, 20, 2, 10),
        ("SO2", "BK-2", None, 0, 20200108, None, None, 1, None),
        ("SO5", "BK-5", 9, 20200101, 20200108, 20200113, 5, 1, 5),
    ]
    malformed = sorted(r.line for r in feed.malformed.collect())
    assert malformed == ["SO3,BK-3,8,20200101,20200108,20200113,x,1,5", "SO4,BK-4,9"]


def test_bronze_load_from_csv_drop_folder(spark, tiny_dir, scratch):
    from pyspark.sql import functions as F

    from tiermart.sources.csv import CSV_FEED_FILES
    from tiermart.warehouse import loads
    from tiermart.warehouse.storage import Warehouse

    drop = os.path.join(scratch, "drop")
    for name, relative in CSV_FEED_FILES.items():
        feed = spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        folder = os.path.join(drop, os.path.dirname(relative))
        os.makedirs(folder, exist_ok=True)
        # The category file arrives with an upper-case name, as one source system sends it.
        target = os.path.basename(relative).upper() if name == "erp_px_cat_g1v2" else os.path.basename(relative)
        lines = [",".join(c.upper() for c in feed.columns)]
        cast = feed.select([F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in feed.columns])
        lines += [",".join(r) for r in cast.collect()]
        if name == "crm_sales_details":
            lines.append("SO-BAD,only,three")
        with open(os.path.join(folder, target), "w", newline="") as f:
            f.write("\r\n".join(lines))
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace_prefix="csv_")
    audit = {r.table_name: r.row_count for r in loads.load_bronze(wh, drop, source_format="csv").collect()}
    parquet = Warehouse(spark, os.path.join(scratch, "whp"), namespace_prefix="pq_")
    expected = {r.table_name: r.row_count for r in loads.load_bronze(parquet, tiny_dir).collect()}
    assert audit == expected
    assert [r.line for r in wh.table("quarantine", "crm_sales_details_malformed").collect()] == ["SO-BAD,only,three"]
    # CSV cannot tell an empty text from a missing one: both arrive as an empty field.
    def rows(df):
        return sorted(repr(tuple(None if v == "" else v for v in r)) for r in df.collect())

    assert rows(wh.table("bronze", "crm_prd_info")) == rows(parquet.table("bronze", "crm_prd_info"))
