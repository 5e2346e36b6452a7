"""The star stored by customer, so that totals per customer never move the fact.

Rows of one customer lie in the same bucket of every table. Adding up the fact by
customer and joining the customer dimension then happens bucket by bucket, with
no shuffle. This pays off when the same star is read many times between two
loads. Distinct counts still shuffle: Spark copies rows for them and loses track
of the buckets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tiermart.operators.ordering import bucket_count
from tiermart.plans.star import Star
from tiermart.warehouse.storage import Warehouse

ROWS_A_BUCKET = 5_000_000


def store_by_customer(wh: Warehouse, star: Star, buckets: int | None = None) -> Star:
    """Write the fact and the customer dimension in buckets of ``customer_key`` and read them from there.

    The number of buckets grows with the fact unless it is given. The tables
    get new names on each call; the product dimension stays as it is.
    """
    count = buckets or max(bucket_count(wh.spark), -(-star.fact_sales.count() // ROWS_A_BUCKET))
    wh.create_namespaces(("by_customer",))

    def stored(name: str, rows: DataFrame) -> DataFrame:
        table = wh.qualified("by_customer", f"{name}_{uuid.uuid4().hex[:8]}")
        # Dealt by the same hash first, so that every bucket is one file.
        dealt = rows.repartition(count, "customer_key")
        writer = dealt.write.bucketBy(count, "customer_key").sortBy("customer_key").format("parquet")
        writer.option("path", wh.new_location("by_customer", name)).saveAsTable(table)
        return wh.spark.table(table)

    return Star(stored("fact_sales", star.fact_sales), stored("dim_customers", star.dim_customers), star.dim_products, star.customer_rows, star.product_rows)
