"""Buying behaviour and lateness: baskets, cohorts, a sales forecast and late deliveries.

They answer what customers buy together, how many come back, what each category
will sell, and how far back an incremental load must look.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiermart.functions import first_of_month, long_sum, month_diff, parse_int_date
from tiermart.operators.aggregation import with_attributes
from tiermart.operators.joins import left_lookup
from tiermart.plans.star import Star

COMPANIONS = 5
DEFAULT_CUTOFF = dt.date(2024, 1, 1)
TREND_MONTHS = 48


def bought_together(silver_sales: DataFrame, companions: int = COMPANIONS) -> DataFrame:
    """For each product, the products most often found in the same orders.

    A product counts once per order. Every pair is formed once, in one
    direction, and mirrored after it is counted, so the shuffle carries one
    row per pair and task.
    """
    baskets = silver_sales.select("sls_ord_num", "sls_prd_key").dropna().distinct()
    other = baskets.select("sls_ord_num", F.col("sls_prd_key").alias("other"))
    pairs = (
        baskets.join(other, "sls_ord_num")
        .filter("sls_prd_key < other")
        .groupBy("sls_prd_key", "other")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    as_row = lambda one, two: F.struct(F.col(one).alias("product_number"), F.col(two).alias("companion_number"), "orders_together")
    both_ways = pairs.select(F.inline(F.array(as_row("sls_prd_key", "other"), as_row("other", "sls_prd_key"))))
    best_first = Window.partitionBy("product_number").orderBy(F.desc("orders_together"), "companion_number")
    top = both_ways.withColumn("companion_rank", F.row_number().over(best_first)).filter(F.col("companion_rank") <= companions)
    orders = baskets.groupBy(F.col("sls_prd_key").alias("product_number")).agg(F.count(F.lit(1)).alias("orders"))
    return top.join(orders, "product_number").select(
        "product_number", "companion_number", "companion_rank", "orders_together",
        (F.col("orders_together") / F.col("orders")).alias("order_share"),
    )


def customer_cohorts(star: Star) -> DataFrame:
    """How many customers of each first-order month order again in later months, and what they spend.

    Lines are reduced to one row per customer and month first; the window
    then sees only the months of one customer.
    """
    known = star.fact_sales.filter("customer_key IS NOT NULL AND order_date IS NOT NULL")
    active = known.groupBy("customer_key", first_of_month("order_date").alias("month")).agg(long_sum("sales_amount").alias("sales"))
    placed = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    cohorts = placed.groupBy("cohort_month", month_diff("cohort_month", "month").cast("int").alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("total_sales")
    )
    # Everyone is active in the first month of their cohort.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", size).select(
        "cohort_month", "months_since_first", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"), "total_sales",
    )


def sales_forecast(star: Star, cutoff: dt.date = DEFAULT_CUTOFF, trend_months: int = TREND_MONTHS) -> DataFrame:
    """Monthly sales per category for the year from ``cutoff`` on, next to what was sold then and a year earlier.

    The forecast continues a line fitted to the category's last
    ``trend_months`` months, or as many as it has been sold; months without
    sales count as 0, and it never falls below 0. Only lines dated before
    ``cutoff`` shape it.
    """
    start = F.lit(cutoff)
    lines = star.fact_sales.filter(F.col("order_date") < F.add_months(start, 12))
    per_product = lines.groupBy("product_key", first_of_month("order_date").alias("month")).agg(
        F.coalesce(long_sum("sales_amount"), F.lit(0)).alias("sales")
    )
    named = with_attributes(per_product, star.dim_products, "product_key", ["product_categories"], star.product_rows)
    monthly = named.groupBy("product_categories", "month").agg(F.sum("sales").alias("sales"))
    # One row per category, with one entry per month it was sold in.
    history = monthly.groupBy("product_categories").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "sales"))).alias("sold")
    ).filter(F.col("first") < start)
    number = F.explode(F.sequence(F.lit(-max(trend_months, 12)), F.lit(11))).alias("number")
    months = history.select("*", number).withColumn("month", F.add_months(start, F.col("number")))
    sales = months.withColumn("sales", F.coalesce(F.try_element_at("sold", F.col("month")), F.lit(0)))
    fitted = F.when((F.col("number") < 0) & (F.col("number") >= -trend_months) & (F.col("month") >= F.col("first")), F.col("sales"))
    category = Window.partitionBy("product_categories")
    slope = F.coalesce(F.regr_slope(fitted, F.col("number")).over(category), F.lit(0.0))
    middle = F.avg(F.when(fitted.isNotNull(), F.col("number"))).over(category)
    return sales.select(
        "product_categories", F.col("month").alias("order_month"), F.col("sales").alias("actual_sales"), "number",
        F.lag("sales", 12).over(category.orderBy("month")).alias("last_year_sales"),
        F.greatest(F.lit(0.0), F.avg(fitted).over(category) + slope * (F.col("number") - middle)).alias("forecast_sales"),
    ).filter("number >= 0").drop("number")


def late_sales_lines(deliveries: DataFrame) -> DataFrame:
    """Delivered lines that came after lines with later order dates, and by how many days they are late.

    Lines are reduced to one row per arrival time. The latest date so far is
    then a running maximum within each day of arrival, on top of one over the
    days, so neither lines nor arrival times ever meet in one task.
    """
    dated = deliveries.withColumn("order_date", parse_int_date("sls_order_dt"))
    arrivals = dated.filter("sls_received_at IS NOT NULL").groupBy("sls_received_at").agg(F.max("order_date").alias("latest"))
    arrivals = arrivals.withColumn("day", F.to_date("sls_received_at"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    days = arrivals.groupBy("day").agg(F.max("latest").alias("latest")).select(
        "day", F.max("latest").over(before(Window.orderBy("day"))).alias("earlier_days")
    )
    same_day = F.max("latest").over(before(Window.partitionBy("day").orderBy("sls_received_at")))
    so_far = arrivals.withColumn("same_day", same_day).join(days, "day").select(
        F.col("sls_received_at").alias("arrival"), F.greatest("same_day", "earlier_days").alias("latest_order_date")
    )
    placed = left_lookup(dated, so_far, "sls_received_at", "arrival", ["latest_order_date"])
    return placed.filter("latest_order_date > order_date").select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_received_at", "order_date", "latest_order_date",
        F.date_diff("latest_order_date", "order_date").alias("days_late"),
    )
