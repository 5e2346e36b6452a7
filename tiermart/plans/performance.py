"""Sales seen from above: product margins, a cube with all subtotals, and typical order values.

Lines are added up per key before anything is joined or spread over groupings,
so neither a product nor an order that holds a large share of all lines ever
reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermart.functions import first_of_month, long_sum
from tiermart.operators.aggregation import with_attributes
from tiermart.operators.joins import left_lookup
from tiermart.plans.star import Star

CUBE = ("product_categories", "country", "order_month")
# Items a quantile sketch keeps: ranks are then off by some 0.15 %, in months and merged years alike.
SKETCH_SIZE = 4096
SHARES = {"median_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}


def yearly_product_margin(silver_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Sales, cost and gross margin per year and product, at the cost valid on each order date.

    Among several versions valid on a date the one that started last counts,
    then the highest id. Lines without a valid version, amount or quantity add
    to the sales but not to the margin; lines without an order date are left
    out. All lines of a product and day share their version, so versions are
    joined to one row per product and day.
    """
    costed = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = (
        silver_sales.filter("sls_order_dt IS NOT NULL")
        .groupBy("sls_prd_key", "sls_order_dt")
        .agg(
            long_sum("sls_sales").alias("sales"),
            F.sum(F.when(costed, F.col("sls_sales").cast("long"))).alias("costed"),
            F.sum(F.when(costed, F.col("sls_quantity").cast("long"))).alias("units"),
        )
    )
    versions = silver_products.filter("prd_start_dt IS NOT NULL").select(
        "prd_key", F.struct("prd_start_dt", "prd_id", "prd_end_dt", "prd_cost").alias("version")
    )
    version = F.col("version")
    valid = version.prd_start_dt <= F.col("sls_order_dt")
    valid &= version.prd_end_dt.isNull() | (F.col("sls_order_dt") <= version.prd_end_dt)
    priced = left_lookup(days, versions, "sls_prd_key", "prd_key", ["version"]).groupBy(*days.columns).agg(
        F.max(F.when(valid, version)).alias("version")
    )
    known = F.col("version").isNotNull()
    return (
        priced.groupBy(F.year("sls_order_dt").alias("order_year"), F.col("sls_prd_key").alias("product_number"))
        .agg(
            F.sum("sales").alias("total_sales"),
            F.sum(F.when(known, F.col("costed"))).alias("costed_sales"),
            F.sum(F.when(known, F.col("units") * F.col("version.prd_cost"))).alias("total_cost"),
        )
        .withColumn("gross_margin", F.col("costed_sales") - F.col("total_cost"))
    )


def sales_cube(star: Star) -> DataFrame:
    """Sales, units, orders and customers by product category, customer country and month, with all subtotals.

    ``all_categories``, ``all_countries`` and ``all_months`` say which of the
    three a row totals; a NULL in one that isn't totalled means unknown.
    """
    lines = star.fact_sales.select(
        "product_key", "customer_key", first_of_month("order_date").alias("order_month"), "order_number", "sales_amount", "quantity"
    )
    named = left_lookup(lines, star.dim_products.withColumnRenamed("product_key", "key"), "product_key", "key", ["product_categories"], dim_rows=star.product_rows)
    placed = left_lookup(
        named, star.dim_customers.withColumnRenamed("customer_key", "key"), "customer_key", "key", ["country"],
        key_counts_from=lines, dim_rows=star.customer_rows,
    )
    orders = placed.select("order_number", *CUBE).distinct()
    bought = named.groupBy("customer_key", "product_categories", "order_month").agg(long_sum("sales_amount").alias("sales"), long_sum("quantity").alias("units"))
    customers = with_attributes(bought, star.dim_customers, "customer_key", ["country"], star.customer_rows)
    cells = _first_met(customers, "customer_key", "customers", F.sum("sales").alias("sales"), F.sum("units").alias("units")).unionByName(
        _first_met(orders, "order_number", "orders"), allowMissingColumns=True
    )
    names = [f"all_{c}" for c in ("categories", "countries", "months")]
    counted = lambda what: F.coalesce(F.element_at(F.array(*(F.sum(f"{what}_{i}") for i in range(2 ** len(CUBE)))), (F.grouping_id() + 1).cast("int")), F.lit(0))
    return cells.cube(*CUBE).agg(
        *[F.grouping(c).cast("boolean").alias(name) for c, name in zip(CUBE, names, strict=True)],
        F.sum("sales").alias("total_sales"),
        F.sum("units").alias("total_quantity"),
        counted("orders").alias("total_orders"),
        counted("customers").alias("total_customers"),
    )


def _first_met(rows: DataFrame, key: str, name: str, *sums: Column) -> DataFrame:
    """Per combination of the cube's columns, ``sums`` and how many non-NULL ``key`` values are counted there.

    A value counts once for each group it occurs in, at its first row there.
    Column ``<name>_<i>`` has the counts for the grouping with id ``i``, whose
    totals are thus plain sums: no row is copied for each of the groupings.
    """
    marks = {}
    for turn in range(len(CUBE)):
        # One sort serves every grouping that keeps the first columns of this order.
        order = CUBE[turn:] + CUBE[:turn]
        for kept in range(0 if turn == 0 else 1, len(CUBE) + (turn == 0)):
            grouping = sum(1 << (len(CUBE) - 1 - CUBE.index(c)) for c in order[kept:])
            first = F.row_number().over(Window.partitionBy(key, *order[:kept]).orderBy(*(order[kept:] or order))) == 1
            marks[f"{name}_{grouping}"] = first & F.col(key).isNotNull()
    return rows.withColumns(marks).groupBy(*CUBE).agg(*sums, *(F.count_if(mark).alias(mark) for mark in marks))


def monthly_order_values(silver_sales: DataFrame) -> DataFrame:
    """One mergeable summary of order values per month: ``order_month`` and ``order_values``, a KLL sketch.

    An order is worth the sum of its lines and belongs to the month of its
    earliest date. Orders without an amount or a date are left out.
    """
    orders = silver_sales.groupBy("sls_ord_num").agg(long_sum("sls_sales").alias("value"), F.min("sls_order_dt").alias("date"))
    known = orders.filter("value IS NOT NULL AND date IS NOT NULL")
    return known.groupBy(first_of_month("date").alias("order_month")).agg(F.kll_sketch_agg_bigint("value", SKETCH_SIZE).alias("order_values"))


def order_value_quantiles(monthly: DataFrame) -> DataFrame:
    """Median, 90 % and 99 % order value per month and per year, from the monthly summaries alone.

    Each is the value of an order whose rank is off by at most half a per cent of the orders.
    """
    as_period = lambda name, start: F.struct(F.lit(name).alias("period"), start.alias("period_start"))
    periods = F.array(as_period("month", F.col("order_month")), as_period("year", F.trunc("order_month", "year")))
    merged = (
        monthly.select(F.explode(periods).alias("at"), "order_values")
        .groupBy("at.period", "at.period_start")
        .agg(F.kll_merge_agg_bigint("order_values", SKETCH_SIZE).alias("order_values"))
    )
    return merged.select(
        "period", "period_start", F.kll_sketch_get_n_bigint("order_values").alias("order_count"),
        *(F.kll_sketch_get_quantile_bigint("order_values", F.lit(q)).alias(name) for name, q in SHARES.items()),
    )
