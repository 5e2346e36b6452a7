"""Exploration, magnitude, ranking, trend and segmentation analyses of the star.

Every function takes the published ``Star`` (and ``as_of`` where ages or
recency depend on it) and returns a DataFrame. Joins are left joins from the
fact, so unmatched lines form a NULL group and dimension rows without lines
never appear. Integer means truncate toward zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermart.functions import (
    first_of_month,
    int_div,
    int_mean,
    long_sum,
    month_diff,
    month_label,
    percent_text,
)
from tiermart.operators.aggregation import (
    count_measure,
    magnitude,
    per_key,
    ranked,
    sum_measure,
    top_n,
    with_attributes,
)
from tiermart.operators.joins import left_lookup
from tiermart.plans.star import Star

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _year_of(as_of: dt.date) -> Column:
    return F.lit(as_of.year)


# ---------------------------------------------------------------- measures


def total_sales(star: Star) -> DataFrame:
    """Sum of ``sales_amount`` over all fact lines."""
    return star.fact_sales.agg(long_sum("sales_amount").alias("total_sales"))


def total_quantity(star: Star) -> DataFrame:
    """Sum of ``quantity`` over all fact lines."""
    return star.fact_sales.agg(long_sum("quantity").alias("total_quantity"))


def average_price(star: Star) -> DataFrame:
    """Unweighted integer mean of ``price`` over lines that have one."""
    return star.fact_sales.agg(int_mean("price").alias("avg_price"))


def total_orders(star: Star) -> DataFrame:
    """Distinct order numbers in the fact."""
    return star.fact_sales.agg(F.count_distinct("order_number").alias("total_orders"))


def total_products(star: Star) -> DataFrame:
    """Product rows and distinct product keys in the product dimension."""
    return star.dim_products.agg(
        F.count("product_key").alias("total_products"),
        F.count_distinct("product_key").alias("distinct_products"),
    )


def total_customers(star: Star) -> DataFrame:
    """Rows of the customer dimension."""
    return star.dim_customers.agg(F.count("customer_key").alias("total_customers"))


def ordering_customers(star: Star) -> DataFrame:
    """Distinct customers with at least one fact line."""
    return star.fact_sales.agg(F.count_distinct("customer_key").alias("total_customers"))


# Names of the headline measures, in report order.
KEY_METRIC_NAMES = (
    "Total Sales",
    "Total Quantity",
    "Average Price",
    "Total Nr. Orders",
    "Total Nr. Products",
    "Total Nr. Customers",
    "Total Nr. Customers Have Ordered",
)


def key_metrics(star: Star) -> DataFrame:
    """Seven headline measures as ``measure_name, measure_value`` rows.

    One aggregate per table, unpivoted and stacked: each table is scanned once.
    """
    fact = star.fact_sales.agg(
        long_sum("sales_amount").alias("m0"),
        long_sum("quantity").alias("m1"),
        int_mean("price").alias("m2"),
        F.count_distinct("order_number").cast("long").alias("m3"),
        F.count_distinct("customer_key").cast("long").alias("m6"),
    )
    product_rows = star.dim_products.agg(F.count("product_key").cast("long").alias("m4"))
    customer_rows = star.dim_customers.agg(F.count("customer_key").cast("long").alias("m5"))

    def rows(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "measure_id", "measure_value")

    stacked = rows(fact).unionByName(rows(product_rows)).unionByName(rows(customer_rows))
    names = F.create_map(*[x for i, n in enumerate(KEY_METRIC_NAMES) for x in (F.lit(f"m{i}"), F.lit(n))])
    return stacked.select(
        names[F.col("measure_id")].alias("measure_name"), F.col("measure_value").cast("long")
    )


# ------------------------------------------------------------- exploration


def distinct_countries(star: Star) -> DataFrame:
    """Distinct countries of the customer dimension, NULL included."""
    return star.dim_customers.select("country").distinct()


def product_hierarchy(star: Star) -> DataFrame:
    """Distinct category, subcategory and product name combinations."""
    cols = ["product_categories", "subcategories", "product_name"]
    return star.dim_products.select(*cols).distinct()


def order_date_range(star: Star) -> DataFrame:
    """First and last order date and the calendar months between them."""
    span = star.fact_sales.agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")
    )
    return span.select(
        "first_order",
        "last_order",
        month_diff("first_order", "last_order").cast("int").alias("month_length_order"),
    )


def customer_age_range(star: Star, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Earliest and latest birth date and their ages in year boundaries at ``as_of``."""
    span = star.dim_customers.agg(
        F.min("birthdate").alias("oldest_customer"), F.max("birthdate").alias("youngest_customer")
    )
    return span.select(
        "oldest_customer",
        (_year_of(as_of) - F.year("oldest_customer")).cast("int").alias("oldest_age"),
        "youngest_customer",
        (_year_of(as_of) - F.year("youngest_customer")).cast("int").alias("youngest_age"),
    )


# --------------------------------------------------------------- magnitude


def _by_product(star: Star, by: list[str], measures) -> DataFrame:
    return magnitude(star.fact_sales, star.dim_products, "product_key", by, measures, star.product_rows)


def _by_customer(star: Star, by: list[str], measures) -> DataFrame:
    return magnitude(
        star.fact_sales, star.dim_customers, "customer_key", by, measures, star.customer_rows
    )


def quantity_by_product(star: Star, as_written: bool = False) -> DataFrame:
    """Units sold per product name (``as_written``: lines with a quantity, as the legacy report)."""
    measure = (
        count_measure("quantity", "quantity_sold")
        if as_written
        else sum_measure("quantity", "quantity_sold")
    )
    return _by_product(star, ["product_name"], {"quantity_sold": measure})


def sales_by_country(star: Star) -> DataFrame:
    """Sales amount per customer country."""
    return _by_customer(star, ["country"], {"total_sales": sum_measure("sales_amount", "total_sales")})


def customers_by_country(star: Star) -> DataFrame:
    """Customer dimension rows per country."""
    return star.dim_customers.groupBy("country").agg(F.count(F.lit(1)).alias("total_customers"))


def customers_by_gender(star: Star) -> DataFrame:
    """Customer dimension rows per resolved gender."""
    return star.dim_customers.groupBy("gender").agg(F.count(F.lit(1)).alias("total_customers"))


def products_by_category(star: Star) -> DataFrame:
    """Current products per category."""
    return star.dim_products.groupBy("product_categories").agg(
        F.count(F.lit(1)).alias("total_products")
    )


def avg_cost_by_category(star: Star) -> DataFrame:
    """Integer mean product cost per category."""
    return star.dim_products.groupBy("product_categories").agg(
        int_mean("cost").alias("avg_product_cost")
    )


def revenue_by_category(star: Star) -> DataFrame:
    """Sales amount per product category."""
    return _by_product(
        star, ["product_categories"], {"total_revenue": sum_measure("sales_amount", "total_revenue")}
    )


def _spend_per_customer(star: Star, name: str) -> DataFrame:
    return per_key(star.fact_sales, "customer_key", {name: long_sum("sales_amount")})


def _named_customers(star: Star, totals: DataFrame) -> DataFrame:
    """Rows per customer with first and last name after the key."""
    named = with_attributes(totals, star.dim_customers, "customer_key", ["first_name", "last_name"], star.customer_rows)
    return named.select("customer_key", "first_name", "last_name", *[c for c in totals.columns if c != "customer_key"])


def revenue_by_customer(star: Star) -> DataFrame:
    """Sales amount per customer, with the customer's name."""
    return _named_customers(star, _spend_per_customer(star, "total_spend"))


def items_by_country(star: Star) -> DataFrame:
    """Units sold per customer country."""
    return _by_customer(star, ["country"], {"sold_items": sum_measure("quantity", "sold_items")})


# ----------------------------------------------------------------- ranking


def _revenue_by_name(star: Star) -> DataFrame:
    return _by_product(
        star, ["product_name"], {"total_revenue": sum_measure("sales_amount", "total_revenue")}
    )


def _best_products() -> list[Column]:
    return [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()]


def top_products(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest sales amount."""
    return top_n(_revenue_by_name(star), _best_products(), n)


def ranked_products(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` best-selling product names with their rank."""
    return ranked(_revenue_by_name(star), _best_products(), n, "rank_products")


def bottom_products(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` product names with the lowest sales amount; a NULL total ranks first."""
    order = [F.col("total_revenue").asc_nulls_first(), F.col("product_name").asc_nulls_first()]
    return top_n(_revenue_by_name(star), order, n)


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest sales amount."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()]
    # Only the winners need a name.
    return top_n(_named_customers(star, top_n(_spend_per_customer(star, "total_revenue"), order, n)), order, n)


def fewest_order_customers(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` customers with the fewest distinct orders."""
    orders = per_key(
        star.fact_sales, "customer_key", {"total_orders": F.count_distinct("order_number")}
    )
    order = [F.col("total_orders").asc_nulls_first(), F.col("customer_key").asc_nulls_first()]
    named = _named_customers(star, top_n(orders, order, n))
    return top_n(named.withColumn("total_orders", F.col("total_orders").cast("long")), order, n)


# ------------------------------------------------------------------- trend


def _dated(star: Star) -> DataFrame:
    return star.fact_sales.filter(F.col("order_date").isNotNull())


def _monthly(fact: DataFrame, keys: list[Column]) -> DataFrame:
    return fact.groupBy(*keys).agg(
        long_sum("sales_amount").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        long_sum("quantity").alias("total_quantity"),
    )


def sales_by_year_month(star: Star) -> DataFrame:
    """Sales, distinct customers and units per calendar year and month number."""
    return _monthly(
        _dated(star),
        [F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")],
    )


def sales_by_month(star: Star) -> DataFrame:
    """Sales, distinct customers and units per month, keyed by its first day."""
    return _monthly(_dated(star), [first_of_month("order_date").alias("order_date")])


def sales_by_month_label(star: Star) -> DataFrame:
    """Sales, distinct customers and units per month, keyed by a ``2013-Jan`` label."""
    return _monthly(_dated(star), [month_label("order_date").alias("order_date")])


# Register count exponent of the distinct-customer sketches: 2^14 registers,
# a relative standard error near 0.8%.
SKETCH_LG_K = 14


def approx_customers_by_month(star: Star, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Monthly sales and units with a sketch estimate of distinct ordering customers.

    HLL sketches (Apache DataSketches) merge map-side like sums, so the month
    with most lines costs no more than any other, and stored sketches can be
    merged across months without rescanning lines. Small sets are counted
    almost exactly; large ones stray by more than 5% only beyond six standard
    errors at the default size.
    """
    return _dated(star).groupBy(first_of_month("order_date").alias("order_date")).agg(
        long_sum("sales_amount").alias("total_sales"),
        long_sum("quantity").alias("total_quantity"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", lg_k)).cast("long").alias(
            "approx_customers"
        ),
    )


def monthly_customer_sketches(star: Star, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per month, the HLL sketch of ordering customers and its estimate.

    Stored sketches merge into quarters or years with ``rollup_customer_sketches``
    without rescanning a single sales line.
    """
    return _dated(star).groupBy(first_of_month("order_date").alias("order_month")).agg(
        F.hll_sketch_agg("customer_key", lg_k).alias("customer_sketch")
    ).select(
        "order_month",
        "customer_sketch",
        F.hll_sketch_estimate("customer_sketch").cast("long").alias("approx_customers"),
    )


def rollup_customer_sketches(sketches: DataFrame, period: Column) -> DataFrame:
    """Distinct-customer estimates per ``period`` (an expression of ``order_month``) by merging sketches."""
    return sketches.groupBy(period.alias("period")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).cast("long").alias("approx_customers")
    )


def cumulative_sales(star: Star) -> DataFrame:
    """Monthly sales with a never-resetting running total and a cumulative mean of monthly mean prices.

    The window runs over one row per month, so its single partition stays small.
    """
    monthly = _dated(star).groupBy(first_of_month("order_date").alias("order_date")).agg(
        long_sum("sales_amount").alias("total_sales"),
        int_mean("price").alias("average_price"),
    )
    so_far = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "order_date",
        "total_sales",
        "average_price",
        F.sum("total_sales").over(so_far).alias("running_total_sales"),
        int_div(F.sum("average_price").over(so_far), F.count("average_price").over(so_far)).alias(
            "moving_average_price"
        ),
    )


def sales_by_category_month(star: Star) -> DataFrame:
    """Monthly sales, units, lines and distinct customers per product category.

    Dated lines only; lines without a product and products without a category
    form the NULL category. Lines are first reduced to one row per month,
    product and customer; a product with very many customers is still split
    by the size-checked lookup.
    """
    reduced = _dated(star).groupBy(first_of_month("order_date").alias("order_month"), "product_key", "customer_key").agg(
        long_sum("sales_amount").alias("sales"), long_sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines")
    )
    products = star.dim_products.select(F.col("product_key").alias("key"), "product_categories")
    with_category = left_lookup(
        reduced, products, "product_key", "key", ["product_categories"],
        key_counts_from=star.fact_sales, dim_rows=star.product_rows,
    )
    return with_category.groupBy("order_month", "product_categories").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("lines").alias("total_lines"),
        F.count_distinct("customer_key").alias("total_customers"),
    )


def _change(diff: Column, up: str, down: str, flat: str) -> Column:
    return F.when(diff > 0, F.lit(up)).when(diff < 0, F.lit(down)).otherwise(F.lit(flat))


def yearly_product_performance(star: Star, as_written: bool = False) -> DataFrame:
    """Yearly sales per product name against its own mean year and its previous year with sales.

    ``as_written=True`` reproduces the legacy year-over-year label, which tests
    ``current - current - previous`` and so reads any positive previous year
    as a decrease. Windows run over one row per name and year.
    """
    dated = _dated(star).withColumn("order_year", F.year("order_date"))
    per_product_year = dated.groupBy("product_key", "order_year").agg(
        long_sum("sales_amount").alias("current_sales")
    )
    named = with_attributes(
        per_product_year, star.dim_products, "product_key", ["product_name"], star.product_rows
    )
    yearly = named.groupBy("order_year", "product_name").agg(
        F.sum("current_sales").alias("current_sales")
    )
    by_name = Window.partitionBy("product_name")
    in_years = by_name.orderBy("order_year")
    scored = yearly.select(
        F.col("order_year").cast("int").alias("order_year"),
        "product_name",
        "current_sales",
        int_div(F.sum("current_sales").over(by_name), F.count("current_sales").over(by_name)).alias(
            "avg_sales"
        ),
        F.lag("current_sales").over(in_years).alias("previous_year"),
    )
    c, p = F.col("current_sales"), F.col("previous_year")
    trend = (c - c - p) if as_written else (c - p)
    return scored.select(
        "order_year",
        "product_name",
        "current_sales",
        "avg_sales",
        (c - F.col("avg_sales")).alias("diff_avg"),
        _change(c - F.col("avg_sales"), "Above Average", "Below Average", "Average").alias(
            "avg_change"
        ),
        "previous_year",
        (c - p).alias("diff_previous_year"),
        _change(trend, "Increase", "Decrease", "No change").alias("previous_year_change"),
    )


def category_share(star: Star) -> DataFrame:
    """Each category's sales and its share of all sales as text such as ``12.5%``.

    The overall total is a window over one row per category.
    """
    per_category = revenue_by_category(star).withColumnRenamed("total_revenue", "total_sales")
    overall = F.sum("total_sales").over(Window.partitionBy())
    with_total = per_category.select("product_categories", "total_sales", overall.alias("overall_sales"))
    share = F.try_divide(F.col("total_sales").cast("double") * 100, F.col("overall_sales").cast("double"))
    return with_total.select(
        "product_categories", "total_sales", "overall_sales", percent_text(share).alias("percentage_of_total")
    )


# ------------------------------------------------------------ segmentation

# Cost band labels of the product catalogue, lowest first.
COST_BANDS = "Below 100", "100-500", "500-1000", "Above 1000"


def cost_range(cost: Column) -> Column:
    """Cost band: below 100, 100 to 500, above 500 up to 1000, else (NULL too) above 1000."""
    return (
        F.when(cost < 100, F.lit(COST_BANDS[0]))
        .when(cost <= 500, F.lit(COST_BANDS[1]))
        .when(cost <= 1000, F.lit(COST_BANDS[2]))
        .otherwise(F.lit(COST_BANDS[3]))
    )


def cost_segments(star: Star) -> DataFrame:
    """Current products per cost band."""
    return star.dim_products.groupBy(cost_range(F.col("cost")).alias("cost_range")).agg(
        F.count("product_key").alias("total_product")
    )


# Spending rule: customers known for at least this many months who spent
# more than this amount are VIP, the rest of the long-standing ones Regular.
LOYAL_MONTHS = 12
VIP_SPEND = 5000


def customer_segment(lifespan: Column, spend: Column) -> Column:
    """VIP, Regular or New by lifespan in months and total spend."""
    loyal = lifespan >= LOYAL_MONTHS
    return (
        F.when(loyal & (spend > VIP_SPEND), F.lit("VIP"))
        .when(loyal & (spend <= VIP_SPEND), F.lit("Regular"))
        .otherwise(F.lit("New"))
    )


def customer_segments(star: Star) -> DataFrame:
    """Ordering customers per spending segment; lines without a customer are not counted."""
    per_customer = star.fact_sales.groupBy("customer_key").agg(
        long_sum("sales_amount").alias("total_spending"),
        month_diff(F.min("order_date"), F.max("order_date")).alias("lifespan"),
    )
    return per_customer.groupBy(
        customer_segment(F.col("lifespan"), F.col("total_spending")).alias("customer_segment")
    ).agg(F.count("customer_key").alias("total_customers"))
