"""Entry points: every job of the warehouse as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the six feeds as Parquet tables
(``crm_cust_info.parquet`` and so on). What a job needs of that folder's warehouse
is loaded on first use (see ``tiermart.warehouse.session``); silver queries,
quality checks, analyses and reports then read its stored layers, as a data
team queries its warehouse after a load. The column profile reads the raw
feeds themselves. Every function returns a DataFrame and leaves the action
to the caller; the pure plans behind them live in ``tiermart.plans``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tiermart.plans import analytics, behaviour, matching, performance, reports
from tiermart.plans import quality as checks
from tiermart.plans import value
from tiermart.plans.silver import DEFAULT_AS_OF
from tiermart.plans.silver import silver_sales as plan_silver_sales
from tiermart.sources.profile import profile_tables
from tiermart.sources.schemas import FEEDS
from tiermart.warehouse import loads
from tiermart.warehouse.bucketed import store_by_customer
from tiermart.warehouse.session import loaded_warehouse, published_dimension, published_star, session_warehouse, stored_table
from tiermart.warehouse.storage import full_refresh

# ------------------------------------------------------------------ sources


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and NULL count of every column of the six raw feeds."""
    return profile_tables({n: spark.read.parquet(f"{data_dir.rstrip('/')}/{n}.parquet") for n in FEEDS})


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values over the 50-character limit, one row per feed row and column.

    These are the values of the rows the bronze load quarantined, feed by feed.
    """
    wh = loaded_warehouse(spark, data_dir)
    rejects = [loads.quarantined_values(wh, n) for n in FEEDS]
    out = rejects[0]
    for r in rejects[1:]:
        out = out.unionByName(r)
    return out


# ------------------------------------------------------------------- loads


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the six feeds into bronze; one audit row per table."""
    return loads.load_bronze(session_warehouse(spark, data_dir), data_dir)


def load_silver(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild silver from bronze (loading bronze first if it is missing)."""
    wh = session_warehouse(spark, data_dir, as_of)
    if not all(wh.has("bronze", n) for n in FEEDS):
        loads.load_bronze(wh, data_dir)
    return loads.load_silver(wh, as_of)


def load_gold(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Publish the star and the report views (loading missing layers first)."""
    wh = session_warehouse(spark, data_dir, as_of)
    if not all(wh.has("silver", n) for n in FEEDS):
        if not all(wh.has("bronze", n) for n in FEEDS):
            loads.load_bronze(wh, data_dir)
        loads.load_silver(wh, as_of)
    return loads.load_gold(wh, as_of)


def warehouse_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bronze, silver and gold loads, then the quality report; the 17 audit rows."""
    return loads.refresh(session_warehouse(spark, data_dir, as_of), data_dir, as_of)


def warehouse_inventory(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stored tables and views per layer with kind and row count, after a refresh."""
    return loads.inventory(loaded_warehouse(spark, data_dir, as_of))


def gold_catalog(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every published gold column with its type and description."""
    return loads.gold_catalog(loaded_warehouse(spark, data_dir, as_of))


def load_audit(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every audit row recorded by the loads of this feed folder's warehouse."""
    return loads.audit_log(loaded_warehouse(spark, data_dir, as_of))


def quality_report(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the quality report beside gold and return it."""
    wh = loaded_warehouse(spark, data_dir, as_of)
    written = loads.write_quality_report(wh, as_of)
    return spark.read.parquet(written.location)


# ------------------------------------------------------------------ silver


def _stored(spark: SparkSession, data_dir: str, layer: str, name: str, as_of: dt.date) -> DataFrame:
    return stored_table(spark, data_dir, layer, name, as_of)


def silver_customers(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed customer master, one row per customer id."""
    return _stored(spark, data_dir, "silver", "crm_cust_info", as_of)


def silver_products(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed product versions with rebuilt validity."""
    return _stored(spark, data_dir, "silver", "crm_prd_info", as_of)


def silver_sales(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed sales lines."""
    return _stored(spark, data_dir, "silver", "crm_sales_details", as_of)


def silver_sales_as_written(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed sales lines as the legacy load stores them, from the stored bronze sales."""
    bronze = _stored(spark, data_dir, "bronze", "crm_sales_details", as_of)
    return plan_silver_sales(bronze, as_of, as_written=True)


def silver_demographics(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed ERP demographics."""
    return _stored(spark, data_dir, "silver", "erp_cust_az12", as_of)


def silver_locations(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed ERP locations."""
    return _stored(spark, data_dir, "silver", "erp_loc_a101", as_of)


def silver_categories(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Category lookup with the load stamp."""
    return _stored(spark, data_dir, "silver", "erp_px_cat_g1v2", as_of)


# -------------------------------------------------------------------- star


def dim_customers(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The published customer dimension."""
    return published_dimension(spark, data_dir, "dim_customers", as_of).dim_customers


def dim_products(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The published product dimension."""
    return published_dimension(spark, data_dir, "dim_products", as_of).dim_products


def fact_sales(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The published sales fact."""
    return published_star(spark, data_dir, as_of).fact_sales


# ---------------------------------------------------------------- analyses


def _over_star(analysis, dimension: str | None = None):
    """The analysis as a job; one that reads a single ``dimension`` doesn't wait for the rest of the star."""

    def job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
        return analysis(published_dimension(spark, data_dir, dimension, as_of) if dimension else published_star(spark, data_dir, as_of))

    job.__name__ = analysis.__name__
    job.__qualname__ = analysis.__name__
    job.__doc__ = analysis.__doc__
    return job


total_sales = _over_star(analytics.total_sales)
total_quantity = _over_star(analytics.total_quantity)
average_price = _over_star(analytics.average_price)
total_orders = _over_star(analytics.total_orders)
total_products = _over_star(analytics.total_products, "dim_products")
total_customers = _over_star(analytics.total_customers, "dim_customers")
ordering_customers = _over_star(analytics.ordering_customers)
key_metrics = _over_star(analytics.key_metrics)
distinct_countries = _over_star(analytics.distinct_countries, "dim_customers")
product_hierarchy = _over_star(analytics.product_hierarchy, "dim_products")
order_date_range = _over_star(analytics.order_date_range)
quantity_by_product = _over_star(analytics.quantity_by_product)
sales_by_country = _over_star(analytics.sales_by_country)
customers_by_country = _over_star(analytics.customers_by_country, "dim_customers")
customers_by_gender = _over_star(analytics.customers_by_gender, "dim_customers")
products_by_category = _over_star(analytics.products_by_category, "dim_products")
avg_cost_by_category = _over_star(analytics.avg_cost_by_category, "dim_products")
revenue_by_category = _over_star(analytics.revenue_by_category)
revenue_by_customer = _over_star(analytics.revenue_by_customer)
items_by_country = _over_star(analytics.items_by_country)
top_products = _over_star(analytics.top_products)
ranked_products = _over_star(analytics.ranked_products)
bottom_products = _over_star(analytics.bottom_products)
top_customers = _over_star(analytics.top_customers)
fewest_order_customers = _over_star(analytics.fewest_order_customers)
sales_by_year_month = _over_star(analytics.sales_by_year_month)
sales_by_month = _over_star(analytics.sales_by_month)
sales_by_month_label = _over_star(analytics.sales_by_month_label)
approx_customers_by_month = _over_star(analytics.approx_customers_by_month)
monthly_customer_sketches = _over_star(analytics.monthly_customer_sketches)
cumulative_sales = _over_star(analytics.cumulative_sales)
yearly_product_performance = _over_star(analytics.yearly_product_performance)
category_share = _over_star(analytics.category_share)
sales_by_category_month = _over_star(analytics.sales_by_category_month)
cost_segments = _over_star(analytics.cost_segments, "dim_products")
customer_segments = _over_star(analytics.customer_segments)
check_foreign_keys = _over_star(checks.missing_dimensions)
customer_cohorts = _over_star(behaviour.customer_cohorts)
sales_cube = _over_star(performance.sales_cube)


def customer_age_range(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Oldest and youngest birth dates and their ages at ``as_of``."""
    return analytics.customer_age_range(published_dimension(spark, data_dir, "dim_customers", as_of), as_of)


def sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = behaviour.DEFAULT_CUTOFF, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Monthly sales per category forecast for the year from ``cutoff`` on, next to what was then sold."""
    return behaviour.sales_forecast(published_star(spark, data_dir, as_of), cutoff)


def bought_together(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The five products most often bought in the same order as each product."""
    return behaviour.bought_together(silver_sales(spark, data_dir, as_of))


def yearly_product_margin(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Sales, cost and gross margin per year and product, at the cost valid on each order date."""
    return performance.yearly_product_margin(silver_sales(spark, data_dir, as_of), silver_products(spark, data_dir, as_of))


def order_value_quantiles(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Typical and high order values per month and year, from monthly summaries stored beside gold."""
    sales = silver_sales(spark, data_dir, as_of)
    wh = session_warehouse(spark, data_dir, as_of)
    stored = full_refresh(wh, "summaries", "monthly_order_values", performance.monthly_order_values(sales))
    return performance.order_value_quantiles(wh.read(stored.location))


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = behaviour.DEFAULT_CUTOFF, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """What each customer is expected to spend in the year from ``cutoff`` on, next to what they then spent."""
    return value.customer_value_forecast(fact_sales(spark, data_dir, as_of), cutoff)


def match_erp_customers(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The CRM customers that ERP customer numbers unknown to the CRM most likely mean."""
    return matching.match_erp_customers(silver_demographics(spark, data_dir, as_of), silver_customers(spark, data_dir, as_of))


def late_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered sales lines that arrived after lines with later order dates."""
    return behaviour.late_sales_lines(spark.read.parquet(f"{data_dir.rstrip('/')}/crm_sales_deliveries.parquet"))


def quantity_by_product_as_written(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Lines with a quantity per product name, as the legacy report counts them."""
    return analytics.quantity_by_product(published_star(spark, data_dir, as_of), as_written=True)


def yearly_product_performance_as_written(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Yearly product performance with the legacy year-over-year label."""
    return analytics.yearly_product_performance(published_star(spark, data_dir, as_of), as_written=True)


def report_customers(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The customer report over the published star."""
    return reports.report_customers(published_star(spark, data_dir, as_of), as_of)


def report_customers_as_written(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The customer report with the legacy age bands."""
    return reports.report_customers(published_star(spark, data_dir, as_of), as_of, as_written=True)


def report_products(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The product report over the published star."""
    return reports.report_products(published_star(spark, data_dir, as_of), as_of)


def revenue_by_customer_bucketed(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Sales amount per customer over a star stored by customer, which needs no shuffle of the fact."""
    star = published_star(spark, data_dir, as_of)
    return analytics.revenue_by_customer(store_by_customer(session_warehouse(spark, data_dir, as_of), star))


# ------------------------------------------------------------------ checks


def _bronze(spark: SparkSession, data_dir: str, name: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _stored(spark, data_dir, "bronze", name, as_of)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that are NULL or repeated in the customer feed."""
    return checks.customer_key_check(_bronze(spark, data_dir, "crm_cust_info"))


def check_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names with leading or trailing spaces."""
    return checks.product_name_whitespace(_bronze(spark, data_dir, "crm_prd_info"))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows with a negative or missing cost."""
    return checks.product_cost_check(_bronze(spark, data_dir, "crm_prd_info"))


def value_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct maintenance flags of the category lookup."""
    return checks.maintenance_domain(_bronze(spark, data_dir, "erp_px_cat_g1v2"))


def check_validity_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five product rows whose end date lies before their start date."""
    return checks.product_validity_order(_bronze(spark, data_dir, "crm_prd_info"))


def check_int_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales dates that are not plausible yyyyMMdd values."""
    return checks.sales_int_dates(_bronze(spark, data_dir, "crm_sales_details"))


def check_date_sequence(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed sales lines ordered after they were shipped or due."""
    return checks.sales_date_sequence(silver_sales(spark, data_dir, as_of))


def check_date_range(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct demographic rows with implausible birth dates."""
    return checks.birth_date_range(_bronze(spark, data_dir, "erp_cust_az12", as_of), as_of)


def check_sales_consistency(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct amount, quantity and price triples that still disagree."""
    return checks.sales_consistency(silver_sales(spark, data_dir, as_of))


def preview_sales_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw and repaired amount and price side by side."""
    return checks.sales_repair_preview(_bronze(spark, data_dir, "crm_sales_details"))


def check_unmatched_keys(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographic rows whose customer number the CRM does not know."""
    return checks.unmatched_demographics(
        _bronze(spark, data_dir, "erp_cust_az12", as_of), silver_customers(spark, data_dir, as_of)
    )


def check_join_fanout(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers duplicated by the ERP enrichment joins."""
    return checks.enrichment_fanout(
        silver_customers(spark, data_dir, as_of),
        silver_demographics(spark, data_dir, as_of),
        silver_locations(spark, data_dir, as_of),
    )


def reconcile_sources(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct CRM, ERP and resolved gender combinations."""
    return checks.gender_reconciliation(
        silver_customers(spark, data_dir, as_of), silver_demographics(spark, data_dir, as_of)
    )
