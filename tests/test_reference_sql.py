"""Every query with a reference SQL, compared with DuckDB over the same feeds.

The reference SQL is written independently in the DuckDB dialect; rows are
compared as multisets after normalising values to text.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from tiermart import jobs
from tiermart.plans import analytics_sql as A
from tiermart.plans import behaviour_sql as B
from tiermart.plans import performance_sql as P
from tiermart.plans import quality_sql as Q
from tiermart.plans import reports_sql as R
from tiermart.plans import silver_sql as S
from tiermart.plans import star_sql as G
from tiermart.sources import sources_sql as L
from tiermart.sources.schemas import FEEDS
from tiermart.warehouse import inventory_sql as W

CASES = {
    "warehouse_inventory": (jobs.warehouse_inventory, W.WAREHOUSE_INVENTORY_SQL),
    "column_profile": (jobs.column_profile, L.COLUMN_PROFILE_SQL),
    "conform_schema": (jobs.conform_schema, L.CONFORM_SCHEMA_SQL),
    "silver_customers": (jobs.silver_customers, S.SILVER_CUSTOMERS_SQL),
    "silver_products": (jobs.silver_products, S.SILVER_PRODUCTS_SQL),
    "silver_sales": (jobs.silver_sales, S.SILVER_SALES_SQL),
    "silver_sales_as_written": (jobs.silver_sales_as_written, S.SILVER_SALES_AS_WRITTEN_SQL),
    "silver_demographics": (jobs.silver_demographics, S.SILVER_DEMOGRAPHICS_SQL),
    "silver_locations": (jobs.silver_locations, S.SILVER_LOCATIONS_SQL),
    "silver_categories": (jobs.silver_categories, S.SILVER_CATEGORIES_SQL),
    "dim_customers": (jobs.dim_customers, G.DIM_CUSTOMERS_SQL),
    "dim_products": (jobs.dim_products, G.DIM_PRODUCTS_SQL),
    "fact_sales": (jobs.fact_sales, G.FACT_SALES_SQL),
    "report_customers": (jobs.report_customers, R.REPORT_CUSTOMERS_SQL),
    "report_customers_as_written": (jobs.report_customers_as_written, R.REPORT_CUSTOMERS_AS_WRITTEN_SQL),
    "revenue_by_customer_bucketed": (jobs.revenue_by_customer_bucketed, A.REVENUE_BY_CUSTOMER_SQL),
    "report_products": (jobs.report_products, R.REPORT_PRODUCTS_SQL),
    "total_sales": (jobs.total_sales, A.TOTAL_SALES_SQL),
    "total_quantity": (jobs.total_quantity, A.TOTAL_QUANTITY_SQL),
    "average_price": (jobs.average_price, A.AVERAGE_PRICE_SQL),
    "total_orders": (jobs.total_orders, A.TOTAL_ORDERS_SQL),
    "total_products": (jobs.total_products, A.TOTAL_PRODUCTS_SQL),
    "total_customers": (jobs.total_customers, A.TOTAL_CUSTOMERS_SQL),
    "ordering_customers": (jobs.ordering_customers, A.ORDERING_CUSTOMERS_SQL),
    "key_metrics": (jobs.key_metrics, A.KEY_METRICS_SQL),
    "distinct_countries": (jobs.distinct_countries, A.DISTINCT_COUNTRIES_SQL),
    "product_hierarchy": (jobs.product_hierarchy, A.PRODUCT_HIERARCHY_SQL),
    "order_date_range": (jobs.order_date_range, A.ORDER_DATE_RANGE_SQL),
    "customer_age_range": (jobs.customer_age_range, A.CUSTOMER_AGE_RANGE_SQL),
    "quantity_by_product": (jobs.quantity_by_product, A.QUANTITY_BY_PRODUCT_SQL),
    "quantity_by_product_as_written": (jobs.quantity_by_product_as_written, A.QUANTITY_BY_PRODUCT_AS_WRITTEN_SQL),
    "sales_by_country": (jobs.sales_by_country, A.SALES_BY_COUNTRY_SQL),
    "customers_by_country": (jobs.customers_by_country, A.CUSTOMERS_BY_COUNTRY_SQL),
    "customers_by_gender": (jobs.customers_by_gender, A.CUSTOMERS_BY_GENDER_SQL),
    "products_by_category": (jobs.products_by_category, A.PRODUCTS_BY_CATEGORY_SQL),
    "avg_cost_by_category": (jobs.avg_cost_by_category, A.AVG_COST_BY_CATEGORY_SQL),
    "revenue_by_category": (jobs.revenue_by_category, A.REVENUE_BY_CATEGORY_SQL),
    "revenue_by_customer": (jobs.revenue_by_customer, A.REVENUE_BY_CUSTOMER_SQL),
    "items_by_country": (jobs.items_by_country, A.ITEMS_BY_COUNTRY_SQL),
    "top_products": (jobs.top_products, A.TOP_PRODUCTS_SQL),
    "ranked_products": (jobs.ranked_products, A.RANKED_PRODUCTS_SQL),
    "bottom_products": (jobs.bottom_products, A.BOTTOM_PRODUCTS_SQL),
    "top_customers": (jobs.top_customers, A.TOP_CUSTOMERS_SQL),
    "fewest_order_customers": (jobs.fewest_order_customers, A.FEWEST_ORDER_CUSTOMERS_SQL),
    "sales_by_year_month": (jobs.sales_by_year_month, A.SALES_BY_YEAR_MONTH_SQL),
    "sales_by_month": (jobs.sales_by_month, A.SALES_BY_MONTH_SQL),
    "sales_by_month_label": (jobs.sales_by_month_label, A.SALES_BY_MONTH_LABEL_SQL),
    "cumulative_sales": (jobs.cumulative_sales, A.CUMULATIVE_SALES_SQL),
    "yearly_product_performance": (jobs.yearly_product_performance, A.YEARLY_PRODUCT_PERFORMANCE_SQL),
    "yearly_product_performance_as_written": (
        jobs.yearly_product_performance_as_written, A.YEARLY_PRODUCT_PERFORMANCE_AS_WRITTEN_SQL
    ),
    "category_share": (jobs.category_share, A.CATEGORY_SHARE_SQL),
    "sales_by_category_month": (jobs.sales_by_category_month, A.SALES_BY_CATEGORY_MONTH_SQL),
    "cost_segments": (jobs.cost_segments, A.COST_SEGMENTS_SQL),
    "customer_segments": (jobs.customer_segments, A.CUSTOMER_SEGMENTS_SQL),
    "bought_together": (jobs.bought_together, B.BOUGHT_TOGETHER_SQL),
    "customer_cohorts": (jobs.customer_cohorts, B.CUSTOMER_COHORTS_SQL),
    "late_sales_lines": (jobs.late_sales_lines, B.LATE_SALES_LINES_SQL),
    "yearly_product_margin": (jobs.yearly_product_margin, P.YEARLY_PRODUCT_MARGIN_SQL),
    "sales_cube": (jobs.sales_cube, P.SALES_CUBE_SQL),
    "check_primary_key": (jobs.check_primary_key, Q.CHECK_PRIMARY_KEY_SQL),
    "check_whitespace": (jobs.check_whitespace, Q.CHECK_WHITESPACE_SQL),
    "check_non_negative": (jobs.check_non_negative, Q.CHECK_NON_NEGATIVE_SQL),
    "value_domain": (jobs.value_domain, Q.VALUE_DOMAIN_SQL),
    "check_validity_order": (jobs.check_validity_order, Q.CHECK_VALIDITY_ORDER_SQL),
    "check_int_dates": (jobs.check_int_dates, Q.CHECK_INT_DATES_SQL),
    "check_date_sequence": (jobs.check_date_sequence, Q.CHECK_DATE_SEQUENCE_SQL),
    "check_date_range": (jobs.check_date_range, Q.CHECK_DATE_RANGE_SQL),
    "check_sales_consistency": (jobs.check_sales_consistency, Q.CHECK_SALES_CONSISTENCY_SQL),
    "preview_sales_repair": (jobs.preview_sales_repair, Q.PREVIEW_SALES_REPAIR_SQL),
    "check_unmatched_keys": (jobs.check_unmatched_keys, Q.CHECK_UNMATCHED_KEYS_SQL),
    "check_join_fanout": (jobs.check_join_fanout, Q.CHECK_JOIN_FANOUT_SQL),
    "reconcile_sources": (jobs.reconcile_sources, Q.RECONCILE_SOURCES_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, Q.CHECK_FOREIGN_KEYS_SQL),
    "quality_report": (jobs.quality_report, Q.QUALITY_REPORT_SQL),
}


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "<NULL>"
    if isinstance(v, float):
        return f"{v:.6f}"
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, (dt.date, bool)):
        return str(v).lower() if isinstance(v, bool) else v.isoformat()
    return str(v)


def _canonical(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _duckdb(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in (*FEEDS, "crm_sales_deliveries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_dir(request, data_root):
    if request.param == "odd":
        odd = data_root / "odd"
        if not (odd / "crm_sales_details.parquet").exists():
            pytest.skip("no odd-row feeds in the test data folder")
        return str(odd)
    return str(data_root / request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, feed_dir, name):
    fn, sql = CASES[name]
    df = fn(spark, feed_dir)
    cols, rows = _duckdb(feed_dir, sql)
    assert df.columns == cols
    assert _canonical(tuple(r) for r in df.collect()) == _canonical(rows)


def test_checks_fire_on_dirty_feeds(spark, tiny_dir):
    """An empty result equal to an empty reference proves nothing: the feeds are dirty."""
    for name in ("check_primary_key", "check_whitespace", "check_int_dates", "check_date_sequence",
                 "check_sales_consistency", "check_unmatched_keys", "check_foreign_keys"):
        assert CASES[name][0](spark, tiny_dir).count() > 0, name


def test_approximate_customers_within_five_percent(spark, tiny_dir):
    approx = {r.order_date: r for r in jobs.approx_customers_by_month(spark, tiny_dir).collect()}
    exact = {r.order_date: r for r in jobs.sales_by_month(spark, tiny_dir).collect()}
    assert approx.keys() == exact.keys()
    for month, row in approx.items():
        assert row.total_sales == exact[month].total_sales
        assert row.total_quantity == exact[month].total_quantity
        assert abs(row.approx_customers - exact[month].total_customers) <= 0.05 * exact[month].total_customers


def test_merged_monthly_sketches_estimate_yearly_customers(spark, small_dir):
    from pyspark.sql import functions as F

    from tiermart.plans.analytics import rollup_customer_sketches

    sketches = jobs.monthly_customer_sketches(spark, small_dir)
    yearly = {r.period: r.approx_customers for r in rollup_customer_sketches(sketches, F.year("order_month")).collect()}
    fact = jobs.fact_sales(spark, small_dir).filter("order_date IS NOT NULL")
    exact = {r[0]: r[1] for r in fact.groupBy(F.year("order_date")).agg(F.count_distinct("customer_key")).collect()}
    assert yearly.keys() == exact.keys()
    for year, count in exact.items():
        assert abs(yearly[year] - count) <= 0.05 * count


def test_forecast_beats_last_year_and_ignores_later_sales(spark, small_dir):
    from pyspark.sql import functions as F

    from tiermart.plans.behaviour import DEFAULT_CUTOFF, sales_forecast
    from tiermart.plans.star import Star

    rows = jobs.sales_forecast(spark, small_dir).collect()
    assert {sum(x.product_categories == r.product_categories for x in rows) for r in rows} == {12}
    error = sum(abs(r.forecast_sales - r.actual_sales) for r in rows)
    assert error <= 0.9 * sum(abs(r.last_year_sales - r.actual_sales) for r in rows)
    fact = jobs.fact_sales(spark, small_dir).filter(F.col("order_date") < F.lit(DEFAULT_CUTOFF))
    known = Star(fact, jobs.dim_customers(spark, small_dir), jobs.dim_products(spark, small_dir))
    again = {(r.product_categories, r.order_month): r for r in sales_forecast(known).collect()}
    for r in rows:
        assert again[r.product_categories, r.order_month].forecast_sales == pytest.approx(r.forecast_sales)
        assert again[r.product_categories, r.order_month].actual_sales == 0
