"""Properties that hold for any feeds: analyses add up, and unique dimensions do not
multiply fact rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tiermart import jobs
from tiermart.plans.layers import silver_table
from tiermart.plans.star import dim_customers, dim_products, fact_sales


def _value(df):
    return df.first()[0]


def test_grouped_revenue_sums_to_total_sales(spark, tiny_dir):
    total = _value(jobs.total_sales(spark, tiny_dir))
    for job, column in (
        (jobs.revenue_by_category, "total_revenue"),
        (jobs.revenue_by_customer, "total_spend"),
        (jobs.sales_by_country, "total_sales"),
        (jobs.category_share, "total_sales"),
    ):
        assert _value(job(spark, tiny_dir).agg(F.sum(column))) == total, job.__name__
    dated = _value(jobs.fact_sales(spark, tiny_dir).filter("order_date IS NOT NULL").agg(F.sum("sales_amount")))
    assert _value(jobs.sales_by_month(spark, tiny_dir).agg(F.sum("total_sales"))) == dated
    assert _value(jobs.report_customers(spark, tiny_dir).agg(F.sum("total_sales"))) == dated
    assert _value(jobs.report_products(spark, tiny_dir).agg(F.sum("total_sales"))) == total


def test_unique_dimensions_keep_one_fact_row_per_sales_line(spark, tiny_dir):
    silver = {n: silver_table(spark, tiny_dir, n) for n in
              ("crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_prd_info", "erp_px_cat_g1v2",
               "crm_sales_details")}
    # Keep one ERP row per id and one category row per id, so every lookup is unique.
    demo = silver["erp_cust_az12"].dropDuplicates(["cid"])
    loc = silver["erp_loc_a101"].dropDuplicates(["cid"])
    cats = silver["erp_px_cat_g1v2"].dropDuplicates(["id"])
    customers = dim_customers(silver["crm_cust_info"], demo, loc)
    products = dim_products(silver["crm_prd_info"], cats)
    assert customers.count() == customers.select("customer_id").distinct().count()
    fact = fact_sales(silver["crm_sales_details"], products, customers)
    assert fact.count() == silver["crm_sales_details"].count()


def test_load_date_reaches_silver_and_analyses(spark, tiny_dir):
    import datetime as dt

    default = jobs.customer_age_range(spark, tiny_dir).first()
    later = jobs.customer_age_range(spark, tiny_dir, as_of=dt.date(2030, 1, 1)).first()
    assert later.oldest_customer == default.oldest_customer
    assert later.oldest_age == default.oldest_age + 5
    stamps = jobs.silver_categories(spark, tiny_dir, as_of=dt.date(2030, 1, 1)).select("dwh_create_date").distinct()
    assert [r[0] for r in stamps.collect()] == [dt.datetime(2030, 1, 1)]
