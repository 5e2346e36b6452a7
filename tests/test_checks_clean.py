"""Every quality check is silent on clean feeds built in the test."""

from __future__ import annotations

import datetime as dt

from tiermart.plans import quality as Q
from tiermart.plans.silver import (
    silver_categories,
    silver_customers,
    silver_demographics,
    silver_locations,
    silver_products,
    silver_sales,
)
from tiermart.plans.star import Star, dim_customers, dim_products, fact_sales
from tiermart.sources.schemas import BRONZE

D, T = dt.date, dt.datetime
AS_OF = D(2025, 1, 1)


def _clean_feeds(spark):
    # Customers, products and orders below are made up for the test.
    frames = {
        "crm_cust_info": [
            (1, "CU01", "Ann", "Lee", "S", "F", D(2020, 1, 1)),
            (2, "CU02", "Bo", "Kim", "M", "M", D(2020, 2, 1)),
        ],
        "erp_cust_az12": [("NASCU01", D(1980, 5, 1), "Female"), ("CU02", D(1975, 3, 9), "M")],
        "erp_loc_a101": [("CU-01", "DE"), ("CU-02", "France")],
        "crm_prd_info": [
            (10, "BI-RB-R1", "Road One", 100, "R", T(2020, 7, 1), None),
            (11, "AC-HE-H1", "Helmet", 20, "S", T(2021, 7, 1), None),
        ],
        "erp_px_cat_g1v2": [("BI_RB", "Bikes", "Road Bikes", "Yes"), ("AC_HE", "Accessories", "Helmets", "No")],
        "crm_sales_details": [
            ("SO1", "R1", 1, 20220101, 20220108, 20220113, 300, 1, 300),
            ("SO2", "H1", 2, 20220201, 20220208, 20220213, 60, 2, 30),
        ],
    }
    return {name: spark.createDataFrame(rows, BRONZE[name]) for name, rows in frames.items()}


def test_checks_are_silent_on_clean_feeds(spark):
    bronze = _clean_feeds(spark)
    customers = silver_customers(bronze["crm_cust_info"], AS_OF)
    demographics = silver_demographics(bronze["erp_cust_az12"], AS_OF)
    locations = silver_locations(bronze["erp_loc_a101"], AS_OF)
    products = silver_products(bronze["crm_prd_info"], AS_OF)
    categories = silver_categories(bronze["erp_px_cat_g1v2"], AS_OF)
    sales = silver_sales(bronze["crm_sales_details"], AS_OF)
    dim_c = dim_customers(customers, demographics, locations)
    dim_p = dim_products(products, categories)
    star = Star(fact_sales(sales, dim_p, dim_c), dim_c, dim_p)
    checks = {
        "primary key": Q.customer_key_check(bronze["crm_cust_info"]),
        "whitespace": Q.product_name_whitespace(bronze["crm_prd_info"]),
        "cost": Q.product_cost_check(bronze["crm_prd_info"]),
        "validity": Q.product_validity_order(bronze["crm_prd_info"], limit=None),
        "int dates": Q.sales_int_dates(bronze["crm_sales_details"]),
        "date sequence": Q.sales_date_sequence(sales),
        "birth dates": Q.birth_date_range(bronze["erp_cust_az12"], AS_OF),
        "consistency": Q.sales_consistency(sales),
        "unmatched": Q.unmatched_demographics(bronze["erp_cust_az12"], customers),
        "fanout": Q.enrichment_fanout(customers, demographics, locations),
        "foreign keys": Q.missing_dimensions(star),
    }
    assert {name: df.count() for name, df in checks.items()} == {name: 0 for name in checks}
    report = Q.quality_report(bronze, sales, AS_OF).collect()
    assert len(report) == 6 and all(r.passed for r in report)
