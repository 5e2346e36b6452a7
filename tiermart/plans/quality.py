"""The warehouse's quality checks, applied to the layer each one inspects.

Bronze checks look at the conforming feed rows; silver checks at the cleansed
tables; gold checks at the star. ``quality_report`` summarises the six checks
that a healthy load leaves empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.functions import join_key, strip_prefix
from tiermart.operators import quality as q
from tiermart.plans.silver import DEFAULT_AS_OF, RECENT_BIRTH_YEARS
from tiermart.plans.star import Star
from tiermart.operators.joins import left_lookup
from tiermart.operators.modelling import prefer_master

SALES_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def customer_key_check(bronze_customers: DataFrame) -> DataFrame:
    """Customer ids that are NULL or repeated in the customer feed."""
    return q.check_primary_key(bronze_customers, ["cst_id"])


def product_name_whitespace(bronze_products: DataFrame) -> DataFrame:
    """Product names with leading or trailing spaces."""
    return q.check_whitespace(bronze_products, "prd_nm", keep=["prd_id"])


def product_cost_check(bronze_products: DataFrame) -> DataFrame:
    """Product rows with a negative or missing cost."""
    return q.check_non_negative(bronze_products, "prd_cost", keep=["prd_id"])


def maintenance_domain(bronze_categories: DataFrame) -> DataFrame:
    """Distinct maintenance flags of the category lookup."""
    return q.value_domain(bronze_categories, "maintenance")


def product_validity_order(bronze_products: DataFrame, limit: int | None = 5) -> DataFrame:
    """Product rows whose raw end date lies before their start date (first five by id)."""
    return q.check_validity_order(bronze_products, "prd_start_dt", "prd_end_dt", ["prd_id"], limit)


def sales_int_dates(bronze_sales: DataFrame) -> DataFrame:
    """Raw sales dates that are not plausible ``yyyyMMdd`` values."""
    return q.check_int_dates(bronze_sales, SALES_DATES)


def sales_date_sequence(silver_sales: DataFrame) -> DataFrame:
    """Cleansed sales lines ordered after they were shipped or due."""
    return q.check_date_sequence(silver_sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def birth_date_range(bronze_demographics: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct demographic rows born before 1924 or too recently to be plausible."""
    return q.check_date_range(
        bronze_demographics.select("cid", "bdate", "gen"), "bdate", as_of, RECENT_BIRTH_YEARS
    )


def sales_consistency(silver_sales: DataFrame) -> DataFrame:
    """Distinct amount, quantity and price triples that still disagree after cleansing."""
    return q.check_sales_consistency(silver_sales, "sls_sales", "sls_quantity", "sls_price")


def sales_repair_preview(bronze_sales: DataFrame) -> DataFrame:
    """Distinct raw and repaired amount and price side by side."""
    return q.preview_sales_repair(bronze_sales, "sls_sales", "sls_quantity", "sls_price")


def unmatched_demographics(bronze_demographics: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """ERP demographic rows whose normalized customer number is unknown to the CRM."""
    normalized = bronze_demographics.select(
        F.col("cid").alias("old_cid"), strip_prefix("cid", "NAS").alias("cid"), "bdate", "gen"
    )
    return q.check_unmatched_keys(normalized, "old_cid", "cid", silver_customers, "cst_key")


def enrichment_fanout(
    silver_customers: DataFrame, silver_demographics: DataFrame, silver_locations: DataFrame
) -> DataFrame:
    """Customers that the two ERP enrichment joins turn into several rows."""

    def rows_per_id(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(join_key("cid").alias(f"{name}_id")).agg(F.count(F.lit(1)).alias(name))

    # Counted, not built: an id that repeats in both tables would multiply its rows.
    customers = silver_customers.select("cst_id", join_key("cst_key").alias("__k"))
    counted = customers.join(rows_per_id(silver_demographics, "__demo"), F.col("__k") == F.col("__demo_id"), "left")
    counted = counted.join(rows_per_id(silver_locations, "__loc"), F.col("__k") == F.col("__loc_id"), "left")
    rows = F.coalesce("__demo", F.lit(1)) * F.coalesce("__loc", F.lit(1))
    return counted.groupBy("cst_id").agg(F.sum(rows).alias("row_count")).filter(F.col("row_count") > 1)


def gender_reconciliation(silver_customers: DataFrame, silver_demographics: DataFrame) -> DataFrame:
    """Distinct CRM gender, ERP gender and resolved gender combinations."""
    base = silver_customers.select(join_key("cst_key").alias("__k"), "cst_gndr")
    demo = silver_demographics.select(join_key("cid").alias("__dk"), "gen").distinct()
    joined = left_lookup(base, demo, "__k", "__dk", ["gen"])
    return joined.select("cst_gndr", "gen", prefer_master("cst_gndr", "gen").alias("new_gen")).distinct()


def missing_dimensions(star: Star) -> DataFrame:
    """Fact rows missing either dimension."""
    return q.check_foreign_keys(star.fact_sales, ["product_key", "customer_key"])


def quality_report(
    bronze: dict[str, DataFrame], silver_sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The six checks a healthy load leaves empty: violation count and pass flag each.

    The validity check counts every violating row here, not only five.
    """
    return q.quality_report({
        "check_primary_key": customer_key_check(bronze["crm_cust_info"]),
        "check_whitespace": product_name_whitespace(bronze["crm_prd_info"]),
        "check_non_negative": product_cost_check(bronze["crm_prd_info"]),
        "check_validity_order": product_validity_order(bronze["crm_prd_info"], limit=None),
        "check_date_sequence": sales_date_sequence(silver_sales),
        "check_date_range": birth_date_range(bronze["erp_cust_az12"], as_of),
    })
