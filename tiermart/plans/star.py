"""The gold star schema: customer and product dimensions and the sales fact.

Dimensions carry dense surrogate keys numbered in a documented total order;
the fact swaps natural keys for them. Joins are left joins, so unmatched
rows keep NULL keys and form their own groups in every analysis.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.functions import join_key
from tiermart.operators.joins import left_lookup
from tiermart.operators.modelling import current_rows, lookup_keys, prefer_master, surrogate_key
from tiermart.sources.schemas import GOLD


@dataclass(frozen=True)
class Star:
    """The three star tables, published together; an analysis of one dimension may come without the others."""

    fact_sales: DataFrame | None = None
    dim_customers: DataFrame | None = None
    dim_products: DataFrame | None = None
    # Row counts of the dimensions when known (published tables record them).
    customer_rows: int | None = None
    product_rows: int | None = None


def _typed(df: DataFrame, table: str) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in GOLD[table].fields])


def enriched_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """CRM customers left-joined to every ERP demographic and location row of their number.

    Numbers match without regard to case or trailing spaces. Repeated ERP ids
    multiply rows. Columns: the silver customer columns plus ``bdate``,
    ``erp_gen`` and ``cntry``.
    """
    base = customers.withColumn("__k", join_key("cst_key"))
    demo = demographics.select(join_key("cid").alias("__dk"), "bdate", F.col("gen").alias("erp_gen"))
    loc = locations.select(join_key("cid").alias("__lk"), "cntry")
    with_demo = left_lookup(base, demo, "__k", "__dk", ["bdate", "erp_gen"])
    return left_lookup(with_demo, loc, "__k", "__lk", ["cntry"], key_counts_from=base).drop("__k")


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension numbered by customer id, then country, birth date and gender."""
    rows = enriched_customers(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_master("cst_gndr", "erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    order = [
        F.col(c).asc_nulls_first()
        for c in ("customer_id", "country", "birthdate", "gender", "customer_number",
                  "first_name", "last_name", "marital_status", "create_date")
    ]
    return _typed(surrogate_key(rows, "customer_key", order), "dim_customers")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension over current versions, numbered by start date then product number."""
    current = current_rows(products, "prd_end_dt")
    cats = categories.select(
        F.col("id").alias("__cat"), "cat", "subcat", F.col("maintenance").alias("__maintenance")
    )
    joined = left_lookup(current, cats, "cat_id", "__cat", ["cat", "subcat", "__maintenance"])
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("product_categories"),
        F.col("subcat").alias("subcategories"),
        F.col("__maintenance").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = [
        F.col(c).asc_nulls_first()
        for c in ("start_date", "product_number", "product_id", "subcategories", "maintenance",
                  "product_categories")
    ]
    return _typed(surrogate_key(rows, "product_key", order), "dim_products")


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    product_rows: int | None = None,
    customer_rows: int | None = None,
) -> DataFrame:
    """Sales lines with both surrogate keys.

    Products join their current version whatever the order date. Heavy
    product or customer keys are salted so no task takes a whole hot key.
    Known dimension row counts spare the size checks.
    """
    with_product = lookup_keys(
        sales, products, "sls_prd_key", "product_number", "product_key", dim_rows=product_rows
    )
    with_both = lookup_keys(
        with_product, customers, "sls_cust_id", "customer_id", "customer_key",
        key_counts_from=sales, dim_rows=customer_rows,
    )
    return _typed(
        with_both.select(
            F.col("sls_ord_num").alias("order_number"),
            "product_key",
            "customer_key",
            F.col("sls_order_dt").alias("order_date"),
            F.col("sls_ship_dt").alias("shipping_date"),
            F.col("sls_due_dt").alias("due_date"),
            F.col("sls_sales").alias("sales_amount"),
            F.col("sls_quantity").alias("quantity"),
            F.col("sls_price").alias("price"),
        ),
        "fact_sales",
    )
