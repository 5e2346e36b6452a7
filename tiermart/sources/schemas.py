"""Declared table contracts of the three layers.

Schemas are fixed and declared, never inferred. Text columns are limited to 50
characters in the feed contracts; ``conform_schema`` enforces that limit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT_LIMIT = 50

S, I, L, D, TS = StringType(), IntegerType(), LongType(), DateType(), TimestampNTZType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw feeds, as received: CRM customers, product versions and sales lines; ERP
# demographics, locations and the category lookup.
BRONZE = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D),
    ),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", TS), ("prd_end_dt", TS),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I),
    ),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

FEEDS = tuple(BRONZE)

STAMP = ("dwh_create_date", TS)

SILVER = {
    "crm_cust_info": _schema(*[(f.name, f.dataType) for f in BRONZE["crm_cust_info"]], STAMP),
    "crm_prd_info": _schema(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D), STAMP,
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", D),
        ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I), STAMP,
    ),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S), STAMP),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S), STAMP),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S), STAMP),
}

GOLD = {
    "dim_customers": _schema(
        ("customer_key", L), ("customer_id", L), ("customer_number", S), ("first_name", S),
        ("last_name", S), ("country", S), ("marital_status", S), ("gender", S),
        ("birthdate", D), ("create_date", D),
    ),
    "dim_products": _schema(
        ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S),
        ("category_id", S), ("product_categories", S), ("subcategories", S),
        ("maintenance", S), ("cost", I), ("product_line", S), ("start_date", D),
    ),
    "fact_sales": _schema(
        ("order_number", S), ("product_key", L), ("customer_key", L), ("order_date", D),
        ("shipping_date", D), ("due_date", D), ("sales_amount", I), ("quantity", I),
        ("price", I),
    ),
}

AUDIT = _schema(
    ("layer", S), ("table_name", S), ("row_count", L), ("status", S), ("error", S),
    ("seconds", DoubleType()),
)


def text_columns(schema: StructType) -> list[str]:
    """Names of the string columns of a schema, in order."""
    return [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
