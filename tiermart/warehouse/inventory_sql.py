"""Reference SQL (DuckDB dialect) for the warehouse inventory after a refresh:
row counts of the six bronze and six silver tables, the star and the reports."""

from __future__ import annotations

from tiermart.plans.star_sql import over_star

# One report row per customer key with dated lines and per product key with
# any line, the NULL key included.
_REPORT_CTES = """
r_customers AS (
  SELECT customer_key FROM fact_sales WHERE order_date IS NOT NULL GROUP BY customer_key
),
r_products AS (
  SELECT product_key FROM fact_sales GROUP BY product_key
)"""

WAREHOUSE_INVENTORY_SQL = over_star(
    """
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'table' AS kind, count(*) AS row_count FROM b_customers
UNION ALL SELECT 'bronze', 'crm_prd_info', 'table', count(*) FROM b_products
UNION ALL SELECT 'bronze', 'crm_sales_details', 'table', count(*) FROM b_sales
UNION ALL SELECT 'bronze', 'erp_cust_az12', 'table', count(*) FROM b_demographics
UNION ALL SELECT 'bronze', 'erp_loc_a101', 'table', count(*) FROM b_locations
UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'table', count(*) FROM b_categories
UNION ALL SELECT 'silver', 'crm_cust_info', 'table', count(*) FROM s_customers
UNION ALL SELECT 'silver', 'crm_prd_info', 'table', count(*) FROM s_products
UNION ALL SELECT 'silver', 'crm_sales_details', 'table', count(*) FROM s_sales
UNION ALL SELECT 'silver', 'erp_cust_az12', 'table', count(*) FROM s_demographics
UNION ALL SELECT 'silver', 'erp_loc_a101', 'table', count(*) FROM s_locations
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', 'table', count(*) FROM s_categories
UNION ALL SELECT 'gold', 'dim_customers', 'table', count(*) FROM dim_customers
UNION ALL SELECT 'gold', 'dim_products', 'table', count(*) FROM dim_products
UNION ALL SELECT 'gold', 'fact_sales', 'table', count(*) FROM fact_sales
UNION ALL SELECT 'gold', 'report_customers', 'view', count(*) FROM r_customers
UNION ALL SELECT 'gold', 'report_products', 'view', count(*) FROM r_products
""",
    _REPORT_CTES,
)
