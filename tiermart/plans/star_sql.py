"""Reference SQL (DuckDB dialect) for the star schema and the queries over it.

``STAR_CTES`` extends the silver CTEs with the two dimensions and the fact;
every star query below is that prefix plus one SELECT.
"""

from __future__ import annotations

from tiermart.plans.silver_sql import BRONZE_CTES, SILVER_CTES

STAR_ONLY_CTES = """
dim_customers AS (
  SELECT row_number() OVER (
           ORDER BY customer_id NULLS FIRST, country NULLS FIRST, birthdate NULLS FIRST,
                    gender NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
                    last_name NULLS FIRST, marital_status NULLS FIRST, create_date NULLS FIRST
         ) AS customer_key, *
  FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
           c.cst_firstname AS first_name, c.cst_lastname AS last_name,
           l.cntry AS country, c.cst_marital_status AS marital_status,
           CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
           d.bdate AS birthdate, c.cst_create_date AS create_date
    FROM s_customers c
    LEFT JOIN s_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
    LEFT JOIN s_locations l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
  )
),
dim_products AS (
  SELECT row_number() OVER (
           ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
                    subcategories NULLS FIRST, maintenance NULLS FIRST,
                    product_categories NULLS FIRST
         ) AS product_key, *
  FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, c.cat AS product_categories, c.subcat AS subcategories,
           c.maintenance AS maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
           p.prd_start_dt AS start_date
    FROM s_products p
    LEFT JOIN s_categories c ON p.cat_id = c.id
    WHERE p.prd_end_dt IS NULL
  )
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM s_sales s
  LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)"""

STAR_CTES = "WITH" + BRONZE_CTES + "," + SILVER_CTES + "," + STAR_ONLY_CTES


def over_star(select: str, ctes: str = "") -> str:
    """A query over the star: the layer CTEs, optional further CTEs, then ``select``."""
    more = f",\n{ctes.strip()}" if ctes.strip() else ""
    return f"{STAR_CTES}{more}\n{select.strip()}"


DIM_CUSTOMERS_SQL = over_star("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = over_star("SELECT * FROM dim_products")
FACT_SALES_SQL = over_star("SELECT * FROM fact_sales")
