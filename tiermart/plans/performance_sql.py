"""Reference SQL (DuckDB dialect) for product margins and the sales cube."""

from __future__ import annotations

from tiermart.plans.silver_sql import LAYER_CTES
from tiermart.plans.star_sql import over_star

YEARLY_PRODUCT_MARGIN_SQL = LAYER_CTES + """,
lines AS (SELECT *, row_number() OVER () AS line FROM s_sales WHERE sls_order_dt IS NOT NULL),
costs AS (
  SELECT line, arg_max(prd_cost, (prd_start_dt, prd_id)) AS cost
  FROM lines JOIN s_products ON prd_key = sls_prd_key AND prd_start_dt <= sls_order_dt
   AND (prd_end_dt IS NULL OR sls_order_dt <= prd_end_dt)
  GROUP BY line
),
costed AS (SELECT *, cost IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS known FROM lines LEFT JOIN costs USING (line))
SELECT CAST(year(sls_order_dt) AS INT) AS order_year, sls_prd_key AS product_number,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_sales) FILTER (known) AS BIGINT) AS costed_sales,
       CAST(sum(sls_quantity * cost) FILTER (known) AS BIGINT) AS total_cost,
       CAST(sum(sls_sales - sls_quantity * cost) FILTER (known) AS BIGINT) AS gross_margin
FROM costed GROUP BY 1, 2"""

# Eight separate groupings, one for each choice of totals.
SALES_CUBE_SQL = over_star(
    "\nUNION ALL\n".join(
        f"""SELECT {'NULL' if c else 'product_categories'} AS product_categories, {'NULL' if n else 'country'} AS country,
       CAST({'NULL' if m else 'order_month'} AS DATE) AS order_month,
       {c} AS all_categories, {n} AS all_countries, {m} AS all_months,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM lines GROUP BY 1, 2, 3 HAVING count(*) > 0"""
        for c in (False, True) for n in (False, True) for m in (False, True)
    ),
    """
lines AS (
  SELECT f.*, p.product_categories, c.country, CAST(date_trunc('month', order_date) AS DATE) AS order_month
  FROM fact_sales f LEFT JOIN dim_products p USING (product_key) LEFT JOIN dim_customers c USING (customer_key)
)""",
)
