"""Reference SQL (DuckDB dialect) for the customer and product reports (as_of 2025-01-01)."""

from __future__ import annotations

from tiermart.plans.star_sql import over_star

_PER_CUSTOMER = """
per_customer AS (
  SELECT customer_key,
         count(DISTINCT order_number) AS total_orders,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(quantity) AS BIGINT) AS quantity_sold,
         count(DISTINCT product_key) AS total_products,
         min(order_date) AS first_order_date,
         max(order_date) AS last_order_date
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY customer_key
),
described AS (
  SELECT p.*, c.customer_number, c.first_name, c.last_name,
         2025 - year(c.birthdate) AS age,
         12 * (year(p.last_order_date) - year(p.first_order_date))
           + (month(p.last_order_date) - month(p.first_order_date)) AS lifespan
  FROM per_customer p LEFT JOIN dim_customers c ON p.customer_key = c.customer_key
)"""


def _customer_report(age_group: str) -> str:
    return over_star(
        f"""
SELECT customer_key, customer_number,
       concat(coalesce(first_name, ''), ' ', coalesce(last_name, '')) AS customer_name,
       CAST(age AS INTEGER) AS age,
       {age_group} AS age_group,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_sales <= 5000 THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       CAST(12 * (2025 - year(last_order_date)) + (1 - month(last_order_date)) AS INTEGER) AS recency,
       total_orders, total_sales,
       CAST(CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS BIGINT)
         AS avg_order_value,
       CAST(CASE WHEN lifespan = 0 THEN 0 ELSE total_sales // lifespan END AS BIGINT)
         AS avg_monthly_spend,
       quantity_sold, total_products, last_order_date,
       CAST(lifespan AS INTEGER) AS lifespan
FROM described
""",
        _PER_CUSTOMER,
    )


REPORT_CUSTOMERS_SQL = _customer_report("""CASE WHEN age IS NULL THEN 'n/a'
            WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50+ Above' END""")

REPORT_CUSTOMERS_AS_WRITTEN_SQL = _customer_report("""CASE
            WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-59'
            ELSE '50+ Above' END""")

REPORT_PRODUCTS_SQL = over_star(
    """
SELECT product_key, product_name, product_categories, subcategories, cost, last_order_date,
       CAST(12 * (2025 - year(last_order_date)) + (1 - month(last_order_date)) AS INTEGER)
         AS recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-Performer'
            WHEN total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
       CAST(lifespan AS INTEGER) AS lifespan,
       total_order, total_sales, total_quantity, total_customers, avg_selling_price,
       CAST(CASE WHEN total_order = 0 THEN 0 ELSE total_sales // total_order END AS BIGINT)
         AS avg_order_revenue,
       CAST(CASE WHEN lifespan = 0 THEN 0 ELSE total_sales // lifespan END AS BIGINT)
         AS avg_monthly_revenue
FROM described
""",
    """
per_product AS (
  SELECT product_key,
         count(DISTINCT order_number) AS total_order,
         min(order_date) AS first_order_date,
         max(order_date) AS last_order_date,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         count(DISTINCT customer_key) AS total_customers,
         round(avg(CAST(sales_amount AS DOUBLE) / nullif(quantity, 0)), 1) AS avg_selling_price
  FROM fact_sales GROUP BY product_key
),
described AS (
  SELECT p.*, d.product_name, d.product_categories, d.subcategories, d.cost,
         12 * (year(p.last_order_date) - year(p.first_order_date))
           + (month(p.last_order_date) - month(p.first_order_date)) AS lifespan
  FROM per_product p LEFT JOIN dim_products d ON p.product_key = d.product_key
)""",
)
