"""Customer and product reports.

Both are Spark SQL over the star, so the same text serves two uses: as a
DataFrame over any ``Star`` (the tables are passed as DataFrame arguments) and
as the gold views ``report_customers`` and ``report_products`` over the stored
star tables. Lines are aggregated per surrogate key before the dimension is
joined; keys are unique, so that join neither multiplies nor skews rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from tiermart.plans.analytics import LOYAL_MONTHS, VIP_SPEND
from tiermart.plans.star import Star

DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Age bands of the customer report; as_written keeps the legacy labels, which
# name ages 40-49 "40-59" and put an unknown age into the oldest band.
_AGE_GROUP = """
       CASE WHEN age IS NULL THEN 'n/a'
            WHEN age < 20 THEN 'Under 20'
            WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39'
            WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50+ Above' END"""

_AGE_GROUP_AS_WRITTEN = """
       CASE WHEN age < 20 THEN 'Under 20'
            WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39'
            WHEN age BETWEEN 40 AND 49 THEN '40-59'
            ELSE '50+ Above' END"""

REPORT_CUSTOMERS_TEMPLATE = """
WITH per_customer AS (
  SELECT customer_key,
         COUNT(DISTINCT order_number) AS total_orders,
         SUM(CAST(sales_amount AS BIGINT)) AS total_sales,
         SUM(CAST(quantity AS BIGINT)) AS quantity_sold,
         COUNT(DISTINCT product_key) AS total_products,
         MIN(order_date) AS first_order_date,
         MAX(order_date) AS last_order_date
  FROM {fact_sales}
  WHERE order_date IS NOT NULL
  GROUP BY customer_key
),
described AS (
  SELECT p.*,
         c.customer_number, c.first_name, c.last_name,
         YEAR(<as_of>) - YEAR(c.birthdate) AS age,
         12 * (YEAR(p.last_order_date) - YEAR(p.first_order_date))
           + (MONTH(p.last_order_date) - MONTH(p.first_order_date)) AS lifespan
  FROM per_customer p
  LEFT JOIN {dim_customers} c ON p.customer_key = c.customer_key
)
SELECT customer_key,
       customer_number,
       concat_ws('', first_name, ' ', last_name) AS customer_name,
       CAST(age AS INT) AS age,
       <age_group> AS age_group,
       CASE WHEN lifespan >= <loyal_months> AND total_sales > <vip_spend> THEN 'VIP'
            WHEN lifespan >= <loyal_months> AND total_sales <= <vip_spend> THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       CAST(12 * (YEAR(<as_of>) - YEAR(last_order_date))
            + (MONTH(<as_of>) - MONTH(last_order_date)) AS INT) AS recency,
       total_orders,
       total_sales,
       CASE WHEN total_orders = 0 THEN CAST(0 AS BIGINT)
            ELSE total_sales DIV total_orders END AS avg_order_value,
       CASE WHEN lifespan = 0 THEN CAST(0 AS BIGINT)
            ELSE total_sales DIV lifespan END AS avg_monthly_spend,
       quantity_sold,
       total_products,
       last_order_date,
       CAST(lifespan AS INT) AS lifespan
FROM described
"""

REPORT_PRODUCTS_TEMPLATE = """
WITH per_product AS (
  SELECT product_key,
         COUNT(DISTINCT order_number) AS total_order,
         MIN(order_date) AS first_order_date,
         MAX(order_date) AS last_order_date,
         SUM(CAST(sales_amount AS BIGINT)) AS total_sales,
         SUM(CAST(quantity AS BIGINT)) AS total_quantity,
         COUNT(DISTINCT customer_key) AS total_customers,
         ROUND(AVG(CAST(sales_amount AS DOUBLE) / NULLIF(quantity, 0)), 1) AS avg_selling_price
  FROM {fact_sales}
  GROUP BY product_key
),
described AS (
  SELECT p.*,
         d.product_name, d.product_categories, d.subcategories, d.cost,
         12 * (YEAR(p.last_order_date) - YEAR(p.first_order_date))
           + (MONTH(p.last_order_date) - MONTH(p.first_order_date)) AS lifespan
  FROM per_product p
  LEFT JOIN {dim_products} d ON p.product_key = d.product_key
)
SELECT product_key,
       product_name,
       product_categories,
       subcategories,
       cost,
       last_order_date,
       CAST(12 * (YEAR(<as_of>) - YEAR(last_order_date))
            + (MONTH(<as_of>) - MONTH(last_order_date)) AS INT) AS recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-Performer'
            WHEN total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
       CAST(lifespan AS INT) AS lifespan,
       total_order,
       total_sales,
       total_quantity,
       total_customers,
       avg_selling_price,
       CASE WHEN total_order = 0 THEN CAST(0 AS BIGINT)
            ELSE total_sales DIV total_order END AS avg_order_revenue,
       CASE WHEN lifespan = 0 THEN CAST(0 AS BIGINT)
            ELSE total_sales DIV lifespan END AS avg_monthly_revenue
FROM described
"""


def _date_sql(as_of: dt.date) -> str:
    return f"DATE'{as_of.isoformat()}'"


def report_customers_sql(as_of: dt.date = DEFAULT_AS_OF, as_written: bool = False) -> str:
    """The customer report with ``{fact_sales}`` and ``{dim_customers}`` placeholders."""
    return REPORT_CUSTOMERS_TEMPLATE.replace(
        "<age_group>", _AGE_GROUP_AS_WRITTEN if as_written else _AGE_GROUP
    ).replace("<loyal_months>", str(LOYAL_MONTHS)).replace("<vip_spend>", str(VIP_SPEND)).replace("<as_of>", _date_sql(as_of))


def report_products_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    """The product report with ``{fact_sales}`` and ``{dim_products}`` placeholders."""
    return REPORT_PRODUCTS_TEMPLATE.replace("<as_of>", _date_sql(as_of))


def report_customers(
    star: Star, as_of: dt.date = DEFAULT_AS_OF, as_written: bool = False
) -> DataFrame:
    """One row per customer with dated lines, plus a NULL-key row for lines without a customer.

    Age band, segment, recency, orders, sales, averages and lifespan.
    ``as_written=True`` keeps the legacy age bands.
    """
    spark = star.fact_sales.sparkSession
    return spark.sql(
        report_customers_sql(as_of, as_written),
        fact_sales=star.fact_sales,
        dim_customers=star.dim_customers,
    )


def report_products(star: Star, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per sold product, plus a NULL-key row; undated lines count too."""
    spark = star.fact_sales.sparkSession
    return spark.sql(
        report_products_sql(as_of), fact_sales=star.fact_sales, dim_products=star.dim_products
    )
