"""Reference SQL (DuckDB dialect) for baskets, cohorts and late deliveries."""

from __future__ import annotations

from tiermart.plans.silver_sql import LAYER_CTES
from tiermart.plans.star_sql import over_star

BOUGHT_TOGETHER_SQL = LAYER_CTES + """,
baskets AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM s_sales WHERE sls_prd_key IS NOT NULL),
together AS (
  SELECT a.p AS product_number, b.p AS companion_number, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.o = b.o AND a.p <> b.p GROUP BY 1, 2
)
SELECT product_number, companion_number,
       CAST(row_number() OVER (PARTITION BY product_number ORDER BY orders_together DESC, companion_number) AS INT)
         AS companion_rank,
       orders_together,
       orders_together / (SELECT count(*) FROM baskets WHERE p = product_number) AS order_share
FROM together QUALIFY companion_rank <= 5"""

CUSTOMER_COHORTS_SQL = over_star("""
SELECT cohort_month, months_since_first, cohort_customers,
       count(DISTINCT customer_key) AS active_customers,
       count(DISTINCT customer_key) / cohort_customers AS retention_rate,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM lines JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
""", """
firsts AS (
  SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY 1),
lines AS (
  SELECT *, CAST(date_diff('month', cohort_month, order_date) AS INT) AS months_since_first
  FROM fact_sales JOIN firsts USING (customer_key) WHERE order_date IS NOT NULL
)""")

LATE_SALES_LINES_SQL = """
WITH lines AS (
  SELECT *, CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
                 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date
  FROM crm_sales_deliveries
), placed AS (
  SELECT *, max(order_date) OVER (
    ORDER BY sls_received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
  ) AS latest_order_date
  FROM lines WHERE sls_received_at IS NOT NULL
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_received_at, order_date, latest_order_date,
       CAST(latest_order_date - order_date AS INT) AS days_late
FROM placed WHERE latest_order_date > order_date"""
