"""Reference SQL (DuckDB dialect) for the exploration, magnitude, ranking, trend
and segmentation analyses, each computed from the feeds through the star CTEs.

Sums are cast from DuckDB's HUGEINT back to BIGINT; ``//`` truncates toward
zero like the integer means of the analyses.
"""

from __future__ import annotations

from tiermart.plans.star_sql import over_star

TOTAL_SALES_SQL = over_star("SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales")

TOTAL_QUANTITY_SQL = over_star(
    "SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales"
)

AVERAGE_PRICE_SQL = over_star(
    "SELECT CAST(sum(price) AS BIGINT) // nullif(count(price), 0) AS avg_price FROM fact_sales"
)

TOTAL_ORDERS_SQL = over_star(
    "SELECT count(DISTINCT order_number) AS total_orders FROM fact_sales"
)

TOTAL_PRODUCTS_SQL = over_star(
    "SELECT count(product_key) AS total_products, count(DISTINCT product_key) AS distinct_products "
    "FROM dim_products"
)

TOTAL_CUSTOMERS_SQL = over_star("SELECT count(customer_key) AS total_customers FROM dim_customers")

ORDERING_CUSTOMERS_SQL = over_star(
    "SELECT count(DISTINCT customer_key) AS total_customers FROM fact_sales"
)

KEY_METRICS_SQL = over_star("""
SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Average Price', CAST(sum(price) AS BIGINT) // nullif(count(price), 0) FROM fact_sales
UNION ALL SELECT 'Total Nr. Orders', count(DISTINCT order_number) FROM fact_sales
UNION ALL SELECT 'Total Nr. Products', count(product_key) FROM dim_products
UNION ALL SELECT 'Total Nr. Customers', count(customer_key) FROM dim_customers
UNION ALL SELECT 'Total Nr. Customers Have Ordered', count(DISTINCT customer_key) FROM fact_sales
""")

DISTINCT_COUNTRIES_SQL = over_star("SELECT DISTINCT country FROM dim_customers")

PRODUCT_HIERARCHY_SQL = over_star(
    "SELECT DISTINCT product_categories, subcategories, product_name FROM dim_products"
)

ORDER_DATE_RANGE_SQL = over_star("""
SELECT min(order_date) AS first_order, max(order_date) AS last_order,
       CAST(12 * (year(max(order_date)) - year(min(order_date)))
            + (month(max(order_date)) - month(min(order_date))) AS INTEGER) AS month_length_order
FROM fact_sales
""")

CUSTOMER_AGE_RANGE_SQL = over_star("""
SELECT min(birthdate) AS oldest_customer, CAST(2025 - year(min(birthdate)) AS INTEGER) AS oldest_age,
       max(birthdate) AS youngest_customer, CAST(2025 - year(max(birthdate)) AS INTEGER) AS youngest_age
FROM dim_customers
""")

_WITH_PRODUCT = "FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key"
_WITH_CUSTOMER = "FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key"

QUANTITY_BY_PRODUCT_SQL = over_star(f"""
SELECT p.product_name, CAST(sum(f.quantity) AS BIGINT) AS quantity_sold
{_WITH_PRODUCT} GROUP BY p.product_name
""")

QUANTITY_BY_PRODUCT_AS_WRITTEN_SQL = over_star(f"""
SELECT p.product_name, count(f.quantity) AS quantity_sold
{_WITH_PRODUCT} GROUP BY p.product_name
""")

SALES_BY_COUNTRY_SQL = over_star(f"""
SELECT c.country, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
{_WITH_CUSTOMER} GROUP BY c.country
""")

CUSTOMERS_BY_COUNTRY_SQL = over_star(
    "SELECT country, count(*) AS total_customers FROM dim_customers GROUP BY country"
)

CUSTOMERS_BY_GENDER_SQL = over_star(
    "SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY gender"
)

PRODUCTS_BY_CATEGORY_SQL = over_star(
    "SELECT product_categories, count(*) AS total_products FROM dim_products "
    "GROUP BY product_categories"
)

AVG_COST_BY_CATEGORY_SQL = over_star(
    "SELECT product_categories, CAST(sum(cost) AS BIGINT) // nullif(count(cost), 0) "
    "AS avg_product_cost FROM dim_products GROUP BY product_categories"
)

REVENUE_BY_CATEGORY_SQL = over_star(f"""
SELECT p.product_categories, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
{_WITH_PRODUCT} GROUP BY p.product_categories
""")

REVENUE_BY_CUSTOMER_SQL = over_star(f"""
SELECT f.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_spend
{_WITH_CUSTOMER} GROUP BY f.customer_key, c.first_name, c.last_name
""")

ITEMS_BY_COUNTRY_SQL = over_star(f"""
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS sold_items
{_WITH_CUSTOMER} GROUP BY c.country
""")

_REVENUE_BY_NAME = f"""
by_name AS (
  SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
  {_WITH_PRODUCT} GROUP BY p.product_name
)"""

TOP_PRODUCTS_SQL = over_star(
    "SELECT product_name, total_revenue FROM by_name "
    "ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5",
    _REVENUE_BY_NAME,
)

RANKED_PRODUCTS_SQL = over_star(
    """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST,
                                 product_name ASC NULLS FIRST) AS INTEGER) AS rank_products,
         product_name, total_revenue
  FROM by_name
) WHERE rank_products <= 5
""",
    _REVENUE_BY_NAME,
)

BOTTOM_PRODUCTS_SQL = over_star(
    "SELECT product_name, total_revenue FROM by_name "
    "ORDER BY total_revenue ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5",
    _REVENUE_BY_NAME,
)

TOP_CUSTOMERS_SQL = over_star(f"""
SELECT f.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
{_WITH_CUSTOMER} GROUP BY f.customer_key, c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS LAST, f.customer_key ASC NULLS FIRST LIMIT 10
""")

FEWEST_ORDER_CUSTOMERS_SQL = over_star(f"""
SELECT f.customer_key, c.first_name, c.last_name, count(DISTINCT f.order_number) AS total_orders
{_WITH_CUSTOMER} GROUP BY f.customer_key, c.first_name, c.last_name
ORDER BY total_orders ASC, f.customer_key ASC NULLS FIRST LIMIT 3
""")

_MONTHLY_MEASURES = """
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL"""

SALES_BY_YEAR_MONTH_SQL = over_star(f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
{_MONTHLY_MEASURES}
GROUP BY 1, 2
""")

SALES_BY_MONTH_SQL = over_star(f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
{_MONTHLY_MEASURES}
GROUP BY 1
""")

SALES_BY_MONTH_LABEL_SQL = over_star(f"""
SELECT strftime(order_date, '%Y-%b') AS order_date,
{_MONTHLY_MEASURES}
GROUP BY 1
""")

CUMULATIVE_SALES_SQL = over_star(
    """
SELECT order_date, total_sales, average_price,
       CAST(sum(total_sales) OVER w AS BIGINT) AS running_total_sales,
       CAST(sum(average_price) OVER w AS BIGINT) // nullif(count(average_price) OVER w, 0)
         AS moving_average_price
FROM monthly
WINDOW w AS (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""",
    """
monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(price) AS BIGINT) // nullif(count(price), 0) AS average_price
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)""",
)

_YEARLY = f"""
yearly AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
         CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
  {_WITH_PRODUCT} WHERE f.order_date IS NOT NULL GROUP BY 1, 2
),
scored AS (
  SELECT *,
         CAST(sum(current_sales) OVER (PARTITION BY product_name) AS BIGINT)
           // nullif(count(current_sales) OVER (PARTITION BY product_name), 0) AS avg_sales,
         lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS previous_year
  FROM yearly
)"""


def _yearly_select(trend: str) -> str:
    return f"""
SELECT order_year, product_name, current_sales, avg_sales,
       current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Average'
            WHEN current_sales - avg_sales < 0 THEN 'Below Average'
            ELSE 'Average' END AS avg_change,
       previous_year,
       current_sales - previous_year AS diff_previous_year,
       CASE WHEN {trend} > 0 THEN 'Increase' WHEN {trend} < 0 THEN 'Decrease'
            ELSE 'No change' END AS previous_year_change
FROM scored
"""


YEARLY_PRODUCT_PERFORMANCE_SQL = over_star(
    _yearly_select("current_sales - previous_year"), _YEARLY
)

YEARLY_PRODUCT_PERFORMANCE_AS_WRITTEN_SQL = over_star(
    _yearly_select("current_sales - current_sales - previous_year"), _YEARLY
)

CATEGORY_SHARE_SQL = over_star(
    """
SELECT product_categories, total_sales,
       CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales,
       rtrim(rtrim(printf('%.3f', round(CAST(total_sales AS DOUBLE) * 100
                                         / CAST(sum(total_sales) OVER () AS DOUBLE), 3)), '0'), '.')
         || '%' AS percentage_of_total
FROM by_category
""",
    f"""
by_category AS (
  SELECT p.product_categories, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  {_WITH_PRODUCT} GROUP BY p.product_categories
)""",
)

COST_SEGMENTS_SQL = over_star("""
SELECT CASE WHEN cost < 100 THEN 'Below 100'
            WHEN cost <= 500 THEN '100-500'
            WHEN cost <= 1000 THEN '500-1000'
            ELSE 'Above 1000' END AS cost_range,
       count(product_key) AS total_product
FROM dim_products GROUP BY 1
""")

CUSTOMER_SEGMENTS_SQL = over_star(
    """
SELECT CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_spending <= 5000 THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       count(customer_key) AS total_customers
FROM per_customer GROUP BY 1
""",
    """
per_customer AS (
  SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_spending,
         12 * (year(max(order_date)) - year(min(order_date)))
           + (month(max(order_date)) - month(min(order_date))) AS lifespan
  FROM fact_sales GROUP BY customer_key
)""",
)

# Exact monthly distinct customers: the value the approximate count is held to.
EXACT_CUSTOMERS_BY_MONTH_SQL = over_star("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT customer_key) AS approx_customers
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
""")

SALES_BY_CATEGORY_MONTH_SQL = over_star(f"""
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, p.product_categories,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(*) AS total_lines,
       count(DISTINCT f.customer_key) AS total_customers
{_WITH_PRODUCT} WHERE f.order_date IS NOT NULL GROUP BY 1, 2
""")
