"""Reference SQL (DuckDB dialect) for the quality checks (as_of 2025-01-01)."""

from __future__ import annotations

from tiermart.plans.star_sql import over_star

CHECK_PRIMARY_KEY_SQL = over_star(
    "SELECT cst_id, count(*) AS row_count FROM b_customers "
    "GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"
)

CHECK_WHITESPACE_SQL = over_star(
    "SELECT prd_id, prd_nm FROM b_products WHERE prd_nm <> trim(prd_nm)"
)

CHECK_NON_NEGATIVE_SQL = over_star(
    "SELECT prd_id, prd_cost FROM b_products WHERE prd_cost < 0 OR prd_cost IS NULL"
)

VALUE_DOMAIN_SQL = over_star("SELECT DISTINCT maintenance FROM b_categories")

CHECK_VALIDITY_ORDER_SQL = over_star(
    "SELECT * FROM b_products WHERE prd_end_dt < prd_start_dt ORDER BY prd_id LIMIT 5"
)


def _bad_int_date(column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, CAST(nullif({column}, 0) AS INTEGER) AS raw_value
FROM b_sales
WHERE {column} <= 0 OR {column} < 10000000 OR {column} > 99999999
   OR {column} < 19000101 OR {column} > 20500101"""


CHECK_INT_DATES_SQL = over_star(
    "\nUNION ALL".join(_bad_int_date(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
)

CHECK_DATE_SEQUENCE_SQL = over_star(
    "SELECT * FROM s_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"
)

CHECK_DATE_RANGE_SQL = over_star(
    "SELECT DISTINCT cid, bdate, gen FROM b_demographics "
    "WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2013-01-01'"
)

CHECK_SALES_CONSISTENCY_SQL = over_star("""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM s_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
""")

PREVIEW_SALES_REPAIR_SQL = over_star("""
SELECT DISTINCT
       sls_sales AS old_sls_sales,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR CAST(sls_sales AS BIGINT)
                      <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       sls_price AS old_sls_price,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0)
                 ELSE sls_price END AS INTEGER) AS sls_price
FROM b_sales
""")

CHECK_UNMATCHED_KEYS_SQL = over_star("""
SELECT old_cid, cid, bdate, gen FROM (
  SELECT cid AS old_cid,
         CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
         bdate, gen
  FROM b_demographics
) d
WHERE NOT EXISTS (
  SELECT 1 FROM s_customers c WHERE upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
)
""")

CHECK_JOIN_FANOUT_SQL = over_star("""
SELECT c.cst_id, count(*) AS row_count
FROM s_customers c
LEFT JOIN s_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
LEFT JOIN s_locations l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
GROUP BY c.cst_id HAVING count(*) > 1
""")

RECONCILE_SOURCES_SQL = over_star("""
SELECT DISTINCT c.cst_gndr, d.gen,
       CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS new_gen
FROM s_customers c
LEFT JOIN s_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
""")

CHECK_FOREIGN_KEYS_SQL = over_star(
    "SELECT * FROM fact_sales WHERE product_key IS NULL OR customer_key IS NULL"
)

QUALITY_REPORT_SQL = over_star("""
SELECT check_name, violation_count, violation_count = 0 AS passed FROM (
  SELECT 'check_primary_key' AS check_name, count(*) AS violation_count FROM (
    SELECT cst_id FROM b_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL)
  UNION ALL SELECT 'check_whitespace', count(*) FROM b_products WHERE prd_nm <> trim(prd_nm)
  UNION ALL SELECT 'check_non_negative', count(*) FROM b_products
    WHERE prd_cost < 0 OR prd_cost IS NULL
  UNION ALL SELECT 'check_validity_order', count(*) FROM b_products
    WHERE prd_end_dt < prd_start_dt
  UNION ALL SELECT 'check_date_sequence', count(*) FROM s_sales
    WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
  UNION ALL SELECT 'check_date_range', count(*) FROM (
    SELECT DISTINCT cid, bdate, gen FROM b_demographics
    WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2013-01-01')
)
""")
