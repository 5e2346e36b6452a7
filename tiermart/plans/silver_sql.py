"""Reference SQL (DuckDB dialect) for the bronze and silver layers.

Written independently of the Spark code, over the six feeds registered as
views under their own names, with the default load date 2025-01-01. Tests
compare each silver table computed by Spark with the query of the same name.
"""

from __future__ import annotations

# Conforming bronze rows: every text value at most 50 code points.
BRONZE_CTES = """
b_customers AS (
  SELECT * FROM crm_cust_info
  WHERE coalesce(length(cst_key) <= 50, true) AND coalesce(length(cst_firstname) <= 50, true)
    AND coalesce(length(cst_lastname) <= 50, true)
    AND coalesce(length(cst_marital_status) <= 50, true) AND coalesce(length(cst_gndr) <= 50, true)
),
b_products AS (
  SELECT * FROM crm_prd_info
  WHERE coalesce(length(prd_key) <= 50, true) AND coalesce(length(prd_nm) <= 50, true)
    AND coalesce(length(prd_line) <= 50, true)
),
b_sales AS (
  SELECT * FROM crm_sales_details
  WHERE coalesce(length(sls_ord_num) <= 50, true) AND coalesce(length(sls_prd_key) <= 50, true)
),
b_demographics AS (
  SELECT * FROM erp_cust_az12
  WHERE coalesce(length(cid) <= 50, true) AND coalesce(length(gen) <= 50, true)
),
b_locations AS (
  SELECT * FROM erp_loc_a101
  WHERE coalesce(length(cid) <= 50, true) AND coalesce(length(cntry) <= 50, true)
),
b_categories AS (
  SELECT * FROM erp_px_cat_g1v2
  WHERE coalesce(length(id) <= 50, true) AND coalesce(length(cat) <= 50, true)
    AND coalesce(length(subcat) <= 50, true) AND coalesce(length(maintenance) <= 50, true)
)"""

SILVER_CTES = """
s_customers AS (
  SELECT cst_id, cst_key,
         trim(cst_firstname) AS cst_firstname,
         trim(cst_lastname) AS cst_lastname,
         CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
              ELSE 'n/a' END AS cst_marital_status,
         CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
              ELSE 'n/a' END AS cst_gndr,
         cst_create_date,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
               cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
               cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM b_customers WHERE cst_id IS NOT NULL
  ) WHERE rn = 1
),
s_products AS (
  SELECT prd_id,
         replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
         substring(prd_key, 7) AS prd_key,
         prd_nm,
         coalesce(prd_cost, 0) AS prd_cost,
         CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         CAST(prd_start_dt AS DATE) AS prd_start_dt,
         CAST(lead(prd_start_dt) OVER (
           PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id) AS DATE) - 1
           AS prd_end_dt,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM b_products
),
s_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END
           AS sls_order_dt,
         CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END
           AS sls_ship_dt,
         CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END
           AS sls_due_dt,
         CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                     OR CAST(sls_sales AS BIGINT)
                        <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                   THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                   ELSE sls_sales END AS INTEGER) AS sls_sales,
         sls_quantity,
         CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                   THEN CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0)
                   ELSE sls_price END AS INTEGER) AS sls_price,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM b_sales
),
s_demographics AS (
  SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate > DATE '2013-01-01' THEN NULL ELSE bdate END AS bdate,
         CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male'
              ELSE 'n/a' END AS gen,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM b_demographics
),
s_locations AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
              WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
              ELSE trim(cntry) END AS cntry,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM b_locations
),
s_categories AS (
  SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM b_categories
)"""

LAYER_CTES = "WITH" + BRONZE_CTES + "," + SILVER_CTES + "\n"

SILVER_CUSTOMERS_SQL = LAYER_CTES + "SELECT * FROM s_customers"
SILVER_PRODUCTS_SQL = LAYER_CTES + "SELECT * FROM s_products"
SILVER_SALES_SQL = LAYER_CTES + "SELECT * FROM s_sales"
SILVER_SALES_AS_WRITTEN_SQL = LAYER_CTES + """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
       sls_ship_dt AS sls_due_dt, sls_sales, sls_quantity, sls_price, dwh_create_date
FROM s_sales"""
SILVER_DEMOGRAPHICS_SQL = LAYER_CTES + "SELECT * FROM s_demographics"
SILVER_LOCATIONS_SQL = LAYER_CTES + "SELECT * FROM s_locations"
SILVER_CATEGORIES_SQL = LAYER_CTES + "SELECT * FROM s_categories"
