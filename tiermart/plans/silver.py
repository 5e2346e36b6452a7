"""Silver tables: cleansed, standardized copies of the six feeds.

Each function takes the conforming bronze rows of one feed and the load date
``as_of`` and returns the silver table with its ``dwh_create_date`` stamp.
Only the customer master changes the row count (one row per customer id);
only the customers and the product validity rebuild need a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.operators.cleansing import (
    close_validity_ranges,
    decode_codes,
    fill_defaults,
    keep_latest,
    null_recent_dates,
    parse_int_dates,
    repair_sales,
    split_composite_key,
    stamp_load_time,
    standardize_values,
    strip_prefix,
    strip_separator,
    trim_columns,
)
from tiermart.sources.schemas import SILVER

DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Code tables of the source systems: upper-case code -> business label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Birth dates within this many years before the load date are not plausible.
RECENT_BIRTH_YEARS = 12


def _stamped(df: DataFrame, table: str, as_of: dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    schema = SILVER[table]
    return stamp_load_time(df, as_of).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *keep
    )


# Among rows of one customer id with the same create date, the first in the
# order of these source columns wins.
CUSTOMER_TIE_BREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def cleanse_customers(
    latest: DataFrame, as_of: dt.date = DEFAULT_AS_OF, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Trim names and decode codes of customer rows that are already one per id.

    ``keep`` names extra input columns to carry along after the silver columns.
    """
    cleansed = (
        latest.transform(trim_columns, ["cst_firstname", "cst_lastname"])
        .transform(decode_codes, "cst_marital_status", MARITAL_STATUS)
        .transform(decode_codes, "cst_gndr", CRM_GENDER)
    )
    return _stamped(cleansed, "crm_cust_info", as_of, keep)


def silver_customers(bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Newest record per customer id, names trimmed, marital status and gender decoded."""
    latest = keep_latest(
        bronze, keys=["cst_id"], latest="cst_create_date", tie_break=CUSTOMER_TIE_BREAK
    )
    return cleanse_customers(latest, as_of)


def silver_products(bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Product versions with split key, default cost, decoded line and rebuilt validity.

    Validity is rebuilt on the raw key, before the key is split.
    """
    cleansed = (
        bronze.transform(
            close_validity_ranges,
            keys=["prd_key"],
            start="prd_start_dt",
            end="prd_end_dt",
            tie_break=["prd_id"],
        )
        .transform(split_composite_key, "prd_key", "cat_id")
        .transform(fill_defaults, {"prd_cost": 0})
        .transform(decode_codes, "prd_line", PRODUCT_LINE)
    )
    return _stamped(cleansed, "crm_prd_info", as_of)


def silver_sales(
    bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF, as_written: bool = False
) -> DataFrame:
    """Sales lines with parsed dates and repaired amount and price.

    ``as_written=True`` reproduces the legacy load, which stores the date
    parsed from the ship date in place of the due date.
    """
    due_source = "sls_ship_dt" if as_written else "sls_due_dt"
    cleansed = bronze.transform(
        parse_int_dates,
        {"sls_order_dt": "sls_order_dt", "sls_ship_dt": "sls_ship_dt", "sls_due_dt": due_source},
    ).transform(repair_sales, "sls_sales", "sls_quantity", "sls_price")
    return _stamped(cleansed, "crm_sales_details", as_of)


def silver_demographics(bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographics: ``NAS`` prefix removed, recent birth dates nulled, gender standardized."""
    cleansed = (
        bronze.transform(strip_prefix, "cid", "NAS")
        .transform(null_recent_dates, "bdate", as_of, RECENT_BIRTH_YEARS)
        .transform(decode_codes, "gen", ERP_GENDER)
    )
    return _stamped(cleansed, "erp_cust_az12", as_of)


def silver_locations(bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ERP locations: dashes removed from the id, country codes and blanks standardized."""
    cleansed = bronze.transform(strip_separator, "cid", "-").transform(
        standardize_values, "cntry", COUNTRY_ALIASES
    )
    return _stamped(cleansed, "erp_loc_a101", as_of)


def silver_categories(bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The category lookup, unchanged, with the load stamp."""
    return _stamped(bronze, "erp_px_cat_g1v2", as_of)


SILVER_BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}
