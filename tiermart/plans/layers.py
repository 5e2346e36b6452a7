"""Building the layers straight from a folder of feeds, without storing them.

These are the pure, lazy forms of the loads: bronze is the conforming feed
rows, silver applies the cleansing rules, and the star is derived from
silver. ``tiermart.warehouse`` stores the same results as versioned tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tiermart.plans.silver import DEFAULT_AS_OF, SILVER_BUILDERS, silver_sales
from tiermart.sources.conform import conform_feed
from tiermart.sources.feeds import read_feed


def bronze_rows(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Conforming rows of feed ``name``: the rows the bronze load keeps."""
    return conform_feed(read_feed(spark, source_dir, name), name).rows


def silver_table(
    spark: SparkSession, source_dir: str, name: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Silver table ``name`` computed from the feed."""
    return SILVER_BUILDERS[name](bronze_rows(spark, source_dir, name), as_of)


def silver_sales_as_written(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Silver sales as the legacy load stores them (ship date in the due date)."""
    return silver_sales(bronze_rows(spark, source_dir, "crm_sales_details"), as_of, as_written=True)
