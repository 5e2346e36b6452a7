"""The warehouse behind the jobs: one per feed folder and load date.

Analyses read stored tables instead of rebuilding feeds, silver and keys for
every query. What a job needs and nobody has loaded yet is loaded first, and
nothing else: a check of the product feed never touches sales.

With ``tiermart.warehouse.root`` set, warehouses live there and outlast the
application: the next one answers from the last good load, until a refresh.
Otherwise they live in the session's shared checkpoint folder. Each has SQL
databases of its own, whose names start with its ``warehouse_id``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from tiermart.operators.ordering import checkpoint_dir
from tiermart.plans.silver import DEFAULT_AS_OF
from tiermart.plans.star import Star
from tiermart.sources.schemas import FEEDS
from tiermart.warehouse.loads import (
    DIMENSION_FEEDS,
    REPORT_VIEWS,
    STAR_TABLES,
    load_bronze,
    load_dimension,
    load_gold,
    load_silver,
    refresh,
)
from tiermart.warehouse.storage import Warehouse

_lock = threading.RLock()
_warehouses: dict[tuple[str, str], Warehouse] = {}


def warehouse_id(source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> str:
    """A short name for the warehouse of a feed folder and load date."""
    return "w" + hashlib.sha1(f"{source_dir.rstrip('/')}|{as_of.isoformat()}".encode()).hexdigest()[:12]


def session_warehouse(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> Warehouse:
    """The warehouse for ``source_dir`` (not necessarily loaded)."""
    base = spark.conf.get("tiermart.warehouse.root", None) or f"{checkpoint_dir(spark).rstrip('/')}/tiermart-warehouse"
    name = warehouse_id(source_dir, as_of)
    key = (spark.sparkContext.applicationId, f"{base.rstrip('/')}/{name}")
    with _lock:
        if key not in _warehouses:
            _warehouses[key] = Warehouse(spark, key[1], namespace_prefix=f"{name}_")
        return _warehouses[key]


def stored_table(
    spark: SparkSession, source_dir: str, layer: str, name: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """One bronze or silver table; loads just that feed if it is missing."""
    wh = session_warehouse(spark, source_dir, as_of)
    _load_missing(wh, source_dir, as_of, (name,), layer == "silver")
    return wh.table(layer, name)


def _load_missing(wh: Warehouse, source_dir: str, as_of: dt.date, feeds: tuple[str, ...], silver: bool) -> None:
    with _lock:
        if missing := tuple(n for n in feeds if not wh.has("bronze", n)):
            load_bronze(wh, source_dir, feeds=missing)
        if silver and (missing := tuple(n for n in feeds if not wh.has("silver", n))):
            load_silver(wh, as_of, missing)


def loaded_warehouse(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> Warehouse:
    """The warehouse for ``source_dir`` with every layer, refreshed once if anything is missing."""
    wh = session_warehouse(spark, source_dir, as_of)
    with _lock:
        if not all(wh.has("gold", t) for t in (*STAR_TABLES, *REPORT_VIEWS)):
            refresh(wh, source_dir, as_of)
    return wh


def published_star(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> Star:
    """The stored star of ``source_dir``; loads what it takes on first use."""
    wh = session_warehouse(spark, source_dir, as_of)
    with _lock:
        if not all(wh.has("gold", t) for t in STAR_TABLES):
            _load_missing(wh, source_dir, as_of, FEEDS, silver=True)
            load_gold(wh, as_of)
    return Star(
        fact_sales=wh.table("gold", "fact_sales"),
        dim_customers=wh.table("gold", "dim_customers"),
        dim_products=wh.table("gold", "dim_products"),
        customer_rows=wh.row_count("gold", "dim_customers"),
        product_rows=wh.row_count("gold", "dim_products"),
    )


def published_dimension(spark: SparkSession, source_dir: str, name: str, as_of: dt.date = DEFAULT_AS_OF) -> Star:
    """A star of one stored dimension alone; where it is missing, no feed but its own is loaded."""
    wh = session_warehouse(spark, source_dir, as_of)
    with _lock:
        if not wh.has("gold", name):
            _load_missing(wh, source_dir, as_of, DIMENSION_FEEDS[name], silver=True)
            load_dimension(wh, name)
    return Star(**{name: wh.table("gold", name)})
