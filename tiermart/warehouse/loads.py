"""The loads: bronze from the feeds, silver from bronze, gold from silver.

Each load replaces whole tables (a rerun gives the same contents) and returns
one audit row per table: layer, table name, rows written, status, error and
wall seconds. A failure is recorded in the audit log with its message, and
then raised, so no later step runs on partial data; the versions published
before the failure stay current and readable.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tiermart.operators.ordering import bucket_count
from tiermart.plans.changes import Dimensions, fact_changes
from tiermart.plans.quality import quality_report
from tiermart.plans.reports import report_customers_sql, report_products_sql
from tiermart.plans.silver import DEFAULT_AS_OF, SILVER_BUILDERS
from tiermart.plans.star import dim_customers, dim_products, fact_sales
from tiermart.sources.conform import conform_feed, fits
from tiermart.sources.csv import read_csv_feed
from tiermart.sources.feeds import read_feed, typed
from tiermart.sources.schemas import AUDIT, BRONZE, FEEDS
from tiermart.warehouse.storage import COMPRESSION, Entry, Warehouse, Written, full_refresh

LAYERS = ("bronze", "silver", "gold")
STAR_TABLES = ("dim_customers", "dim_products", "fact_sales")
REPORT_VIEWS = ("report_customers", "report_products")
DIMENSION_FEEDS = {
    "dim_customers": ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"),
    "dim_products": ("crm_prd_info", "erp_px_cat_g1v2"),
}


class LoadError(RuntimeError):
    """A table failed to load; the audit rows up to and including it are attached."""

    def __init__(self, message: str, audit: list[tuple]):
        super().__init__(message)
        self.audit = audit


def _audit_frame(wh: Warehouse, rows: list[tuple]) -> DataFrame:
    return wh.spark.createDataFrame(rows, AUDIT)


def _record(wh: Warehouse, rows: list[tuple]) -> None:
    """Append audit rows to the warehouse's audit log (kept out of the inventory)."""
    if rows:
        _audit_frame(wh, rows).withColumn("recorded_at", F.current_timestamp()).coalesce(1).write.mode(
            "append"
        ).parquet(f"{wh.root}/_audit")


def _timed_step(layer: str, name: str, step: Callable[[str], int]) -> tuple:
    started = time.perf_counter()
    try:
        count = step(name)
    except Exception as exc:
        return (layer, name, None, "failed", str(exc), time.perf_counter() - started), exc
    return (layer, name, int(count), "ok", None, time.perf_counter() - started), None


def _run(
    wh: Warehouse,
    layer: str,
    stages: tuple[tuple[tuple[str, ...], Callable[[], None] | None], ...],
    step: Callable[[str], int],
) -> DataFrame:
    """Run ``step`` for every table, stage by stage; audit each table.

    A stage is its tables and what publishes everything written so far, if
    anything. Tables of one stage are independent and load concurrently:
    their Spark jobs share the cluster instead of queueing behind each other.
    At the first failure, be it in a step or in publishing, the audit is
    recorded and the error raised. Tables that were written but never
    published then count as ``discarded``: their last good version stays.
    """
    done: list[tuple] = []
    waiting: list[tuple] = []

    def fail(name: str, exc: Exception) -> None:
        discarded = [r if r[3] == "failed" else (*r[:2], None, "discarded", None, r[5]) for r in waiting]
        rows = done + sorted(discarded, key=lambda r: r[3] == "failed")
        _record(wh, rows)
        raise LoadError(f"{layer} load of {name} failed: {exc}", rows) from exc

    for tables, publish in stages:
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            results = list(pool.map(lambda n: _timed_step(layer, n, step), tables))
        waiting += [row for row, _ in results]
        for row, exc in results:
            if exc is not None:
                fail(row[1], exc)
        if publish is not None:
            try:
                publish()
            except Exception as exc:
                waiting = [(*r[:2], None, "failed", f"not published: {exc}", r[5]) for r in waiting]
                fail(tables[-1], exc)
            done, waiting = done + waiting, []
    _record(wh, done)
    return _audit_frame(wh, done)


CONFORMS = "__conforms"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Tasks keep a file open for each side of a feed, instead of first sorting all their rows by side in memory."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "4")
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def _write_feed(wh: Warehouse, name: str, feed: DataFrame) -> tuple[Written, Written]:
    """One pass over a feed: conforming rows to bronze, misfit rows to quarantine.

    The typed feed is written once, partitioned by whether the row meets the
    contract, and both sides are counted during that write; the bronze table
    and the quarantine table are the two partition folders. An empty side
    still gets an empty table with the feed schema.
    """
    started = time.perf_counter()
    schema = BRONZE[name]
    location = wh.new_location("bronze", name)
    counted = Observation(f"conform_{name}_{uuid.uuid4().hex[:6]}")
    flagged = feed.withColumn(CONFORMS, fits(schema))
    if feed.rdd.getNumPartitions() < bucket_count(wh.spark):
        # Too few splits to keep the cluster busy: deal the rows anew, into parts sized by their bytes.
        flagged = flagged.hint("rebalance")
    flagged.observe(
        counted,
        F.count_if(F.col(CONFORMS)).alias("ok"),
        F.count_if(~F.col(CONFORMS)).alias("bad"),
    ).write.partitionBy(CONFORMS).parquet(location, compression=COMPRESSION)
    seconds = time.perf_counter() - started
    sides = []
    for layer, flag, key in (("bronze", "true", "ok"), ("quarantine", "false", "bad")):
        folder = f"{location}/{CONFORMS}={flag}"
        rows = int(counted.get[key] or 0)
        if rows == 0:
            wh.spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)
        sides.append(Written(layer, name, folder, rows, seconds))
    return sides[0], sides[1]


def load_bronze(
    wh: Warehouse, source_dir: str, source_format: str = "parquet", feeds: tuple[str, ...] = FEEDS
) -> DataFrame:
    """Reload the six feeds, or those named, into bronze, quarantining rows with over-long text.

    Creates the bronze, silver and gold namespaces when missing. Each bronze
    table is replaced whole by its conforming rows; the other rows are kept
    whole in the ``quarantine`` layer under their feed name. Each feed is read
    once. ``source_format="csv"`` reads a drop folder of CSV files instead of
    Parquet tables; their malformed lines are quarantined as
    ``<feed>_malformed`` with their text.
    """
    if source_format not in ("parquet", "csv"):
        raise ValueError(f"unsupported feed format {source_format!r}")
    wh.create_namespaces(LAYERS)
    written: dict[str, list[Written]] = {}

    def step(name: str) -> int:
        if source_format == "csv":
            feed = read_csv_feed(wh.spark, source_dir, name)
            malformed = wh.write("quarantine", f"{name}_malformed", feed.malformed)
            written[name] = [*_write_feed(wh, name, feed.rows), malformed]
        else:
            written[name] = list(_write_feed(wh, name, read_feed(wh.spark, source_dir, name)))
        return written[name][0].row_count

    def publish() -> None:
        wh.publish([w.entry() for name in feeds for w in written[name]])

    with _unsorted_writes(wh.spark):
        return _run(wh, "bronze", ((feeds, publish),), step)


def quarantined_values(wh: Warehouse, name: str) -> DataFrame:
    """The over-long text values of the rows the bronze load quarantined for feed ``name``."""
    return conform_feed(wh.table("quarantine", name), name).rejects


def load_silver(wh: Warehouse, as_of: dt.date = DEFAULT_AS_OF, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
    """Rebuild the six silver tables, or those named, from the current bronze tables; publish them together."""
    written: dict[str, Written] = {}

    def step(name: str) -> int:
        built = SILVER_BUILDERS[name](wh.table("bronze", name), as_of)
        written[name] = wh.write("silver", name, built)
        return written[name].row_count

    return _run(wh, "silver", ((feeds, lambda: wh.publish([written[n].entry() for n in feeds])),), step)


def load_gold(wh: Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Publish the star, then the two report views over it.

    The dimensions are written first and the fact is keyed from the written
    dimensions, so fact and dimension keys always agree. The three tables are
    published together; the report views then read the published star.
    """
    written: dict[str, Written] = {}
    views: dict[str, Entry] = {}

    def step(name: str) -> int:
        if name in REPORT_VIEWS:
            views[name] = _create_view(wh, name, as_of)
            return views[name].row_count
        written[name] = _write_star_table(wh, name, lambda table: wh.table("silver", table), written)
        return written[name].row_count

    return _run(
        wh,
        "gold",
        (
            (STAR_TABLES[:2], None),
            (STAR_TABLES[2:], lambda: wh.publish([written[t].entry() for t in STAR_TABLES])),
            (REPORT_VIEWS, lambda: wh.publish([views[v] for v in REPORT_VIEWS])),
        ),
        step,
    )


def load_dimension(wh: Warehouse, name: str) -> DataFrame:
    """Publish one dimension of a star that has no fact yet, from the silver tables of its own feeds."""
    written: dict[str, Written] = {}

    def step(table: str) -> int:
        written[table] = _write_star_table(wh, table, lambda source: wh.table("silver", source), written)
        return written[table].row_count

    return _run(wh, "gold", (((name,), lambda: wh.publish([written[name].entry()])),), step)


def _write_star_table(
    wh: Warehouse, name: str, silver: Callable[[str], DataFrame], written: dict[str, Written]
) -> Written:
    """Build one star table from silver; the fact takes its keys from the dimensions in ``written``."""
    if name == "dim_customers":
        df = dim_customers(silver("crm_cust_info"), silver("erp_cust_az12"), silver("erp_loc_a101"))
    elif name == "dim_products":
        df = dim_products(silver("crm_prd_info"), silver("erp_px_cat_g1v2"))
    else:
        df = fact_sales(
            silver("crm_sales_details"),
            wh.read(written["dim_products"].location),
            wh.read(written["dim_customers"].location),
            product_rows=written["dim_products"].row_count,
            customer_rows=written["dim_customers"].row_count,
        )
    return wh.write("gold", name, df)


def load_arrivals(
    wh: Warehouse, load_id: str, arrivals: Mapping[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF
) -> bool:
    """Carry newly arrived feed rows through bronze, silver and gold; False if ``load_id`` was loaded before.

    ``arrivals`` maps feed names to rows in feed form. Bronze grows by the
    conforming rows and quarantine by the others. Sales lines are cleansed one
    by one, so silver sales grow by the new ones, and so does the fact as long
    as only sales lines arrive. Other silver tables compare rows and are
    rebuilt, and with them the star, since new customers shift the surrogate
    keys. The fact rows that the load adds or removes are listed in
    ``changes.fact_sales``, which always holds those of the latest load. All of it becomes current in one publication that
    also carries ``load_id``: after a stop at any point, loading the same rows
    again completes the load or finds it done.

    A full bronze load replaces its feeds by what the source folder holds. Rows
    that arrived before it and aren't in that folder are gone with it, and can
    be loaded again under their old ``load_id``.
    """
    arrivals = {name: rows for name, rows in arrivals.items() if not wh.has_load(load_id, "bronze", name)}
    if not arrivals:
        return False
    entries: list[Entry] = []
    started = time.perf_counter()
    try:
        entries += _arrived(wh, arrivals, as_of)
        wh.publish(entries, load_id)
    except Exception as exc:
        rows = [("bronze", name, None, "failed", f"{load_id}: {exc}", time.perf_counter() - started) for name in arrivals]
        _record(wh, rows)
        raise LoadError(f"load {load_id} failed: {exc}", rows) from exc
    seconds = time.perf_counter() - started
    _record(wh, [(e.layer, e.table_name, e.row_count, "ok", None, seconds) for e in entries])
    return True


def _arrived(wh: Warehouse, arrivals: Mapping[str, DataFrame], as_of: dt.date) -> list[Entry]:
    """The versions of all tables that new feed rows change, written but not published."""
    tables: list[Written] = []
    silver = {name: wh.table("silver", name) for name in FEEDS}
    old_sales = silver["crm_sales_details"]
    new_sales = old_sales.limit(0)
    for name, rows in arrivals.items():
        with _unsorted_writes(wh.spark):
            good, misfit = _write_feed(wh, name, typed(rows, name))
        bronze = wh.extended(good)
        if name == "crm_sales_details":
            added = wh.write("silver", name, SILVER_BUILDERS[name](wh.read(good.location), as_of))
            new_sales, built = wh.read(added.location), wh.extended(added)
        else:
            built = wh.write("silver", name, SILVER_BUILDERS[name](wh.read(bronze.location), as_of))
        silver[name] = wh.read(built.location)
        tables += [bronze, wh.extended(misfit), built]
    before = _dimensions(wh, {t: Written("gold", t, wh.location("gold", t), wh.row_count("gold", t), 0.0) for t in STAR_TABLES[:2]})
    if set(arrivals) == {"crm_sales_details"}:
        lines = fact_sales(new_sales, before.products, before.customers, before.product_rows, before.customer_rows)
        tables.append(wh.extended(wh.write("gold", "fact_sales", lines)))
        changes = fact_changes(old_sales, new_sales, before)
    else:
        star: dict[str, Written] = {}
        for name in STAR_TABLES:
            star[name] = _write_star_table(wh, name, silver.__getitem__, star)
        tables += star.values()
        changes = fact_changes(old_sales, new_sales, before, _dimensions(wh, star))
    return [t.entry() for t in (*tables, wh.write("changes", "fact_sales", changes))]


def _dimensions(wh: Warehouse, star: Mapping[str, Written]) -> Dimensions:
    products, customers = star["dim_products"], star["dim_customers"]
    return Dimensions(wh.read(products.location), wh.read(customers.location), products.row_count, customers.row_count)


def _create_view(wh: Warehouse, name: str, as_of: dt.date) -> Entry:
    """Create or replace a report view over the published star; count its rows."""
    tables = {t: wh.qualified("gold", t) for t in STAR_TABLES}
    if name == "report_customers":
        definition = report_customers_sql(as_of).format(
            fact_sales=tables["fact_sales"], dim_customers=tables["dim_customers"]
        )
    else:
        definition = report_products_sql(as_of).format(
            fact_sales=tables["fact_sales"], dim_products=tables["dim_products"]
        )
    wh.create_view("gold", name, definition)
    rows = wh.spark.table(wh.qualified("gold", name)).count()
    return Entry("gold", name, "view", None, definition, rows)


def write_quality_report(wh: Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> Written:
    """Run the six quality checks on the current tables; store the report beside gold."""
    bronze = {name: wh.table("bronze", name) for name in FEEDS}
    report = quality_report(bronze, wh.table("silver", "crm_sales_details"), as_of)
    return full_refresh(wh, "quality", "quality_report", report)


def refresh(
    wh: Warehouse, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, source_format: str = "parquet"
) -> DataFrame:
    """Bronze, silver and gold loads in dependency order, then the quality report.

    Returns the 17 audit rows of the three loads. A failed layer stops the
    later ones. Every table is replaced whole, so rerunning after a stop at
    any point ends with the same tables and audit rows (apart from seconds).
    """
    bronze = load_bronze(wh, source_dir, source_format)
    silver = load_silver(wh, as_of)
    gold = load_gold(wh, as_of)
    write_quality_report(wh, as_of)
    return bronze.unionByName(silver).unionByName(gold)


def audit_log(wh: Warehouse) -> DataFrame:
    """Every audit row the loads of this warehouse recorded, with the time it was recorded."""
    return wh.spark.read.parquet(f"{wh.root}/_audit")


def gold_catalog(wh: Warehouse) -> DataFrame:
    """Every column of the published gold objects with its place, type and description, as SQL users see them."""
    rows = []
    for name in (*STAR_TABLES, *REPORT_VIEWS):
        columns = wh.spark.catalog.listColumns(wh.qualified("gold", name))
        rows += [(name, c.name, i, c.dataType, c.description) for i, c in enumerate(columns, 1)]
    return wh.spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, description string")


def inventory(wh: Warehouse) -> DataFrame:
    """Every current table and view of bronze, silver and gold with its kind and row count."""
    rows = [(e.layer, e.table_name, e.kind, e.row_count) for e in wh.entries(LAYERS)]
    return wh.spark.createDataFrame(
        rows, "layer string, table_name string, kind string, row_count bigint"
    )
