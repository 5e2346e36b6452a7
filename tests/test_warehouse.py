"""Loads: full replacement, atomic publication, failure handling and the catalog."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tiermart import jobs
from tiermart.sources.schemas import FEEDS
from tiermart.warehouse import loads, storage
from tiermart.warehouse.session import session_warehouse, warehouse_id
from tiermart.warehouse.storage import Warehouse


def _contents(wh: Warehouse, layer: str, name: str):
    return sorted(tuple(r) for r in wh.table(layer, name).collect())


def test_refresh_twice_gives_same_tables_and_audit(spark, tiny_dir, scratch):
    wh = Warehouse(spark, scratch, namespace_prefix="twice_")
    first = {(r.layer, r.table_name): r for r in loads.refresh(wh, tiny_dir).collect()}
    assert len(first) == 17 and {r.status for r in first.values()} == {"ok"}
    before = {n: _contents(wh, "gold", n) for n in ("dim_customers", "dim_products")}
    second = {(r.layer, r.table_name): r for r in loads.refresh(wh, tiny_dir).collect()}
    assert {k: v.row_count for k, v in first.items()} == {k: v.row_count for k, v in second.items()}
    assert before == {n: _contents(wh, "gold", n) for n in before}
    inventory = {(r.layer, r.table_name): (r.kind, r.row_count) for r in loads.inventory(wh).collect()}
    assert len(inventory) == 17
    assert inventory[("gold", "report_customers")][0] == "view"
    assert spark.table("twice_gold.report_products").count() == inventory[("gold", "report_products")][1]
    quality = wh.table("quality", "quality_report").collect()
    assert len(quality) == 6


def test_bronze_rows_are_not_sorted_before_they_are_written(spark, tiny_dir, scratch, monkeypatch):
    fits, open_files = loads.fits, []
    monkeypatch.setattr(loads, "fits", lambda schema: (open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))), fits(schema))[1])
    loads.load_bronze(Warehouse(spark, scratch, namespace_prefix="unsorted_"), tiny_dir)
    # Spark sorts every task's rows by partition folder unless it may keep a file open for each folder.
    assert len(open_files) == len(FEEDS) and min(open_files) >= 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_an_analysis_of_products_loads_no_sales(spark, tiny_dir, scratch):
    before = spark.conf.get("tiermart.warehouse.root", None)
    spark.conf.set("tiermart.warehouse.root", scratch)
    try:
        bands = jobs.cost_segments(spark, tiny_dir).collect()
        wh = session_warehouse(spark, tiny_dir)
        assert {e.table_name for e in wh.entries(loads.LAYERS)} == {"crm_prd_info", "erp_px_cat_g1v2", "dim_products"}
        products = _contents(wh, "gold", "dim_products")
        jobs.total_sales(spark, tiny_dir).collect()  # loads the rest of the star, and the same products with it
        assert _contents(wh, "gold", "dim_products") == products
        assert sorted(bands) == sorted(jobs.cost_segments(spark, tiny_dir).collect())
    finally:
        spark.conf.unset("tiermart.warehouse.root") if before is None else spark.conf.set("tiermart.warehouse.root", before)


def test_keys_of_fact_and_dimensions_agree(spark, tiny_dir, scratch):
    wh = Warehouse(spark, scratch, namespace_prefix="keys_")
    loads.refresh(wh, tiny_dir)
    fact = wh.table("gold", "fact_sales")
    products = wh.table("gold", "dim_products")
    keys = [r[0] for r in products.select("product_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    orphans = fact.join(products, "product_key", "left_anti").filter("product_key IS NOT NULL")
    assert orphans.count() == 0


def test_failed_load_is_audited_and_keeps_previous_version(spark, tiny_dir, scratch):
    wh = Warehouse(spark, scratch, namespace_prefix="fail_")
    loads.load_bronze(wh, tiny_dir)
    before = wh.table("bronze", "crm_cust_info").count()
    with pytest.raises(loads.LoadError) as failure:
        loads.load_bronze(wh, scratch + "/no-such-feeds")
    assert failure.value.audit[-1][3] == "failed"
    assert failure.value.audit[-1][4]
    assert wh.table("bronze", "crm_cust_info").count() == before


def test_catalog_is_restored_by_a_new_warehouse_object(spark, tiny_dir, scratch):
    wh = Warehouse(spark, scratch, namespace_prefix="restore_")
    loads.load_bronze(wh, tiny_dir)
    again = Warehouse(spark, scratch, namespace_prefix="restore_")
    assert again.table("bronze", "erp_px_cat_g1v2").count() == wh.table("bronze", "erp_px_cat_g1v2").count()


def test_sql_readers_never_mix_two_loads(spark, tiny_dir, scratch, monkeypatch):
    """A stop before publication leaves SQL readers on matching keys, and the audit says why."""
    wh = Warehouse(spark, scratch, namespace_prefix="switch_")
    loads.refresh(wh, tiny_dir)
    before = sorted(map(tuple, spark.table("switch_gold.fact_sales").collect()), key=str)
    assert before == sorted(map(tuple, wh.table("gold", "fact_sales").collect()), key=str)

    def stopped(*_):
        raise OSError("stopped")

    monkeypatch.setattr(wh, "publish", stopped)
    with pytest.raises(loads.LoadError):
        loads.load_gold(wh)
    assert sorted(map(tuple, spark.table("switch_gold.fact_sales").collect()), key=str) == before
    failed = loads.audit_log(wh).filter("status = 'failed'").collect()
    assert {r.table_name for r in failed} == set(loads.STAR_TABLES) and "stopped" in failed[0].error


def test_warehouses_of_two_folders_keep_their_own_names(spark, tiny_dir, small_dir):
    names = [f"{warehouse_id(d)}_gold.report_customers" for d in (tiny_dir, small_dir)]
    first = jobs.warehouse_inventory(spark, tiny_dir).filter("table_name = 'report_customers'").first().row_count
    second = jobs.warehouse_inventory(spark, small_dir).filter("table_name = 'report_customers'").first().row_count
    assert first != second
    assert [spark.table(n).count() for n in names] == [first, second]


def test_jobs_load_only_what_they_read_and_reopen_it(spark, tiny_dir, scratch):
    spark.conf.set("tiermart.warehouse.root", scratch)
    try:
        jobs.check_whitespace(spark, tiny_dir).collect()
        root = f"{scratch}/{warehouse_id(tiny_dir)}"
        again = Warehouse(spark, root, namespace_prefix="again_")
        assert {(e.layer, e.table_name) for e in again.entries()} == {
            ("bronze", "crm_prd_info"), ("quarantine", "crm_prd_info")
        }
    finally:
        spark.conf.unset("tiermart.warehouse.root")


def test_arrivals_in_any_rounds_equal_one_full_load(spark, tiny_dir, scratch):
    """The later half of customers and sales lines arrives in two rounds, one of them sent twice."""
    feeds = {n: spark.read.parquet(f"{tiny_dir}/{n}.parquet") for n in ("crm_cust_info", "crm_sales_details")}
    part = F.pmod(F.xxhash64(F.coalesce("cst_id", F.lit(0))), F.lit(4)), F.pmod(F.xxhash64("sls_ord_num"), F.lit(4))
    parts = dict(zip(feeds, part, strict=True))
    some = lambda low, high: {n: df.filter(parts[n].between(low, high)) for n, df in feeds.items()}
    first = f"{scratch}/feeds"
    for name in FEEDS:
        rows = some(0, 1)[name] if name in feeds else spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        rows.write.parquet(f"{first}/{name}.parquet")
    wh = Warehouse(spark, f"{scratch}/wh", namespace_prefix="grown_")
    loads.refresh(wh, first)
    assert loads.load_arrivals(wh, "round-3", some(3, 3))
    reopened = Warehouse(spark, f"{scratch}/wh", namespace_prefix="grown_")
    assert not loads.load_arrivals(reopened, "round-3", some(3, 3))
    assert loads.load_arrivals(reopened, "round-2", some(2, 2))
    whole = jobs.fact_sales(spark, tiny_dir)
    for grown in (reopened.table("gold", "fact_sales"), spark.table("grown_gold.fact_sales")):
        assert grown.exceptAll(whole).isEmpty() and whole.exceptAll(grown).isEmpty()
    assert spark.table("grown_bronze.crm_sales_details").count() == jobs.silver_sales(spark, tiny_dir).count()


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_new_sales_lines_are_appended_to_the_fact(spark, tiny_dir, scratch):
    wh = Warehouse(spark, scratch, namespace_prefix="lines_")
    loads.refresh(wh, tiny_dir)
    before = {t: wh.location("gold", t) for t in loads.STAR_TABLES}
    lines = spark.read.parquet(f"{tiny_dir}/crm_sales_deliveries.parquet").drop("sls_received_at")
    loads.load_arrivals(wh, "lines", {"crm_sales_details": lines})
    after = {t: wh.location("gold", t) for t in loads.STAR_TABLES}
    assert {t for t in before if before[t] != after[t]} == {"fact_sales"}
    assert after["fact_sales"].split("\n")[:-1] == [before["fact_sales"]]
    changes = wh.table("changes", "fact_sales")
    assert changes.count() == wh.read(after["fact_sales"].split("\n")[-1]).count() > 0
    assert changes.filter("change <> 'added'").isEmpty()


def test_listed_changes_lead_from_one_fact_to_the_next(spark, tiny_dir, scratch):
    customers = spark.read.parquet(f"{tiny_dir}/crm_cust_info.parquet")
    later = F.coalesce(F.col("cst_create_date") >= "2022-01-01", F.lit(False))
    for name in FEEDS:
        rows = customers.filter(~later) if name == "crm_cust_info" else spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        rows.write.parquet(f"{scratch}/feeds/{name}.parquet")
    wh = Warehouse(spark, f"{scratch}/wh", namespace_prefix="listed_")
    loads.refresh(wh, f"{scratch}/feeds")

    def shown() -> Counter:
        star = {t: wh.table("gold", t) for t in loads.STAR_TABLES}
        fact = star["fact_sales"].join(star["dim_products"].select("product_key", "product_id"), "product_key", "left")
        fact = fact.join(star["dim_customers"].select("customer_key", "customer_id"), "customer_key", "left")
        return _rows(fact.select("order_number", "product_id", "customer_id", "order_date", "shipping_date", "due_date", "sales_amount", "quantity", "price"))

    before = shown()
    lines = spark.read.parquet(f"{tiny_dir}/crm_sales_deliveries.parquet").drop("sls_received_at")
    loads.load_arrivals(wh, "both", {"crm_cust_info": customers.filter(later), "crm_sales_details": lines})
    after = shown()
    listed = _rows(wh.table("changes", "fact_sales"))
    split = lambda change: Counter({r[1:]: n for r, n in listed.items() if r[0] == change})
    assert split("added") == after - before and split("removed") == before - after
    assert split("removed") and split("added")


def test_arrivals_can_be_loaded_again_after_a_full_load(spark, tiny_dir, scratch):
    wh = Warehouse(spark, scratch, namespace_prefix="again_and_again_")
    lines = spark.read.parquet(f"{tiny_dir}/crm_sales_deliveries.parquet").drop("sls_received_at")
    counts = []
    for _ in range(2):
        loads.refresh(wh, tiny_dir)
        counts.append(wh.row_count("gold", "fact_sales"))
        assert loads.load_arrivals(wh, "lines", {"crm_sales_details": lines})
        assert not loads.load_arrivals(wh, "lines", {"crm_sales_details": lines})
        counts.append(wh.table("gold", "fact_sales").count())
    assert counts[:2] == counts[2:] and counts[0] < counts[1]


def test_many_small_arrivals_are_merged_into_one_folder(spark, tiny_dir, scratch, monkeypatch):
    monkeypatch.setattr(storage, "MOST_FOLDERS", 3)
    wh = Warehouse(spark, scratch, namespace_prefix="merged_")
    loads.refresh(wh, tiny_dir)
    start = wh.row_count("gold", "fact_sales")
    line = spark.read.parquet(f"{tiny_dir}/crm_sales_deliveries.parquet").drop("sls_received_at").limit(1)
    for i in range(4):
        loads.load_arrivals(wh, f"line {i}", {"crm_sales_details": line})
    for layer, name in (("gold", "fact_sales"), ("bronze", "crm_sales_details"), ("silver", "crm_sales_details")):
        assert wh.location(layer, name).count("\n") < 3
        assert spark.table(f"merged_{layer}.{name}").count() == wh.row_count(layer, name)
    assert wh.row_count("gold", "fact_sales") == start + 4


def test_failed_arrivals_are_audited(spark, tiny_dir, scratch, monkeypatch):
    wh = Warehouse(spark, scratch, namespace_prefix="unloaded_")
    loads.refresh(wh, tiny_dir)

    def stopped(*_):
        raise OSError("stopped")

    monkeypatch.setattr(wh, "publish", stopped)
    with pytest.raises(loads.LoadError):
        loads.load_arrivals(wh, "late", {"crm_sales_details": spark.read.parquet(f"{tiny_dir}/crm_sales_details.parquet")})
    failed = loads.audit_log(wh).filter("status = 'failed'").collect()
    assert [r.table_name for r in failed] == ["crm_sales_details"] and "late: stopped" in failed[0].error


def test_stored_tables_are_compressed_well(spark, tiny_dir, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", f"compressed_{scratch.rsplit('-', 1)[-1]}_")
    loads.load_bronze(wh, tiny_dir, feeds=("crm_prd_info",))
    written = wh.write("silver", "numbers", spark.range(10))
    for location in (wh.location("bronze", "crm_prd_info"), written.location):
        files = spark.read.parquet(location).inputFiles()
        assert files and all(".zstd." in f for f in files)
