from __future__ import annotations

from pyspark.sql import functions as F

from tiermart import jobs
from tiermart.operators.cleansing import repair_sales
from tiermart.operators.joins import heavy_keys, left_lookup
from tiermart.plans.quality import enrichment_fanout
from tiermart.warehouse.session import warehouse_id


def test_every_heavy_key_is_salted(spark):
    rows = spark.range(300 * 20).select((F.col("id") % 300).alias("k"))
    assert heavy_keys(rows, "k", 10).filter("__salts = 2").count() == 300


def test_light_keys_are_not_shuffled_to_find_heavy_ones(spark):
    found = heavy_keys(spark.range(20_000).select((F.col("id") % 5000).alias("k")), "k", 1000)
    assert found.collect() == []
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "hashpartitioning(k" not in plan


def test_fanout_is_counted_for_ids_repeated_in_both_tables(spark):
    customers = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "cst_id long, cst_key string")
    many = spark.range(10_000).select(F.lit("A ").alias("cid"))
    assert [tuple(r) for r in enrichment_fanout(customers, many, many).collect()] == [(1, 100_000_000)]


def test_amount_beyond_int_becomes_null(spark):
    lines = spark.createDataFrame([(None, 100_000, 100_000), (None, 2, 3)], "sls_sales int, sls_quantity int, sls_price int")
    assert [r.sls_sales for r in repair_sales(lines, "sls_sales", "sls_quantity", "sls_price").collect()] == [None, 6]


def test_key_with_most_dimension_rows_is_joined_where_they_lie(spark):
    """A third of the dimension shares one key; its rows stay in their parts, and the result is a plain left join's."""
    dim = spark.range(6000, numPartitions=6).selectExpr("if(id % 3 = 0, 'hot', string(id % 1000)) AS k", "id AS v")
    probe = spark.createDataFrame([("hot", 1), ("5", 2), ("5", 3), ("none", 4), (None, 5)], "key string, n int")
    settings = {"tiermart.broadcast.maxRows": "100", "tiermart.skew.rowsPerSalt": "500"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = left_lookup(probe, dim, "key", "k", ["v"]).withColumn("part", F.spark_partition_id()).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    plain = probe.join(dim, F.col("key") == F.col("k"), "left").select("key", "n", "v").collect()
    assert sorted(map(str, (tuple(r)[:3] for r in found))) == sorted(map(str, map(tuple, plain)))
    assert len({r.part for r in found if r.key == "hot"}) == 6


def test_bucketed_totals_leave_the_fact_in_place(spark, tiny_dir):
    plan = jobs.revenue_by_customer_bucketed(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Bucketed: true" in plan


def test_top_customers_are_grouped_once(spark, tiny_dir):
    for job in (jobs.revenue_by_customer, jobs.top_customers):
        plan = job(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Aggregate") == 1
    assert plan.index("GlobalLimit", 20) < plan.index("Aggregate")


def test_gold_columns_are_described(spark, tiny_dir):
    rows = jobs.gold_catalog(spark, tiny_dir).collect()
    assert len(rows) == 61 and all(r.description.strip() for r in rows)
    for name in {r.table_name for r in rows}:
        view = spark.table(f"{warehouse_id(tiny_dir)}_gold.{name}")
        assert [(r.column_name, r.data_type) for r in rows if r.table_name == name] == view.dtypes
        detail = spark.sql(f"DESCRIBE TABLE EXTENDED {warehouse_id(tiny_dir)}_gold.{name}").filter("col_name = 'Comment'").collect()
        assert detail[0].data_type.strip()
