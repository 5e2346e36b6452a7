"""Margins on worked product versions, and order values against exact ranks."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

from tiermart import jobs
from tiermart.plans.performance import monthly_order_values, order_value_quantiles, sales_cube, yearly_product_margin
from tiermart.plans.star import Star

SALES = "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int"
VERSIONS = "prd_key string, prd_id long, prd_start_dt date, prd_end_dt date, prd_cost int"
D = dt.date


def test_each_line_is_costed_with_the_version_of_its_day(spark):
    versions = spark.createDataFrame([
        ("A", 1, D(2020, 1, 1), D(2020, 6, 30), 10),
        ("A", 2, D(2020, 6, 1), None, 20),  # overlaps the first in June
        ("A", 3, D(2021, 1, 1), D(2021, 1, 1), 30),
        ("A", 4, D(2021, 1, 1), None, 40),  # same start, higher id
        ("A", 9, None, None, 1000),
        ("B", 5, D(2020, 3, 1), D(2020, 2, 1), 50),  # ends before it starts
    ], VERSIONS)
    sales = spark.createDataFrame([
        ("A", D(2020, 1, 1), 100, 1), ("A", D(2020, 6, 15), 100, 2), ("A", D(2020, 6, 15), 100, 2), ("A", D(2019, 12, 31), 7, 1),
        ("A", D(2020, 7, 1), 100, None), ("A", D(2021, 1, 1), 100, 1), ("B", D(2020, 3, 1), 5, 1), ("b", D(2020, 3, 1), None, 1),
        (None, D(2020, 3, 1), 3, 1), ("A", None, 1, 1),
    ], SALES)
    assert set(map(tuple, yearly_product_margin(sales, versions).collect())) == {
        (2019, "A", 7, None, None, None), (2020, "A", 400, 300, 90, 210), (2021, "A", 100, 100, 40, 60),
        (2020, "B", 5, None, None, None), (2020, "b", None, None, None, None), (2020, None, 3, None, None, None),
    }


def test_hot_product_is_joined_by_day(spark):
    """Versions meet one row per product and day, however many lines a product has."""
    sales = spark.range(50_000).selectExpr("'A' sls_prd_key", "date'2020-01-01' + cast(id % 300 AS int) sls_order_dt", "10 sls_sales", "1 sls_quantity")
    versions = spark.createDataFrame([("A", i, D(2020, 1, 1), None, i) for i in range(1, 4)], VERSIONS)
    margin = yearly_product_margin(sales, versions)
    assert margin.collect()[0].total_cost == 150_000
    plan = margin._jdf.queryExecution().optimizedPlan().toString()
    join = plan.index("Join")
    assert "Aggregate" in plan[:join] and "Aggregate" in plan[join:]


def test_cube_counts_orders_and_customers_once_a_group_without_copying_lines(spark):
    fact = spark.createDataFrame([
        ("o1", 1, 1, D(2020, 1, 1), 10, 1), ("o1", 2, 1, D(2020, 1, 9), 20, 1), ("o1", 2, 2, D(2020, 2, 1), 5, None),
        ("o2", 1, 1, D(2020, 2, 1), 1, 1), ("o2", None, None, None, None, None), ("o3", 3, None, D(2020, 1, 1), 2, 1), ("o3", 3, None, D(2020, 1, 1), 2, 1),
    ], "order_number string, product_key long, customer_key long, order_date date, sales_amount int, quantity int")
    products = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "product_key long, product_categories string")
    customers = spark.createDataFrame([(1, "X"), (2, "Y")], "customer_key long, country string")
    cube = sales_cube(Star(fact, customers, products))
    fact.join(products, "product_key", "left").join(customers, "customer_key", "left").createOrReplaceTempView("cube_lines")
    plain = spark.sql("""
        SELECT product_categories, country, trunc(order_date, 'month') order_month, grouping(product_categories) = 1, grouping(country) = 1,
               grouping(trunc(order_date, 'month')) = 1, sum(sales_amount), sum(quantity), count(DISTINCT order_number), count(DISTINCT customer_key)
        FROM cube_lines GROUP BY CUBE (product_categories, country, trunc(order_date, 'month'))""")
    assert sorted(map(str, cube.collect())) == sorted(map(str, plain.toDF(*cube.columns).collect()))
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[:plan.index("Expand")] and "Union" in plan[plan.index("Expand"):]  # only totals are spread over the groupings


def test_order_values_stay_within_half_a_per_cent(spark, small_dir):
    sales = jobs.silver_sales(spark, small_dir)
    orders = defaultdict(lambda: [None, None])
    for r in sales.select("sls_ord_num", "sls_sales", "sls_order_dt").collect():
        order = orders[r[0]]
        order[0] = r[1] if order[0] is None else order[0] + (r[1] or 0)
        order[1] = min(filter(None, (order[1], r[2])), default=None)
    exact = defaultdict(list)
    for value, date in sorted((v, d) for v, d in orders.values() if v is not None and d is not None):
        exact["month", date.replace(day=1)].append(value)
        exact["year", date.replace(month=1, day=1)].append(value)
    found = jobs.order_value_quantiles(spark, small_dir).collect()
    assert {(r.period, r.period_start) for r in found} == set(exact)
    for r in found:
        values = exact[r.period, r.period_start]
        assert r.order_count == len(values)
        for share, value in ((0.5, r.median_value), (0.9, r.p90_value), (0.99, r.p99_value)):
            assert value in values
            assert bisect_left(values, value) <= (share + 0.005) * len(values)
            assert bisect_right(values, value) >= (share - 0.005) * len(values)


def test_no_orders_no_periods(spark):
    empty = spark.createDataFrame([("a", None, D(2020, 1, 1)), ("b", 3, None)], "sls_ord_num string, sls_sales int, sls_order_dt date")
    assert order_value_quantiles(monthly_order_values(empty)).count() == 0
