"""Edge rows of the analyses and reports over a small star built in the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tiermart.plans import analytics as A
from tiermart.plans import reports as R
from tiermart.plans.star import Star
from tiermart.sources.schemas import GOLD

D = dt.date
AS_OF = dt.date(2002, 1, 1)


def _star(spark, fact_rows, customers=(), products=()) -> Star:
    return Star(
        fact_sales=spark.createDataFrame(list(fact_rows), GOLD["fact_sales"]),
        dim_customers=spark.createDataFrame(list(customers), GOLD["dim_customers"]),
        dim_products=spark.createDataFrame(list(products), GOLD["dim_products"]),
    )


def _line(order, product, customer, day, amount, quantity=1, price=None):
    return (order, product, customer, day, None, None, amount, quantity, price)


def _product(key, name, category=None, cost=None):
    return (key, key, f"P{key}", name, None, category, None, None, cost, None, D(2000, 7, 1))


def _customer(key, birth=None, first="F", last="L", country=None):
    return (key, key, f"CU{key}", first, last, country, "n/a", "n/a", birth, D(1999, 1, 1))


@pytest.fixture()
def monthly_star(spark):
    lines = [
        _line("O1", 1, 1, D(2000, 1, 5), 10, price=10),
        _line("O2", 1, 1, D(2000, 2, 5), 11, price=11),
        _line("O3", 1, 2, D(2000, 3, 5), 14, price=12),
        _line("O4", 1, 2, D(2000, 3, 9), 14, price=16),
        _line("O5", 1, None, None, 5, price=3),
    ]
    return _star(spark, lines, [_customer(1), _customer(2)], [_product(1, "Bike")])


def test_cumulative_sales_moving_average(monthly_star):
    rows = [tuple(r) for r in A.cumulative_sales(monthly_star).orderBy("order_date").collect()]
    assert [r[2] for r in rows] == [10, 11, 14]
    assert [r[3] for r in rows] == [10, 21, 49]
    assert [r[4] for r in rows] == [10, 10, 11]


def test_sales_by_month_counts_distinct_customers(monthly_star):
    rows = {r.order_date: r for r in A.sales_by_month(monthly_star).collect()}
    assert rows[D(2000, 3, 1)].total_customers == 1
    assert rows[D(2000, 3, 1)].total_sales == 28
    assert A.sales_by_month_label(monthly_star).orderBy("order_date").first().order_date == "2000-Feb"


def test_yearly_performance_trend_both_forms(spark):
    lines = [_line(f"O{y}", 1, 1, D(y, 6, 1), s) for y, s in ((2000, 100), (2001, 150), (2002, 120))]
    star = _star(spark, lines, [_customer(1)], [_product(1, "Bike")])
    fixed = A.yearly_product_performance(star).orderBy("order_year").collect()
    assert [r.previous_year_change for r in fixed] == ["No change", "Increase", "Decrease"]
    assert {r.avg_sales for r in fixed} == {123}
    assert [r.avg_change for r in fixed] == ["Below Average", "Above Average", "Below Average"]
    legacy = A.yearly_product_performance(star, as_written=True).orderBy("order_year").collect()
    assert [r.previous_year_change for r in legacy] == ["No change", "Decrease", "Decrease"]


def test_category_share_text(spark):
    lines = [_line("O1", 1, 1, D(2000, 1, 1), 1), _line("O2", 2, 1, D(2000, 1, 1), 7)]
    star = _star(spark, lines, [_customer(1)], [_product(1, "A", "Cat1"), _product(2, "B", "Cat2")])
    got = {r.product_categories: r.percentage_of_total for r in A.category_share(star).collect()}
    assert got == {"Cat1": "12.5%", "Cat2": "87.5%"}


def test_cost_bands(spark):
    costs = [99, 100, 500, 501, 1000, 1001, None]
    star = _star(spark, [], [], [_product(i + 1, f"P{i}", cost=c) for i, c in enumerate(costs)])
    got = {r.cost_range: r.total_product for r in A.cost_segments(star).collect()}
    assert got == {"Below 100": 1, "100-500": 2, "500-1000": 2, "Above 1000": 2}


def test_customer_segments_boundary(spark):
    lines = [
        _line("O1", 1, 1, D(2000, 1, 31), 2500), _line("O2", 1, 1, D(2001, 1, 1), 2500),
        _line("O3", 1, 2, D(2000, 1, 31), 2500), _line("O4", 1, 2, D(2001, 1, 1), 2501),
        _line("O5", 1, None, D(2001, 1, 1), 9),
    ]
    star = _star(spark, lines, [_customer(1), _customer(2)], [_product(1, "Bike")])
    got = {r.customer_segment: r.total_customers for r in A.customer_segments(star).collect()}
    assert got == {"Regular": 1, "VIP": 1, "New": 0}


def test_report_customers_age_bands_and_null_customer(spark):
    lines = [
        _line("O1", 1, 1, D(2001, 6, 1), 100), _line("O2", 1, 2, D(2001, 6, 1), 100),
        _line("O3", 1, None, D(2001, 6, 1), 5), _line("O4", 1, 1, None, 1000),
    ]
    star = _star(spark, lines, [_customer(1, D(1961, 12, 31)), _customer(2, None)], [_product(1, "Bike")])
    fixed = {r.customer_key: r for r in R.report_customers(star, AS_OF).collect()}
    assert (fixed[1].age, fixed[1].age_group) == (41, "40-49")
    assert fixed[2].age_group == "n/a"
    assert fixed[None].customer_name == " "
    assert fixed[1].total_sales == 100
    assert fixed[1].recency == 7
    legacy = {r.customer_key: r for r in R.report_customers(star, AS_OF, as_written=True).collect()}
    assert (legacy[1].age_group, legacy[2].age_group) == ("40-59", "50+ Above")


def test_report_products_segments(spark):
    amounts = [9999, 10000, 50000, 50001]
    lines = [_line(f"O{i}", i + 1, 1, D(2001, 1, 1), a, 2) for i, a in enumerate(amounts)]
    lines.append(_line("O9", 4, 1, None, 1, 0))
    star = _star(spark, lines, [_customer(1)], [_product(i + 1, f"P{i}") for i in range(4)])
    got = {r.product_key: r for r in R.report_products(star, AS_OF).collect()}
    assert [got[k].product_segment for k in (1, 2, 3, 4)] == [
        "Low-Performer", "Mid-Range", "Mid-Range", "High-Performer"
    ]
    assert (got[1].total_sales, got[1].avg_selling_price) == (9999, 4999.5)
    assert (got[4].total_sales, got[4].avg_selling_price, got[4].total_order) == (50002, 25000.5, 2)
    assert (got[4].lifespan, got[4].avg_monthly_revenue, got[4].recency_in_months) == (0, 0, 12)


def test_rankings_break_ties_by_name(spark):
    lines = [
        _line("O1", 1, 1, D(2000, 1, 1), 10), _line("O2", 2, 1, D(2000, 1, 1), 10),
        _line("O3", 3, 1, D(2000, 1, 1), 30), _line("O4", None, 1, D(2000, 1, 1), None),
    ]
    star = _star(spark, lines, [_customer(1)], [_product(1, "b"), _product(2, "a"), _product(3, "c")])
    assert [r.product_name for r in A.top_products(star, 3).collect()] == ["c", "a", "b"]
    assert [tuple(r) for r in A.ranked_products(star, 2).collect()] == [(1, "c", 30), (2, "a", 10)]
    assert [r.product_name for r in A.bottom_products(star, 2).collect()] == [None, "a"]


def test_key_metrics_names(monthly_star):
    got = {r.measure_name: r.measure_value for r in A.key_metrics(monthly_star).collect()}
    assert got == {
        "Total Sales": 54, "Total Quantity": 5, "Average Price": 10, "Total Nr. Orders": 5,
        "Total Nr. Products": 1, "Total Nr. Customers": 2, "Total Nr. Customers Have Ordered": 2,
    }
