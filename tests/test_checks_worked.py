"""Each quality check on small made-up rows, on both sides of every boundary it draws."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tiermart.plans import quality as Q
from tiermart.plans.star import Star

D = dt.date


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_repeated_and_missing_customer_ids(spark):
    customers = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, "x"), (3, "y"), (3, "z")], "cst_id long, cst_key string")
    assert rows(Q.customer_key_check(customers)) == Counter([(1, 2), (None, 1), (3, 3)])


def test_padded_names(spark):
    names = [(1, " Bike"), (2, "Bike "), (3, "Road Bike"), (4, None), (5, ""), (6, " "), (7, "Bike\t")]
    assert rows(Q.product_name_whitespace(spark.createDataFrame(names, "prd_id long, prd_nm string"))) == Counter([names[0], names[1], names[5]])


def test_missing_and_negative_costs(spark):
    costs = [(1, -1), (2, 0), (3, None), (4, 5)]
    assert rows(Q.product_cost_check(spark.createDataFrame(costs, "prd_id long, prd_cost int"))) == Counter([(1, -1), (3, None)])


def test_values_of_the_maintenance_flag(spark):
    flags = spark.createDataFrame([("Yes",), ("yes",), ("Yes ",), ("Yes",), (None,), (None,)], "maintenance string")
    assert rows(Q.maintenance_domain(flags)) == Counter([("Yes",), ("yes",), ("Yes ",), (None,)])


def test_first_versions_that_end_before_they_start(spark):
    day = lambda d: dt.datetime(2020, 1, d)
    versions = [(9 - i, day(2), day(1)) for i in range(7)] + [(1, day(2), day(2)), (0, day(2), None), (-1, None, day(1))]
    products = spark.createDataFrame(versions, "prd_id long, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    assert [r.prd_id for r in Q.product_validity_order(products).orderBy("prd_id").collect()] == [3, 4, 5, 6, 7]
    assert Q.product_validity_order(products, limit=None).count() == 7


def test_raw_dates_at_the_edges_of_plausible(spark):
    good = [19000101, 20500101, 20231345, None]
    bad = [0, -1, 5400, 1234567, 123456789, 18991231, 20500102]
    lines = spark.createDataFrame([(v, good[0], None) for v in [*good, *bad]] + [(good[0], 0, 0)] * 2, "sls_order_dt int, sls_ship_dt int, sls_due_dt int")
    expected = [("sls_order_dt", v or None) for v in bad] + [("sls_ship_dt", None), ("sls_due_dt", None)] * 2
    assert rows(Q.sales_int_dates(lines)) == Counter(expected)


def test_orders_dated_after_shipping_or_payment(spark):
    early, late = D(2024, 1, 1), D(2024, 1, 2)
    lines = [(1, late, early, late), (2, late, late, early), (3, early, early, early), (4, late, None, None), (5, None, early, early), (6, late, None, early)]
    sales = spark.createDataFrame([*lines, lines[0]], "n int, sls_order_dt date, sls_ship_dt date, sls_due_dt date")
    assert Counter(r.n for r in Q.sales_date_sequence(sales).collect()) == Counter([1, 1, 2, 6])


def test_birth_dates_at_the_edges_of_plausible(spark):
    births = [D(1923, 12, 31), D(1924, 1, 1), D(2013, 1, 1), D(2013, 1, 2), D(2030, 1, 1), None]
    people = spark.createDataFrame([("a", b, "F") for b in [*births, births[0]]], "cid string, bdate date, gen string")
    assert rows(Q.birth_date_range(people, D(2025, 1, 1))) == Counter([("a", b, "F") for b in (births[0], births[3], births[4])])


def test_amounts_that_disagree(spark):
    bad = [(7, 2, 3), (None, 2, 3), (6, None, 3), (6, 2, None), (0, 0, 5), (-6, 2, -3), (6, -2, -3)]
    lines = spark.createDataFrame([(6, 2, 3), *bad, *bad], "sls_sales int, sls_quantity int, sls_price int")
    assert rows(Q.sales_consistency(lines)) == Counter(bad)


def test_repairs_side_by_side(spark):
    lines = spark.createDataFrame([(7, 2, 3), (7, 2, 3), (6, 2, None), (None, 2, -3)], "sls_sales int, sls_quantity int, sls_price int")
    assert rows(Q.sales_repair_preview(lines)) == Counter([(7, 6, 2, 3, 3), (6, 6, 2, None, 3), (None, 6, 2, -3, None)])


def test_erp_numbers_unknown_to_the_crm(spark):
    numbers = ["NASCU1", "nascu1 ", "CU2", "NASCU2", "NASNASCU1"]
    erp = spark.createDataFrame([(n, None, "F") for n in [*numbers, numbers[2]]], "cid string, bdate date, gen string")
    crm = spark.createDataFrame([("cu1",), (None,)], "cst_key string")
    assert Counter((r.old_cid, r.cid) for r in Q.unmatched_demographics(erp, crm).collect()) == Counter(
        [("CU2", "CU2"), ("CU2", "CU2"), ("NASCU2", "CU2"), ("NASNASCU1", "NASCU1")]
    )


def test_customers_multiplied_by_erp_rows(spark):
    customers = spark.createDataFrame([(1, "A "), (2, "b"), (3, "c"), (4, None)], "cst_id long, cst_key string")
    erp = lambda ids: spark.createDataFrame([(i,) for i in ids], "cid string")
    assert rows(Q.enrichment_fanout(customers, erp(["a", "A", "b", None]), erp(["a", "a ", "a", "c", "c"]))) == Counter([(1, 6), (3, 2)])


def test_resolved_genders(spark):
    customers = spark.createDataFrame([("a", "Male"), ("b", "n/a"), ("c", "n/a"), ("d", "n/a"), ("e", None)], "cst_key string, cst_gndr string")
    erp = spark.createDataFrame([("A", "Female"), ("b", "Female"), ("c", "n/a"), ("e", "Male")], "cid string, gen string")
    assert rows(Q.gender_reconciliation(customers, erp)) == Counter([
        ("Male", "Female", "Male"), ("n/a", "Female", "Female"), ("n/a", "n/a", "n/a"), ("n/a", None, "n/a"), (None, "Male", "Male"),
    ])


def test_sales_without_a_dimension_row(spark):
    lines = [("a", 1, 1), ("b", None, 1), ("c", 1, None), ("c", 1, None), ("d", None, None)]
    fact = spark.createDataFrame(lines, "order_number string, product_key long, customer_key long")
    assert rows(Q.missing_dimensions(Star(fact, None, None))) == Counter(lines[1:])
