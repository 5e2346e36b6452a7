"""Edge rows of the cleansing rules, each checked against its worked-out result."""

from __future__ import annotations

import datetime as dt

import pytest

from tiermart.functions import month_diff, parse_int_date, percent_text
from tiermart.operators import cleansing as C
from tiermart.operators.modelling import prefer_master
from tiermart.plans.silver import (
    COUNTRY_ALIASES,
    ERP_GENDER,
    MARITAL_STATUS,
    silver_customers,
    silver_products,
    silver_sales,
)
from tiermart.sources.schemas import BRONZE

AS_OF = dt.date(2002, 1, 1)
D = dt.date


def test_sales_repair_table(spark):
    rows = [
        (20, 2, 10, 20, 10), (None, 2, 10, 20, 10), (0, 2, 10, 20, 10), (-20, 2, 10, 20, 10),
        (25, 2, 10, 20, 10), (20, 2, None, 20, 10), (20, 2, -10, 20, 10), (25, 2, None, 25, 12),
        (30, 2, -10, 20, 15), (None, 2, -10, 20, None), (20, 2, 0, 0, 10), (20, 0, None, 20, None),
    ]
    df = spark.createDataFrame(
        [r[:3] for r in rows], "sls_sales int, sls_quantity int, sls_price int"
    )
    got = [tuple(r) for r in C.repair_sales(df, "sls_sales", "sls_quantity", "sls_price").collect()]
    assert got == [(r[3], r[1], r[4]) for r in rows]


def test_keep_latest_prefers_dated_newest_rows(spark):
    df = spark.createDataFrame(
        [(1, "a", D(2000, 1, 1)), (1, "b", D(2001, 1, 1)), (1, "c", None), (None, "d", D(2009, 1, 1)),
         (2, "z", None), (2, "y", None), (3, "q", D(2001, 1, 1)), (3, "p", D(2001, 1, 1)),
         (3, "p", D(2001, 1, 1))],
        "k int, v string, d date",
    )
    got = sorted(tuple(r) for r in C.keep_latest(df, ["k"], "d", ["v"]).collect())
    assert got == [(1, "b", D(2001, 1, 1)), (2, "y", None), (3, "p", D(2001, 1, 1))]


def test_keep_latest_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [
        (rnd.randint(0, 30), rnd.choice(["a", "b", None]), rnd.choice([None, D(2000, 1, rnd.randint(1, 5))]))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "k int, v string, d date").repartition(7)
    got = sorted(tuple(r) for r in C.keep_latest(df, ["k"], "d", ["v"]).collect())

    def rank(r):
        return (r[2] is None, -(r[2].toordinal() if r[2] else 0), r[1] is not None, r[1] or "")

    expected = {}
    for r in rows:
        if r[0] is not None and (r[0] not in expected or rank(r) < rank(expected[r[0]])):
            expected[r[0]] = r
    assert got == sorted(expected.values())


def test_decode_and_standardize(spark):
    df = spark.createDataFrame([(" s ",), ("M",), ("X",), (None,)], "c string")
    got = [r[0] for r in C.decode_codes(df, "c", MARITAL_STATUS).collect()]
    assert got == ["Single", "Married", "n/a", "n/a"]
    df = spark.createDataFrame([(" de",), ("USA",), (" ",), (None,), (" France ",), ("us",)], "c string")
    got = [r[0] for r in C.standardize_values(df, "c", COUNTRY_ALIASES).collect()]
    assert got == ["Germany", "United States", "n/a", "n/a", "France", "United States"]
    df = spark.createDataFrame([("Male",), (" female",), ("M",), ("",), (None,)], "c string")
    assert [r[0] for r in C.decode_codes(df, "c", ERP_GENDER).collect()] == [
        "Male", "Female", "Male", "n/a", "n/a"
    ]


def test_split_key_and_strip(spark):
    df = spark.createDataFrame([("AA-BB-XY-100",), ("AB",), (None,)], "prd_key string")
    got = [tuple(r) for r in C.split_composite_key(df, "prd_key", "cat_id").collect()]
    assert got == [("AA_BB", "XY-100"), ("AB", ""), (None, None)]
    df = spark.createDataFrame([("NASCU01",), ("CU01",), ("nasCU01",), ("NAS",)], "cid string")
    assert [r[0] for r in C.strip_prefix(df, "cid", "NAS").collect()] == ["CU01", "CU01", "CU01", ""]
    df = spark.createDataFrame([("CU-0-1",)], "cid string")
    assert C.strip_separator(df, "cid", "-").first()[0] == "CU01"


def test_validity_ranges_use_next_start(spark):
    ts = dt.datetime
    df = spark.createDataFrame(
        [(1, "K", ts(1999, 3, 1), ts(1990, 1, 1)), (2, "K", ts(2000, 3, 1), None),
         (3, None, ts(2001, 1, 1), None), (4, None, None, None), (5, "L", ts(2005, 7, 1), None)],
        "prd_id long, prd_key string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    )
    got = {
        r.prd_id: (r.prd_start_dt, r.prd_end_dt)
        for r in C.close_validity_ranges(df, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id"]).collect()
    }
    assert got == {
        1: (D(1999, 3, 1), D(2000, 2, 29)),
        2: (D(2000, 3, 1), None),
        4: (None, D(2000, 12, 31)),
        3: (D(2001, 1, 1), None),
        5: (D(2005, 7, 1), None),
    }


@pytest.mark.parametrize(
    "raw,expected",
    [(20010131, D(2001, 1, 31)), (0, None), (20010, None), (None, None), (20011340, None),
     (20200229, D(2020, 2, 29)), (20190229, None), (20200431, None), (-2020010, None)],
)
def test_parse_int_date(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v int")
    assert df.select(parse_int_date("v")).first()[0] == expected


def test_recent_birth_dates_are_nulled(spark):
    df = spark.createDataFrame([(D(1990, 1, 1),), (D(1990, 1, 2),), (D(1910, 1, 1),)], "b date")
    got = [r[0] for r in C.null_recent_dates(df, "b", AS_OF).collect()]
    assert got == [D(1990, 1, 1), None, D(1910, 1, 1)]


def test_prefer_master(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "m string, f string")
    assert [r[0] for r in df.select(prefer_master("m", "f")).collect()] == ["Male", "Female", "n/a"]


def test_month_diff_counts_boundaries(spark):
    df = spark.createDataFrame([(D(2000, 1, 31), D(2000, 2, 1)), (D(2000, 1, 31), D(2001, 1, 1))], "a date, b date")
    assert [r[0] for r in df.select(month_diff("a", "b")).collect()] == [1, 12]


def test_percent_text(spark):
    df = spark.createDataFrame([(12.5,), (50.0,), (100.0 / 3,), (87.5,)], "x double")
    assert [r[0] for r in df.select(percent_text("x")).collect()] == ["12.5%", "50%", "33.333%", "87.5%"]


def test_silver_sales_due_date_as_written(spark):
    df = spark.createDataFrame(
        [("SO1", "P", 1, 20010101, 20010108, 20010113, 20, 2, 10)], BRONZE["crm_sales_details"]
    )
    assert silver_sales(df, AS_OF).first().sls_due_dt == D(2001, 1, 13)
    assert silver_sales(df, AS_OF, as_written=True).first().sls_due_dt == D(2001, 1, 8)


def test_silver_customers_trim_and_stamp(spark):
    # Names and ids below are made up for the test.
    df = spark.createDataFrame(
        [(7, "CU07", "  Ann ", " Lee", " m ", "f", D(2001, 1, 1)),
         (7, "CU07", "Old", "Name", "S", "M", D(2000, 1, 1)),
         (None, "CU00", "No", "Id", "S", "M", D(2003, 1, 1))],
        BRONZE["crm_cust_info"],
    )
    rows = silver_customers(df, AS_OF).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.cst_firstname, r.cst_lastname, r.cst_marital_status, r.cst_gndr) == ("Ann", "Lee", "Married", "Female")
    assert r.dwh_create_date == dt.datetime(2002, 1, 1)


def test_silver_products_keeps_name_and_fills_cost(spark):
    df = spark.createDataFrame(
        [(1, "CO-RF-FR-R92B-58", " Frame", None, "r ", dt.datetime(2003, 7, 1), dt.datetime(1990, 1, 1))],
        BRONZE["crm_prd_info"],
    )
    r = silver_products(df, AS_OF).first()
    assert (r.cat_id, r.prd_key, r.prd_nm, r.prd_cost, r.prd_line, r.prd_end_dt) == (
        "CO_RF", "FR-R92B-58", " Frame", 0, "Road", None
    )
