"""Random rows through the repair and date rules, against plain Python versions of them."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tiermart.functions import parse_int_date
from tiermart.operators.cleansing import repair_sales

small_ints = st.one_of(st.none(), st.integers(min_value=-50, max_value=50))


def _repaired(a, q, p):
    expected = None if q is None or p is None else q * abs(p)
    if a is None or a <= 0 or (expected is not None and a != expected):
        amount = expected
    else:
        amount = a
    if p is None or p <= 0:
        if a is None or q is None or q == 0:
            price = None
        else:
            price = abs(a) // abs(q) * (1 if (a >= 0) == (q >= 0) else -1)
    else:
        price = p
    return amount, price


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(small_ints, small_ints, small_ints), min_size=1, max_size=60))
def test_repair_matches_python_rule(spark, rows):
    df = spark.createDataFrame(rows, "a int, q int, p int")
    got = [(r.a, r.p) for r in repair_sales(df, "a", "q", "p").collect()]
    assert got == [_repaired(*r) for r in rows]


def _date(v):
    if v is None or not 10_000_000 <= v <= 99_999_999:
        return None
    try:
        return dt.date(v // 10_000, v // 100 % 100, v % 100)
    except ValueError:
        return None


int_dates = st.one_of(
    st.none(),
    st.integers(min_value=-30_000_000, max_value=100_000_000),
    st.builds(lambda y, m, d: y * 10_000 + m * 100 + d,
              st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(int_dates, min_size=1, max_size=80))
def test_int_dates_match_python_calendar(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(parse_int_date("v")).collect()]
    assert got == [_date(v) for v in values]
