"""The customer value forecast on a year it hasn't seen."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tiermart import jobs
from tiermart.plans.value import DEFAULT_CUTOFF, customer_value_forecast


def test_forecast_beats_last_years_spend_and_ignores_later_sales(spark, small_dir):
    fact = jobs.fact_sales(spark, small_dir)
    rows = {r.customer_key: r for r in customer_value_forecast(fact).collect()}
    error = lambda guess: sum((getattr(r, guess) - r.actual_spend) ** 2 for r in rows.values())
    assert error("expected_spend") <= 0.8 * error("last_year_spend")
    best = lambda guess: sorted(rows.values(), key=lambda r: (getattr(r, guess), r.customer_key))[-(len(rows) // 5) :]
    buyers = lambda guess: sum(r.actual_spend > 0 for r in best(guess))
    assert buyers("expected_spend") >= buyers("last_year_spend")
    known = fact.filter(F.col("order_date") < F.lit(DEFAULT_CUTOFF))
    again = customer_value_forecast(known).collect()
    assert len(again) == len(rows) == known.filter("customer_key IS NOT NULL").select("customer_key").distinct().count()
    for r in again:
        assert r.actual_spend == 0 and r.expected_spend == pytest.approx(rows[r.customer_key].expected_spend)


def test_customers_without_history_or_amounts(spark):
    lines = [(1, dt.date(2023, 12, 1), None), (1, dt.date(2024, 2, 1), 5), (2, dt.date(2024, 1, 1), 9), (None, dt.date(2023, 1, 1), 1), (3, None, 4)]
    rows = customer_value_forecast(spark.createDataFrame(lines, "customer_key long, order_date date, sales_amount int")).collect()
    assert [tuple(r) for r in rows] == [(1, 5, 0, 0.0)]
