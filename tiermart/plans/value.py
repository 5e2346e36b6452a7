"""What each customer is expected to spend in the year after a cut-off date.

A linear model is fitted to the year before: how customers had bought up to
then, and what they spent in that year. Spark's solver sums over all customers
in every task, so the fit grows with the cluster. The model then reads the same
measures as of the cut-off date itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermart.plans.behaviour import DEFAULT_CUTOFF

MEASURES = ("last_year", "year_before", "yearly_mean", "orders_last_year", "months_known", "months_silent", "largest_share")


def buying_history(fact: DataFrame, cutoff: Column) -> DataFrame:
    """Per customer with a line dated before ``cutoff``: measures of that time, and the spend of the year after."""
    known = fact.filter("customer_key IS NOT NULL AND order_date IS NOT NULL").withColumn("amount", F.coalesce(F.col("sales_amount").cast("long"), F.lit(0)))
    date = F.col("order_date")
    within = lambda start, end: (date >= F.add_months(cutoff, start)) & (date < F.add_months(cutoff, end))
    spend = lambda these: F.coalesce(F.sum(F.when(these, F.col("amount"))), F.lit(0))
    past = date < cutoff
    months = lambda day: F.greatest(F.lit(0.0), F.months_between(cutoff, day))
    customers = known.groupBy("customer_key").agg(
        spend(within(0, 12)).alias("next_year"),
        spend(within(-12, 0)).alias("last_year"),
        spend(within(-24, -12)).alias("year_before"),
        spend(past).alias("ever"),
        F.count(F.when(within(-12, 0), 1)).alias("orders_last_year"),
        F.max(F.when(past, F.col("amount"))).alias("largest"),
        months(F.min(F.when(past, date))).alias("months_known"),
        months(F.max(F.when(past, date))).alias("months_silent"),
    )
    return customers.filter("months_known IS NOT NULL AND largest IS NOT NULL").select(
        "*",
        (F.col("ever") * 12 / F.greatest("months_known", F.lit(12.0))).alias("yearly_mean"),
        (F.col("largest") / F.greatest("ever", F.lit(1))).alias("largest_share"),
    )


def customer_value_forecast(fact: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Expected spend of each customer in the year from ``cutoff`` on, next to the actual one and the last year's.

    Only lines dated before ``cutoff`` shape the expectation, which is never negative.
    """
    gather = VectorAssembler(inputCols=list(MEASURES), outputCol="measures")
    before = fact.filter(F.col("order_date") < F.lit(cutoff))
    learned = gather.transform(buying_history(before, F.add_months(F.lit(cutoff), -12)))
    now = gather.transform(buying_history(fact, F.lit(cutoff)))
    if learned.isEmpty():
        expected = F.col("last_year").cast("double")
    else:
        model = LinearRegression(featuresCol="measures", labelCol="next_year", predictionCol="expected", regParam=1.0).fit(learned)
        now, expected = model.transform(now), F.greatest(F.lit(0.0), F.col("expected"))
    return now.select("customer_key", F.col("next_year").alias("actual_spend"), F.col("last_year").alias("last_year_spend"), expected.alias("expected_spend"))
