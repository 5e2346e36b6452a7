"""Plan shapes: built-in expressions only, no cartesian products, filters at the scan."""

from __future__ import annotations

import re

import pytest

from tiermart import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["report_customers", "report_products", "sales_by_country", "top_customers", "yearly_product_performance",
     "cumulative_sales", "category_share", "key_metrics", "check_unmatched_keys", "check_join_fanout"],
)
def test_no_python_or_cartesian_operators(spark, tiny_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_filters_and_columns_reach_the_scan(spark, tiny_dir):
    plan = _plan(jobs.check_date_range(spark, tiny_dir))
    assert re.search(r"PushedFilters: \[[^]]*(Less|Greater)Than(OrEqual)?\(bdate", plan)
    plan = _plan(jobs.total_sales(spark, tiny_dir))
    assert "ReadSchema: struct<sales_amount:int>" in plan


SINGLE_PARTITION_INPUTS = ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "TakeOrderedAndProject")


def _input_of(lines: list[str], i: int) -> str:
    """The first operator under line ``i`` that is not a projection or filter."""
    for line in lines[i + 1:]:
        op = line.lstrip(" :+-*()0123456789")
        if not op.startswith(("Project", "Filter")):
            return op
    return ""


@pytest.mark.parametrize(
    "name",
    ["total_sales", "key_metrics", "order_date_range", "cumulative_sales", "category_share",
     "ranked_products", "top_products", "yearly_product_performance", "customer_segments",
     "sales_by_month", "approx_customers_by_month", "report_customers", "quality_report"],
)
def test_single_partitions_only_receive_aggregated_rows(spark, tiny_dir, name):
    lines = _plan(getattr(jobs, name)(spark, tiny_dir)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = _input_of(lines, i)
            assert below.startswith(SINGLE_PARTITION_INPUTS), f"{name}: {below[:80]}"


def test_key_numbering_moves_only_bucket_counts_to_one_partition(spark, tiny_dir):
    from pyspark.sql import functions as F

    from tiermart.operators.ordering import with_row_number

    sales = spark.read.parquet(f"{tiny_dir}/crm_sales_details.parquet")
    numbered = with_row_number(sales, [F.col("sls_ord_num").asc_nulls_first(), F.col("sls_prd_key").asc()], "n")
    lines = _plan(numbered).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles, "the bucket offsets are summed in one partition"
    for i in singles:
        assert _input_of(lines, i).startswith(SINGLE_PARTITION_INPUTS)
