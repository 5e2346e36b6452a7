"""The command line writes a job's result; the audit log keeps failed loads."""

from __future__ import annotations

import os

import pytest

from tiermart.__main__ import main
from tiermart.warehouse import loads
from tiermart.warehouse.storage import Warehouse


def test_command_line_writes_the_result(spark, tiny_dir, scratch):
    out = os.path.join(scratch, "out")
    assert main(["check_validity_order", tiny_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_audit_log_records_a_failed_load(spark, tiny_dir, scratch):
    wh = Warehouse(spark, scratch, namespace_prefix="audit_")
    loads.load_bronze(wh, tiny_dir)
    with pytest.raises(loads.LoadError):
        loads.load_bronze(wh, os.path.join(scratch, "missing"))
    statuses = sorted((r.status, r.table_name) for r in loads.audit_log(wh).collect())
    assert ("failed", "crm_cust_info") in statuses
    assert sum(1 for s, _ in statuses if s == "ok") >= 6
