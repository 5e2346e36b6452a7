"""The distributed operators against brute-force results on rows built in the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tiermart.operators.joins import left_lookup
from tiermart.operators.ordering import next_in_order, with_row_number


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    return [(rnd.choice([None, *range(5)]), rnd.choice([None, "a", "b", "c"]), i) for i in range(n)]


def test_row_number_is_dense_and_ordered_for_any_bucket_count(spark):
    rows = _rows(300, 1)
    df = spark.createDataFrame(rows, "g int, s string, id int").repartition(5)
    order = [F.col("g").asc_nulls_first(), F.col("s").asc_nulls_first(), F.col("id").asc()]

    def key(r):
        return (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2])

    expected = {r[2]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    for buckets in (None, 1, 3, 8, 50):
        got = {r.id: r.n for r in with_row_number(df, order, "n", buckets).collect()}
        assert got == expected


def test_row_number_of_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert with_row_number(df, [F.col("a").asc()], "n").count() == 0


def test_next_in_order_matches_lead(spark):
    rows = _rows(200, 2)
    df = spark.createDataFrame(rows, "g int, s string, id int")
    got = {
        r.id: r.nxt
        for r in next_in_order(df, ["g"], [F.col("s").asc_nulls_first(), F.col("id").asc()], "s", "nxt").collect()
    }
    groups: dict = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[2])):
        groups.setdefault(r[0], []).append(r)
    expected = {}
    for members in groups.values():
        for a, b in zip(members, members[1:] + [None]):
            expected[a[2]] = b[1] if b else None
    assert got == expected


def test_salted_lookup_equals_plain_left_join(spark):
    rnd = random.Random(3)
    # One key holds most probe rows, some rows have no key, some match nothing.
    probe_rows = [(rnd.choice([1] * 8 + [2, 3, 9, None]), i) for i in range(500)]
    dim_rows = [(1, "one"), (2, "two"), (2, "two again"), (3, "three")]
    probe = spark.createDataFrame(probe_rows, "k int, id int")
    dim = spark.createDataFrame(dim_rows, "dk int, label string")
    spark.conf.set("tiermart.skew.rowsPerSalt", "40")
    try:
        salted = left_lookup(probe, dim, "k", "dk", ["label"], max_broadcast_rows=0)
        got = sorted((r.id, r.label or "") for r in salted.collect())
    finally:
        spark.conf.unset("tiermart.skew.rowsPerSalt")
    plain = probe.join(dim, probe.k == dim.dk, "left").select("id", "label")
    expected = sorted((r.id, r.label or "") for r in plain.collect())
    assert got == expected
    broadcast = left_lookup(probe, dim, "k", "dk", ["label"])
    assert sorted((r.id, r.label or "") for r in broadcast.collect()) == expected
