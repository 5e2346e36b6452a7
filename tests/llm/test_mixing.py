from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from odd import SCHEMA, rows
from pyspark.sql import functions as F

from tiermart.llm import mixing
from tiermart.llm.mixing import budgets, mix, mix_plan, source_mix


def shared_out(sizes: dict[str | None, int], weights: tuple[float, ...]) -> dict[str | None, float]:
    """Budgets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3.0 * sizes[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 10, "b": 1000, "c": 50, None: 7, "é": 300, "Z": 0},
        {"a": 1, "b": 1, "c": 1, "d": 10_000},
        {"a": 5},
        {None: 0},
        {"a": 1, "b": 3, "c": 9, "d": 27, "e": 81, "f": 243, "g": 729},
    ],
)
def test_budgets_match_sharing_again(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in budgets(frame).collect()}
    assert got == pytest.approx(shared_out(sizes, (5, 2, 1)))


def test_each_source_comes_near_its_target(spark, small_dir):
    out = source_mix(spark, small_dir).collect()
    texts = {r.doc_id: (r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    sizes, taken, target, largest = Counter(), Counter(), {}, defaultdict(int)
    for r in out:
        source, size = texts[r.doc_id]
        assert r.size == size and r.taken in (0, size, 2 * size, 3 * size)
        sizes[source] += size
        taken[source] += r.taken
        target[source] = r.target
        largest[source] = max(largest[source], size)
    assert len(out) == len(texts)
    assert target == pytest.approx(shared_out(dict(sizes), (5, 2, 1)))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    again = source_mix(spark, small_dir)
    assert sorted((r.doc_id, r.taken) for r in again.collect()) == sorted((r.doc_id, r.taken) for r in out)


def test_better_documents_are_sampled_more_often(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'w x y z' as text", "if(id < 3000, 'a', if(id < 3500, 'b', 'c')) as source")
    good = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.25)
    kept = mix(docs, weights=(1.0, 3.0, 3.0), quality=good).filter("source = 'a'").groupBy((F.col("doc_id") % 2).alias("odd")).count().collect()
    n = {r.odd: r["count"] for r in kept}
    assert n[0] > 1.5 * n[1] > 0


@pytest.mark.parametrize("most_sorted", [mixing.SORTED, 3])
def test_draw_equals_a_sort_and_a_running_sum(spark, monkeypatch, most_sorted):
    monkeypatch.setattr(mixing, "SORTED", most_sorted)  # with 3, ranges are cut as far as they can be
    pick = random.Random(4)
    docs = [(s, pick.choice([0, 1, 1, 5, 400]), -math.log(pick.random()) / 10 ** pick.uniform(-9, 3)) for s in ["a", "b", None] * 150]
    # A thousand good short texts, and five long ones of tiny weight: the budget ends among the long ones.
    docs += [("few", 1, pick.random()) for _ in range(1000)] + [("few", 50_000, 1e9 + i) for i in range(5)]
    docs += [("one", 7, 0.0), ("empty", 0, 1.0), ("ties", 3, 0.5), ("ties", 3, 0.5), ("ties", 3, 0.5)]
    plan = {r.mix_source: r for r in mix_plan(spark.createDataFrame(docs, "source string, size long, at double")).collect()}
    assert set(plan) == {d[0] for d in docs}
    for source, row in plan.items():
        own = sorted((at, size) for s, size, at in docs if s == source)
        total = sum(size for _, size in own)
        rest, before, last = row.target - row.epochs * total, 0, None
        for at, size in own:
            last = at if before + size / 2 <= rest else last
            before += size
        taken = lambda last: sum(size for at, size in own if last is not None and at <= last)
        assert taken(row.last) == taken(last), source
    assert plan["few"].epochs > 0 or plan["few"].last is not None


def test_no_source_is_lost_to_long_texts_of_tiny_weight(spark):
    # Made-up texts: the long ones weigh so little that they come last, and none fits the budget.
    words = [("a", "w", 1.0)] * 1000 + [("a", "w " * 1000, 1e-6)] * 5 + [("b", "w " * 100, 1.0)] * 10
    docs = spark.createDataFrame([(i, *w) for i, w in enumerate(words)], "doc_id long, source string, text string, good double")
    kept = mix(docs, weights=(1.0, 5.0), quality=F.col("good")).filter("source = 'a'")
    assert kept.count() >= 1000


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    out = mix(docs)
    assert out.columns == docs.columns
    counts = Counter(map(tuple, out.collect()))
    assert counts and all(n <= 3 * 2 for n in counts.values())  # one row is there twice
    assert mix(docs.limit(0)).count() == 0
