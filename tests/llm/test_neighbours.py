from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiermart.llm import neighbours
from tiermart.llm.neighbours import nearest, nearest_neighbours


def plain(rows: dict[int, list[float]], queries: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(sorted(rows))
    vectors = np.array([rows[i] for i in ids], np.float64)
    out = {}
    for q in queries:
        scores = (vectors * np.array(rows[q], np.float64)).sum(axis=1)
        out[q] = [(int(i), s) for s, i in sorted(((-s, i) for i, s in zip(ids, scores, strict=True) if i != q))[:k]]
    return {q: [(i, -s) for i, s in found] for q, found in out.items()}


def grouped(frame) -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list] = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def assert_same(got, expected) -> None:
    assert got.keys() == expected.keys()
    for q, found in expected.items():
        assert [i for i, _ in got[q]] == [i for i, _ in found]
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in found], rel=1e-12, abs=1e-15)


def test_real_vectors_match_brute_force_over_a_grid(spark, small_dir, monkeypatch):
    for name, n in (("QUERY_ROWS", 20), ("CANDIDATE_ROWS", 300), ("TILE", 64)):
        monkeypatch.setattr(neighbours, name, n)
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()}
    assert_same(grouped(nearest_neighbours(spark, small_dir)), plain(rows, [i for i in rows if i % 20 == 0], 20))


def test_odd_vectors_ties_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 2.0]), (20, [-1.0, 0.5]), (3, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]),
        (7, [inf, 1.0]), (8, [None, 1.0]), (40, []), (60, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (9, [1e-30, 0.0]), (80, None),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    fine = {0: [1.0, 2.0], 20: [-1.0, 0.5], 3: [1.0, 2.0], 2: [1.0, 2.0], 9: [1e-30, 0.0]}
    assert_same(grouped(nearest(frame, F.col("vec_id") % 20 == 0)), plain(fine, [0, 20], 20))
    assert_same(grouped(nearest(frame, F.col("vec_id") % 20 == 0, k=2)), plain(fine, [0, 20], 2))
    assert nearest(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
