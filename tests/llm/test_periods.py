from __future__ import annotations

import hashlib
import random

import numpy as np
from odd import SCHEMA, rows

from tiermart.llm.periods import periodic_runs, run_digests, runs


def plain_runs(words: list, shortest: int, times: int) -> list[tuple[int, int, int]]:
    """Every run by trying every period on every stretch."""
    size, found = len(words), []
    for period in range(1, size):
        start = 0
        while start + period < size:
            end = start
            while end + period < size and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            whole = range(start, start + length)
            smaller = any(all(words[i] == words[i + p] for i in whole[:-p]) for p in range(1, period))
            if end > start and length >= max(shortest, times * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def collapse(words: list[str], found: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_every_period_tried(spark):
    pick = random.Random(7)
    for _ in range(150):
        texts = []
        for _ in range(pick.randint(1, 4)):
            letters = pick.choice([1, 2, 3, 9])
            words = [pick.randrange(letters) for _ in range(pick.randint(0, 50))]
            if words and pick.random() < 0.6:
                at = pick.randrange(len(words))
                period = 1 + (len(words) - at) // pick.randint(3, 6)
                words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
            texts.append(words)
        shortest, times = pick.choice([3, 6, 24]), pick.choice([3, 4])
        flat = np.array([w for words in texts for w in words], np.int64)
        owner = np.array([i for i, words in enumerate(texts) for _ in words], np.int64)
        expected, before = [], 0
        for words in texts:
            expected += [(s + before, n, p) for s, n, p in plain_runs(words, shortest, times)]
            before += len(words)
        assert [tuple(r) for r in runs(flat, owner, shortest, times).tolist()] == expected


def test_odd_texts_and_long_runs(spark):
    # Made-up texts that repeat themselves, one inside another's repeat, next to odd ones.
    inner = ("a a a a b " * 9).strip()
    texts = [("la " * 40).strip(), f"start {inner} end", " ".join(["x y z"] * 8), " ".join(["x y z"] * 7), "q " * 100_000]
    given = [*rows(), *((50 + i, t, None, None, None, None, None) for i, t in enumerate(texts))]
    docs = spark.createDataFrame(given, SCHEMA)
    got = periodic_runs(docs).collect()
    assert len(got) == len(given)
    by_text = {(r[0], r[1]): r for r in given}
    for (key, text), row in zip([(r[0], r[1]) for r in given], got, strict=True):
        words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        expected = plain_runs(words, 24, 3) if len(words) < 2000 else [(0, 100_000, 1)] if words[0] == "q" else []
        assert row.id == key and [tuple(r) for r in row.runs] == expected
        assert row.collapsed == collapse(words, expected)
    assert by_text and periodic_runs(docs.limit(0)).count() == 0


def test_most_repeated_run_comes_first(spark):
    # Two made-up runs of equal length; the second has the shorter period.
    words = " ".join(["a b c d"] * 9 + ["x y"] * 18)
    row = run_digests(spark.createDataFrame([(1, words), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (2, 36, 36, 2, 18_000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,36,4\n36,36,2\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a b c d x y").hexdigest()
    assert row[1][1:6] == (0, None, None, None, None) and row[1].runs_sha256 == hashlib.sha256(b"").hexdigest()
