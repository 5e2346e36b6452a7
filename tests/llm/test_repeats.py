from __future__ import annotations

import hashlib
import random

import pytest
from odd import SCHEMA, rows
from pyspark.sql import functions as F

from tiermart.llm import repeats
from tiermart.llm.repeats import drop_repeats, mark_repeats, repeat_digests


def plain(docs: list[tuple[int | None, str | None]]) -> list[tuple]:
    """Looks every 100-byte string up among those that started earlier."""
    seen, out = set(), []
    for key, text in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((key, len(data), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()))
    return out


def shared_texts(n: int) -> list[tuple[int, str]]:
    """Made-up documents that share passages, edited copies, runs and periods."""
    pick = random.Random(n)
    word = lambda: "".join(pick.choices("abcdeé 🙂", k=pick.randrange(2, 9)))
    passages = [" ".join(word() for _ in range(pick.randrange(10, 80))) for _ in range(6)]
    out = []
    for i in range(n):
        parts = [pick.choice([word() * 3, pick.choice(passages), pick.choice(passages)[pick.randrange(40) :], "x" * pick.randrange(250), "ab, " * pick.randrange(60)]) for _ in range(pick.randrange(6))]
        text = " ".join(parts)
        if out and pick.random() < 0.4:
            text = pick.choice(out)[1]
            at = pick.randrange(len(text) + 1)
            text = text[:at] + pick.choice(["", "!", word()]) + text[at + pick.randrange(3) :]
        out.append((i * 3 % n if n % 3 else i, text))
    return out


@pytest.mark.parametrize("chunk", [1 << 21, 700])
def test_spans_match_looking_up_every_string(spark, tmp_path, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    docs = shared_texts(250)
    spark.createDataFrame(docs, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)  # so that groups cross batches
    try:
        assert sorted(map(tuple, repeat_digests(spark, str(tmp_path)).collect())) == sorted(plain(docs))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_real_documents(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, repeat_digests(spark, small_dir).collect())) == sorted(plain(docs))


def test_odd_rows_keep_columns_and_valid_texts(spark):
    docs = spark.createDataFrame([*rows(), (20, "é" * 120, None, None, 0, None, None), (21, "x" + "é" * 120, None, None, 0, None, None)], SCHEMA)
    found = {r.doc_id: sum(s.end - s.start for s in r.removed) for r in mark_repeats(docs.filter("doc_id is not null")).collect()}
    long = len(rows()[7][1]) - 5
    assert (found[2], found[7], found[1], found[3]) == (0, long, 0, 0)
    out = drop_repeats(docs)
    assert out.columns == docs.columns
    left = {r.doc_id: (r.text, r.n_chars) for r in out.collect()}
    assert left[7] == (" tail", 5) and left[21] == ("x", 1)
    assert drop_repeats(docs.limit(0)).count() == 0


def test_texts_without_id_never_share_spans(spark):
    # Made-up texts; two of so many have the same 32-bit hash.
    texts = spark.range(400_000).select(F.sha2(F.col("id").cast("string").cast("binary"), 512).alias("text"))
    one, other = texts.groupBy(F.hash(F.col("text").cast("binary"))).agg(F.collect_list("text").alias("same")).filter("size(same) = 2").first().same
    docs = spark.createDataFrame([(1, one + "."), (None, one), (None, other)], "doc_id long, text string")
    assert {r.text: len(r.removed) for r in mark_repeats(docs).collect()} == {one + ".": 0, one: 1, other: 0}
