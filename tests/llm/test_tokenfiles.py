from __future__ import annotations

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from odd import SCHEMA, rows
from tokenizers import Tokenizer

from tiermart.llm import tokenfiles
from tiermart.llm.bpe import vocabulary_file
from tiermart.llm.tokenfiles import re_pair, read_document, token_digests, token_files, write_token_files


@pytest.mark.parametrize("n, kinds", [(0, 5), (1, 5), (20_000, 3), (50_000, 300), (5000, 1)])
def test_any_range_is_decoded(n, kinds):
    pick = np.random.default_rng(n)
    ids = pick.zipf(1.3, n) % kinds
    g = re_pair(ids)
    assert np.array_equal(g.expand(), ids)
    if n > 1:
        assert len(g.symbols) < 0.8 * n
        for start, count in [(0, 1), (n - 1, 1), (n // 3, n // 2), (7, 0), *((int(s), 9) for s in pick.integers(0, n - 9, 50))]:
            assert np.array_equal(g.expand(start, count), ids[start : start + count])


@pytest.mark.parametrize("kinds", [3, 40, 1000])
def test_no_frequent_pair_is_left(kinds):
    ids = np.random.default_rng(kinds).zipf(1.2, 60_000) % kinds
    symbols = re_pair(ids).symbols.astype(np.int64)
    left = Counter(zip(symbols[:-1].tolist(), symbols[1:].tolist(), strict=True))
    # A pair of equal symbols may overlap itself, so fewer than half of its places can be replaced.
    assert all(n < tokenfiles.LEAST_COUNT for (a, b), n in left.items() if a != b)


def test_later_rounds_look_only_beside_new_symbols(monkeypatch):
    """Repeated runs of 12 ids take many rounds, of which few read all symbols."""
    seen, found = [], tokenfiles._frequent
    monkeypatch.setattr(tokenfiles, "_frequent", lambda pairs, *rest: seen.append(len(pairs)) or found(pairs, *rest))
    ids = np.concatenate([np.arange(12 * n, 12 * n + 12) for n in np.random.default_rng(1).zipf(1.3, 20_000) % 2000])
    assert np.array_equal(re_pair(ids).expand(), ids)
    assert sum(seen) < 4 * len(ids)


def test_odd_words_encode_as_the_library_does():
    """Words made up of letters that change when texts are normalized, marks, digits, signs and spaces."""
    path = vocabulary_file("word_bpe_49k.json")
    ours, theirs = tokenfiles._pieces(Path(path).read_bytes()), Tokenizer.from_file(path)
    pick = random.Random(1)
    letters = "aZé ß'sTdİſΣςͅ\u0301Ⅷ½²ªµ.,!#1２漢🙂\x85\xa0\x1c\x7f\u200bǅǰ'reVE"
    words = ["".join(pick.choices(letters, k=pick.randint(1, 12))) for _ in range(5000)]
    for word in words:
        assert ours.encode([word.encode().split()])[0].tolist() == theirs.encode(word, add_special_tokens=False).ids


def expected(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_file("word_bpe_49k.json"))
    out, start = [], 0
    for key, text in sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0, (x[1] or "").encode())):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        out.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_real_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, token_files(spark, small_dir).collect())) == expected([tuple(r) for r in docs])


def test_odd_rows_over_small_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenfiles, "SHARD_IDS", 100)
    docs = spark.createDataFrame(rows(), SCHEMA)
    path = vocabulary_file("word_bpe_49k.json")
    write_token_files(docs, f"{tmp_path}/some", path)
    order = lambda found: sorted(found, key=lambda r: r[1])
    assert order(map(tuple, token_digests(spark, f"{tmp_path}/some").collect())) == expected([r[:2] for r in rows()])
    tokenizer = Tokenizer.from_file(path)
    for key, text in ((1, rows()[0][1]), (6, rows()[6][1]), (3, ""), (99, None)):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1] if text is not None else []
        assert read_document(spark, f"{tmp_path}/some", key) == ids
    write_token_files(docs.limit(0), f"{tmp_path}/none", path)
    assert token_digests(spark, f"{tmp_path}/none").count() == 0
