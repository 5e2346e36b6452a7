from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken
from odd import SCHEMA, rows

from tiermart.llm.bpe import SPLIT, BytePairEncoder, byte_pair_round_trip, encode_texts, vocabulary_file


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    with open(vocabulary_file("byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


def test_ids_match_the_library_on_odd_texts(ranks):
    pick = random.Random(3)
    alphabet = "aabbcde  \n\t\r\x0b\x1c\x85 　.,;'!?019²½éßÄ日本語🙂éthe re ing ll"
    texts = ["".join(pick.choices(alphabet, k=pick.randrange(60))) for _ in range(3000)]
    texts += ["a" * 5000, "ab" * 400, "the" * 300, " " * 900, "".join(pick.choices("abcdefgh", k=3000)), "", "I'll don't we've"]
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    own = BytePairEncoder(ranks)
    ids, counts = own.encode(texts)
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert found.tolist() == library.encode_ordinary(text)
        assert own.decode(found.tolist()) == text.encode()


def test_digests_of_real_documents(spark, small_dir, ranks):
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    out = byte_pair_round_trip(spark, small_dir).collect()
    assert len(out) == len(texts)
    for r in out:
        ids = np.array(library.encode_ordinary(texts[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_odd_rows_keep_their_columns(spark, ranks):
    docs = spark.createDataFrame(rows(), SCHEMA)
    path = vocabulary_file("byte_bpe_50k.tiktoken")
    out = encode_texts(docs, path, ids="size")
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "size"]
    own = BytePairEncoder(ranks)
    assert all(own.decode(r["size"]) == (r.text or "").encode() for r in out.collect())
    assert encode_texts(docs.limit(0), path).count() == 0
