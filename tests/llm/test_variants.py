from __future__ import annotations

import random
import re
from collections import Counter

from odd import SCHEMA, rows

from tiermart.llm import variants
from tiermart.llm.variants import group_variants, near_words


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :] and len(b) == len(a) + 1)


def plain(texts: list[str | None], shortest: int, least: int) -> dict[str, tuple]:
    low = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    n = {w: k for w, k in Counter(w for t in low for w in re.findall("[a-zÀ-ÿ]+", t)).items() if k >= least and len(w) >= shortest}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    return {w: (n[w], len(near[w]), form[w], form[w] and n[form[w]], root(w)) for w in n}


def found(frame) -> dict[str, tuple]:
    got = frame.collect()
    assert len({r.word for r in got}) == len(got)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got}


def made_up_texts() -> list[str]:
    """Few letters and short words, so that most words have near ones, at every end and with ties."""
    pick = random.Random(3)
    words = ["".join(pick.choice("abé") for _ in range(pick.randint(1, 7))) for _ in range(400)]
    return [" ".join(pick.choices(words, weights=[1 / (i + 1) for i in range(400)], k=300)) for _ in range(20)]


def test_variants_equal_all_pairs(spark):
    texts = [*made_up_texts(), *(r[1] for r in rows()), "Colour COLOUR colour colour colour colour color color; colr ÀÉ ×÷×÷× " * 3]
    docs = spark.createDataFrame([(1, t, None, None, None, None, None) for t in texts], SCHEMA)
    assert found(group_variants(docs)) == plain(texts, 5, 3)
    assert found(group_variants(docs, shortest=1, least=1)) == plain(texts, 1, 1)
    assert group_variants(docs.limit(0)).count() == 0


def test_crowded_lists_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(variants, "CELL", 20)
    words = sorted({w for t in made_up_texts() for w in t.split()})
    frame = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    expected = sorted((a, b, len(b)) for a in words for b in words if one_edit(a, b))
    assert sorted(map(tuple, near_words(frame).collect())) == expected


def test_chains_of_forms_end_at_the_root(spark):
    # Made-up spellings, each twice as frequent as the one before: one long chain.
    chain = ["abcdefghijklm"[: 13 - i] for i in range(9)]
    texts = [" ".join([w] * (3 * 2**i)) for i, w in enumerate(chain)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.root for r in group_variants(frame).collect()} == {chain[-1]}
