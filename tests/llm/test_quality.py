from __future__ import annotations

import re
from collections import Counter

from odd import LINE, SCHEMA, rows

from tiermart.llm.quality import ablations, keep_good, ledger, passes


def plain(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    covered = {k for i, w in enumerate(windows) if seen[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measurements_match_a_plain_count(spark):
    mixed = " ".join(f"{a} {b} x" for a in range(9) for b in range(9)) * 2  # many repeated windows
    docs = rows() + [(20, mixed, None, None, None, None, None)]
    found = ledger(spark.createDataFrame(docs, SCHEMA)).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == Counter((d[0], *plain(d[1])) for d in docs)


def test_policies_and_ablations_use_the_stored_bits(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    docs = [(1, clean), (2, clean + " ####" * 10), (3, "short"), (4, f"{LINE}\n" * 9)]
    entries = ledger(spark.createDataFrame(docs, "doc_id long, text string")).cache()
    kept = lambda policy: [r.doc_id for r in entries.filter(passes(entries.failed_rules, policy)).orderBy("doc_id").collect()]
    assert kept("v1") == [1]
    assert kept("base") == [1, 2]
    assert kept(["too_short"]) == [1, 2, 4]
    out = {r.rule: (r.failed, r.only_rule) for r in ablations(entries, "v1").collect()}
    assert out["symbols"] == (1, 1)
    assert out["too_short"] == (1, 1)
    assert out["repeated_words"] == (1, 0)  # the same text also repeats its lines
    assert out["long_words"] == (0, 0)


def test_filter_keeps_columns_and_handles_empty_tables(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    assert keep_good(docs).columns == docs.columns
    assert [r.doc_id for r in keep_good(docs).orderBy("doc_id").collect()] == [6, 7]
    assert ledger(docs.limit(0)).count() == 0
