from __future__ import annotations

import random
import re
from collections import Counter

import xxhash
from odd import SCHEMA, rows

from tiermart.llm.components import components
from tiermart.llm.simhash import CELL, keep_one_each, near_duplicates, near_links, simhash_dedup


def plain(text: str | None) -> int:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    ones = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
    return sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))


def clusters(nodes: list[int], distance: int = 4) -> dict[int, int]:
    """The smallest node reachable from each, by comparing all pairs."""
    root = {n: n for n in nodes}

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if (a ^ b).bit_count() <= distance:
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {n: top(n) for n in nodes}


def test_no_growing_table_is_broadcast(spark):
    docs = spark.createDataFrame([(i, f"text {i} of a few") for i in range(20)], "doc_id long, text string")
    for found in (near_duplicates(docs), keep_one_each(docs)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_fingerprints_and_components_match_all_pairs(spark, tmp_path):
    base = [f"word{i}" for i in range(300)]
    near = [(100 + i, " ".join(base[: i * 3] + ["new"] + base[i * 3 + 1 :]), None, None, None, None, None) for i in range(40)]
    docs = rows() + near
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    prints = [(d[0], plain(d[1])) for d in docs]
    root = clusters(sorted({f for _, f in prints}))
    first = {}
    for i, f in prints:
        if i is not None:
            first[root[f]] = min(first.get(root[f], i), i)
    expected = Counter((i, f"{f:016x}", first.get(root[f])) for i, f in prints)
    assert Counter(map(tuple, simhash_dedup(spark, str(tmp_path)).collect())) == expected


def test_no_link_is_missed(spark):
    pick = random.Random(5)
    seeds = [pick.getrandbits(64) for _ in range(150)]
    nodes = set(seeds)
    for s in seeds:
        for flips in (1, 2, 3, 4, 4, 5, 6):
            nodes.add(s ^ sum(1 << b for b in pick.sample(range(64), flips)))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    frame = spark.createDataFrame([(signed(n),) for n in nodes], "fingerprint long")
    found = {r.node: r.component for r in components(near_links(frame, 4)).collect()}
    groups: dict[int, set] = {}
    for n, r in clusters(sorted(nodes)).items():
        groups.setdefault(r, set()).add(signed(n))
    got: dict[int, set] = {}
    for n in map(signed, nodes):
        got.setdefault(found.get(n, n), set()).add(n)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, groups.values()))


def test_crowded_anchor_is_split_and_stays_whole(spark):
    # All differ from zero in up to three low bits or one high one: one component on one anchor's neighbourhood.
    count = CELL * 2
    frame = spark.range(count).selectExpr("shiftleft(1L, int(id % 14)) | shiftleft(1L, int(20 + (id div 14) % 40)) | shiftleft(1L, int((id div 560) % 15)) as fingerprint").distinct()
    assert components(near_links(frame, 4)).select("component").distinct().count() == 1


def test_long_chains_end_in_one_component(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b").union(spark.range(1).selectExpr("500L", "501L"))
    assert {(r.component) for r in components(links).collect()} == {0, 500}
    assert components(links).count() == 200


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({1: 1, 3: 1, 6: 1, 8: 1, 9: 1, 11: 1, 12: 1})
    assert near_duplicates(docs.limit(0)).count() == 0


def test_unlike_texts_without_or_with_one_id_all_stay(spark):
    # Made-up texts: three unlike ones, each without an id, under a shared one, and repeated.
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "green", "blue")]
    docs = spark.createDataFrame([(None, t) for t in texts[:2]] * 2 + [(5, t) for t in texts[1:]] * 2, "doc_id long, text string")
    assert Counter(map(tuple, keep_one_each(docs).collect())) == Counter([(None, texts[0]), (5, texts[1]), (5, texts[2])])
