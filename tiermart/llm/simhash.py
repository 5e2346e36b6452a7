"""Near-duplicate documents by SimHash fingerprints, found with covering anchors.

Two fingerprints that differ in at most ``distance`` bits differ in at most
``distance // blocks`` bits in one of their blocks. In every block, the
codewords of a code with covering radius 1 serve as anchors: each fingerprint
lives at an anchor no further than 1 away, and is also replicated to all
anchors within 1 + ``distance // blocks``. If two fingerprints are that near,
one's copies reach the other's home, so comparing homes with copies anchor by
anchor finds every pair.

The code of a block is a Hamming code of 15 bits next to free bits, so a home
is one table look-up and the copies are a fixed list of masks. Each distinct
fingerprint is compared once, whatever number of documents carry it. Anchors
with many fingerprints are dealt out as a grid of smaller comparisons, and a
comparison returns spanning links instead of all its pairs. Tables that grow with
the documents are joined by merging, since a broadcast would take them through
the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.components import components, spanning_links
from tiermart.llm.storage import stored
from tiermart.llm.text import utf8

BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit and width; together all 64 bits
HAMMING = 15  # bits of a block under the Hamming code; its other bits are free
CELL = 4096  # fingerprints on each side of one comparison
SEED = 42  # of XXH64


def fingerprint(text: bytes, shingle: int, chunk: int = 1 << 16) -> int:
    """The SimHash of a text's word shingles; 0 without words. Memory stays bounded for long texts."""
    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, chunk):
        part = words[at : min(at + chunk, n) + shingle - 1]
        shingles = zip(*(part[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
        h = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
        bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str, shingle: int, *keys: Column) -> DataFrame:
    """``keys``, which are bigints, and the fingerprint as a signed bigint, for every row."""
    rows = docs.select(*keys, utf8(F.col(text)).alias("t"))
    names = [*rows.columns[:-1], "fingerprint"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch.column(batch.num_columns - 1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.view(np.int64))], names)

    return rows.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _syndrome(x: np.ndarray) -> np.ndarray:
    """Of the Hamming code: 0 for a codeword, else the number (from 1) of the bit to flip to reach one."""
    out = np.zeros_like(x)
    for bit in range(HAMMING):
        out ^= np.where(x >> np.uint64(bit) & np.uint64(1), np.uint64(bit + 1), np.uint64(0))
    return out


def _anchored(fps: np.ndarray, near: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Pairs (anchor, fingerprint), homes first, then the copies within 1 + ``near`` bits of a block."""
    one = np.uint64(1)
    for number, (start, width) in enumerate(BLOCKS):
        tag = np.uint64(number << 32)
        block = fps >> np.uint64(start) & np.uint64((1 << width) - 1)
        wrong = _syndrome(block)
        yield (block ^ np.where(wrong > 0, one << (wrong - (wrong > 0)), np.uint64(0))) | tag, fps, True
        for flips in range(near + 2):
            for bits in combinations(range(width), flips):
                mask = np.uint64(sum(1 << b for b in bits))
                change = np.bitwise_xor.reduce([b + 1 for b in bits if b < HAMMING] or [0])
                hit = wrong == change  # flipping these bits ends at a codeword
                if hit.any():
                    yield (block[hit] ^ mask) | tag, fps[hit], False


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` connecting all fingerprints (column ``fingerprint``, distinct) that differ in few bits."""
    near = distance // len(BLOCKS)

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy().view(np.uint64)
            for at, own, home in _anchored(fps, near):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at.view(np.int64)), pa.array(own.view(np.int64)), pa.array(np.full(len(at), home))],
                    ["anchor", "fingerprint", "home"],
                )

    placed = distinct.select("fingerprint").mapInArrow(anchor, "anchor long, fingerprint long, home boolean")
    sizes = placed.groupBy("anchor").agg(
        F.count_if("home").alias("homes"), F.count_if(~F.col("home")).alias("copies")
    )
    # An anchor without homes has nothing to compare; a crowded one becomes a grid of cells.
    grid = sizes.filter("homes > 0 and copies > 1").select(
        "anchor", F.ceil(F.col("homes") / CELL).alias("rows"), F.ceil(F.col("copies") / CELL).alias("columns")
    )
    place = F.pmod(F.xxhash64("fingerprint"), F.when(F.col("home"), F.col("rows")).otherwise(F.col("columns")))
    across = F.explode(F.sequence(F.lit(0), F.when(F.col("home"), F.col("columns")).otherwise(F.col("rows")) - 1))
    dealt = (
        placed.join(grid.hint("merge"), "anchor")
        .select("anchor", "fingerprint", "home", place.alias("own"), across.alias("other"))
        .select(
            "anchor", "fingerprint", "home",
            F.when(F.col("home"), F.col("own")).otherwise(F.col("other")).alias("row"),
            F.when(F.col("home"), F.col("other")).otherwise(F.col("own")).alias("column"),
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted rows come cell by cell; whole cells are compared together."""
        rest: np.ndarray | None = None
        for batch in batches:
            part = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(5)], axis=1)
            rows = part if rest is None else np.concatenate([rest, part])
            last = np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            rest = rows[cut:]
            yield from linked(rows[:cut])
        if rest is not None:
            yield from linked(rest)

    def linked(rows: np.ndarray, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
        if not len(rows):
            return
        new = np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)]
        cell = np.cumsum(new) - 1
        home, fps = rows[:, 3] == 1, rows[:, 4].view(np.uint64)
        homes, count = fps[home], np.bincount(cell[home], minlength=cell[-1] + 1)
        first = np.cumsum(count) - count
        copies, of = fps[~home], cell[~home]
        ends = np.cumsum(count[of])
        at = 0
        while at < len(copies):  # blocks of about ``most`` pairs
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most)))
            n = count[of[at:to]]
            left = np.repeat(copies[at:to], n)
            right = homes[np.repeat(first[of[at:to]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            hit = (np.bitwise_count(left ^ right) <= distance) & (left != right)
            if hit.any():
                a, b = spanning_links(left[hit].view(np.int64), right[hit].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            at = to

    order = ["anchor", "row", "column"]
    ordered = dealt.select(*order, F.col("home").cast("long"), "fingerprint").repartition(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(compare, "a long, b long")


def rooted(distinct: DataFrame, distance: int) -> DataFrame:
    """``distinct`` fingerprints, with their other columns, and ``root``, the smallest fingerprint each is linked to."""
    if distance // len(BLOCKS) > 1:
        raise ValueError("the anchors cover distances of up to 5 bits")
    found = components(near_links(distinct, distance)).select(F.col("node").alias("fingerprint"), "component")
    return distinct.join(found.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint")).drop("component")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Each row's fingerprint and near-duplicate component.

    Returns ``id``, ``fingerprint`` (signed bigint) and ``component`` (the
    smallest id reachable over links of at most ``distance`` bits; up to 5).
    NULL and blank texts have fingerprint 0 and link like any other. Repeated
    rows each return a row. A NULL id never names a component unless no linked
    row has an id. An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, text, shingle, F.col(key).cast("long").alias("id")), "fingerprints")
    tied = rooted(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), distance)
    firsts = tied.groupBy("root").agg(F.min("first").alias("component"))
    named = tied.join(firsts.hint("merge"), "root").select("fingerprint", "component")
    return marked.join(named.hint("merge"), "fingerprint").select("id", "fingerprint", "component")


def keep_one_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate component, with its columns unchanged.

    The smallest ``doc_id`` stays, and of unlike texts that share it the one
    with the smallest hash; of rows that repeat it, one. Rows without a
    ``doc_id`` come last. Components are told apart by their texts alone, so
    unlike texts stay even if they share a ``doc_id`` or have none.
    """
    place = [F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version")]
    marked = stored(fingerprints(docs, "text", shingle, *place), "fingerprints")
    rows = marked.groupBy("fingerprint", "id", "version").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.isnull("id").alias("nameless"), "id", "version", "n"))
    distinct = stored(rows.groupBy("fingerprint").agg(first.alias("first")), "first-of-fingerprint")
    kept = rooted(distinct, distance).groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    chosen = docs.select(F.struct(*docs.columns).alias("row"), *place).join(
        kept.select(F.col("id").alias("kept_id"), F.col("version").alias("kept_version"), "n").hint("merge"),
        F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("version") == F.col("kept_version")),
    )
    single = chosen.filter("n = 1").select("row.*")
    return single.unionByName(chosen.filter("n > 1").dropDuplicates(["id", "version"]).select("row.*"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` by fingerprint (16 hexadecimal digits) and near-duplicate component."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
