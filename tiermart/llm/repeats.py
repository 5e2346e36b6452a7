"""Removes passages that occur earlier in the corpus, by distributed prefix doubling.

A byte goes if some 100-byte string over it also starts earlier. As in building
a suffix array by prefix doubling, text positions are ranked by ever longer
prefixes: Spark sorts them by pairs of ranks, equal pairs share the next rank,
and a position leaves as soon as its rank is unique or the threshold is passed.
Three things keep that affordable for a corpus:

* The first ranking, by 32 bytes, covers only anchors: the position with the
  smallest hash in each 100-byte window. Equal windows have equal anchors, and
  one anchor serves about 35 windows in a row.
* The second ranks an anchor together with all its windows' text. Those equal
  to an earlier one are decided at once, which settles whole copied passages.
* Only what is left, the edges of copied passages, is ranked window by window
  at 25, 50 and 100 bytes.

Rows carry positions and hashes; texts are shuffled twice, by document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.pieces import slices
from tiermart.llm.storage import stored
from tiermart.llm.text import utf8

THRESHOLD = 100
ANCHOR = 32  # bytes by which anchors are ranked first
CHUNK = 1 << 21  # windows handled at once
_ODD = np.uint64(0x9E3779B97F4A7C15)
_UNDO = np.uint64(pow(int(_ODD), -1, 1 << 64))
_OF_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Hashes:
    """64-bit hashes of any stretch of some bytes, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_OF_BYTE[data] * _powers(_ODD, len(data)), out=self.sums[1:])
        self.undo = _powers(_UNDO, len(data) + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.undo[starts]
        h ^= h >> np.uint64(32)
        return h * _ODD

    def all(self, size: int) -> np.ndarray:
        """Of the ``size`` bytes from each position on."""
        return self.of(slice(None, -size), slice(size, None))


def anchored(data: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: first start, how many, hash of the anchor, hash of all their text.

    ``doc`` numbers the document of each byte; no window crosses documents.
    """
    h = Hashes(data)
    low = h.all(ANCHOR)
    places = np.uint64((1 << len(low).bit_length()) - 1)
    low = low & ~places | np.arange(len(low), dtype=np.uint64)
    width, span = THRESHOLD - ANCHOR + 1, 1
    while span < width:  # the smallest of ``span`` neighbours, then of twice as many
        step = min(span, width - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    at = (low & places).astype(np.int64)
    own = np.where(doc[: len(at)] == doc[THRESHOLD - 1 :], doc[: len(at)], -1)
    start = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (own[1:] != own[:-1])])
    count = np.diff(np.r_[start, len(at)])
    inside = own[start] >= 0
    start, count = start[inside], count[inside]
    return start, count, h.of(at[start], at[start] + ANCHOR), h.of(start, start + count + THRESHOLD - 1)


PLACE = ["doc", "version", "start"]  # a position; ``version`` tells apart rows that share an id


def _identity(key: Column, text: Column) -> list[Column]:
    return [F.coalesce(key.cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64(text).alias("version")]


def _anchors(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            texts = batch.column(2).to_pylist()
            sizes = np.array([len(t) for t in texts])
            first, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(texts), np.uint8)
            ids, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            doc = np.repeat(np.arange(len(texts)), sizes)
            for at in range(0, max(0, len(data) - THRESHOLD + 1), CHUNK):
                part = slice(at, at + CHUNK + THRESHOLD - 1)
                start, count, anchor, content = anchored(data[part], doc[part])
                row = doc[start + at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor.view(np.int64), content.view(np.int64), ids[row], versions[row], (start + at - first[row]) << 8 | count)],
                    ["anchor", "content", "doc", "version", "run"],
                )

    return docs.mapInArrow(run, "anchor long, content long, doc long, version long, run long")


def _ranked(anchors: DataFrame) -> DataFrame:
    """Runs whose anchor isn't unique: ``decided`` if all their text occurred earlier, else still open.

    Rows come sorted by both ranks and then position, so a look at the row
    before tells. The first run of an anchor waits for a different one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = waiting = None
        for batch in batches:
            rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], axis=1)
            if before is not None:
                rows = np.concatenate([before[None], rows])
            new_anchor = np.r_[before is None, rows[1:, 0] != rows[:-1, 0]]
            new_text = np.r_[before is None, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]
            same_place = np.r_[False, (rows[1:] == rows[:-1]).all(axis=1)]  # a repeated row of the table
            group = np.cumsum(new_anchor)
            other = new_text & ~new_anchor  # text that differs from the anchor's first
            if before is not None:
                other[0] = new_text[0] = False
            told = ~new_text & ~same_place
            told[0] &= before is None
            firsts = np.flatnonzero(new_anchor)
            mixed = np.bincount(group[other], minlength=group[-1] + 1) > 0
            shown = [rows[other], rows[firsts[mixed[group[firsts]]]]]
            if waiting is not None and mixed[0]:
                shown.append(waiting[None])
                waiting = None
            if len(firsts):
                waiting = None if mixed[group[-1]] else rows[firsts[-1]]
            before = rows[-1]
            out = np.concatenate([rows[told], *shown])
            if len(out):
                decided = np.arange(len(out)) < told.sum()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[:, 0]), pa.array(out[:, 2]), pa.array(out[:, 3]), pa.array(out[:, 4] >> 8), pa.array((out[:, 4] & 255).astype(np.int32)), pa.array(decided)],
                    ["anchor", *PLACE, "count", "decided"],
                )

    ordered = anchors.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "version", "run")
    return ordered.mapInArrow(run, "anchor long, doc long, version long, start long, count int, decided boolean")


def _contents(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The text under open runs of windows."""
    of_doc = runs.groupBy("doc", "version").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            flat = batch.column(3).flatten()
            row = np.repeat(np.arange(len(batch)), batch.column(3).value_lengths().to_numpy())
            anchor, start, count = flat.flatten()
            texts = batch.column(2).to_pylist()
            cut = [texts[r][s : s + n + THRESHOLD - 1] for r, s, n in zip(row.tolist(), start.to_pylist(), count.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [anchor, batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), start, pa.array(cut, pa.binary())],
                ["anchor", *PLACE, "content"],
            )

    joined = docs.join(of_doc, ["doc", "version"]).select("doc", "version", "bytes", "runs")
    return joined.mapInArrow(run, "anchor long, doc long, version long, start long, content binary")


def doubled_ranks(data: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that share their text with another of their group, and the rank they share.

    ``group`` numbers each byte's group. Ranks cover a quarter of the
    threshold, then half, then all of it; each is the place of a pair of
    earlier ranks in sorted order, and positions with a unique rank leave.
    """
    size = THRESHOLD // 4
    _, rank = np.unique(Hashes(data).all(size) ^ group[: len(data) - size + 1].astype(np.uint64) * _ODD, return_inverse=True)
    at = np.arange(len(rank))
    while True:
        shared = np.bincount(rank[at])[rank[at]] > 1
        at = at[shared]
        if size == THRESHOLD or not len(at):
            return at, rank[at]
        alive = np.zeros(len(data) + size, bool)
        alive[at] = True
        at = at[alive[at + size]]
        _, pair = np.unique(rank[at] * len(data) + rank[at + size], return_inverse=True)
        rank = np.zeros(len(data), np.int64)
        rank[at] = pair
        size *= 2


def _windows(contents: DataFrame) -> DataFrame:
    """Runs of single windows that occurred earlier, among the open ones of each anchor."""

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor, doc, version, start = (rows.column(i).to_numpy() for i in range(4))
        fresh = np.r_[True, (np.diff(anchor) != 0) | (np.diff(doc) != 0) | (np.diff(version) != 0) | (np.diff(start) != 0)]
        rows = rows.filter(pa.array(fresh))
        anchor, doc, version, start = (x[fresh] for x in (anchor, doc, version, start))
        texts = rows.column(4).to_pylist()
        sizes = np.array([len(t) for t in texts])
        data, row = np.frombuffer(b"".join(texts), np.uint8), np.repeat(np.arange(len(texts)), sizes)
        group = np.cumsum(np.r_[0, np.diff(anchor) != 0])[row]
        at, rank = doubled_ranks(data, group)
        inside = row[at] == row[at + THRESHOLD - 1]
        at, rank = at[inside], rank[inside]
        _, first = np.unique(rank, return_index=True)  # rows are in order of position, so the first is the earliest
        later = np.ones(len(at), bool)
        later[first] = False
        at = at[later]
        if len(at):
            new = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(row[at]) != 0)])
            begin, of = at[new], row[at[new]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[of]), pa.array(version[of]), pa.array(start[of] + begin - (np.cumsum(sizes) - sizes)[of]), pa.array(np.diff(np.r_[new, len(at)]).astype(np.int32))],
                [*PLACE, "count"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            anchor = batch.column(0).to_numpy()
            last = np.searchsorted(anchor, anchor[-1])  # the last anchor may go on in the next batch
            if held and anchor[0] != held[-1].column(0)[-1].as_py():
                yield from compare(pa.Table.from_batches(held))
                held = []
            if last:
                yield from compare(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield from compare(pa.Table.from_batches(held))

    ordered = contents.repartition("anchor").sortWithinPartitions("anchor", *PLACE)
    return ordered.mapInArrow(run, "doc long, version long, start long, count int")


def mark_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``bytes``, the UTF-8 text, and ``removed``, its repeated stretches (start and end, in bytes).

    Earlier means a smaller ``key``, or an earlier start in the same document;
    NULL keys come last. Rows that repeat key and text count as one document
    and get the same result; rows that share only the key are documents in an
    order of their own. NULL texts are empty. Columns named ``bytes`` or
    ``removed`` are replaced.
    """
    others = [c for c in docs.columns if c not in ("bytes", "removed")]
    content = utf8(F.col(text))
    texts = docs.select(*_identity(F.col(key), content), content.alias("bytes"))
    runs = stored(_ranked(_anchors(texts)), "repeated-runs")
    edges = _windows(_contents(texts, runs.filter("not decided")))
    found = runs.filter("decided").select(*PLACE, "count").unionByName(edges)
    of_doc = found.groupBy("doc", "version").agg(F.sort_array(F.collect_list(F.struct("start", "count"))).alias("runs"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = []
            for runs_ in batch.column(2).to_pylist():
                out: list[dict] = []
                for r in runs_:
                    end = r["start"] + r["count"] + THRESHOLD - 1
                    if out and r["start"] <= out[-1]["end"]:
                        out[-1]["end"] = max(end, out[-1]["end"])
                    else:
                        out.append({"start": r["start"], "end": end})
                spans.append(out)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, kind)], ["doc", "version", "removed"])

    spans = of_doc.mapInArrow(merge, "doc long, version long, removed array<struct<start: long, end: long>>")
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), *_identity(F.col(key), content))
    return rows.join(spans, ["doc", "version"], "left").select(
        *[F.col("row").getField(c).alias(c) for c in others], utf8(F.col("row").getField(text)).alias("bytes"),
        F.coalesce("removed", F.array().cast("array<struct<start: long, end: long>>")).alias("removed"),
    )


def without(content: bytes, removed: list[dict], whole_characters: bool = False) -> bytes:
    """What is left of a text. With ``whole_characters``, a character that loses a byte goes altogether."""
    kept, at = [], 0
    for span in [*removed, {"start": len(content), "end": len(content)}]:
        kept.append(content[at : span["start"]])
        at = span["end"]
    if whole_characters:
        kept = [part.decode("utf-8", "ignore").encode() for part in kept]
    return b"".join(kept)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages in ``text``; ``n_chars`` follows, and texts that lose everything go.

    Texts stay valid: a character of which a byte repeats is removed whole.
    """
    marked = mark_repeats(docs)
    changed = marked.filter(F.size("removed") > 0)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rest = [without(b, r, True).decode() for b, r in zip(batch.column(len(columns)).to_pylist(), batch.column(len(columns) + 1).to_pylist(), strict=True)]
            made = {"text": pa.array(rest, pa.string()), "n_chars": pa.array([len(x) for x in rest], pa.int64())}
            yield pa.RecordBatch.from_arrays([made.get(c, batch.column(i)) for i, c in enumerate(columns)], columns)

    cut = changed.withColumn("n_chars", F.col("n_chars").cast("long")) if "n_chars" in columns else changed
    left = cut.mapInArrow(run, cut.select(columns).schema).filter("text <> ''")
    return marked.filter(F.size("removed") == 0).select(columns).unionByName(left)


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What ``documents`` lose to earlier passages, with a digest of what is left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([sum(s["end"] - s["start"] for s in x) for x in spans], pa.int64()), pa.array([len(x) for x in spans], pa.int64()),
                    pa.array([hashlib.sha256(without(t, x)).hexdigest() for t, x in zip(texts, spans, strict=True)], pa.string()),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return mark_repeats(docs).select("doc_id", "bytes", "removed").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
