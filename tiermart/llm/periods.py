"""Passages that repeat themselves: runs of words with a period, found and collapsed.

Blocks of 1, 2, 4, ... words are numbered so that equal blocks of one text share
a number; two numbers side by side name a block of twice the length. If a block
returns within a stretch of twice its length, the distance to its next
occurrence is the smallest period there, and neighbouring blocks that return
after the same distance make up the whole run. A period is looked for at the
shortest block length that holds it, so each run is found once. Blocks that
occur once in their text can't be part of longer repeats and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.llm.text import utf8

SLICE = 4 << 20  # bytes of text handled at once; a longer text is handled alone
RUN = "struct<start:long,length:long,period:long>"


def runs(words: np.ndarray, text: np.ndarray, shortest: int, times: int) -> np.ndarray:
    """Runs as rows (start, length, period), by start and period.

    ``words`` numbers the words of several texts, end to end, and ``text`` says
    which text each belongs to. A run has at least ``shortest`` words and
    ``times`` (3 or more) periods, and no neighbouring word continues it.
    """
    size = len(words)
    numbers = np.full(size, -1)  # of the block that begins at each word; -1 if it occurs once or leaves the text
    at = np.arange(size)
    key = text * (words.max(initial=0) + 1) + words
    block, found = 1, []
    while len(at):
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        again = key[1:] == key[:-1]
        distance = at[1:] - at[:-1]
        back = again & (distance <= block) & (2 * distance > block)
        begin, period = at[:-1][back], distance[back]
        place = np.argsort(begin)
        begin, period = begin[place], period[place]
        new = np.r_[True, (begin[1:] != begin[:-1] + 1) | (period[1:] != period[:-1])][: len(begin)]
        first = new.nonzero()[0]
        last = np.r_[first[1:], len(begin)][: len(first)] - 1
        length = begin[last] - begin[first] + period[first] + block
        found.append(np.stack([begin[first], length, period[first]], axis=1)[length >= np.maximum(shortest, times * period[first])])
        # Only repeated blocks go on, joined to the block behind them.
        repeated = np.r_[again, False] | np.r_[False, again]
        rank = np.cumsum(np.r_[True, ~again])
        numbers[at[~repeated]] = -1
        at, rank = at[repeated], rank[repeated]
        numbers[at] = rank
        behind = np.minimum(at + block, size - 1)
        whole = (at + block < size) & (numbers[behind] >= 0) & (text[behind] == text[at])
        key = rank[whole] * (size + 1) + numbers[behind[whole]]
        numbers[at[~whole]] = -1
        at = at[whole]
        block *= 2
    every = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 24, times: int = 3) -> DataFrame:
    """The self-repeating passages of each text, and the text without the repeats.

    Returns ``id`` (the key), ``runs`` and ``collapsed``. A run is an array
    element with its ``start`` (word number from 0), ``length`` and smallest
    ``period`` in words; it has at least ``shortest`` words and ``times``
    periods, and can't be extended. ``collapsed`` has the text's words joined by
    single spaces, without those that a run repeats after its first period.
    NULL and blank texts have no runs and collapse to an empty text. Repeated
    rows and NULL keys each return their row; other columns are ignored.
    """
    if times < 3:
        raise ValueError("blocks find only runs of three periods or more")
    rows = docs.select(F.col(key).alias("id"), utf8(F.col(text)).alias("t"))
    names = ["id", "runs", "collapsed"]

    def judge(part: pa.RecordBatch) -> pa.RecordBatch:
        split = pc.ascii_split_whitespace(part.column(1).cast(pa.large_string()))
        flat, of = split.flatten(), pc.list_parent_indices(split).to_numpy()
        real = pc.not_equal(flat, "")
        flat, of = flat.filter(real), of[real.to_numpy(zero_copy_only=False)].astype(np.int64)
        found = runs(flat.dictionary_encode().indices.to_numpy().astype(np.int64), of, shortest, times)
        begin, length, period = found.T
        cover = np.zeros(len(flat) + 1, np.int64)
        np.add.at(cover, begin + period, 1)
        np.add.at(cover, begin + length, -1)
        stays = np.cumsum(cover)[:-1] == 0
        starts = np.searchsorted(of, np.arange(len(part)))
        kept = np.r_[0, np.cumsum(np.bincount(of[stays], minlength=len(part)))]
        words = pa.LargeListArray.from_arrays(pa.array(kept, pa.int64()), flat.filter(pa.array(stays)))
        owner = of[begin] if len(found) else np.empty(0, np.int64)
        fields = [begin - starts[owner], length, period]
        structs = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
        ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(part)))]
        listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs)
        return pa.RecordBatch.from_arrays([part.column(0), listed, pc.binary_join(words, pa.scalar(" ", pa.large_string())).cast(pa.string())], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64))
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE, side="right")))
                yield judge(batch.slice(at, to - at))
                at = to

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, runs array<{RUN}>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the most often repeated one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs).withColumn(
        # The quotient of two doubles tells all ratios of runs below some 100 million words apart.
        "most", F.array_max(F.transform("runs", lambda r: F.struct((r.length / r.period).alias("ratio"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")))),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("most.length * 1000 div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
