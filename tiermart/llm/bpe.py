"""Byte-level BPE encoding and decoding with numpy matrices.

A split pattern cuts texts into pieces. Distinct pieces of similar length are
the rows of one padded matrix of token ids. In each round every row merges its
leftmost pair of lowest rank, found through a hash table of all mergeable
pairs, and is compacted by one place; rows without such a pair are done and
leave the matrix. Pieces of many hundred bytes, of which a matrix would hold
few, merge in the same order through a heap.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from tiermart.llm.pieces import PieceIds, lists, ranges, slices
from tiermart.llm.text import utf8

#: How the vocabulary's texts were split: contractions, then letters, digits, other characters, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 512  # bytes from which a piece is merged by heap
CELLS = 1 << 19  # of one matrix, at most
NONE = np.iinfo(np.int32).max
_MIX = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Hash table from a pair of token ids to the id of the merged token, with linear probing."""

    def __init__(self, pairs: dict[tuple[int, int], int]) -> None:
        keys = np.array([a << 32 | b for a, b in pairs], np.uint64)
        values = np.array(list(pairs.values()), np.int32)
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, np.uint64((1 << 64) - 1))
        self.values = np.full(1 << self.bits, NONE, np.int32)
        self.probes = 0
        slots = self._slots(keys)
        while len(keys):
            self.probes += 1
            free = self.values[slots] == NONE
            _, first = np.unique(np.where(free, slots, -1 - np.arange(len(slots))), return_index=True)
            placed = np.zeros(len(keys), bool)
            placed[first] = free[first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _MIX >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids, ``NONE`` where a pair doesn't merge. Padding (-1) merges with nothing."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF)
        slots = self._slots(keys)
        out = np.where(self.keys[slots] == keys, self.values[slots], NONE)
        open_ = np.flatnonzero((out.ravel() == NONE) & (self.values[slots].ravel() != NONE))
        flat, keys, slots = out.reshape(-1), keys.ravel()[open_], slots.ravel()[open_]
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots = (slots + 1) % len(self.keys)
            hit = self.keys[slots] == keys
            flat[open_[hit]] = self.values[slots[hit]]
            on = ~hit & (self.values[slots] != NONE)
            open_, keys, slots = open_[on], keys[on], slots[on]
        return flat.reshape(out.shape)


class BytePairEncoder:
    """Encodes and decodes with the ranks of a vocabulary (token bytes to id; lower ids merge first)."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.split = regex.compile(split)
        self.tokens = dict(zip(ranks.values(), ranks, strict=True))
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.pairs = {
            (a, b): merged
            for token, merged in ranks.items()
            for cut in range(1, len(token))
            if (a := ranks.get(token[:cut])) is not None and (b := ranks.get(token[cut:])) is not None
        }
        self.table = PairTable(self.pairs)
        self.pieces = PieceIds(self._encode_new, most=300_000)

    def _matrix(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merges all rows of a matrix of ids padded with -1; yields finished row numbers and their rows."""
        rows = np.arange(len(ids))
        ranks = self.table.find(ids[:, :-1], ids[:, 1:])
        while len(rows) and ids.shape[1] > 1:
            at = ranks.argmin(axis=1)
            low = ranks[np.arange(len(at)), at]
            done = low == NONE
            if done.any():
                yield rows[done], ids[done]
                rows, ids, ranks, at, low = rows[~done], ids[~done], ranks[~done], at[~done], low[~done]
                if not len(rows):
                    return
            n, width = ids.shape
            each = np.arange(n)
            ids[each, at] = low
            keep = np.ones((n, width), bool)
            keep[each, at + 1] = False
            ids = ids[keep].reshape(n, width - 1)
            keep = np.ones((n, width - 1), bool)
            keep[each, at] = False
            ranks = ranks[keep].reshape(n, width - 2)
            for shift in (-1, 0):  # the pairs that the new token forms
                pair = at + shift
                fits = (pair >= 0) & (pair < width - 2)
                r, p = each[fits], pair[fits]
                ranks[r, p] = self.table.find(ids[r, p], ids[r, p + 1])
        yield rows, ids

    def _heap(self, piece: bytes) -> list[int]:
        """The ids of one long piece."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) < len(ids) and (rank := self.pairs.get((ids[i], ids[j]))) is not None:
                heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        for i in range(len(ids)):
            offer(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            if ids[i] != left or (j := after[i]) >= len(ids) or ids[j] != right:
                continue  # one of the two has merged since
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [t for t in ids if t >= 0]

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data = [p.encode() for p in pieces]
        sizes = np.array([len(d) for d in data])
        numbers, counts, ids = [], [], []
        order = np.argsort(sizes, kind="stable")
        short = order[sizes[order] <= LONG]
        at = 0
        while at < len(short):
            # A bucket: lengths within a quarter of each other, and a bounded number of cells.
            width = int(sizes[short[at]] * 1.25)
            to = min(int(np.searchsorted(sizes[short], width, "right")), at + CELLS // max(width, 1))
            own = short[at:to]
            width = int(sizes[own].max())
            filled = np.arange(width) < sizes[own][:, None]
            matrix = np.full(filled.shape, -1, np.int32)
            matrix[filled] = self.of_byte[np.frombuffer(b"".join([data[i] for i in own]), np.uint8)]
            for rows, merged in self._matrix(matrix):
                real = merged >= 0
                numbers.append(own[rows])
                counts.append(real.sum(axis=1))
                ids.append(merged[real])
            at = to
        for i in order[len(short) :]:
            found = self._heap(data[i])
            numbers.append(np.array([i]))
            counts.append(np.array([len(found)]))
            ids.append(np.array(found, np.int32))
        number, count, flat = np.concatenate(numbers), np.concatenate(counts), np.concatenate(ids)
        back = np.argsort(number)
        return flat[ranges((np.cumsum(count) - count)[back], count[back])], count[back]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, end to end, and how many each text has."""
        return self.pieces.encode([self.split.findall(text) for text in texts])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _ranks(ranks_file: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in ranks_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _encoder(ranks_file: bytes, split: str) -> BytePairEncoder:
    """One per worker process, with the pieces it knows."""
    return BytePairEncoder(_ranks(ranks_file), split)


@lru_cache(maxsize=1)
def _tokens(ranks_file: bytes) -> dict[int, bytes]:
    """All that decoding needs."""
    return {rank: token for token, rank in _ranks(ranks_file).items()}


def vocabulary_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """The driver reads the (small) file; tasks get its contents, so executors need no copy."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", split: str = SPLIT) -> DataFrame:
    """``docs`` with the token ids of every whole text, as ``array<int>`` in the column ``ids``.

    A column of that name is replaced. NULL and empty texts have no ids.
    """
    ranks = read_vocabulary(ranks_path)
    others = [c for c in docs.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, split)
        for batch in slices(batches, 128):
            texts = [t.decode("utf-8", "replace") for t in batch.column(len(others)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists(*encoder.encode(texts))], [*others, ids])

    schema = docs.select(others).schema.add(ids, ArrayType(IntegerType()))
    return docs.select(*others, utf8(F.col(text)).alias("text to encode")).mapInArrow(run, schema)


def decode_ids(rows: DataFrame, ranks_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that the ids stand for, in the column ``text``."""
    ranks = read_vocabulary(ranks_path)
    others = [c for c in rows.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(ranks)
        for batch in slices(batches, 128):
            decoded = [b"".join(map(tokens.__getitem__, x or [])) for x in batch.column(len(others)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(decoded, pa.binary())], [*others, text])

    return rows.select(*others, F.col(ids).alias("ids to decode")).mapInArrow(run, rows.select(others).schema.add(text, BinaryType()))


def _little_endian_sha256(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) for x in batch.column(1)], pa.int64()), pa.array(digests), batch.column(2)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def byte_pair_round_trip(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encodes ``documents`` and decodes them again: token counts with digests of ids and decoded bytes."""
    path = ranks_path or vocabulary_file("byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, path).select("doc_id", "token_ids"), path)
    return decoded.select("doc_id", "token_ids", F.sha2("decoded", 256).alias("sha")).mapInArrow(
        _little_endian_sha256, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
