"""Token ids of a corpus in grammar-compressed files with random access.

Documents are sorted by id over the cluster, encoded, and cut into shards of a
few million ids. Each shard is compressed by Re-Pair: pairs of neighbouring ids
that occur often become new symbols, again and again. A shard is one Parquet
row that holds its symbols, the grammar's rules with their expansion lengths,
and the lengths of its documents. Summed expansion lengths say which symbols
cover any range of ids, so a document is decoded without the rest.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiermart.llm.bpe import read_vocabulary, vocabulary_file
from tiermart.llm.pieces import PieceIds, lists, ranges, slices
from tiermart.llm.text import utf8
from tiermart.operators.ordering import checkpoint_dir

SHARD_IDS = 1 << 21  # a shard closes after the document that reaches this many ids
KNOWN_WORDS, KNOWN_PIECES = 400_000, 800_000  # that a worker remembers
LEAST_COUNT = 16  # pairs that occur less often aren't worth a rule
END = 1  # the id that ends each document
_SLOTS = 18  # bits of the pair counter


@dataclass
class Grammar:
    """``symbols`` below ``first`` are ids; symbol ``first + i`` stands for ``left[i]``, ``right[i]``."""

    first: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray  # ids that each rule expands to
    symbols: np.ndarray

    def expand(self, start: int = 0, count: int | None = None) -> np.ndarray:
        """``count`` ids from number ``start`` on; all by default. Only symbols that cover them are expanded."""
        size = np.ones(len(self.symbols), np.int64)
        rule = self.symbols >= self.first
        size[rule] = self.lengths[self.symbols[rule] - self.first]
        ends = np.cumsum(size)
        stop = (int(ends[-1]) if len(ends) else 0) if count is None else start + count
        if stop <= start:
            return np.empty(0, np.int64)
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop - 1, "right") + 1
        skip = start - int(ends[a] - size[a])
        # Each rule in reach is expanded once, then copied to wherever it stands.
        out, rule, size = self.symbols[a:b].astype(np.int64), rule[a:b], size[a:b]
        number = out[rule] - self.first
        here = np.flatnonzero(np.bincount(number, minlength=len(self.left)))
        starts = np.zeros(len(self.left), np.int64)
        starts[here] = np.cumsum(self.lengths[here]) - self.lengths[here]
        wide = np.repeat(out, size)
        wide[np.repeat(rule, size)] = self._rules(here)[ranges(starts[number], self.lengths[number])]
        return wide[skip : skip + stop - start]

    def _rules(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of some rules, end to end."""
        out = numbers + self.first
        while (rules := out >= self.first).any():
            number = out[rules] - self.first
            wide = np.repeat(out, 1 + rules)
            at = np.flatnonzero(rules) + np.arange(len(number))
            wide[at], wide[at + 1] = self.left[number], self.right[number]
            out = wide
        return out


def _frequent(pairs: np.ndarray, least: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Pairs that occur ``least`` times: their places in order, the number of the pair at each, the pairs, and ``least``.

    Without ``least`` it is an eighth of the most frequent pair's count, or lower if no pair reaches that.
    """
    # Pairs that share a slot only add to its count, so crowded slots hold all frequent pairs.
    slot = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOTS)).view(np.int64)
    crowd = np.bincount(slot, minlength=1 << _SLOTS)
    lower = least is None
    least = least or max(LEAST_COUNT, int(crowd.max()) // 8)
    while True:
        at = np.flatnonzero((crowd >= least)[slot])
        own = pairs[at]
        found, count = np.unique(own, return_counts=True)
        found = found[count >= least]
        if len(found) or not lower or least == LEAST_COUNT:
            pair = np.searchsorted(found, own)
            often = np.r_[found, np.uint64(0)][pair] == own if len(found) else np.zeros(len(own), bool)
            return at[often], pair[often], found, least
        least = max(LEAST_COUNT, least // 8)


def re_pair(ids: np.ndarray) -> Grammar:
    """Replaces frequent pairs by new symbols until no pair occurs ``LEAST_COUNT`` times.

    A round replaces all pairs at least an eighth as frequent as the most frequent one. Pairs that
    become as frequent by that hold a new symbol, so the next rounds look for them only beside those.
    """
    first = int(ids.max(initial=0)) + 1
    lefts, rights, known, symbols = [], [], np.ones(first, np.int64), ids.astype(np.uint32)
    beside, least = None, None  # where to look for pairs that occur ``least`` times; None: everywhere
    while len(symbols) > 1:
        if beside is None:
            at, pair, pairs, least = _frequent(symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:])
        else:
            at, pair, pairs, _ = _frequent(symbols[beside].astype(np.uint64) << np.uint64(32) | symbols[beside + 1], least)
            at = beside[at]
        # Overlapping pairs: every second one of a run of neighbours.
        new_run = np.r_[True, np.diff(at) > 1][: len(at)]
        place = np.arange(len(at))
        even = (place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0
        at, pair = at[even], pair[even]
        used = np.bincount(pair, minlength=len(pairs)) > 1  # a rule has to pay for itself
        if not used.any():
            if beside is None:
                break
            beside = None
            continue
        at, pair = at[used[pair]], (np.cumsum(used) - 1)[pair[used[pair]]]
        left, right = (pairs[used] >> np.uint64(32)).astype(np.int64), (pairs[used] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        lefts.append(left)
        rights.append(right)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols[at] = len(known) + pair
        symbols = symbols[keep]
        known = np.r_[known, known[left] + known[right]]
        new = at - np.arange(len(at))  # each pair before it is one symbol shorter now
        near = np.zeros(len(symbols) + 1, bool)
        near[new] = near[new - 1] = True  # the spare last place takes what lies before the first symbol
        beside = np.flatnonzero(near[: len(symbols) - 1])
    none = [np.empty(0, np.int64)]
    return Grammar(first, np.concatenate(lefts or none), np.concatenate(rights or none), known[first:], symbols)


# The tokenizer's pieces: short endings after an apostrophe, runs of letters, single digits, and runs of other signs.
_PIECE = regex.compile(r"'(?:s|t|re|ve|m|ll|d)|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Characters whose form or class may change with their neighbours when texts are normalized, and controls.
_UNSTEADY = "[\x00-\x20\x7f-\xa0\u0130\u0250-\U0010ffff]"


@lru_cache(maxsize=2)
def _pieces(tokenizer_file: bytes) -> PieceIds:
    """Ids by word, kept per worker process, on top of ids by piece.

    White space ends all of the tokenizer's pieces, so words encode alone. A word of
    steady characters is put together from its lower-cased pieces, which far more words share.
    """
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    added = [regex.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
    unsteady = regex.compile("|".join([_UNSTEADY, *added]))  # added tokens are found before pieces
    closing = np.zeros(tokenizer.get_vocab_size() + 1, bool)  # ids that end a piece
    closing[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode_pieces(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        flat, counts = [], []
        steady = [not unsteady.search(p) for p in pieces]
        for at in range(0, len(pieces), 256):
            part = pieces[at : at + 256]
            if all(steady[at : at + 256]):
                ids = np.array(tokenizer.encode(" ".join(part), add_special_tokens=False).ids, np.int32)
                ends = np.flatnonzero(closing[ids]) + 1
                if len(ends) == len(part) and ends[-1] == len(ids):
                    flat.append(ids)
                    counts.append(np.diff(ends, prepend=0))
                    continue
            found = [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            flat.append(np.fromiter((i for ids in found for i in ids), np.int32))
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
        return np.concatenate(flat), np.concatenate(counts)

    by_piece = PieceIds(encode_pieces, KNOWN_PIECES)

    def split(word: bytes) -> list[str]:
        text = word.decode("utf-8", "replace")
        return [text] if unsteady.search(text) else _PIECE.findall(text.lower())

    return PieceIds(lambda words: by_piece.encode([split(w) for w in words]), KNOWN_WORDS)


SHARD = (
    "part int, shard int, n_ids long, first int, doc_ids array<long>, doc_lengths array<long>, "
    "rule_left array<int>, rule_right array<int>, rule_lengths array<long>, symbols binary, symbol_bytes int"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, key: str = "doc_id", text: str = "text", end: int = END) -> None:
    """Encodes whole texts and writes them to ``path``, in ascending order of ``key``, NULLs first.

    Each document ends with the id ``end``; NULL and empty texts have no other.
    Rows with equal keys are ordered by text and all stay.
    """
    tokenizer_file = read_vocabulary(tokenizer_path)

    def shard_row(number: int, keys: list, lengths: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        flat = np.concatenate(ids)
        g = re_pair(flat)
        kind = np.uint16 if g.first + len(g.left) <= 1 << 16 else np.uint32
        each = lambda values, kind: lists(np.asarray(values, kind), np.array([len(values)]))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([number], pa.int32()), pa.array([len(flat)], pa.int64()),
                pa.array([g.first], pa.int32()), pa.array([keys], pa.list_(pa.int64())), each(np.concatenate(lengths), np.int64),
                each(g.left, np.int32), each(g.right, np.int32), each(g.lengths, np.int64),
                pa.array([g.symbols.astype(kind).tobytes()], pa.binary()), pa.array([np.dtype(kind).itemsize], pa.int32()),
            ],
            [field.split()[0] for field in SHARD.split(", ")],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(tokenizer_file)
        number, size, keys, lengths, parts = 0, 0, [], [], []
        for batch in slices(batches, 128):
            flat, counts = pieces.encode([t.split() for t in batch.column(1).to_pylist()])
            ended = np.full(len(flat) + len(counts), end, np.int32)
            ended[np.arange(len(flat)) + np.repeat(np.arange(len(counts)), counts)] = flat
            keys += batch.column(0).to_pylist()
            lengths.append(counts + 1)
            parts.append(ended)
            size += len(ended)
            if size >= SHARD_IDS:
                yield shard_row(number, keys, lengths, parts)
                number, size, keys, lengths, parts = number + 1, 0, [], [], []
        if size:
            yield shard_row(number, keys, lengths, parts)

    rows = docs.select(F.col(key).cast("long").alias("id"), utf8(F.col(text)).alias("t"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "t").mapInArrow(run, SHARD).write.parquet(path)


def read_grammar(shard: dict) -> Grammar:
    """The grammar of one row of the files."""
    symbols = np.frombuffer(shard["symbols"], np.uint16 if shard["symbol_bytes"] == 2 else np.uint32)
    numbers = (np.array(shard[f"rule_{x}"], np.int64) for x in ("left", "right", "lengths"))
    return Grammar(shard["first"], *numbers, symbols)


def read_document(spark: SparkSession, path: str, key: int) -> list[int]:
    """The ids of one document, its end included, without decoding the rest of its shard; empty if there is none."""
    shard = spark.read.schema(SHARD).parquet(path).filter(F.array_contains("doc_ids", F.lit(key).cast("long"))).orderBy("part", "shard").first()
    if shard is None:
        return []
    at, lengths = shard.doc_ids.index(key), shard.doc_lengths
    return read_grammar(shard.asDict()).expand(sum(lengths[:at]), lengths[at]).tolist()


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decodes the files: each document's place among all ids, its length and the CRC-32 of its ids."""
    shards = spark.read.schema(SHARD).parquet(path)
    # One small row per shard; their running sum is where each shard starts.
    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard = batch.slice(i, 1).to_pylist()[0]
                ids = read_grammar(shard).expand().astype("<u4")
                lengths = np.array(shard["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard["doc_ids"], pa.int64()), pa.array(shard["start"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return shards.join(starts, ["part", "shard"]).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes ``documents`` to token files in the shared checkpoint folder and reads them back."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, path, tokenizer_path or vocabulary_file("word_bpe_49k.json"))
    return token_digests(spark, path)
