"""Spelling variants: words one edit apart, grouped under their most frequent spelling.

Near words are found on sorted lists. Two words that are one edit apart share
their first half or their last half, so every word is listed under its first
half and, spelled backwards, under its last half. Each list is sorted, and all
its words are compared with it at once, letter by letter: words of the list
that begin alike share one row of the edit matrix, of which a band of three
cells is enough, and a stretch of the list is left as soon as its shared
beginning is more than one edit away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CELL = 50_000  # words of one list that a task compares at once
FAR = 2  # any distance over one


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n``: runs of letters, A to Z lower-cased."""
    found = texts.select(F.explode(F.regexp_extract_all(text, F.lit(f"({LETTERS})"))).alias("word"))
    spelled = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))  # combined before letters are changed
    return spelled.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))


def one_edit_apart(words: list[str], first: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows, the smaller first, whose words differ by exactly one inserted, deleted or replaced letter.

    ``words`` holds sorted lists of distinct words, end to end. ``first`` gives
    each word the row where its list starts, ``shared`` how many letters all
    words of its list begin with. Only words of one list are compared.
    """
    size = len(words)
    text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
    length = np.fromiter(map(len, words), np.int64, size)
    start = np.cumsum(length + 1) - length - 1
    end = start + length  # of each word, where a zero follows
    ends = np.r_[first[1:] != first[:-1], True].nonzero()[0] + 1
    query = np.arange(size)
    low, high = first, ends[np.searchsorted(ends, first, side="right")]  # the stretch still near each query
    at = shared.copy()  # how many letters of the stretch have been read
    left, same, right = np.where(at > 0, 1, FAR), np.zeros(size, np.int64), np.ones(size, np.int64)
    item, own = np.arange(size), shared.copy()  # rows still in some stretch, and their letters read
    new = np.r_[True, first[1:] != first[:-1]]
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    live = high > query + 1
    while live.any():
        query, low, high, at, left, same, right = (x[live] for x in (query, low, high, at, left, same, right))
        if len(item) > 4 * len(query):  # forget rows that no stretch holds any more
            cover = np.cumsum(np.bincount(low, minlength=len(item) + 1) - np.bincount(high, minlength=len(item) + 1))[:-1] > 0
            place = np.cumsum(cover) - 1
            low, high = place[low], place[high - 1] + 1
            item, own, new = item[cover], own[cover], new[cover]
            new[low] = True
        letter = text[np.minimum(start[item] + own, end[item])]
        new = new | np.r_[True, letter[1:] != letter[:-1]]
        own = own + 1
        # Each stretch falls apart by the next letter; every part gets its own row of the matrix.
        begins, part = new.nonzero()[0], np.cumsum(new) - 1
        count = part[high - 1] - part[low] + 1
        of = np.repeat(np.arange(len(query)), count)
        child = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + part[low][of]
        query, at, left, same, right = (x[of] for x in (query, at, left, same, right))
        low, high = begins[child], np.r_[begins, len(new)][child + 1]
        read = letter[low]
        over = read == 0  # the part is a single word, read to its end
        apart = length[query[over]] - at[over]
        near = np.select([apart == -1, apart == 0, apart == 1], [left[over], same[over], right[over]], FAR) == 1
        pairs.append((query[over][near], item[low[over][near]]))
        here, stop = start[query] + at, end[query]
        diagonal = [x + (text[np.minimum(here + k, stop)] != read) for k, x in ((-1, left), (0, same), (1, right))]
        left = np.minimum(diagonal[0], same + 1)
        same = np.minimum(np.minimum(diagonal[1], right + 1), left + 1)
        right = np.minimum(diagonal[2], same + 1)
        at = at + 1
        live = ~over & (np.minimum(np.minimum(left, same), right) <= 1) & (item[high - 1] > query)
    found = [np.concatenate(side) if pairs else np.empty(0, np.int64) for side in zip(*pairs, strict=True)] or [np.empty(0, np.int64)] * 2
    later = found[0] < found[1]
    return found[0][later], found[1][later]


def near_words(counted: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n``: every ordered pair of distinct words that are one edit apart, once.

    ``counted`` has distinct words, ``word``, and ``n``.
    """
    size = F.length("word")
    lists = F.array(*(F.struct(F.lit(back).alias("back"), (size - less).alias("short")) for back in (False, True) for less in (0, 1)))
    spelled = F.when(F.col("list.back"), F.reverse("word")).otherwise(F.col("word"))
    listed = (
        counted.filter(size > 0)
        .select("word", "n", F.explode(lists).alias("list"))
        .select("list.*", spelled.alias("spelled"), "n")
        .withColumn("half", F.expr("left(spelled, short div 2)"))
    )
    # A crowded list is cut into parts, and each two parts meet in a cell. There are few such
    # lists: at most one for every CELL rows.
    key = ["back", "short", "half"]
    crowded = listed.groupBy(*key).count().filter(F.col("count") > CELL)
    cells = listed.join(F.broadcast(crowded), key, "left").withColumn("parts", F.coalesce(F.ceil(F.col("count") / CELL), F.lit(1)))
    part = F.pmod(F.xxhash64("spelled"), F.col("parts"))
    dealt = (
        cells.select(*key, "spelled", "n", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(*key, F.least("part", "other").alias("row"), F.greatest("part", "other").alias("column"), "spelled", "n", "part")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted rows come cell by cell; whole cells are compared together."""
        rest: pa.Table | None = None
        for batch in batches:
            got = pa.Table.from_batches([batch])
            rest = got if rest is None else pa.concat_tables([rest, got])
            if len(rest) >= CELL:
                begins = cell_starts(rest)
                cut = int(begins[-1])
                if cut:
                    yield from linked(rest.slice(0, cut), begins[:-1])
                    rest = rest.slice(cut)
        if rest is not None and len(rest):
            yield from linked(rest, cell_starts(rest))

    def cell_starts(rows: pa.Table) -> np.ndarray:
        changed = np.zeros(len(rows) - 1, bool)
        for name in [*key, "row", "column"]:
            codes = rows.column(name).combine_chunks().dictionary_encode().indices.to_numpy()
            changed |= codes[1:] != codes[:-1]
        return np.r_[True, changed].nonzero()[0]

    def linked(rows: pa.Table, begins: np.ndarray) -> Iterator[pa.RecordBatch]:
        spelled, n = rows.column("spelled").to_pylist(), rows.column("n").to_numpy()
        back, short, own = (rows.column(c).to_numpy() for c in ("back", "short", "part"))
        across = rows.column("row").to_numpy() != rows.column("column").to_numpy()
        first = np.repeat(begins, np.diff(np.r_[begins, len(rows)]))
        a, b = one_edit_apart(spelled, first, short // 2)
        # Each pair counts in one place: under its shorter length, not backwards if it also
        # shares its first half, and within one part only where that part meets itself.
        length = np.fromiter(map(len, spelled), np.int64, len(spelled))
        once = (np.minimum(length[a], length[b]) == short[a]) & (~across[a] | (own[a] != own[b]))
        a, b = a[once], b[once]
        half = short[a] // 2
        alike = np.fromiter(
            (k > 0 and spelled[i][-k:] == spelled[j][-k:] or k == 0 for i, j, k in zip(a.tolist(), b.tolist(), half.tolist(), strict=True)),
            bool, len(a),
        )
        a, b = (x[~(back[a] & alike)] for x in (a, b))
        forward = [w[::-1] if r else w for w, r in zip(spelled, back.tolist(), strict=True)]
        for i, j in ((a, b), (b, a)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([forward[x] for x in i.tolist()], pa.string()), pa.array([forward[x] for x in j.tolist()], pa.string()), pa.array(n[j])],
                ["word", "near", "near_n"],
            )

    order = [*key, "row", "column"]
    ordered = dealt.repartition(*order).sortWithinPartitions(*order, "spelled")
    return ordered.mapInArrow(compare, "word string, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. ``forms`` has ``word`` and ``form``.

    Every round doubles the steps each word has taken, so few are needed.
    """
    tied = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = tied.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(tied.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), "word-roots")
        if moved.filter("moved").isEmpty():
            return moved.select("word", "root")
        tied = moved.select("word", "root")


def group_variants(texts: DataFrame, text: str = "text", shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """The words of all texts with the spelling each is a variant of.

    Words have at least ``shortest`` letters and ``least`` occurrences. A word's
    ``form`` is its most frequent near word (of equally frequent ones the first
    in code-point order), if that is at least ``ratio`` times as frequent as the
    word; ``root`` is the last spelling when forms are followed. Returns
    ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``. NULL and
    empty texts have no words, repeated rows count each time, and an empty table
    gives an empty result. Other columns are ignored. ``ratio`` must exceed 1.
    """
    if ratio <= 1:
        raise ValueError("forms must be more frequent than their variants")
    counted = stored(word_counts(texts, text).filter((F.length("word") >= shortest) & (F.col("n") >= least)), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    leads = -F.col("best.order") >= ratio * F.col("n")
    judged = stored(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.order")).alias("form_n"),
        ),
        "word-variants",
    )
    roots = follow(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Each word's ``form``, ``root``, ``n``, ``n_near`` and ``form_n``, over whole texts."""
    return group_variants(docs).select("word", "form", "root", "n", "n_near", "form_n")
