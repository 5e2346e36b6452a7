"""Token ids of texts through their distinct pieces.

Tokenizers split a text into pieces and encode each by itself. Most pieces of a
corpus are repeats, so each distinct one is encoded once per worker and texts
are put together from the stored ids by array look-ups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class _Numbers(dict):
    """Numbers pieces in the order they are first looked up."""

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        return number


class PieceIds:
    """Encodes lists of pieces; ``encode_new`` gets distinct ones and returns their ids, end to end, and counts.

    Forgets what it knows once that exceeds ``most`` pieces, which bounds its memory.
    """

    def __init__(self, encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 600_000) -> None:
        self.encode_new, self.most = encode_new, most
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids = _Numbers(), np.empty(0, np.int32)
        self.starts = self.counts = np.empty(0, np.int64)

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, end to end, and how many each text has."""
        if len(self.numbers) > self.most:
            self._forget()
        known = len(self.numbers)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        each = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int32, int(sizes.sum()))
        if new := len(self.numbers) - known:
            ids, counts = self.encode_new(list(islice(reversed(self.numbers), new))[::-1])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        counts = self.counts[each]
        total = np.r_[0, np.cumsum(counts)]
        return self.ids[ranges(self.starts[each], counts)], np.diff(total[np.r_[0, np.cumsum(sizes)]])


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that long texts don't meet in one."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow column of lists from their values, end to end, and their lengths."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(values))
