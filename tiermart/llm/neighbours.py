"""Nearest neighbours by inner product, as a block matrix join.

Queries and candidates are dealt out as the rows and columns of a grid, and
each cell of the grid multiplies its queries with its candidates tile by tile.
A tile is first multiplied in int8 precision (held as float32, in which such
sums are exact). Rounding errors are bounded per pair by the norms of what
quantisation dropped, so a pair whose upper bound lies under the k-th best
lower bound can't be a result. The few pairs left are recomputed in double
precision, and the best ``k`` of each query are merged by heaps. Results are
therefore exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

QUERY_ROWS = 1024  # queries of one grid row, about
CANDIDATE_ROWS = 32_768  # candidates of one grid column, about
TILE = 4096  # candidates multiplied at once, at most
CHUNK = 1024  # dimensions summed exactly in float32: 1024 * 127 * 127 < 2 ** 24


def usable(vector: Column) -> Column:
    """True for vectors that are neither NULL nor zero and hold only finite numbers."""
    infinite = F.lit(float("inf"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


class Quantised:
    """Vectors in int8 steps, with the norms that bound what a product can be off by."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.exact = vectors
        self.scale = np.abs(vectors).max(axis=1) / 127
        steps = np.rint(vectors / self.scale[:, None])
        near = steps * self.scale[:, None]
        self.steps = steps.astype(np.float32)
        self.norm = np.linalg.norm(vectors, axis=1)
        self.near_norm = np.linalg.norm(near, axis=1)
        self.lost = np.linalg.norm(vectors - near, axis=1)

    def products(self, other: Quantised) -> tuple[np.ndarray, np.ndarray]:
        """Approximate inner products with all of ``other``, and how far off each may be."""
        total = np.zeros((len(self.steps), len(other.steps)))
        for at in range(0, self.steps.shape[1], CHUNK):
            total += self.steps[:, at : at + CHUNK] @ other.steps[:, at : at + CHUNK].T
        total *= self.scale[:, None] * other.scale
        off = np.outer(self.lost, other.norm) + np.outer(self.near_norm, other.lost)
        return total, off + 1e-12 * np.outer(self.norm, other.norm)


class Best:
    """The best ``k`` candidates so far of each query of one grid cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, Quantised(vectors), k
        self.query = self.found = np.empty(0, np.int64)
        self.score = np.empty(0)
        self.floor = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        tile = Quantised(vectors)
        near, off = self.queries.products(tile)
        near[self.ids[:, None] == ids] = -np.inf  # a query's own row
        if len(ids) >= self.k:
            least = np.partition(near - off, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
            floor = np.maximum(self.floor, least)
        else:
            floor = self.floor
        q, c = np.nonzero((near + off >= floor[:, None]) & (near > -np.inf))
        part = max(1, (1 << 22) // vectors.shape[1])
        exact = [
            (self.queries.exact[q[i : i + part]] * vectors[c[i : i + part]]).sum(axis=1) for i in range(0, len(q), part)
        ]
        self.query = np.concatenate([self.query, q])
        self.found = np.concatenate([self.found, ids[c]])
        self.score = np.concatenate([self.score, *exact])
        order = np.lexsort((self.found, -self.score, self.query))
        at = self.query[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        last = order[place == self.k - 1]
        self.floor[self.query[last]] = self.score[last]
        keep = order[place < self.k]
        self.query, self.found, self.score = self.query[keep], self.found[keep], self.score[keep]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[self.query]), pa.array(self.found), pa.array(self.score)], ["query_id", "vec_id", "score"]
        )


def _vectors(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, itself left out.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id),
    ``vec_id`` and ``score``; fewer than ``k`` rows if there are fewer
    candidates. Rows without an id, and vectors that are NULL, zero or hold
    NULL or non-finite numbers, take no part. An id that repeats counts once,
    with its smallest vector. Vectors are compared with those of their own
    length. ``is_query`` is a condition on ``vec_id``, the name that ``key`` gets.
    """
    rows = (
        vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
        .filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("is_query", is_query)
    )
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    grid_rows, grid_columns = -(-max(asked, 1) // QUERY_ROWS), -(-max(n, 1) // CANDIDATE_ROWS)
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    across = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    size = F.size("vector").alias("size")
    asking = rows.filter("is_query").select(size, dealt(grid_rows).alias("row"), across(grid_columns).alias("column"), F.lit(0).alias("part"), "vec_id", "vector")
    offered = rows.select(size, across(grid_rows).alias("row"), dealt(grid_columns).alias("column"), F.lit(1).alias("part"), "vec_id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come cell by cell, each cell's queries first."""
        cell, best, waiting = None, None, []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)], axis=1)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            for at, to in zip(starts, [*starts[1:], len(keys)], strict=True):
                if tuple(keys[at, :3]) != cell:
                    if best:
                        yield best.rows()
                    cell, best, waiting = tuple(keys[at, :3]), None, []
                part = batch.slice(at, to - at)
                own = part.column(4).to_numpy(), _vectors(part.column(5))
                if keys[at, 3] == 0:
                    waiting.append(own)
                elif best or waiting:
                    best = best or Best(np.concatenate([i for i, _ in waiting]), np.concatenate([v for _, v in waiting]), k)
                    for i in range(0, len(own[0]), TILE):
                        best.add(own[0][i : i + TILE], own[1][i : i + TILE])
        if best:
            yield best.rows()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A heap of at most ``k`` per query over what its grid cells found; rows come query by query."""
        query, heap = None, []

        def done() -> pa.RecordBatch:
            top = sorted(heap, reverse=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([query] * len(top), pa.int64()), pa.array(range(1, len(top) + 1), pa.int32()),
                 pa.array([-i for _, i in top], pa.int64()), pa.array([s for s, _ in top], pa.float64())],
                ["query_id", "rank", "vec_id", "score"],
            )

        for batch in batches:
            for q, i, s in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if q != query:
                    if heap:
                        yield done()
                    query, heap = q, []
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (s, -i))
        if heap:
            yield done()

    order = ["size", "row", "column"]
    cells = asking.unionByName(offered).repartition(*order).sortWithinPartitions(*order, "part")
    found = cells.mapInArrow(search, "query_id long, vec_id long, score double")
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        merge, "query_id long, rank int, vec_id long, score double"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth id."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
