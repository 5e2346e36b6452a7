"""Connected components over a distributed edge list.

Edges are rewired to the smallest neighbour of each node, from above and from
below in turn, until every component is a star around its smallest node. Each
round is a grouped minimum, combined before the shuffle, and a join that may be
split at a hot node; no group of neighbours is ever gathered. Joins are merges by
request: a broadcast table would pass through the driver, in every round anew.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.operators.ordering import checkpoint_dir


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node) that connect just what the pairs ``a``-``b`` connect.

    At most one link per node, however many pairs there are.
    """
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = flat[: len(a)], flat[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while not np.array_equal(further := new[new], new):
            new = further
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to.

    ``links`` has two bigint columns, ``a`` and ``b``. Only nodes that have a
    smaller one in their component are returned.
    """
    checkpoint_dir(links.sparkSession)

    def rewired(edges: DataFrame, upward: bool) -> DataFrame:
        """Tie each node's larger (or else smaller) neighbours to its smallest neighbour or itself."""
        if upward:
            both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
            moved = both.filter("b > a").join(low.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            low = edges.groupBy("a").agg(F.min("b").alias("low"))
            moved = edges.join(low.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
                low.select("a", F.col("low").alias("b"))
            )
        return moved.filter("a <> b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = rewired(rewired(edges, upward=True), upward=False).checkpoint()
