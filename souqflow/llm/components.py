"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Group linked ids: one row ``(node, component)`` per id with a link.

    ``links`` has two long columns ``a`` and ``b``. ``component`` is the
    smallest id reachable. Every round links each id's larger neighbours to its
    smallest neighbour, then its smaller neighbours to the smallest of them,
    until nothing changes; the number of rounds grows with the logarithm of the
    ids, and no task or driver holds a whole component.

    Links with a null end and links of an id with itself are ignored. No links
    give no rows.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    state = _state(edges)
    while state[0]:
        edges = staged(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select("node", F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low")), F.sum(F.col("low").cast("decimal(20,0)")))
                 .first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "node")).toDF("node", "near")
    lowest = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("low"))
    return both.where("near > node").join(lowest, "node").select(F.col("near").alias("node"), "low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("low").alias("lowest"))
    others = edges.join(lowest, "node").where("low <> lowest").select(F.col("low").alias("node"),
                                                                      F.col("lowest").alias("low"))
    return lowest.toDF("node", "low").union(others).distinct()


def thin_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the links ``(a, b)`` of each batch, those that are enough to join the same ids."""
    for batch in batches:
        ids, at = np.unique(np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()]), return_inverse=True)
        a, b = spanning_links(iter([(at[:batch.num_rows], at[batch.num_rows:])]), len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def spanning_links(pairs: Iterator[tuple[np.ndarray, np.ndarray]], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs among ``n`` items, those that join two groups not joined before."""
    root = np.arange(n)

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    a_out, b_out = [], []
    for a, b in pairs:
        while (step := root[root]).tobytes() != root.tobytes():
            root[:] = step
        apart = root[a] != root[b]
        for x, y in zip(a[apart].tolist(), b[apart].tolist()):
            p, q = find(x), find(y)
            if p != q:
                root[max(p, q)] = min(p, q)
                a_out.append(x)
                b_out.append(y)
    return np.array(a_out, np.int64), np.array(b_out, np.int64)
