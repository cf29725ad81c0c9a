"""Near-duplicate vectors by spherical-cap filters.

Filter directions form a product code: the space is cut into four blocks with a few
random unit vectors each, and every choice of one per block is a direction. A vector
is listed under all directions whose projection exceeds its threshold; a list decoder
finds them without visiting the whole code. Vectors listed together are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .common import in_cells, staged
from .components import connected_components, thin_links

BLOCKS = 4
COMPARED_AT_ONCE = 2048


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93, code_size: int = 16, depth: float = 0.4,
                 cell_rows: int = 4096) -> DataFrame:
    """Link vectors of equal label at a cosine of at least ``min_cosine``.

    ``vectors`` has ``vec_id, embedding, label``. Returns per row ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest id reachable) and ``kept``
    (true for one vector of each component).

    ``code_size`` vectors per block make ``code_size ** 4`` directions. A vector is listed
    under every direction whose projection comes within ``depth`` standard deviations of
    its largest one; a greater depth finds more pairs for more work. Lists longer than
    ``cell_rows`` are compared in cells of that many rows, so frequent directions don't
    gather in one task.

    Nothing links with a vector that is null, empty, zero or has null or non-finite
    components, or with a null label; such rows form components of their own. Vectors of
    different length don't link. Equal vectors are compared once. Rows that repeat a
    ``vec_id`` with the same vector count as one. An empty table gives no rows.
    """
    rows = staged(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                                 F.col("embedding").cast("array<double>").alias("embedding")), "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                        & F.exists("embedding", lambda x: x != 0))
    classes = staged(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count_distinct("vec_id").alias("n")), "vector-classes")
    listed = staged(classes.mapInArrow(
        lambda batches: _list_filters(batches, code_size, depth),
        "label string, dims int, filter long, first_id long, n long, vector binary"), "filter-lists")
    cells = in_cells(listed, ["label", "dims", "filter"], "first_id", cell_rows)
    pairs = staged(cells.select("cell", "first_id", "n", "vector").mapInArrow(
        lambda batches: _compare(batches, min_cosine), "a long, b long, n_a long, n_b long").distinct(), "near-pairs")
    counts = pairs.select("a", F.col("n_b").alias("n")).union(pairs.select("b", "n_a")).groupBy("a").agg(
        F.sum("n").alias("others"))
    groups = connected_components(pairs.select("a", "b").mapInArrow(thin_links, "a long, b long"))
    per_class = (classes.join(counts, F.col("first_id") == F.col("a"), "left")
                 .join(groups, F.col("first_id") == F.col("node"), "left")
                 .select("label", "embedding", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                         F.coalesce("component", "first_id").alias("component")))
    # Unusable vectors match no class: null labels and non-finite vectors are not among them.
    component = F.coalesce("component", "vec_id")
    return rows.join(per_class, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def product_code(dims: int, code_size: int) -> list[tuple[slice, np.ndarray]]:
    """Per block its coordinates and ``code_size`` random directions, the same in every task.

    The coordinates are those after a random rotation, so that no block is empty of signal.
    """
    random = np.random.default_rng(dims)
    rotation = np.linalg.qr(random.standard_normal((dims, dims)))[0]
    out = []
    for part in np.array_split(np.arange(dims), BLOCKS):
        code = random.standard_normal((code_size, len(part)))
        code /= np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-12)
        out.append((rotation[:, part], code * np.sqrt(len(part))))
    return out


def list_decode(scores: np.ndarray, threshold: float) -> np.ndarray:
    """All directions whose block scores add up to more than ``threshold``.

    Sums of the first two blocks are matched with the sorted sums of the last two, and
    those that no partner can lift over the threshold are left out at once.
    """
    left = (scores[0][:, None] + scores[1]).ravel()
    right = (scores[2][:, None] + scores[3]).ravel()
    hopeful = np.flatnonzero(left > threshold - right.max())
    order = np.argsort(-right)
    count = np.searchsorted(-right[order], left[hopeful] - threshold)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(hopeful, count) * len(right) + order[within]


def _list_filters(batches: Iterator[pa.RecordBatch], code_size: int, depth: float) -> Iterator[pa.RecordBatch]:
    codes: dict[int, list] = {}
    for batch in batches:
        out = []
        for label, vector, first_id, n in zip(*(batch[c].to_pylist() for c in ("label", "embedding", "first_id", "n"))):
            x = np.array(vector)
            unit = x / np.abs(x).max()
            unit /= np.linalg.norm(unit)
            if len(x) not in codes:
                codes[len(x)] = product_code(len(x), code_size)
            # Each block adds a normal variable; the sum has a standard deviation of 1.
            scores = np.stack([code @ (unit @ part) for part, code in codes[len(x)]])
            found = list_decode(scores, scores.max(axis=1).sum() - depth)
            out += [(str(label), len(x), f, first_id, n, x.tobytes()) for f in found.tolist()]
            if len(out) > 50_000:
                yield _listed(out)
                out = []
        yield _listed(out)


def _listed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [()] * 6, kinds)],
                                      ["label", "dims", "filter", "first_id", "n", "vector"])


def _compare(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Pairs near enough within each cell; the rows of a cell follow one another."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("cell", "first_id", "n", "vector"))):
            if held and held[-1][0] != row[0]:
                yield from _compare_cell(held, min_cosine)
                held = []
            held.append(row)
    yield from _compare_cell(held, min_cosine)


def _compare_cell(rows: list[tuple], min_cosine: float) -> Iterator[pa.RecordBatch]:
    if len(rows) < 2:
        return
    ids, n = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    x = np.stack([np.frombuffer(r[3]) for r in rows])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    size = np.sqrt((x * x).sum(axis=1))
    for start in range(0, len(rows), COMPARED_AT_ONCE):
        part = slice(start, start + COMPARED_AT_ONCE)
        a, b = np.nonzero((x[part] @ x.T) / (size[part, None] * size) >= min_cosine)
        a += start
        once = ids[a] < ids[b]
        a, b = a[once], b[once]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (ids[a], ids[b], n[a], n[b])], ["a", "b", "n_a", "n_b"])
