"""Near-duplicate documents by SimHash, linked with a self-join of a binary trie.

Two 64-bit fingerprints within a few bits of each other agree on at least one of
``max_bits + 1`` equal blocks. Every distinct fingerprint therefore goes, rotated
so that the block comes first, to one bucket per block. A bucket is a subtrie
whose top levels hold a single path. Below it, pairs of trie nodes are followed
down together; their differing bits add up, and a pair ends where they exceed the
budget. Long buckets are joined part by part. Each task returns a spanning forest of
its links, not the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from .common import in_cells, staged, text_bytes, whole_cells
from .components import connected_components, spanning_links

SEED = 42
BITS = 64
PAIRS_AT_ONCE = 1 << 18
PRINTS_AT_ONCE = 1 << 19


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                   cell_rows: int = 1 << 20) -> DataFrame:
    """Group documents whose fingerprints are linked: ``doc_id, fingerprint, component_id``.

    Words are runs without ASCII white space, with A-Z lower-cased. A bit of the
    fingerprint is 1 if more than half of the shingles' XXH64 hashes have it, and
    repeated shingles count every time. Fingerprints link at ``max_bits`` or fewer
    differing bits; ``component_id`` is the smallest ``doc_id`` reachable by links.

    Texts shorter than a shingle hash as a whole. Null, empty and blank texts have
    the fingerprint zero and link like any other. A row without ``doc_id`` has no
    component. Rows that repeat a ``doc_id`` are each fingerprinted and share the
    smallest component. An empty table gives no rows.

    Buckets of more than ``cell_rows`` fingerprints are joined in cells of that many.
    """
    prints = staged(text_bytes(docs).mapInArrow(lambda batches: _fingerprints(batches, shingle_words),
                                                "doc_id long, fingerprint long"), "fingerprints")
    classes = staged(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")),
                     "fingerprint-classes")
    blocks = max_bits + 1
    buckets = classes.withColumn("block", F.explode(F.array(*map(F.lit, range(blocks))))).withColumn(
        "bucket", _leading_block(blocks))
    links = in_cells(buckets, ["block", "bucket"], "fingerprint", cell_rows).mapInArrow(
        lambda batches: _bucket_links(batches, blocks, max_bits), "a long, b long")
    # Classes stand for their documents. Only an id with several fingerprints links classes by itself.
    several = prints.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high").select("doc_id")
    same_doc = prints.join(several, "doc_id").join(classes, "fingerprint").select("doc_id", "first_doc")
    groups = connected_components(links.union(same_doc)).toDF("first_doc", "component")
    found = classes.join(groups, "first_doc", "left").select("fingerprint", F.coalesce("component", "first_doc").alias("component"))
    return prints.join(found, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near duplicates.

    Rows without a ``doc_id`` stay.
    """
    copies = simhash_groups(docs, shingle_words, max_bits).where("component_id < doc_id").select("doc_id")
    return docs.join(copies.distinct(), "doc_id", "left_anti").select(*docs.columns)


def _block_bounds(blocks: int) -> list[int]:
    return [BITS * i // blocks for i in range(blocks + 1)]


def _leading_block(blocks: int):
    """The bits of ``fingerprint`` in the row's ``block``, counted from the highest bit."""
    bounds = _block_bounds(blocks)
    out = F.lit(None).cast("long")
    for i in range(blocks):
        size = bounds[i + 1] - bounds[i]
        bits = F.shiftrightunsigned(F.shiftleft(F.col("fingerprint"), bounds[i]), BITS - size)
        out = F.when(F.col("block") == i, bits).otherwise(out)
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint(text, size) for text in batch["text"].to_pylist()), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def fingerprint(text: bytes, size: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start:start + 4096]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _bucket_links(batches: Iterator[pa.RecordBatch], blocks: int, budget: int) -> Iterator[pa.RecordBatch]:
    """Spanning forests of the links within the buckets of this task, some whole cells at a time."""
    bounds = _block_bounds(blocks)
    for table in whole_cells(batches, PRINTS_AT_ONCE):
        block, prints, docs = (table[c].to_numpy() for c in ("block", "fingerprint", "first_doc"))
        for i in np.unique(block).tolist():
            own = block == i
            codes = prints[own].view(np.uint64)
            if bounds[i]:
                codes = (codes << np.uint64(bounds[i])) | (codes >> np.uint64(BITS - bounds[i]))
            codes, at = np.unique(codes, return_index=True)  # cells of one bucket share fingerprints
            ids = docs[own][at]
            a, b = spanning_links(near_pairs(codes, bounds[i + 1] - bounds[i], budget), len(codes))
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def near_pairs(codes: np.ndarray, depth: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct sorted codes that share their top ``depth`` bits and differ in at most ``budget``.

    A trie node is a range of the sorted codes. The stack holds node pairs in
    parts of bounded size, so memory doesn't grow with the pairs.
    """
    top = codes >> np.uint64(BITS - depth)
    start = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
    end = np.r_[start[1:], len(codes)]
    many = end - start > 1
    stack = [(depth, np.stack([start, end, start, end, np.zeros_like(start)])[:, many])]
    while stack:
        depth, nodes = stack.pop()
        if nodes.shape[1] > PAIRS_AT_ONCE:
            stack += [(depth, nodes[:, i:i + PAIRS_AT_ONCE]) for i in range(0, nodes.shape[1], PAIRS_AT_ONCE)]
            continue
        leaf = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
        a, b = nodes[0, leaf], nodes[2, leaf]
        near = np.bitwise_count(codes[a] ^ codes[b]) <= budget
        yield a[near], b[near]
        nodes = nodes[:, ~leaf]
        if not nodes.shape[1]:
            continue
        a0, a1, b0, b1, bits = nodes
        a_mid, b_mid = _split(codes, a0, depth), _split(codes, b0, depth)
        a_mid, b_mid = np.minimum(a_mid, a1), np.minimum(b_mid, b1)
        other = a0 != b0
        children = np.concatenate([
            np.stack([a0, a_mid, b0, b_mid, bits]), np.stack([a_mid, a1, b_mid, b1, bits]),
            np.stack([a0, a_mid, b_mid, b1, bits + 1]),
            np.stack([a_mid, a1, b0, b_mid, bits + 1])[:, other]], axis=1)
        c0, c1, d0, d1, bits = children
        alive = (c1 > c0) & (d1 > d0) & (bits <= budget) & ((c0 != d0) | (c1 - c0 > 1))
        stack.append((depth + 1, children[:, alive]))


def _split(codes: np.ndarray, first: np.ndarray, depth: int) -> np.ndarray:
    """Where the codes with a 1 at this depth begin, for the nodes that begin at ``first``."""
    below = np.uint64(BITS - depth)
    return np.searchsorted(codes, (codes[first] >> below << below) | np.uint64(1 << (BITS - depth - 1)))
