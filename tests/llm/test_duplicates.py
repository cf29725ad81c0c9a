"""Removal of repeated lines, passages, near copies and vectors against brute force.

All texts are random or odd rows made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from souqflow.llm import line_dedup, simhash, suffix_dedup, vector_dedup
from souqflow.llm.components import connected_components, thin_links

WORDS = "the of and zürich naïve river stone 日本 light over a to under bright x1 lorem".split()


def texts(seed: int, n: int = 60) -> list:
    r = random.Random(seed)
    made = [" ".join(r.choices(WORDS, k=r.randint(0, 120))) + "\n" * r.randint(0, 2) for _ in range(n)]
    for i in range(0, n, 3):  # copies with a changed place, and shared passages and lines
        a, b = made[r.randrange(n)], made[r.randrange(n)]
        at = r.randint(0, len(a))
        made[i] = r.choice([a[:at] + "!" + a[at:], b[:80] + a[at:at + 90], a, a + "\n  A Shared LINE here \n" + b])
    return made + [None, "", " \t ", "ab " * 3000, "ab " * 700, "a" * 300, "a" * 49, "a" * 50, made[0], made[0]]


@pytest.mark.parametrize("seed, longest_key", [(1, 1 << 16), (2, 1 << 16), (1, 2), (2, 5)])
def test_passages(make_docs, seed, longest_key):
    made = texts(seed)
    got = {r.doc_id: r for r in suffix_dedup.passage_report(make_docs(made), longest_key=longest_key).collect()}
    assert len(got) == len(made)
    seen = set()
    for i, text in enumerate(made):
        b = (text or "").encode()
        windows = [b[j:j + 50] for j in range(len(b) - 49)]
        gone = np.zeros(len(b), bool)
        for j, w in enumerate(windows):
            if w in seen:
                gone[j:j + 50] = True
        seen.update(windows)
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        assert tuple(got[i]) == (i, len(b), gone.sum(), spans, hashlib.sha256(kept).hexdigest()), i


def test_rows_of_a_long_key_are_not_held():
    taken = []

    def batches():
        for i in range(100):
            taken.append(i)
            ids = np.arange(1000) + 1000 * i
            yield pa.RecordBatch.from_pydict({
                "key": np.full(1000, 7), "doc_id": ids, **{c: np.zeros(1000, np.int32) for c in ("begin", "first", "last")},
                "bytes": pa.array([b"%067d" % x for x in ids])})
    out = suffix_dedup._repeated_suffixes(batches(), 50, 5000)
    rows = next(out).num_rows
    assert len(taken) < 20
    assert rows + sum(b.num_rows for b in out) == 100_000


@pytest.mark.parametrize("seed", [1, 2])
def test_lines(make_docs, seed):
    made = texts(seed)
    got = {r.doc_id: r for r in line_dedup.line_report(make_docs(made)).collect()}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    first = {}
    for i, text in enumerate(made):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    for i, text in enumerate(made):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        assert tuple(got[i]) == (i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_a_line_of_every_document_spans_ranges(make_docs):
    made = [(i, f"one line that all documents share\nown line number {i}") for i in range(500)]
    docs = make_docs(made).repartition(20)
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert out == {i: t if i == 0 else t.split("\n")[1] for i, t in made}


@pytest.mark.parametrize("seed, cell_rows", [(1, 1 << 20), (2, 1 << 20), (2, 2)])
def test_simhash_groups(make_docs, seed, cell_rows):
    made = texts(seed)
    got = sorted(simhash.simhash_groups(make_docs(made), cell_rows=cell_rows).collect())
    prints = []
    for text in made:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(made)))
    for i in range(len(made)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    assert [tuple(r) for r in got] == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))]


def test_trie_join_finds_every_near_pair():
    r = np.random.default_rng(3)
    codes = r.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << r.integers(0, 48, (40, 30, 4)).astype(np.uint64)
    codes = np.unique((codes[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel())
    got = {tuple(sorted(p)) for a, b in simhash.near_pairs(codes, 16, 3) for p in zip(a.tolist(), b.tolist())}
    want = {(i, j) for j in range(len(codes)) for i in range(j) if int(codes[i] ^ codes[j]).bit_count() <= 3
            and codes[i] >> np.uint64(48) == codes[j] >> np.uint64(48)}
    assert got == want


def test_components_of_chains_and_cycles(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(51), 0), 100: 100, 101: 100, 102: 100}


def test_thinned_links_join_the_same_ids(spark):
    links = [(i, j) for i in range(40) for j in range(i + 1, 40)] + [(i, i + 1) for i in range(50, 60)]
    frame = spark.createDataFrame(links, "a long, b long")
    thin = frame.mapInArrow(thin_links, "a long, b long")
    assert thin.count() < len(links) // 2
    assert sorted(connected_components(thin).collect()) == sorted(connected_components(frame).collect())
    assert frame.limit(0).mapInArrow(thin_links, "a long, b long").count() == 0


def test_vectors(spark):
    r = np.random.default_rng(4)
    x = r.standard_normal((60, 16))
    x = np.concatenate([x, x + 0.08 * r.standard_normal(x.shape), x[:5]])
    rows = [(i, v.tolist(), i % 60 % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None),
           (905, [], 1), (906, [float("inf")] + [1.0] * 15, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vector_dedup.near_vectors(frame, cell_rows=8).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([row[2] for row in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    assert [got[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    for vec_id, *_ in odd:
        assert (got[vec_id].n_links, got[vec_id].component_id, got[vec_id].kept) == (0, vec_id, True)


@pytest.mark.parametrize("stage", [line_dedup.drop_repeated_lines, suffix_dedup.drop_repeated_passages,
                                   simhash.keep_one_of_each_group])
def test_stages_keep_columns_and_take_odd_tables(make_docs, stage):
    made = [(None, "no id but a long text " * 5), (1, "a text that is not repeated anywhere"), (2, None)]
    docs = make_docs(made)
    out = stage(docs)
    assert out.columns == docs.columns and {r.text for r in out.collect()} >= {made[0][1], made[1][1]}
    assert stage(docs.limit(0)).count() == 0
