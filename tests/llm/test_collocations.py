"""Collocations against a brute-force count over small texts made up for the tests."""

import pickle
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from souqflow.llm import collocations


def brute_force(rows, min_count, top, covered_percent):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) == 1 or a < min_count:
                continue
            if any(len(q) > len(p) and n >= min_count and 100 * n >= covered_percent * a
                   and p in [q[i:i + len(p)] for i in range(len(q))] for q, n in f.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(7)
    words = ["a", "B", "été", "New", "York", "10%", "x" * 3000, "ß", " ", "İ", "-", "in"]
    joins = [" ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b"]
    made = []
    for _ in range(150):
        text = "".join(r.choice(words[:4 if r.random() < .5 else 12]) + r.choices(joins, [30, 2, 2, 1, 1, 1, 1, 1])[0]
                       for _ in range(r.randint(0, 40)))
        made.append((r.choice(["en", "de", None, "und", ""]), text))
    return made + [("en", None), (None, None), ("en", ""), ("zz", " . "), *[("en", "same row again")] * 12]


@pytest.mark.parametrize("top, per_trie", [(2000, 1 << 20), (5, 7)])
def test_equals_brute_force(spark, monkeypatch, rows, top, per_trie):
    monkeypatch.setattr(collocations.count_phrases, "__defaults__", (per_trie,))
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, n int, code int").repartition(5)
    got = sorted(tuple(r) for r in collocations.mine_collocations(docs, top=top).collect())
    assert got == brute_force(rows, 10, top, 50)
    assert len(got) > 10


def test_scores_are_exact_beyond_64_bits(spark):
    made = spark.createDataFrame([(9_000_000_001, 9_000_000_002, 9_000_000_003)], "a long, l long, r long")
    assert made.select(collocations._score("a", "l", "r")).first()[0] == \
        1_000_000 * 9_000_000_001 ** 2 // (9_000_000_002 * 9_000_000_003)


def test_trie_of_many_words_with_many_followers():
    r = random.Random(3)
    names = [f"w{i}" for i in range(20_000)]
    phrases = [("en", a, b, None) for a in names[:2000] for b in r.sample(names, 100)]
    phrases += [(*p[:3], r.choice(names)) for p in phrases[::50]]
    lang, first, second, third = zip(*phrases)
    trie = collocations.build_trie(pa.table({"lang": lang, "first": first, "second": second, "third": third,
                                             "id": range(len(phrases))}))
    words = [".", *names]
    number = {w: i for i, w in enumerate(words)}
    text = np.array([number[w] for p in r.choices(phrases, k=50_000) for w in p[1:] if w] + [0], np.int32)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "words": [words], "text": [text.tobytes()]})
    got = next(collocations._count_in_trie(iter([batch]), trie)).to_pydict()
    said = [words[i] for i in text]
    seen = Counter(zip(said, said[1:])) + Counter(zip(said, said[1:], said[2:]))
    want = {i: seen[tuple(w for w in p[1:] if w)] for i, p in enumerate(phrases)}
    assert dict(zip(got["id"], got["a"])) == {i: n for i, n in want.items() if n}


def test_tries_and_counting_take_little_memory():
    """Every task of an executor holds a trie of its own."""
    n = 200_000
    names = [f"w{i}" for i in range(n // 100)]
    phrases = pa.table({"lang": ["en"] * n, "first": [names[i // 100] for i in range(n)], "second": [names[i % 100] for i in range(n)],
                        "third": pa.nulls(n, pa.string()), "id": range(n)})
    trie = collocations.build_trie(phrases)
    assert len(pickle.dumps(trie, 5)) < 60 * n
    text = np.tile(np.arange(1, 101, dtype=np.int32), 10_000)
    text[-1] = 0
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "words": [[".", *names[:100]]], "text": [text.tobytes()]})
    tracemalloc.start()
    try:
        counted = sum(next(collocations._count_in_trie(iter([batch]), trie))["a"].to_pylist())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == len(text) - 2
    assert peak < 24 * len(text)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine_collocations(docs).collect() == []
