"""Phrases whose words stand together more often than chance, per language.

Texts are turned into word numbers once, in blocks that list their own words. A phrase can only be
frequent if all its parts are. Each length is therefore sifted by the length before it: tasks count
hashed phrases whose parts passed, and what falls short of the threshold is gone. The few phrases
left stand in tries, which are broadcast one bounded shard at a time; tasks walk all word positions
through them together and count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from .common import staged

BREAK = b"."  # stands between pieces; no word holds a full stop
SEPARATORS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")
SIEVE_BITS = 27  # a sieve is a bitmap of this many bits, 16 MB, whatever the corpus
WORDS_PER_BLOCK = 1_000_000
BLOCKS_AT_ONCE = 1  # a block takes several MB
PHRASES_PER_TRIE = 1 << 20
POSITIONS_AT_ONCE = 1 << 17
PARTS_OF_LANGUAGE = 64


def mine_collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words per language, by how much more often than chance they occur.

    Texts are lower-cased (A-Z), split into pieces at ``. , ; : ! ?`` and line ends, and pieces
    into words at spaces and tabs. ``score`` is a million times ``a * a / (l * r)`` rounded down: ``a``
    occurrences of the phrase, ``l`` and ``r`` of its two parts at the cut that scores lowest. A phrase
    goes if a longer one around it has at least ``covered_percent`` of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` counts the words of the language. Null
    texts count as empty and null languages as ``und``. Ties go to the more frequent phrase, then
    to the first in byte order. Repeated rows count as often as they stand there. A table without
    a frequent phrase gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    blocks = staged(texts.mapInArrow(_number_words, "lang string, words array<string>, counts array<long>, text binary"),
                    "blocks")
    words = staged(blocks.select("lang", F.inline(F.arrays_zip("words", "counts"))).groupBy("lang", F.col("words").alias("word"))
                   .agg(F.sum("counts").alias("n")).where(F.col("n") >= min_count).withColumn("code", _code("lang", "word")),
                   "words")
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    phrases = staged(count_phrases(blocks, safe_candidates(blocks, words, min_count)).where(F.col("a") >= min_count), "phrases")
    return _ranked(phrases, words, totals, top, covered_percent)


def safe_candidates(blocks: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """All phrases of two and three words that may occur ``min_count`` times: ``lang, first, second, third``.

    Phrases are counted by 32-bit codes of their words, so a count can be too high but never too low.
    """
    texts = blocks.select("lang", "words", "text")
    frequent = _sieve(words.select(F.shiftrightunsigned("code", 32 - SIEVE_BITS).alias("slot")))
    pairs = staged(texts.mapInArrow(lambda b: _sift_pairs(b, frequent.value), "pair long, n int")
                   .groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "pairs", BLOCKS_AT_ONCE)
    folded = F.shiftrightunsigned("pair", 64 - SIEVE_BITS).bitwiseXOR(F.col("pair").bitwiseAND((1 << SIEVE_BITS) - 1))
    frequent_pairs = _sieve(pairs.select(folded.alias("slot")))
    triples = (texts.mapInArrow(lambda b: _sift_triples(b, frequent.value, frequent_pairs.value), "pair long, third int, n int")
               .groupBy("pair", "third").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    found = pairs.select("pair", F.lit(None).cast("long").alias("c")).union(
        triples.select("pair", F.col("third").cast("long").bitwiseAND(0xFFFFFFFF)))
    found = found.select(F.shiftrightunsigned("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "c")
    named = words.select("lang", "word", "code")
    return (found.join(named.toDF("lang", "first", "a"), "a")
            .join(named.toDF("lang", "second", "b"), ["lang", "b"])
            .join(named.toDF("lang", "third", "c"), ["lang", "c"], "left")
            .where("c is null or third is not null").select("lang", "first", "second", "third"))


def count_phrases(blocks: DataFrame, candidates: DataFrame, per_trie: int = PHRASES_PER_TRIE) -> DataFrame:
    """Exact occurrences ``a`` of each candidate phrase.

    The tries of at most about ``per_trie`` phrases are built and broadcast one after the other, so
    memory stays bounded; the blocks are read once for each.
    """
    listed = staged(candidates.withColumn("id", F.monotonically_increasing_id()), "candidates", BLOCKS_AT_ONCE)
    shards = -(-listed.count() // per_trie)
    out = None
    for shard in range(shards):
        rows = listed.where(F.pmod(F.xxhash64("id"), F.lit(shards)) == shard).toArrow()
        trie = blocks.sparkSession.sparkContext.broadcast(build_trie(rows))
        counts = staged(blocks.select("lang", "words", "text").mapInArrow(lambda b: _count_in_trie(b, trie.value), "id long, a long")
                        .groupBy("id").agg(F.sum("a").alias("a")), "counts", BLOCKS_AT_ONCE)
        trie.destroy()
        out = counts if out is None else out.union(counts)
    return listed.join(out, "id").drop("id") if out else listed.select(
        "lang", "first", "second", "third", F.lit(0).cast("long").alias("a"))


def _ranked(phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int, covered_percent: int) -> DataFrame:
    pairs, triples = phrases.where("third is null"), phrases.where("third is not null")
    single = words.select("lang", "word", "n")
    pair_counts = pairs.select("lang", "first", "second", "a")
    longer = triples.select("lang", F.explode(F.array(F.struct("first", "second"), F.struct(
        F.col("second").alias("first"), F.col("third").alias("second")))).alias("p"), "a").groupBy(
        "lang", "p.first", "p.second").agg(F.max("a").alias("longer"))
    kept = (pairs.join(longer, ["lang", "first", "second"], "left")
            .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
            .join(single.toDF("lang", "first", "l"), ["lang", "first"])
            .join(single.toDF("lang", "second", "r"), ["lang", "second"])
            .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a",
                    F.array(F.struct(_score("a", "l", "r"), F.lit(1).alias("k"), "l", "r")).alias("cuts")))
    cut = (triples.join(single.toDF("lang", "first", "l1"), ["lang", "first"])
           .join(pair_counts.toDF("lang", "second", "third", "r1"), ["lang", "second", "third"])
           .join(pair_counts.toDF("lang", "first", "second", "l2"), ["lang", "first", "second"])
           .join(single.toDF("lang", "third", "r2"), ["lang", "third"])
           .select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", F.array(*[
               F.struct(_score("a", f"l{k}", f"r{k}"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"),
                        F.col(f"r{k}").alias("r")) for k in (1, 2)]).alias("cuts")))
    scored = kept.union(cut).withColumn("cut", F.array_min("cuts")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = F.desc("score"), F.desc("a"), "phrase"
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS_OF_LANGUAGE))  # so that no task ranks a whole language
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*best))
    return first.withColumn("rank", place).where(F.col("rank") <= top).join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _score(a: str, l: str, r: str):
    whole = "cast({} as decimal(13,0))".format
    return F.expr(f"(1000000bd * {whole(a)} * {whole(a)}) div ({whole(l)} * {whole(r)})").alias("score")


def _code(lang: str, word: str):
    """The code of a word; ``_word_codes`` gives the same."""
    return F.xxhash64(F.concat(F.col(lang), F.lit("\t"), F.col(word))).bitwiseAND(0xFFFFFFFF)


def _sieve(slots: DataFrame):
    """Broadcast a bitmap of the ``slots`` that are taken."""
    number = F.col("slot") + 1  # Spark counts buckets and their bits from 1
    parts = slots.groupBy(F.bitmap_bucket_number(number).alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).collect()
    bitmap = np.zeros((1 << SIEVE_BITS) // 8, np.uint8)
    for at, bits in parts:
        bitmap[len(bits) * (at - 1):len(bits) * at] = np.frombuffer(bits, np.uint8)
    return slots.sparkSession.sparkContext.broadcast(bitmap)


def _taken(bitmap: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


class _Numbers(dict):
    """Numbers of a block's words, in the order in which they come; the break is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return len(self) - 1


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts of one language: their words, how often each occurs, and the texts as word numbers."""
    held: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
    sizes: dict[str, int] = {}

    def block(lang: str) -> pa.RecordBatch:
        numbers, texts = held.pop(lang)
        text = np.concatenate(texts)
        counts = np.bincount(text, minlength=len(numbers))
        counts[0] = 0
        return pa.RecordBatch.from_arrays(
            [pa.array([lang]), pa.array([[w.decode() for w in numbers]]), pa.array([counts]), pa.array([text.tobytes()])],
            ["lang", "words", "counts", "text"])

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            numbers, texts = held.setdefault(lang, (_Numbers({BREAK: 0}), []))
            words = (text.lower().translate(SEPARATORS) + BREAK).replace(BREAK, b" . ").split()
            texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            sizes[lang] = sizes.get(lang, 0) + len(words)
            if sizes[lang] > WORDS_PER_BLOCK:
                sizes[lang] = 0
                yield block(lang)
    for lang in list(held):
        yield block(lang)


def _listed(words: pa.ListScalar) -> np.ndarray:
    """A block's words; an array of strings is made much faster than a list."""
    return words.values.to_numpy(zero_copy_only=False)


def _word_codes(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[np.ndarray]:
    """Texts as word codes, with -1 for rare words and breaks."""
    for batch in batches:
        for row in range(batch.num_rows):
            lang = batch["lang"][row].as_py().encode() + b"\t"
            codes = np.fromiter((xxhash.xxh64_intdigest(lang + w.encode(), 42) & 0xFFFFFFFF for w in _listed(batch["words"][row])),
                                np.int64)
            codes[~_taken(frequent, codes >> 32 - SIEVE_BITS)] = -1
            codes[0] = -1
            yield codes[np.frombuffer(batch["text"][row].as_buffer(), np.int32)]


def _sift_pairs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count pairs of frequent words."""
    for codes in _word_codes(batches, frequent):
        pair, n = np.unique((codes[:-1] << 32 | codes[1:])[(codes[:-1] >= 0) & (codes[1:] >= 0)], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n, pa.int32())], ["pair", "n"])


def _sift_triples(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, frequent_pairs: np.ndarray
                  ) -> Iterator[pa.RecordBatch]:
    """Count three words in a row that hold two frequent pairs."""
    low = (1 << SIEVE_BITS) - 1
    for codes in _word_codes(batches, frequent):
        pair = codes[:-1] << 32 | codes[1:]
        safe = (codes[:-1] >= 0) & (codes[1:] >= 0)
        at = np.flatnonzero(safe)
        safe[at] = _taken(frequent_pairs, (pair[at] >> 64 - SIEVE_BITS & low) ^ (pair[at] & low))
        at = np.flatnonzero(safe[:-1] & safe[1:])
        pair, third = pair[at], codes[at + 2].astype(np.int32)
        order = np.lexsort((third, pair))
        pair, third = pair[order], third[order]
        first = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (third[1:] != third[:-1])][:len(pair)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(pair[first]), pa.array(third[first]), pa.array(np.diff(np.r_[first, len(pair)]), pa.int32())],
            ["pair", "third", "n"])


@dataclass
class PhraseTrie:
    """Trie over words, with all its steps in one hash table, so that building it takes time in proportion to them.

    Word c leads from node n by the step ``n * size + c``. The first word of a phrase leads to the node
    of its own number, below ``size``. ``accepts`` gives each node the place of its phrase in ``ids``, or -1.
    """

    numbers: dict[str, dict[str, int]]
    size: int
    steps: np.ndarray
    target: np.ndarray
    accepts: np.ndarray
    ids: np.ndarray

    def follow(self, node: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The nodes that the words lead to, -1 where there is no step."""
        step = node.astype(np.int64) * self.size + word
        slot = _home(step, len(self.steps))
        out = np.full(len(step), -1)
        left = np.flatnonzero(word >= 0)
        while len(left):
            held = self.steps[slot[left]]
            found = held == step[left]
            out[left[found]] = self.target[slot[left[found]]]
            left = left[~found & (held >= 0)]
            slot[left] = (slot[left] + 1) % len(self.steps)
        return out


def build_trie(phrases: pa.Table) -> PhraseTrie:
    """Trie of the rows ``lang, first, second, third, id``."""
    named = [pc.binary_join_element_wise(phrases["lang"], phrases[column], "\t") for column in ("first", "second", "third")]
    coded = pa.chunked_array([c for column in named for c in column.chunks], named[0].type).dictionary_encode().combine_chunks()
    numbers: dict[str, dict[str, int]] = {}
    for number, name in enumerate(coded.dictionary.to_pylist()):
        lang, word = name.rsplit("\t", 1)  # no word holds a tab
        numbers.setdefault(lang, {})[word] = number
    size = len(coded.dictionary)
    first, second, third = coded.indices.fill_null(-1).to_numpy().astype(np.int64).reshape(3, -1)
    pairs, pair = np.unique(first * size + second, return_inverse=True)
    long = np.flatnonzero(third >= 0)
    triples, triple = np.unique((size + pair[long]) * size + third[long], return_inverse=True)
    nodes = size + len(pairs) + len(triples)
    accepts = np.full(nodes, -1, np.int32)
    ends = size + pair
    ends[long] = size + len(pairs) + triple
    accepts[ends] = np.arange(len(ends))
    return PhraseTrie(numbers, size, *_step_table(np.concatenate([pairs, triples]), size), accepts, phrases["id"].to_numpy())


def _home(step: np.ndarray, room: int) -> np.ndarray:
    """The slot at which the search for a step begins; ``room`` is a power of two."""
    mixed = step.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(65 - room.bit_length())).astype(np.int64)


def _step_table(step: np.ndarray, first_child: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash table of different steps; step i leads to node ``first_child + i``. At least half of it stays free."""
    room = 1 << (2 * len(step) + 1).bit_length()
    steps, target = np.full(room, -1), np.zeros(room, np.int32)
    slot = _home(step, room)
    left = np.arange(len(step))
    while len(left):
        free = left[steps[slot[left]] < 0]
        steps[slot[free]] = step[free]
        left = left[steps[slot[left]] != step[left]]
        slot[left] = (slot[left] + 1) % room
    target[slot] = first_child + np.arange(len(step))
    return steps, target


def _count_in_trie(batches: Iterator[pa.RecordBatch], trie: PhraseTrie) -> Iterator[pa.RecordBatch]:
    """Occurrences of the trie's phrases: many word positions take their next step at the same time."""
    counts = np.zeros(len(trie.ids), np.int64)
    for batch in batches:
        for row in range(batch.num_rows):
            own, listed = trie.numbers.get(batch["lang"][row].as_py(), {}), _listed(batch["words"][row])
            numbers = np.fromiter(map(own.get, listed, repeat(-1)), np.int32, len(listed))
            words = numbers[np.frombuffer(batch["text"][row].as_buffer(), np.int32)]
            for start in range(0, len(words), POSITIONS_AT_ONCE):
                at = start + np.flatnonzero(words[start:start + POSITIONS_AT_ONCE] >= 0)
                node = words[at]
                while len(at):
                    at = at + 1  # a text ends with a break, so no position runs past the end
                    node = trie.follow(node, words[at])
                    at, node = at[node >= 0], node[node >= 0]
                    accepted = trie.accepts[node]
                    np.add.at(counts, accepted[accepted >= 0], 1)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(trie.ids[seen]), pa.array(counts[seen])], ["id", "a"])
