"""Removal of passages that also stand in an earlier document, byte for byte.

Two documents that share ``length`` bytes also share the anchors in them: places
whose 16-byte gram has the smallest hash of some window of that length. Anchors are
grouped by gram, and each carries a hash of all bytes that windows through it can
reach. Where these surroundings are equal, every window through the anchor repeats.
Where they differ, the windows are suffixes to be sorted: polynomial prefix hashes
and a binary search give the common extension of two suffixes, a mergesort orders
them, and neighbours that share ``length`` bytes, checked byte by byte, are repeats.
Where too many suffixes would have to be sorted together, Spark groups their windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from .common import staged, text_bytes, with_text

GRAM = 16
COVERED, COMPARE = 0, 1
BYTES_AT_ONCE = 1 << 18
ROWS_AT_ONCE = 1 << 14
LONGEST_KEY = 1 << 16
# Odd 64-bit constants that mix hash values.
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
CUT_TEXT = T.StructType([T.StructField("text", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                         T.StructField("n_spans", T.LongType())])


def repeated_passages(docs: DataFrame, length: int = 50, longest_key: int = LONGEST_KEY) -> DataFrame:
    """One row ``(doc_id, spans)`` per document that repeats earlier text.

    ``spans`` lists the byte ranges (``begin``, ``end``; they may overlap) covered by
    strings of ``length`` UTF-8 bytes that also start in a document with a smaller
    id. Matches never cross documents.

    Null texts count as empty; texts shorter than ``length`` have no such string.
    Rows without a ``doc_id`` are not compared. Rows that repeat a ``doc_id`` must
    repeat its text, and count as one document. An empty table gives no rows.

    A task sorts the suffixes around one string in memory up to ``longest_key`` rows.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = text_bytes(docs).where(F.col("doc_id").isNotNull() & (F.length("text") >= length))
    anchors = texts.mapInArrow(lambda batches: _anchors(batches, length),
                               "gram long, surroundings long, doc_id long, at int, last int, step int")
    judged = staged(anchors.repartition(n, "gram").sortWithinPartitions("gram", "surroundings", "doc_id")
                    .mapInArrow(_judge_anchors, "kind int, doc_id long, at int, last int, step int"), "judged-anchors")
    to_compare = judged.where(F.col("kind") == COMPARE).select(
        "doc_id", F.explode(F.sequence("at", "last", "step")).alias("at")).groupBy("doc_id").agg(
        F.collect_set("at").alias("anchors"))
    windows = texts.join(to_compare, "doc_id").mapInArrow(
        lambda batches: _cut_windows(batches, length),
        "key long, doc_id long, begin int, first int, last int, bytes binary")
    sorted_ = staged(windows.repartition(n, "key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _repeated_suffixes(batches, length, longest_key),
        "doc_id long, begin int, end int, first int, last int, bytes binary"), "repeated-suffixes")
    repeats = sorted_.where(F.col("bytes").isNull()).select("doc_id", "begin", "end").union(
        _repeated_windows(sorted_.where(F.col("bytes").isNotNull()), length))
    around = judged.where(F.col("kind") == COVERED).select(
        "doc_id", F.greatest(F.lit(0), F.col("at") - (length - GRAM)).alias("begin"), (F.col("last") + length).alias("end"))
    return around.union(repeats).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def _repeated_windows(rows: DataFrame, length: int) -> DataFrame:
    """Spans of the windows that an earlier document holds, for rows of keys too long to sort in memory.

    Windows are grouped by their bytes; Spark spills a group that outgrows memory.
    """
    windows = rows.select("doc_id", "begin", "bytes", F.explode(F.sequence("first", "last")).alias("start")).select(
        "doc_id", (F.col("begin") + F.col("start")).alias("begin"),
        F.col("bytes").substr(F.col("start") + 1, F.lit(length)).alias("window"))
    earliest = F.min("doc_id").over(Window.partitionBy("window"))
    return windows.withColumn("earliest", earliest).where("doc_id > earliest").select(
        "doc_id", "begin", (F.col("begin") + length).alias("end"))


def passage_report(docs: DataFrame, length: int = 50, longest_key: int = LONGEST_KEY) -> DataFrame:
    """Per document its bytes, what repeats earlier documents, and the SHA-256 of the bytes left."""
    cut = _cut(docs.select("doc_id", "text"), repeated_passages(docs, length, longest_key))
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      "cut__.n_removed", "cut__.n_spans", F.sha2("cut__.text", 256).alias("kept_sha256"))


def drop_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` without the passages that an earlier document holds.

    All columns and rows stay; ``text`` (and ``n_chars``, if there) are replaced. Where
    a cut splits a character, what is left of the character goes too. Null texts
    stay null; a document may end up with an empty text.
    """
    whole = F.col("cut__.n_removed") == 0
    cut = _cut(docs, repeated_passages(docs, length))
    return cut.select(*with_text(docs, F.when(whole, F.col("text")).otherwise(_readable("cut__.text"))))


def _cut(docs: DataFrame, passages: DataFrame) -> DataFrame:
    passages = passages.toDF("doc_id__", "spans__")
    joined = docs.join(passages, docs["doc_id"] == passages["doc_id__"], "left")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return joined.withColumn("cut__", _remove_spans(text, F.col("spans__.begin"), F.col("spans__.end")))


@F.pandas_udf(CUT_TEXT)
def _remove_spans(text: pd.Series, begin: pd.Series, end: pd.Series) -> pd.DataFrame:
    def remove(text, begin, end):
        if begin is None:
            return text, 0, 0
        depth = np.zeros(len(text) + 1, np.int32)
        np.add.at(depth, np.minimum(begin, len(text)), 1)
        np.add.at(depth, np.minimum(end, len(text)), -1)
        gone = np.cumsum(depth)[:-1] > 0
        spans = int(gone[:1].sum() + np.count_nonzero(gone[1:] & ~gone[:-1]))
        return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), spans
    return pd.DataFrame([remove(*x) for x in zip(text, begin, end)], columns=["text", "n_removed", "n_spans"])


@F.pandas_udf(T.StringType())
def _readable(text: pd.Series) -> pd.Series:
    return text.map(lambda b: bytes(b).decode("utf-8", "ignore"))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX[1]
    x = (x ^ (x >> np.uint64(27))) * MIX[2]
    return x ^ (x >> np.uint64(31))


def _sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``x[i:i + width]`` for every i, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = pick(x[:-step], x[step:])
        have += step
    return x


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part, size = [], 0
        for row in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            part.append(row)
            size += len(row[1])
            if size >= BYTES_AT_ONCE:
                yield find_anchors(*zip(*part), length)
                part, size = [], 0
        if part:
            yield find_anchors(*zip(*part), length)


def find_anchors(ids: tuple[int, ...], texts: tuple[bytes, ...], length: int) -> pa.RecordBatch:
    """Anchors of several texts, with hashes of their gram and of the bytes around it.

    Text that repeats itself at once, like a word written a thousand times, has equal
    anchors at equal distances. They make one row (``at``, ``last``, ``step``), so no gram
    has more rows than documents have passages with it.
    """
    gap, reach = bytes(2 * length), length - GRAM
    buffer = gap + gap.join(texts) + gap
    sizes = np.array([len(t) for t in texts])
    starts = len(gap) + np.r_[0, np.cumsum(sizes[:-1] + len(gap))]
    words = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,)).copy()  # the 8 bytes from every place on
    grams = (words[:-8] * MIX[0]) ^ (words[8:] * MIX[1])
    grams = ((grams ^ (grams >> np.uint64(32))) * MIX[2]) | np.uint64(1)
    lowest = _sliding(np.minimum, grams, reach + 1)
    inside = np.zeros(len(lowest) + 1, np.int8)  # where a window lies within one text
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + sizes - length + 1, -1)
    lowest *= np.cumsum(inside[:-1], dtype=np.uint64)
    highest = _sliding(np.maximum, lowest, reach + 1)
    at = reach + np.flatnonzero(grams[reach:reach + len(highest)] == highest)
    doc = np.searchsorted(starts, at, side="right") - 1
    left, right = np.minimum(at - starts[doc], reach), np.minimum(starts[doc] + sizes[doc] - at, length)
    around = _mixed((left * (length + 1) + right).astype(np.uint64))
    for step in [*range(-reach, length - 8, 8), length - 8]:
        around = _mixed(around * MIX[0] + words[at + step])
    gram, at = grams[at], at - starts[doc]
    step = np.diff(at)
    equal = (doc[1:] == doc[:-1]) & (gram[1:] == gram[:-1]) & (around[1:] == around[:-1])
    goes_on = equal.copy()
    goes_on[1:] &= ~equal[:-1] | (step[1:] == step[:-1])
    first = np.flatnonzero(np.r_[True, ~goes_on][:len(at)])
    last = np.r_[first[1:], len(at)][:len(first)] - 1
    step = np.where(last > first, np.r_[step, 1][first], 1)
    return pa.RecordBatch.from_arrays(
        [pa.array(gram[first].view(np.int64)), pa.array(around[first].view(np.int64)),
         pa.array(np.array(ids, np.int64)[doc[first]]), *(pa.array(x.astype(np.int32)) for x in (at[first], at[last], step))],
        ["gram", "surroundings", "doc_id", "at", "last", "step"])


def _judge_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream anchors sorted by gram, surroundings and document.

    An anchor is covered if an earlier document has it with equal surroundings. The
    others are to be compared if their gram has several surroundings. Only the first
    document's rows of an unfinished gram are held back for the next batch.
    """
    held, several = None, False  # what is held back; whether its gram has shown several surroundings

    for batch in chain(batches, [None]):
        rows = [] if batch is None or not batch.num_rows else [[batch[i].to_numpy() for i in range(6)]]
        if held is not None:
            rows.insert(0, held)
        if not rows or (batch is not None and not batch.num_rows):
            continue
        gram, around, doc, at, last, step = map(np.concatenate, zip(*rows))
        new_gram = np.r_[True, gram[1:] != gram[:-1]]
        new = new_gram | np.r_[True, around[1:] != around[:-1]]
        first_doc, group = doc[new][np.cumsum(new) - 1], np.cumsum(new_gram) - 1
        mixed = np.bincount(group[new]) > 1
        mixed[0] |= several
        later, fresh = doc != first_doc, at >= 0
        compare = ~later & mixed[group] & fresh
        covered = later & fresh
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array([COVERED, COMPARE], np.int32), [covered.sum(), compare.sum()])),
             *(pa.array(np.r_[x[covered], x[compare]]) for x in (doc, at, last, step))],
            ["kind", "doc_id", "at", "last", "step"])
        several = bool(mixed[-1])
        if several:  # its rows are out; the running surroundings' first document is still needed
            held = [gram[-1:], around[-1:], first_doc[-1:], *[np.array([-1], np.int32)] * 3]
        else:
            keep = (group == group[-1]) & ~later
            held = [x[keep] for x in (gram, around, doc, at, last, step)]


def _cut_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut the bytes around each anchor that its windows can reach, in two halves.

    Windows that reach far to the left of the gram share those bytes too, and the
    others share bytes to its right. Each half has these longer strings as its key,
    which keeps frequent grams from meeting in one group.
    """
    for batch in batches:
        part, size = [], 0
        for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "anchors"))):
            part.append(row)
            size += len(row[1])
            if size >= BYTES_AT_ONCE:
                yield from _cut_halves(*zip(*part), length)
                part, size = [], 0
        if part:
            yield from _cut_halves(*zip(*part), length)


def _cut_halves(ids, texts, anchors, length: int) -> Iterator[pa.RecordBatch]:
    reach, gap = length - GRAM, bytes(2 * length)
    half = reach // 2
    width = length + half
    buffer = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = len(gap) + np.r_[0, np.cumsum(sizes[:-1] + len(gap))]
    doc = np.repeat(np.arange(len(ids)), [len(a) for a in anchors])
    at = np.concatenate([np.asarray(a, np.int64) for a in anchors])
    for side, (low, high) in enumerate(((0, half), (half + 1, reach))):
        begin = at - reach + low  # in the text; windows begin up to high - low bytes later
        first, last = np.maximum(0, -begin), np.minimum(high - low, sizes[doc] - length - begin)
        fits = first <= last
        cut = buffer[(starts[doc] + begin)[fits][:, None] + np.arange(width)]
        key = _row_hash(cut[:, high - low:length], side)  # what every window of this half holds
        ends = pa.array(np.arange(len(cut) + 1, dtype=np.int32) * width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(np.array(ids, np.int64)[doc[fits]]),
             *(pa.array(x[fits].astype(np.int32)) for x in (begin, first, last)),
             pa.Array.from_buffers(pa.binary(), len(cut), [None, ends.buffers()[1], pa.py_buffer(cut.tobytes())])],
            ["key", "doc_id", "begin", "first", "last", "bytes"])


def _row_hash(rows: np.ndarray, seed: int) -> np.ndarray:
    out = np.full(len(rows), seed + 1, np.uint64)
    for column in rows.T:
        out = (out + column) * MIX[0]
        out ^= out >> np.uint64(29)
    return out


def _repeated_suffixes(batches: Iterator[pa.RecordBatch], length: int, longest_key: int) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of each key, in blocks of whole keys, and return what repeats.

    Rows of a key with more than ``longest_key`` rows are passed on with their bytes.
    """
    held: list[pa.RecordBatch] = []
    long_key = None  # the last key found too long; more of its rows may follow
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            if sum(b.num_rows for b in held) < ROWS_AT_ONCE:
                continue
        table = pa.Table.from_batches(held).combine_chunks() if held else None
        if table is None or not table.num_rows:
            return
        keys = table["key"].to_numpy()
        begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[begins, len(keys)])
        too_long = np.repeat((sizes > longest_key) | (keys[begins] == long_key), sizes)
        whole = batch is None or too_long[-1]
        if too_long.any():
            long_key = keys[too_long][-1]
            yield from _passed_on(table.filter(pa.array(too_long)))
            table, keys = table.filter(pa.array(~too_long)).combine_chunks(), keys[~too_long]
        end = len(keys) if whole else int(np.searchsorted(keys, keys[-1]))
        for start, stop in _blocks(keys[:end]):
            yield _repeats_in(table.slice(start, stop - start), length)
        held = table.slice(end).to_batches()


def _passed_on(table: pa.Table) -> Iterator[pa.RecordBatch]:
    ends = pa.nulls(table.num_rows, pa.int32())
    return iter(table.select(["doc_id", "begin", "first", "last", "bytes"]).add_column(2, "end", ends).to_batches())


def _blocks(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(keys):
        stop = min(len(keys), start + ROWS_AT_ONCE)
        if stop < len(keys):
            stop = int(np.searchsorted(keys, keys[stop])) if keys[stop] != keys[start] \
                else int(np.searchsorted(keys, keys[start], side="right"))
        yield start, stop
        start = stop


def _repeats_in(table: pa.Table, length: int) -> pa.RecordBatch:
    key = table["key"].to_numpy()
    shared = np.flatnonzero(np.r_[False, key[1:] == key[:-1]] | np.r_[key[1:] == key[:-1], False])
    key, doc, begin, first, last = (table[c].to_numpy()[shared] for c in ("key", "doc_id", "begin", "first", "last"))
    text = np.frombuffer(b"".join(table["bytes"].take(pa.array(shared)).to_pylist()), np.uint8)
    low, high = first_repeats(key, doc, first, last, text.reshape(len(key), -1), length) if len(key) else (key, key - 1)
    found = low <= high
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[found]), pa.array((begin + low)[found].astype(np.int32)),
         pa.array((begin + high + length)[found].astype(np.int32)),
         *(pa.nulls(int(found.sum()), kind) for kind in (pa.int32(), pa.int32(), pa.binary()))],
        ["doc_id", "begin", "end", "first", "last", "bytes"])


def first_repeats(key, doc, first, last, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the lowest and highest window start that repeats an earlier document (low > high: none).

    All rows of a key share the middle of their bytes. Their suffixes from there on
    are sorted; windows that begin at one column are equal where the suffixes share
    enough bytes and the bytes before the middle have the same hash. Starts between
    the two returned may be unique, but the windows overlap and so cover them.
    """
    middle = text.shape[1] - length
    suffixes = SuffixSorter(text, key, middle, length)
    order = suffixes.order()
    extension = suffixes.shared_with_previous(order)
    doc, first, last = doc[order], first[order], last[order]
    low, high = np.full(len(key), length), np.full(len(key), -1)
    for start in range(middle + 1):
        run = np.cumsum(extension < length - middle + start)
        own = np.flatnonzero((first <= start) & (start <= last))
        window = _mixed(suffixes.hash(order[own], start, middle - start) + run[own].astype(np.uint64) * MIX[0])
        by_window = np.argsort(window, kind="stable")
        own, window = own[by_window], window[by_window]
        same = np.r_[False, window[1:] == window[:-1]]
        claimed = np.flatnonzero(same)
        a, b = order[own[claimed - 1]], order[own[claimed]]
        same[claimed] = (text[a, start:start + length] == text[b, start:start + length]).all(axis=1)  # no collision
        if len(own):
            groups = np.cumsum(~same) - 1
            earliest = np.minimum.reduceat(doc[own], np.flatnonzero(~same))[groups]
            repeats = order[own[doc[own] > earliest]]
            low[repeats] = np.minimum(low[repeats], start)
            high[repeats] = start
    return low, high


class SuffixSorter:
    """Orders the suffixes that begin at one column of each row, within groups of equal ``key``.

    Rows of a key stand together. Two suffixes are compared in the logarithm of
    ``length`` steps, by a binary search for their common extension over polynomial
    prefix hashes.
    """

    def __init__(self, text: np.ndarray, key: np.ndarray, start: int, length: int) -> None:
        self.text, self.key, self.start, self.length = text, key, start, length
        self.powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(text.shape[1], MIX[0])])
        self.hashes = np.zeros((len(text), text.shape[1] + 1), np.uint64)
        for i in range(text.shape[1]):
            self.hashes[:, i + 1] = self.hashes[:, i] * MIX[0] + text[:, i] + np.uint64(1)

    def hash(self, row: np.ndarray, start: int, size) -> np.ndarray:
        """Hash of ``size`` bytes of each row from column ``start``."""
        return self.hashes[row, start + size] - self.hashes[row, start] * self.powers[size]

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes of rows ``a`` and ``b`` share, up to ``length``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        while (low < high).any():
            mid = (low + high + 1) // 2
            same = self.hash(a, self.start, mid) == self.hash(b, self.start, mid)
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        return low

    def sign(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the suffix of ``a`` is smaller than, equal to or greater than that of ``b``."""
        shared = self.extension(a, b)
        at = self.start + np.minimum(shared, self.length - 1)
        return np.where(shared == self.length, 0, np.sign(self.text[a, at].astype(np.int16) - self.text[b, at]))

    def order(self) -> np.ndarray:
        """Mergesort all groups at once, merging ever longer sorted runs."""
        begins = np.flatnonzero(np.r_[True, self.key[1:] != self.key[:-1]])
        sizes = np.diff(np.r_[begins, len(self.key)])
        base, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
        rows = np.arange(len(self.key))
        width = 1
        while width < sizes.max():
            places = np.flatnonzero(size > width)
            own, base_, place = rows[places], base[places], places - base[places]
            run = place // width
            other = (run ^ 1) * width
            low, high = np.zeros(len(places), np.int64), np.clip(size[places] - other, 0, width)
            while len(todo := np.flatnonzero(low < high)):  # how many of the other run go before
                mid = (low[todo] + high[todo]) // 2
                sign = self.sign(rows[base_[todo] + other[todo] + mid], own[todo])
                before = (sign < 0) | ((sign == 0) & (run[todo] % 2 == 1))
                low[todo] = np.where(before, mid + 1, low[todo])
                high[todo] = np.where(before, high[todo], mid)
            rows[base_ + run // 2 * 2 * width + place % width + low] = own
            width *= 2
        return rows

    def shared_with_previous(self, order: np.ndarray) -> np.ndarray:
        """Bytes each suffix shares with the one before it in ``order``; -1 at the start of a group."""
        shared = self.extension(np.r_[order[:1], order[:-1]], order)
        return np.where(np.r_[True, self.key[order[1:]] != self.key[order[:-1]]], -1, shared)
