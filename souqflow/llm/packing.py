"""Packing of tokenized documents into training sequences of a fixed length.

Documents are tokenized once. Only the histogram of piece lengths (at most one
row per length) reaches the driver, which plans the packing for counts of equal
sequences at a time. Every piece then finds its place from its length and its rank
among the pieces of that length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from .common import staged, text_bytes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# The splitting pattern runs out of stack on very long white space, so that is encoded apart.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
RANKED_AT_ONCE = 100_000


def pack_documents(docs: DataFrame, ranks_path: str, length: int = 1024, end_id: int = 2, groups: int = 512) -> DataFrame:
    """Pack whole documents into as few sequences of ``length`` tokens as it can.

    ``ranks_path`` names a byte-level BPE rank file that every executor can read.
    Each document is followed by ``end_id``. Only documents longer than a sequence
    are cut, into pieces of ``length`` tokens of which the first may be shorter.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``: its number and first token in the document, a checksum of its token
    ids as unsigned 32-bit integers, and its place. Offsets in a sequence have no
    gaps.

    Null and empty texts are a document of one token, ``end_id``. Equal rows and rows
    that share a ``doc_id`` or have none are packed as documents of their own. An
    empty table gives no rows.
    """
    pieces = staged(text_bytes(docs).mapInArrow(
        lambda batches: _tokenize(batches, ranks_path, length, end_id),
        "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, length, groups)
    return _rank_by_length(pieces, counts).mapInArrow(
        lambda batches: _place(batches, plan),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def load_encoding(ranks_path: str):
    """Byte-level BPE encoder of a rank file; the end-of-text marker is the id after the last rank."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def encode(encoding, text: str) -> list[int]:
    """Token ids of a text, however much white space stands together in it.

    The last character of white space belongs to the word after it.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode(text[at:run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


def _tokenize(batches: Iterator[pa.RecordBatch], ranks_path: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(ranks_path)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = np.array([*encode(encoding, text.decode("utf-8", "replace")), end_id], "<u4")
            ends = range(len(ids) % length or length, len(ids) + 1, length)
            rows += [(doc_id, i, max(0, end - length), end - max(0, end - length),
                      zlib.crc32(ids[max(0, end - length):end].tobytes())) for i, end in enumerate(ends)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [()] * 5,
                                            (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
            ["doc_id", "piece", "start", "length", "ids_crc32"])


def _rank_by_length(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Number the pieces of each length from 0.

    A frequent length is ranked in parts, by a hash of the piece, and each part
    starts after the rows of the parts before it.
    """
    parts = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, 1 + n // RANKED_AT_ONCE)]) \
        if counts else F.create_map(F.lit(0).cast("long"), F.lit(1))
    cut = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), parts[F.col("length")]))
    sizes = cut.groupBy("length", "part").count()
    before = sizes.select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part"))
                                             - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    return cut.withColumn("within", within).join(before, ["length", "part"]).select(
        *pieces.columns, (F.col("before") + F.col("within") - 1).cast("long").alias("rank"))


def _place(batches: Iterator[pa.RecordBatch], plan: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
        sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
        for size in np.unique(lengths).tolist():
            own = lengths == size
            first_rank, first_sequence, at = plan[size]
            run = np.searchsorted(first_rank, ranks[own], side="right") - 1
            sequence[own] = first_sequence[run] + ranks[own] - first_rank[run]
            offset[own] = at[run]
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                         [*batch.schema.names[:5], "sequence_id", "offset"])


class _Runs:
    """Sequences packed alike: runs of (count, lengths placed), ordered by the room they have left."""

    def __init__(self) -> None:
        self.by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
        self.rooms: list[int] = []

    def add(self, room: int, count: int, placed: tuple[int, ...]) -> None:
        if count:
            if room not in self.by_room:
                self.by_room[room] = []
                insort(self.rooms, room)
            self.by_room[room].append((count, placed))

    def best_fit(self, size: int) -> tuple[int, int, tuple[int, ...]] | None:
        """Take out the run with the least room that holds ``size``."""
        i = bisect_left(self.rooms, size)
        if i == len(self.rooms):
            return None
        room = self.rooms[i]
        run = self.by_room[room].pop()
        if not self.by_room[room]:
            del self.by_room[room], self.rooms[i]
        return room, *run


def plan_sequences(counts: dict[int, int], capacity: int, groups: int) -> dict[int, np.ndarray]:
    """Plan where the pieces of every length go, given how many there are.

    Large lengths are split into ``groups`` groups of equally many pieces and rounded
    up to the largest of their group. Configurations of these few sizes are chosen
    so that each leaves as little room as it can, and applied as often as the
    pieces last. Real lengths then take the places of the rounded ones, and the
    small pieces, longest first, go where they fit best.

    Returns by length three arrays: first rank, first sequence and offset of each
    run of pieces whose sequences follow one another. Its size depends on the
    number of different lengths, not on the number of pieces.
    """
    small = capacity // 8
    sizes = sorted((s for s in counts if s > small), reverse=True)
    members = _equal_groups([(s, counts[s]) for s in sizes], groups)
    rounded = [(group[0][0], sum(n for _, n in group)) for group in members]
    runs = _Runs()
    for configuration, times in _configurations(rounded, capacity):
        _substitute(configuration, times, members, capacity, runs)
    for size in sorted((s for s in counts if s <= small), reverse=True):
        left = counts[size]
        while left:
            room, count, placed = runs.best_fit(size) or (capacity, -(-left // (capacity // size)), ())
            each = min(room // size, max(1, left // count))
            used = min(count, left // each)
            runs.add(room, count - used, placed)
            runs.add(room - each * size, used, placed + (size,) * each)
            left -= used * each
    return _addresses(runs)


def _equal_groups(sizes: list[tuple[int, int]], groups: int) -> list[list[tuple[int, int]]]:
    """Split (length, count), longest first, into groups of equally many pieces."""
    total, seen, out = sum(n for _, n in sizes), 0, [[] for _ in range(groups)]
    for size, n in sizes:
        while n:
            group = min(groups - 1, seen * groups // total)
            take = min(n, max(1, -(-(group + 1) * total // groups) - seen)) if group < groups - 1 else n
            out[group].append((size, take))
            seen, n = seen + take, n - take
    return [g for g in out if g]


def _configurations(rounded: list[tuple[int, int]], capacity: int) -> Iterator[tuple[list[int], int]]:
    """Configurations of groups, as lists of group numbers, and how often each is used."""
    left = [n for _, n in rounded]
    for largest in range(len(rounded)):
        while left[largest]:
            left[largest] -= 1
            rest = _fullest(capacity - rounded[largest][0], rounded, left, largest)
            left[largest] += 1
            configuration = [largest, *rest]
            need = {g: configuration.count(g) for g in configuration}
            times = min(left[g] // k for g, k in need.items())
            for g, k in need.items():
                left[g] -= k * times
            yield configuration, times


def _fullest(room: int, rounded: list[tuple[int, int]], left: list[int], first: int) -> list[int]:
    """The groups from ``first`` on, in the numbers left, that fill ``room`` best; larger sizes go first in a tie."""
    best: dict[int, list[int]] = {0: []}
    for group in range(first, len(rounded)):
        size = rounded[group][0]
        for filled, chosen in list(best.items()):
            for k in range(1, min(left[group], (room - filled) // size) + 1):
                best.setdefault(filled + k * size, chosen + [group] * k)
    return best[max(best)]


def _substitute(configuration: list[int], times: int, members: list[list[tuple[int, int]]], capacity: int,
                runs: _Runs) -> None:
    """Fill a configuration's places with real lengths, taking equal ones together."""
    while times:
        need = {g: configuration.count(g) for g in configuration}
        placed, taken, used = [], {}, times
        for group in need:
            size, n = members[group][-1]
            if n >= need[group]:
                taken[group] = [(size, need[group])]
                used = min(used, n // need[group])
            else:  # the places of one sequence take the last pieces of several lengths
                used, short, taken[group] = 1, need[group], []
                for size, n in reversed(members[group]):
                    taken[group].append((size, min(n, short)))
                    short -= min(n, short)
                    if not short:
                        break
        for group, lengths in taken.items():
            for size, k in lengths:
                placed += [size] * k
                last, n = members[group].pop()
                if n > k * used:
                    members[group].append((last, n - k * used))
        runs.add(capacity - sum(placed), used, tuple(placed))
        times -= used


def _addresses(runs: _Runs) -> dict[int, np.ndarray]:
    ranks: dict[int, int] = {}
    out: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for group in runs.by_room.values():
        for count, placed in group:
            offset = 0
            for size in placed:
                rank = ranks.get(size, 0)
                out.setdefault(size, []).append((rank, sequence, offset))
                ranks[size] = rank + count
                offset += size
            sequence += count
    return {size: np.array(places, np.int64).T for size, places in out.items()}
