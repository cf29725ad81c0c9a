"""Cheapest repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

Turns are sorted over the whole cluster and gathered in segments of bounded size. A conversation
that lies in one segment is repaired there. For one that spans several, what each segment costs is
worked out first, from every role it may begin after; then its segments pass one task as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .common import staged

BLANKS = " \t\n\x0b\x0c\r"
TURNS_AT_ONCE, CHARS_AT_ONCE = 256, 1 << 16
DELETE, INSERT, CHANGE_ROLE, TRUNCATED = 3, 2, 2, 1
# What a conversation has come to: nothing yet, a system turn, a user turn, an assistant turn.
STATES = 4
WANTED = np.array([2, 2, 3, 2])  # the state after the turn that is wanted next
ROLE = {2: "user", 3: "assistant"}
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
NOTHING_MORE = [0, 4, 2, 0]  # cost of what is still wanted after the last turn
NEVER = 1 << 40

SEGMENT = "conv_id long, segment long, whole boolean, turns array<long>, roles array<string>, texts array<string>"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of each conversation after its cheapest repair: ``conv_id, place, edit, role, text``.

    A repaired conversation is empty or an optional system turn and then user and assistant turns
    in pairs. Turns may be kept (K), given the role user or assistant (R, costs 2), deleted (D, 3) and
    inserted without text (I, 2); a truncated turn that stays costs 1. Turns that are blank or repeat an
    earlier role and text must go. Of the cheapest repairs the one whose edits come first in
    alphabetical order is taken. ``place`` counts from 0; deleted turns aren't returned.

    Turns stand in the order of ``turn``, nulls first, then of ``role``. Null roles and texts count as one
    space, and rows without a ``conv_id`` as one conversation. An empty table gives no rows.
    """
    return _repaired(turns, _repaired_turns, "conv_id long, place long, edit string, role string, text string")


def conversation_report(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation, one row each; see ``repair_conversations``.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by their first
    fault, ``illegal`` neighbours whose roles don't follow each other. ``audit`` holds the edits and
    ``repaired_sha256`` the hash of the repaired ``role:text`` lines.
    """
    return _repaired(turns, _reports, REPORT)


def _repaired(turns: DataFrame, results, schema: str) -> DataFrame:
    def text(name: str):
        return F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        text("role"), text("text"))
    # The row number spreads equal rows, however many there are.
    order = ["conv_id", "turn", "role", F.xxhash64("text"), "row"]
    rows = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    segments = staged(rows.drop("row").mapInArrow(_segments, SEGMENT), "segments")
    nothing = segments.where("whole").select(
        "*", F.array().cast("array<int>").alias("repeats"), F.array(*map(F.lit, NOTHING_MORE)).cast("array<long>").alias("ahead"))
    spread = segments.where("not whole")
    repeats = staged(_repeats_of_earlier_segments(spread), "repeats")
    costs = (spread.join(repeats, "segment", "left").select("conv_id", "segment", "roles", "texts", "repeats")
             .mapInArrow(_segment_costs, "conv_id long, segment long, costs array<long>"))
    ahead = costs.groupBy("conv_id").applyInPandas(_costs_ahead, "segment long, ahead array<long>")
    spread = (spread.join(repeats, "segment", "left").join(ahead, "segment").select(*nothing.columns)
              .repartition("conv_id").sortWithinPartitions("conv_id", "segment"))
    return nothing.mapInArrow(results, schema).union(spread.mapInArrow(results, schema))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather sorted turns into segments; ``whole`` where no other task can hold turns of the conversation."""
    number = TaskContext.get().partitionId() << 33
    out, turns, chars = [], [], 0
    first, split = True, False  # whether this is the task's first conversation, and whether it was cut before

    def segment(conv, whole: bool) -> None:
        nonlocal number, turns, chars
        out.append((conv, number, whole, *map(list, zip(*turns))))
        number, turns, chars = number + 1, [], 0

    current = None
    for batch in batches:
        for conv, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if turns and conv != current:
                segment(current, not first and not split)
                first, split = False, False
            elif len(turns) == TURNS_AT_ONCE or chars > CHARS_AT_ONCE:
                segment(current, False)
                split = True
            current = conv
            turns.append(turn)
            chars += len(turn[2])
        yield _batch(out, SEGMENT)
        out.clear()
    if turns:
        segment(current, False)
        yield _batch(out, SEGMENT)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    types = [pa.list_(kinds[t[6:-1]]) if t.startswith("array") else kinds[t] for _, t in fields]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [name for name, _ in fields])


def _repeats_of_earlier_segments(segments: DataFrame) -> DataFrame:
    """``segment, repeats``: places of turns whose role and text an earlier segment of the conversation holds."""
    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, segment, roles, texts in zip(*(c.to_pylist() for c in batch.columns)):
                found = {}
                for at, turn in enumerate(zip(roles, texts)):
                    found.setdefault(xxhash.xxh3_128_digest(repr((conv, *turn)).encode()), at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.binary()), pa.array([segment] * len(found), pa.int64()),
                     pa.array(found.values(), pa.int32())], ["turn", "segment", "at"])

    seen = staged(segments.select("conv_id", "segment", "roles", "texts").mapInArrow(
        firsts, "turn binary, segment long, at int"), "turns")
    again = seen.groupBy("turn").agg(F.min("segment").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    return seen.join(again, "turn").where("segment > earliest").groupBy("segment").agg(F.collect_list("at").alias("repeats"))


def turn_faults(roles: list[str], texts: list[str], repeats: list[int] | None = None) -> list[str]:
    """The first fault of each turn: blank, duplicate, truncated or none."""
    seen, out, repeats = set(), [], set(repeats or ())
    for at, turn in enumerate(zip(roles, texts)):
        said = turn[1].rstrip(BLANKS)
        out.append("blank" if not said else "duplicate" if turn in seen or at in repeats
                   else "truncated" if said[-1] not in ".!?" else "")
        seen.add(turn)
    return out


def _costs(roles: list[str], faults: list[str], ahead: list[int]) -> np.ndarray:
    """Least cost of the rest from before each turn, by state; the last row is ``ahead``."""
    out = [ahead]
    for role, fault in zip(reversed(roles), reversed(faults)):
        after, now = out[-1], []
        for state in range(STATES):
            cost = after[state] + DELETE
            if fault not in ("blank", "duplicate"):
                stay = min(after[_kept(state, role)] if _kept(state, role) >= 0 else NEVER, after[WANTED[state]] + CHANGE_ROLE)
                cost = min(cost, stay + (TRUNCATED if fault else 0))
            now.append(cost)
        # Insert one turn or two before this one.
        once = [min(now[s], now[WANTED[s]] + INSERT) for s in range(STATES)]
        out.append([min(once[s], once[WANTED[s]] + INSERT) for s in range(STATES)])
    return np.array(out[::-1])


def _kept(state: int, role: str) -> int:
    return KEPT.get((state, role[:1]), -1) if role else state


def _least_edits(roles: list[str], faults: list[str], ahead: list[int], state: int) -> tuple[str, int]:
    """The cheapest edits of a segment that come first in the alphabet, and the state they lead to.

    A node is a turn and the state before it. Nodes are ranked by their first edit, then by their first
    two, four and so on, each time from the ranks of a node and of the one its pointer leads to. The
    ranks pick each node's best edit, and the doubled pointers give the path.
    """
    n, cost = len(roles), _costs(roles, faults, ahead)
    stays = np.array([f not in ("blank", "duplicate") for f in faults], bool)[:, None]
    extra = np.array([TRUNCATED if f == "truncated" else 0 for f in faults], int)[:, None]
    kept = np.array([[_kept(s, role) for s in range(STATES)] for role in roles], int).reshape(n, STATES)
    here, row = cost[:-1], np.arange(n)[:, None]
    best = [here == cost[1:] + DELETE, here == here[:, WANTED] + INSERT,
            stays & (kept >= 0) & (here == cost[row + 1, kept] + extra), stays & (here == cost[1:, WANTED] + CHANGE_ROLE + extra)]
    to = [(row + 1) * STATES + np.arange(STATES), row * STATES + WANTED, (row + 1) * STATES + kept, (row + 1) * STATES + WANTED]
    best, to = (np.concatenate([np.stack(np.broadcast_arrays(*x), -1).reshape(-1, 4), np.full((STATES, 4), end)])
                for x, end in ((best, False), (to, 0)))
    ends = np.arange(n * STATES, (n + 1) * STATES)
    letter = np.where(best, np.arange(1, 5), 9).min(axis=1)  # D, I, K, R in the order of the alphabet
    letter[ends] = 0
    pointer = to[np.arange(len(to)), np.maximum(letter - 1, 0)]
    pointer[ends] = ends
    rank, pointers = letter, [pointer]
    while (pointers[-1] < ends[0]).any():
        rank = np.unique(rank * len(to) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    choice = np.where(best, np.arange(1, 5) * len(to) + rank[to], 9 * len(to)).argmin(axis=1)
    path = np.array([state])
    for jump in reversed(pointers):
        path = np.stack([path, jump[path]], axis=1).ravel()
    path = path[:np.searchsorted(path, ends[0])]
    last = to[path[-1], choice[path[-1]]] if len(path) else state
    return "".join("DIKR"[c] for c in choice[path]), int(last) % STATES


def _segment_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per segment the least cost from each state before it to each state after it."""
    for batch in batches:
        rows = []
        for conv, segment, roles, texts, repeats in zip(*(c.to_pylist() for c in batch.columns)):
            faults = turn_faults(roles, texts, repeats)
            ends = [_costs(roles, faults, [0 if s == end else NEVER for s in range(STATES)])[0] for end in range(STATES)]
            rows.append((conv, segment, np.stack(ends, axis=1).ravel().tolist()))
        yield _batch(rows, "conv_id long, segment long, costs array<long>")


def _costs_ahead(segments: pd.DataFrame) -> pd.DataFrame:
    """What is ahead after each segment of a conversation; a group has one short row per segment."""
    segments = segments.sort_values("segment", ascending=False)
    out, ahead = [], np.array(NOTHING_MORE)
    for costs in segments["costs"]:
        out.append(ahead.tolist())
        ahead = (np.reshape(costs, (STATES, STATES)) + ahead).min(axis=1)
    return pd.DataFrame({"segment": segments["segment"], "ahead": out})


class _Conversation:
    """Figures of one conversation while its segments pass."""

    def __init__(self, conv):
        self.conv, self.state, self.audit, self.cost = conv, 0, [], 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.before, self.illegal = None, 0
        self.low = self.high = None
        self.distinct = 0
        self.hash, self.lines = hashlib.sha256(), 0

    def read(self, turns: list, roles: list[str], texts: list[str], repeats: list[int], ahead: list[int]
             ) -> Iterator[tuple[str, str, str]]:
        """Take in a segment and give its edits with the role and text of what stays."""
        faults = turn_faults(roles, texts, repeats)
        for turn, role, fault in zip(turns, roles, faults):
            if fault:
                self.faults[fault] += 1
            if self.before is not None:
                self.illegal += self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
            if turn is not None and turn != self.high:
                self.low = turn if self.low is None else self.low
                self.high, self.distinct = turn, self.distinct + 1
        edits, after = _least_edits(roles, faults, ahead, self.state)
        at = 0
        for edit in edits:
            if edit in "KR":
                self.cost += (CHANGE_ROLE if edit == "R" else 0) + (TRUNCATED if faults[at] else 0)
            if edit in "IR":
                self.state = int(WANTED[self.state])
            elif edit == "K":
                self.state = _kept(self.state, roles[at])
            self.cost += {"D": DELETE, "I": INSERT}.get(edit, 0)
            yield from self.keep(edit, roles[at] if edit == "K" else ROLE.get(self.state, ""), "" if edit == "I" else texts[at])
            at += edit != "I"
        assert self.state == after

    def end(self) -> Iterator[tuple[str, str, str]]:
        while self.state not in (0, 3):
            self.state, self.cost = int(WANTED[self.state]), self.cost + INSERT
            yield from self.keep("I", ROLE[self.state], "")

    def keep(self, edit: str, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        self.audit.append(edit)
        if edit != "D":
            self.hash.update(("\n" if self.lines else "").encode() + f"{role}:{text}".encode())
            self.lines += 1
            yield edit, role, text

    def report(self) -> tuple:
        gaps = self.high - self.low + 1 - self.distinct if self.distinct else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest())


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, Iterator[tuple[str, str, str]], bool]]:
    """Each segment's conversation, what it keeps of the segment, and whether the conversation is over then."""
    now = None
    for batch in batches:
        rows = (batch[c].to_pylist() for c in ("conv_id", "turns", "roles", "texts", "repeats", "ahead"))
        for conv, *segment in zip(*rows):
            if now is not None and now.conv != conv:
                yield now, now.end(), True
                now = None
            now = now or _Conversation(conv)
            yield now, now.read(*segment), False
    if now is not None:
        yield now, now.end(), True


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for conversation, kept, over in _conversations(batches):
        for _ in kept:
            pass
        if over:
            rows.append(conversation.report())
            if len(rows) == 1000:
                yield _batch(rows, REPORT)
                rows = []
    yield _batch(rows, REPORT)


def _repaired_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = "conv_id long, place long, edit string, role string, text string"
    rows = []
    for conversation, kept, _ in _conversations(batches):
        rows += [(conversation.conv, conversation.lines - 1, *turn) for turn in kept]
        if len(rows) > 1000:
            yield _batch(rows, schema)
            rows = []
    yield _batch(rows, schema)
