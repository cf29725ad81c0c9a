"""Conversation repair against a search of all repairs. The turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from souqflow.llm import conversations

LEGAL = re.compile("(s?(ua)+)?")


def first_faults(turns):
    out, seen = [], set()
    for role, text in turns:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def best_repair(turns):
    """Cheapest audit, first in the alphabet, by trying repairs in the order of (cost, audit)."""
    faults = first_faults(turns)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, initials, kept = heapq.heappop(queue)
        if at == len(turns) and LEGAL.fullmatch(initials):
            return cost, audit, kept
        key = (at, initials[-1:], len(initials) > 0)
        if key in done:
            continue
        done.add(key)

        def go(letter, price, nxt, turn=None):
            roles = initials + (turn[0][:1] if turn else "")
            if any(LEGAL.fullmatch(roles + rest) for rest in ("", "a", "ua")):
                heapq.heappush(queue, (cost + price, audit + letter, nxt, roles, kept + ((turn,) if turn else ())))

        for role in ("user", "assistant"):
            go("I", 2, at, (role, ""))
        if at < len(turns):
            role, text = turns[at]
            go("D", 3, at + 1)
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                go("K", extra, at + 1, (role, text))
                for other in ("user", "assistant"):
                    go("R", 2 + extra, at + 1, (other, text))


def expected(rows):
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conv[conv].append((turn, " " if role is None else role, " " if text is None else text))
    for conv, turns in by_conv.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0))
        numbers = {t[0] for t in turns} - {None}
        said = [t[1:] for t in turns]
        faults, (cost, audit, kept) = first_faults(said), best_repair(said)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
        yield (conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, (
            "blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


def made_up(seed, conversations_, longest):
    r = random.Random(seed)
    rows = []
    for conv in range(conversations_):
        turn = 0
        for _ in range(r.randint(1, longest)):
            turn += r.choices([1, 2], [9, 1])[0]
            role = r.choices(["user", "assistant", "system", "tool", "", None], [8, 8, 2, 1, 1, 1])[0]
            text = r.choice(["Yes.", "No!", "Why?", "and then", " \n", "", "Fine. ", None, f"Point {r.random()}."])
            rows.append((conv if conv else None, turn, role, text))
    return rows


def test_report_equals_search(spark):
    rows = made_up(1, 150, 9) + [(900, None, "user", "Only."), (901, None, None, None)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, place string")
    got = sorted(map(tuple, conversations.conversation_report(table.repartition(7)).collect()), key=repr)
    assert got == sorted(expected(rows), key=repr)


def test_a_long_conversation_spans_segments(spark):
    rows = [(5, i, role, text) for i, (_, _, role, text) in enumerate(made_up(3, 300, 9))] + [(6, 1, "user", "Hello.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = sorted(map(tuple, conversations.conversation_report(table).collect()))
    assert got == sorted(expected(rows))
    turns = conversations.repair_conversations(table).where("conv_id = 5").orderBy("place").collect()
    assert [t.place for t in turns] == list(range(len(turns)))
    assert hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in turns).encode()).hexdigest() == got[0][-1]
    assert LEGAL.fullmatch("".join(t.role[:1] for t in turns if t.role))


def test_no_rows(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.conversation_report(table).collect() == []
