"""Conversation repair against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from vulnspark.llm.conversation_repair import conversation_reports, edited_rows, repaired

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def faults(rows):
    found, seen = [], set()
    for role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        if not visible:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append(None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Cost, audit and turns of the best of all ways to edit a few rows."""
    inserts = [list(i) for n in range(3) for i in itertools.product(["user", "assistant"], repeat=n)]
    best = None
    ways = []
    for (role, text), fault in zip(rows, faults(rows)):
        extra = fault == "truncated"
        own = [(3, "D", [])]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", [(role, text)])] + [(2 + extra, "R", [(r, text)]) for r in ("user", "assistant")]
        ways.append([(2 * len(i) + c, "I" * len(i) + letter, [(r, "") for r in i] + kept) for i in inserts for c, letter, kept in own])
    ways.append([(2 * len(i), "I" * len(i), [(r, "") for r in i]) for i in inserts])
    for way in itertools.product(*ways):
        turns = [turn for part in way for turn in part[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in turns)):
            candidate = (sum(part[0] for part in way), "".join(part[1] for part in way), turns)
            best = min(best or candidate, candidate, key=lambda c: c[:2])
    return best


def expected(rows):
    """What to report of the rows (turn, role, text) of one conversation, in order."""
    said = [(role if role is not None else " ", text if text is not None else " ") for _, role, text in rows]
    turns = [turn for turn, _, _ in rows if turn is not None]
    found = faults(said)
    cost, audit, kept = cheapest(said)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
    text = "\n".join(f"{role}:{text}" for role, text in kept)
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    counts = [found.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def report(spark, rows):
    return {r.conv_id: tuple(r[c] for c in COLUMNS) for r in conversation_reports(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_edits_are_the_cheapest_and_first_of_all(spark):
    chance = random.Random(5)
    conversations = {}
    for conv in range(250):
        texts = ["One.", "Two!\n", "Three", "Four?  ", " \t", ""]
        turns = sorted(chance.sample(range(-2, 9), chance.randint(1, 3)))
        conversations[conv] = [(t, chance.choice(["system", "user", "assistant", "tool", "user", "assistant"]), chance.choice(texts)) for t in turns]
    found = report(spark, [(conv, *row) for conv, rows in conversations.items() for row in rows])
    assert found == {conv: expected(rows) for conv, rows in conversations.items()}


def test_odd_rows(spark):
    rows = {
        1: [(None, "user", "A."), (0, "assistant", "B."), (0, "user", "A.")],
        2: [(3, None, "A."), (4, "user", None)],
        3: [(1, "user", "A."), (1, "user", "A."), (1, "user", "A."), (5, "assistant", "ß ")],
        None: [(None, "assistant", "B.")],
    }
    listed = [(conv, *row) for conv, turns in rows.items() for row in turns]
    # Extra columns, also with names that the operator uses, are ignored.
    table = spark.createDataFrame([(*row, 7, 8) for row in listed], f"{SCHEMA}, place int, key int")
    found = {r.conv_id: tuple(r[c] for c in COLUMNS) for r in conversation_reports(table).collect()}
    assert found == {conv: expected(turns) for conv, turns in rows.items()}
    assert conversation_reports(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("faulty", [False, True])
def test_a_long_conversation_is_worked_on_in_parts(spark, faulty):
    # One conversation has most rows, so it lies in all ranges; one part has only system turns or none in order.
    count = 3000
    chance = random.Random(2)
    roles = ["user", "assistant"] * (count // 2)
    if faulty:
        roles[500:1500] = chance.choices(["user", "assistant", "system", "tool"], k=1000)
        roles[1500:2500] = ["system"] * 1000
    long = [(1, turn, role, f"Turn {turn}." if turn % 7 else f"Turn {turn}") for turn, role in enumerate(roles)]
    short = [(conv, 0, "user", "Hello.") for conv in (0, 2)]
    found = report(spark, long + short)
    assert found[0][5:7] == (2, "KI") and found[2] == found[0]

    # The same search over the whole conversation at once.
    infinite = 10**9
    states = {"": {"u": "u", "s": "s"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    after = {"": (0, ""), "s": (4, "II"), "u": (2, "I"), "a": (0, "")}
    for _, _, role, text in reversed(long):
        extra = not text.endswith(".")
        own = {}
        for state, allowed in states.items():
            then = "a" if state == "u" else "u"
            ways = [(3 + after[state][0], "D" + after[state][1]), (2 + extra + after[then][0], "R" + after[then][1])]
            if role[0] in allowed:
                ways.append((extra + after[role[0]][0], "K" + after[role[0]][1]))
            own[state] = min(ways)
        for _ in range(3):
            own = {state: min(best, (2 + own["a" if state == "u" else "u"][0], "I" + own["a" if state == "u" else "u"][1])) for state, best in own.items()}
        after = own
    assert after[""][0] < infinite
    assert found[1][5:7] == after[""]


def test_repaired_turns_are_in_order(spark):
    rows = [(1, 0, "assistant", "A."), (1, 1, "assistant", "B."), (1, 2, "user", " "), (2, 0, "user", "C."), (2, 1, "assistant", "D.")]
    turns = repaired(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "position").collect()
    by_conv = {conv: [(t.role, t.text) for t in turns if t.conv_id == conv] for conv in (1, 2)}
    assert by_conv[2] == [("user", "C."), ("assistant", "D.")]
    assert by_conv[1] == [("user", "A."), ("assistant", "B.")]
    edits = edited_rows(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "turn").collect()
    assert [(r.edit, r.fault) for r in edits] == [("R", None), ("K", None), ("D", "blank"), ("K", None), ("K", None)]


def test_very_long_texts(spark):
    text = "word " * 400_000
    assert report(spark, [(1, 0, "user", text + "."), (1, 1, "assistant", text)])[1] == expected([(0, "user", text + "."), (1, "assistant", text)])
