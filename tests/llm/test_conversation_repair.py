"""Conversation repair against a search over all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import conversation_repair
from tessera.llm.conversation_repair import AFTER, COUNTS, PAIRED, START, repair, repaired_turns

COLUMNS = "conv_id long, turn int, role string, text string, key string, present string"
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
TEXTS = ["Yes.", "No", "Why?", "", " \n", None, "Go on! ", "Well, ..,", "So be it."]


def brute_force(rows: list[tuple]) -> tuple:
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else None if end in ".!?" else "truncated")
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows[:-1], rows[1:], strict=True)]
    counts = (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
              *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
              sum(p not in ("su", "ua", "au") for p in pairs))
    ways, done = [(0, "", 0, START, ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(ways)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in (START, PAIRED):
            return (*counts, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())
        offers = [(role, "I", 5, "", i) for role in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(ways, (cost + 2, audit + "D", i + 1, state, out))
            if faults[i] not in ("blank", "duplicate"):
                late = 5 * (faults[i] == "truncated")
                offers += [(role, "K", late, text, i + 1)]
                offers += [(r, "R", late + 1, text, i + 1) for r in ("user", "assistant")]
        for role, edit, price, text, after in offers:
            if (state, role[:1]) in AFTER:
                heapq.heappush(ways, (cost + price, audit + edit, after, AFTER[state, role[:1]], (*out, f"{role}:{text}")))


def conversations() -> list[tuple]:
    draw = random.Random(3)
    rows = [(c, draw.choice([None, *range(12)]), draw.choice(ROLES), draw.choice(TEXTS) if draw.random() < 0.6
             else f"{draw.random()}.") for c in range(150) for _ in range(draw.randrange(1, 14))]
    return [*rows, *rows[:40], (None, 1, "user", "Hello?"), (None, None, "assistant", "Hello.")]


@pytest.mark.parametrize("block", [1 << 16, 3])
def test_repairs_match_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    groups = defaultdict(list)
    for key, turn, role, text in conversations():
        groups[key].append((turn, " " if role is None else role, " " if text is None else text))
    expected = {}
    for key, rows in groups.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        expected[key] = brute_force(rows)
    turns = spark.createDataFrame([(*r, "extra", "extra") for r in conversations()], COLUMNS)
    found = repair(turns)
    assert {r.key: tuple(r)[1:] for r in found.collect()} == expected

    lines = defaultdict(list)
    for row in sorted(repaired_turns(turns, found).collect(), key=lambda r: r.place):
        lines[row.key].append(f"{row.role}:{row.text}")
    for key, values in expected.items():
        assert hashlib.sha256("\n".join(lines[key]).encode()).hexdigest() == values[-1]


def test_lost_turns_leave_their_conversation(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Hello?", "", "")], COLUMNS)
    row = repair(turns, present=F.lit(False)).first()
    assert [row[c] for c in (*COUNTS, "cost", "audit")] == [0, 0, 0, 0, 0, 0, ""]
    assert row.repaired_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_turns(spark):
    assert repair(spark.createDataFrame([], COLUMNS)).collect() == []
