"""Removal of repeated passages against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from tessera.llm.repeated_passages import WINDOW, Automaton, drop_repeated_passages

COLUMNS = "doc_id long, text string, digest string, key int, runs int"


def brute_force(rows: list[tuple]) -> list[tuple]:
    words = [(key, (text or "").split()) for key, text in rows]
    first = {}
    for key, text in words:
        if key is not None:
            for i in range(len(text) - WINDOW + 1):
                window = tuple(text[i:i + WINDOW])
                first[window] = min(first.get(window, key), key)
    found = []
    for key, text in words:
        gone = set()
        for i in range(len(text) - WINDOW + 1):
            if key is not None and first[tuple(text[i:i + WINDOW])] < key:
                gone |= set(range(i, i + WINDOW))
        found.append((key, len(text), len(gone), " ".join(w for i, w in enumerate(text) if i not in gone)))
    return sorted(found, key=str)


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    text = lambda n, kinds: [f"w{draw.randrange(kinds)}" for _ in range(n)]
    shared = [text(n, 10 ** 6) for n in (12, 13, 14, 60)]
    texts = [None, "", " \n\t ", "one", " ".join(shared[1]), " ".join(text(12, 3)), "again " * 500, "again " * 30]
    for _ in range(60):
        parts = []
        for _ in range(4):
            passage = draw.choice(shared)
            cut = draw.randrange(4)
            parts += text(draw.randrange(20), 10 ** 6) + passage[cut:len(passage) - draw.randrange(4)]
        texts.append("\n ".join(parts))
    return [*texts, *(" ".join(text(200, 2)) for _ in range(3)), texts[20], texts[21]]


def test_removal_matches_brute_force(spark):
    texts = made_up_texts()
    keys = random.Random(6).sample(range(1000), len(texts))
    rows = [*zip(keys, texts, strict=True), (None, texts[20]), (keys[30], texts[30]), (keys[30], texts[40])]
    docs = spark.createDataFrame([(*row, "extra", 1, 2) for row in rows], COLUMNS)
    found = sorted((tuple(r) for r in drop_repeated_passages(docs).collect()), key=str)
    assert found == brute_force(rows)
    assert sum(r[2] > 0 for r in found) > 40


def test_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], COLUMNS)).collect() == []


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_automaton_finds_longest_matches(kinds):
    draw = random.Random(kinds)
    known = [[str(draw.randrange(kinds)) for _ in range(draw.randrange(1, 15))] for _ in range(8)]
    automaton = Automaton()
    for words in known:
        automaton.add(words)
    stretches = {tuple(w[i:j]) for w in known for i in range(len(w)) for j in range(i, len(w) + 1)}
    asked = [str(draw.randrange(kinds)) for _ in range(60)]
    assert automaton.matches(asked) == [
        max(n for n in range(end + 1) if tuple(asked[end - n:end]) in stretches) for end in range(1, 61)]
