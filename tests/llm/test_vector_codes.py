"""Vector codes against plain k-means in whole numbers. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm.vector_codes import ENTRIES, PARTS, ROUNDS, encode

COLUMNS = "vec_id long, embedding array<float>, label int, code int, near string"


def brute_force(rows: list[tuple]) -> dict[int, tuple]:
    rows = sorted(rows)
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(int)
    books, width = whole[:ENTRIES].copy(), whole.shape[1] // PARTS
    cuts = [slice(p * width, (p + 1) * width) for p in range(PARTS)]
    for turn in range(ROUNDS + 1):
        far = [((whole[:, None, c] - books[None, :, c]) ** 2).sum(-1) for c in cuts]
        codes = [f.argmin(1) for f in far]
        for c, code in zip(cuts, codes, strict=True):
            for entry in set(code) if turn < ROUNDS else ():
                books[entry, c] = whole[code == entry, c].sum(0) // (code == entry).sum()
    errors, by_label = sum(f.min(1) for f in far), Counter()
    for row, error in zip(rows, errors, strict=True):
        by_label[row[2]] += int(error)
    digest = hashlib.sha256(",".join(str(x) for c in cuts for e in books for x in e[c]).encode()).hexdigest()
    return {r[0]: (r[2], "".join(f"{c[i]:02x}" for c in codes), int(errors[i]), by_label[r[2]], digest)
            for i, r in enumerate(rows)}


def vectors(n: int, scale: float, seed: int) -> list[tuple]:
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(40, 16)) * scale
    return [(3 * i, (centres[i * i % 40] + draw.normal(size=16) * scale / 5).tolist(), i % 3 or None)
            for i in range(n)]


@pytest.mark.parametrize(("n", "scale"), [(1500, 0.1), (900, 0.002), (20, 1.0), (1, 1.0)])
def test_codes_match_plain_rounds(spark, n, scale):
    # The second scale leaves few distinct whole vectors, so that ties are common.
    rows = vectors(n, scale, n)
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], COLUMNS)
    assert {r.key: tuple(r)[1:] for r in encode(docs).collect()} == brute_force(rows)


def test_unusable_vectors_are_left_out(spark):
    rows = vectors(300, 0.1, 1)
    odd = [None, [], [0.1] * 15 + [None], [0.1] * 15 + [float("nan")], [0.1] * 15 + [float("-inf")], [0.1] * 8]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows] + [(-i, v, None, 7, "x") for i, v in enumerate(odd)],
                                 COLUMNS)
    assert {r.key: tuple(r)[1:] for r in encode(docs).collect()} == brute_force(rows)


def test_huge_components_null_and_repeated_keys(spark):
    rows = [(None, [1e30, -1e30, 0.0, 1.0], 1), (4, [0.5] * 4, None), (4, [0.5] * 4, None), (4, [0.25] * 4, 2)]
    found = encode(spark.createDataFrame([(*r, 7, "x") for r in rows], COLUMNS)).collect()
    assert sorted((r.error, r.code) for r in found) == [(0, "00000000"), (0, "01010101"), (0, "01010101"), (0, "03030303")]


def test_no_vectors(spark):
    assert encode(spark.createDataFrame([], COLUMNS)).collect() == []
