"""Plans of mixing, packing and resharding, and very long white space. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
import tokenizers

from tessera.llm import packing
from tessera.llm.mixing import plan_copies
from tessera.llm.personal_data import find_spans
from tessera.llm.resharding import choose_cuts, choose_homes, plan_moves, reshard


def shared_out(sizes: dict, weights=(5, 2, 1), budget=1.5, ceiling=2.0) -> dict:
    """Targets by sharing out the budget again and again among the sources below their ceiling."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, budget * sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > ceiling * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = ceiling * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_repeated_sharing(spark, seed):
    draw = random.Random(seed)
    sources = ["b", "B", "a", "ä", None, "c", "aa"][:draw.randrange(2, 8)]
    rows = [(i, "word " * draw.randrange(40), draw.choice(sources) if i % 3 else sources[0]) for i in range(600)]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    wanted, taken = shared_out(sizes), Counter()
    for r in plan_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        assert r.target == pytest.approx(wanted[r.row.source]) and r.source_size == sizes[r.row.source]
        assert r.copies <= 2
        taken[r.row.source] += r["size"] * r.copies
    assert all(abs(taken[s] - wanted[s]) <= 0.1 * wanted[s] + 40 for s in sizes)


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_needs_few_sequences(seed):
    draw, capacity = random.Random(seed), 64
    counts = Counter(min(capacity, 1 + int(draw.expovariate(0.08))) for _ in range(5000))
    used = defaultdict(int)
    plan = packing.plan_sequences(dict(counts), capacity)
    for length, n in counts.items():
        mine = [row for row in plan if row[0] == length]
        for rank in range(n):
            _, first, each, sequence, offset = max((r for r in mine if r[1] <= rank), key=lambda r: r[1])
            turn, place = divmod(rank - first, each)
            for k in range(length):
                used[sequence + turn, offset + place * length + k] += 1
    assert set(used.values()) == {1} and all(at < capacity for _, at in used)
    sequences = len({s for s, _ in used})
    assert sequences <= 1.01 * sum(length * n for length, n in counts.items()) / capacity + 1


@pytest.mark.parametrize("text", [" " * 1_000_000, "one" + "\n" * 1_000_000 + "<|endoftext|> two"])
def test_token_ids_of_long_white_space(text):
    vocabulary = packing.read_ranks()
    expected = tokenizers.Tokenizer.from_buffer(vocabulary.tokenizer).encode(text, add_special_tokens=False).ids
    assert packing.load_encoding(vocabulary)(text).tolist() == expected


def test_identifiers_beyond_long_white_space():
    # With time growing as the square of the run, this would take hours.
    gap = " " * 1_000_000
    text = f"one{gap}ann (at) example (dot) org{gap}dot{gap}+44 20 7946 0958"
    assert [(s["kind"], s["start"]) for s in find_spans(text)] == [("email", text.index("ann")), ("phone", text.index("+44"))]


def test_equal_files_stay_where_they_are(spark, tmp_path):
    sizes = {f"file{i}": 1000 for i in range(64)}
    homes = choose_homes(sizes, 8)
    assert set(Counter(homes.values()).values()) == {8} and plan_moves(sizes, homes, 8) == {}

    for i in range(16):
        rows = [(i, f"text {k:03}") for k in range(20)]
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/t")
    shards = defaultdict(set)
    for r in reshard(spark, f"{tmp_path}/t").collect():
        shards[r.row.doc_id].add(r.shard)
    assert all(len(s) == 1 for s in shards.values()) and len(set.union(*shards.values())) == 8


def test_only_the_surplus_is_cut():
    draw = random.Random(1)
    sizes = {f"file{i}": draw.randrange(1, 10_000) for i in range(200)}
    homes = choose_homes(sizes, 8)
    moves = plan_moves(sizes, homes, 8)
    full = Counter()
    for file, size in sizes.items():
        full[homes[file]] += size
    even = sum(sizes.values()) / 8
    assert sum(moves.values()) == pytest.approx(sum(max(0, size - even) for size in full.values()), abs=8)
    assert len(choose_cuts(sizes, homes, moves)) <= 8
