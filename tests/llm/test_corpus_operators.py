"""Corpus operators against brute force, exact round trips and hand-made rows.

All texts, pages and identifiers here are made up for the tests.
"""

from __future__ import annotations

import gzip
import io
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import packing, warc
from tessera.llm.common import BATCH_BYTES, scratch, stored
from tessera.llm.html_text import page_text
from tessera.llm.mixing import mix, plan_copies
from tessera.llm.near_duplicates import keep_one_of_each, near_duplicates
from tessera.llm.personal_data import disguised_spans, find_spans, plain_spans
from tessera.llm.piecewise_hash import fingerprint, likeness
from tessera.llm.quality_votes import fit_votes, judge_quality
from tessera.llm.rare_shingles import similar_candidates
from tessera.llm.resharding import min_cost_flow, reshard
from tessera.llm.site_lines import drop_boilerplate

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, class string"


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def odd_rows() -> list[tuple]:
    """Null, empty, tiny, repeated and long texts; null ids and sources; clashing column names."""
    base = " ".join(words(300, 1)) + "."
    texts = [None, "", " \n ", "one", "a b c d e f", base, base, base.replace("w", "v", 3),
             "again and again " * 400, "x" * 30_000, " ".join(words(20_000, 2)), "line\n" * 50]
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, len(t or ""), "extra", "extra")
            for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, base, None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), COLUMNS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def test_quality_counts_match_brute_force(odd_docs):
    for row in judge_quality(odd_docs).collect():
        text = row.row.text or ""
        w, at = WORD.findall(text), defaultdict(list)
        for i in range(len(w) - 4):
            at[tuple(w[i:i + 5])].append(i)
        repeated = {i + k for v in at.values() if len(v) > 1 for i in v for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.counts.n_words, row.counts.word_chars, row.counts.n_dup_lines, row.counts.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert not (row.kept and len(w) < 10)


def test_votes_learn_which_rule_errs():
    rules = ["good", "also", "noise"]
    patterns = [((1, 1, 1), 40), ((1, 1, -1), 40), ((-1, -1, 1), 10), ((-1, -1, -1), 10)]
    accuracy = fit_votes(patterns, rules).accuracy
    assert accuracy["good"] > 0.9 and accuracy["also"] > 0.9 and accuracy["noise"] < 0.7


def test_boilerplate_goes_and_copies_stay(spark):
    article = "\n".join(" ".join(words(12, i)) for i in range(8))
    rows = [(i, f"{' '.join(words(30, 100 + i))}\nAll rights reserved", "a") for i in range(30)]
    rows += [(100 + i, article, "a") for i in range(30)] + [(200, None, "a"), (201, "All rights reserved", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = {r.row.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    assert all("reserved" not in cleaned[i] for i in range(30))
    assert all(cleaned[100 + i] == article for i in range(30))
    assert cleaned[200] is None and cleaned[201] == "All rights reserved" and len(cleaned) == len(rows)


def test_boilerplate_goes_from_short_pages(spark):
    footer, story = " ".join(words(10, 1)), [" ".join(words(12, 50 + i)) for i in range(8)]
    rows = [(i, f"{' '.join(words(30, 100 + i))}\n{footer}", "a") for i in range(30)]
    rows += [(50 + i, f"short {i}\n{footer}", "a") for i in range(5)]
    rows += [(70 + i, "\n".join([*story, f"copy {i}"]), "a") for i in range(10)]
    cleaned = {r.row.doc_id: r.text for r in drop_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(footer not in text for text in cleaned.values())
    assert all(cleaned[50 + i] == f"short {i}" for i in range(5))
    assert all(cleaned[i] == text for i, text, _ in rows if i >= 70)


def brute_force_classes(rows: list[tuple[int, str]]) -> dict[int, int]:
    """Smallest id of each text's group, every text compared with every other."""
    shingles = {i: {tuple(w[k:k + 5]) for w in [t.split()] for k in range(len(w) - 4)} for i, t in rows}
    head = {i: i for i in shingles}

    def find(i):
        return i if head[i] == i else find(head[i])

    for i, a in shingles.items():
        for j in range(i):
            if len(a & shingles[j]) >= 0.8 * len(a | shingles[j]):
                x, y = sorted((find(i), find(j)))
                head[y] = x
    return {i: find(i) for i in shingles}


def test_near_duplicates_match_brute_force(spark):
    draw, rows = random.Random(3), []
    for group in range(12):
        base = words(draw.randrange(30, 300), group)
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(copy) // 25)):
                copy[draw.randrange(len(copy))] = f"z{draw.random()}"
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.key: r["class"] for r in near_duplicates(docs).collect()} == brute_force_classes(rows)


def test_near_duplicates_within_a_template_family(spark):
    template, rows = words(200, 1), []
    for page in range(200):
        own = [f"p{page}x{k}" for k in range(30)]
        rows.append((len(rows), " ".join(template + own)))
        if page % 4 == 0:
            rows.append((len(rows), " ".join([*template, *own[:-2], "other", "end"])))
    docs, classes = spark.createDataFrame(rows, "doc_id long, text string"), brute_force_classes(rows)
    assert len(set(classes.values())) == 200
    assert {r.key: r["class"] for r in near_duplicates(docs).collect()} == classes


def test_copies_changed_on_their_own_stay_apart(spark):
    # Copies of a made-up text: those with one changed word are one class, those with three are near none of them.
    base = [f"w{i}" for i in range(134)]
    changed = lambda i, places: " ".join(f"new{i}_{p}" if p in places else w for p, w in enumerate(base))
    rows = [(i, 0, changed(i, {10 + i}), i, 1.0) for i in range(40)]
    rows += [(i, i, changed(i, {i - 30, i + 10, i + 50}), i, 1.0) for i in range(40, 79)]
    twin = changed(78, {48, 88, 128, 129})
    texts = spark.createDataFrame([*rows, (79, 79, twin, 79, 1.0)], "id long, class long, text string, leader long, alike double")
    with scratch(spark) as store:
        pairs = {(r.a, r.b) for r in similar_candidates(texts, 0.8, store).collect()}
    assert pairs == {(78, 79)}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    classes = near_duplicates(odd_docs).collect()
    assert len(classes) == len(odd_rows()) and {r["class"] for r in classes if r.key in (5, 6, 7)} == {5}
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([None, 0, 1, 2, 3, 4, 5, 8, 9, 10, 11])
    assert near_duplicates(no_docs).count() == 0


def test_mix_reaches_targets(spark, odd_docs, no_docs):
    rows = [(i, " ".join(words(20 + i % 50, i)), f"s{i % 5}") for i in range(1000)]
    planned = plan_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sources = planned.groupBy("row.source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
        F.first("source_size").alias("size")).collect()
    assert abs(sum(r.target for r in sources) / sum(r["size"] for r in sources) - 1.5) < 1e-9
    assert all(r.target <= 2 * r["size"] and abs(r.taken / r.target - 1) < 0.05 for r in sources)
    assert mix(odd_docs).columns == odd_docs.columns and mix(no_docs).count() == 0


def test_packed_pieces_give_back_the_texts(odd_docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(odd_docs.where("doc_id <> 5"), packing.read_ranks(), capacity=512).collect()
    ids = defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: (p.key, p.piece)):
        assert len(ids[p.key]) == 4 * p.start and len(p.ids) == 4 * p.length <= 4 * 512
        ids[p.key] += bytes(p.ids)
    for i, text, *_ in odd_rows():
        if i not in (None, 5):
            expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            assert ids[i] == b"".join(x.to_bytes(4, "little") for x in expected)
    places = defaultdict(list)
    for p in pieces:
        places[p.sequence_id].append((p.offset, p.length))
    for held in places.values():
        held.sort()
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *held], held, strict=False))
        assert sum(n for _, n in held) <= 512
    assert packing.pack(no_docs, packing.read_ranks()).count() == 0


def test_added_token_within_a_text(spark):
    docs = spark.createDataFrame([(1, "a <|endoftext|> b")], "doc_id long, text string")
    ids = packing.pack(docs, packing.read_ranks()).first().ids
    assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == [64, 220, 50256, 275, 0]


def test_plain_identifiers_match_their_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    draw = random.Random(4)
    for _ in range(5000):
        text = "".join(draw.choices(["a", "b@", ".", "-", " ", "11", "@a.b", "255", "1.1.1.", "256"], k=15))
        found = list(plain_spans(text))
        for kind, pattern in patterns.items():
            spans = [m.span() for m in re.finditer(pattern, text)
                     if kind == "email" or all(int(p) < 256 for p in m[0].split("."))]
            assert [s[1:] for s in found if s[0] == kind] == spans


@pytest.mark.parametrize("text, kind, span", [
    ("mail jo at example dot com now", "email", "jo at example dot com"),
    ("bob(at)site.org", "email", "bob(at)site.org"),
    ("card four one one one 1111 1111 1111 ok", "card", "four one one one 1111 1111 1111"),
    ("from 10 dot 0 dot 0 dot 1 on", "ip", "10 dot 0 dot 0 dot 1"),
    ("call plus 44 20 7946 0958", "phone", "plus 44 20 7946 0958"),
])
def test_disguised_identifiers_keep_their_offsets(text, kind, span):
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in find_spans(text)] == [(kind, span)]


@pytest.mark.parametrize("text, plain", [
    ("+44 20 7946 123 zero nine", "+44 20 7946 123"), ("john [dot] smith@example.com", "smith@example.com")])
def test_half_disguised_identifiers_are_marked_whole(text, plain):
    found = {(text[s["start"]:s["end"]], s["disguised"]) for s in find_spans(text)}
    assert found == {(plain, False), (text, True)}


def test_disguised_identifiers_leave_plain_ones_whole():
    draw = random.Random(5)
    disguised = 0
    for _ in range(3000):
        text = "".join(draw.choices(["jo@a.org", "jo", " at ", " dot ", "(at)", "org", " ", "1.2.3.4", "5", "."], k=12))
        plain = list(plain_spans(text))
        wanted = [(k, a, b, False) for k, a, b in plain] + [
            (k, a, b, True) for k, a, b in disguised_spans(text)
            if not any(k == kind and start <= a and b <= end for kind, start, end in plain)]
        found = [(s["kind"], s["start"], s["end"], s["disguised"]) for s in find_spans(text)]
        assert sorted(found) == sorted(wanted)
        disguised += sum(s[3] for s in found)
    assert disguised > 100


def test_ordinary_words_are_no_identifiers():
    assert find_spans("meet me at example.com or at noon, one two three dot") == []


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "same " * 50
    rows = [(3, "http://a/é\r\n", page), (1, None, page), (2, "http://b", "short"), (4, "http://c", "short"),
            (5, "http://d", None), (6, "http://e", "ü" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    paths = warc.write_archives(pages, f"file://{tmp_path}", "2026-01-01T00:00:00Z")
    found = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(spark, paths).collect()}
    assert {i: r.record_type for i, r in found.items()} == {
        1: "response", 2: "response", 3: "revisit", 4: "response", 5: "response", 6: "response"}
    assert found[3].refers_to == "urn:page:1" and all(r.intact for r in found.values())
    for i, _, html in rows:
        assert found[i].payload_bytes == len((html or "").encode())
        assert i == 3 or bytes(found[i].payload) == (html or "").encode()


def test_damaged_archives_are_noticed():
    record = warc.format_record("response", "urn:page:1", "u", "d", b"body", "0" * 64, None)
    read = lambda data: [warc.parse_record(*warc.read_record(m)) for m in warc.members(io.BytesIO(data))]
    assert [r["intact"] for r in read(record * 2)] == [False, False]
    for damaged in (record[:-20], gzip.compress(b"no record\r\n\r\n"), gzip.compress(b"none")):
        with pytest.raises(warc.DamagedArchive):
            read(damaged)


def test_page_text_layout():
    assert page_text("<h1>T</h1><p>one <b>two</b>\n three<ul><li>a<li>b</ul><table><tr><td>Al<td>3<tr><td>Bea"
                     "<td>41</table><p hidden>no<script>x</script>") == "T\n\none two three\n\n- a\n- b\n\nAl   3\nBea  41"
    assert page_text(None) is None and page_text("<a " * 20_000) == ""


def test_page_text_without_optional_tags():
    assert page_text("<head><title>T</title><p>Hello") == page_text("<head><title>T</title> Hello") == "Hello"
    assert page_text("<table><tr><form><td>a<td>b</table>") == "a  b"
    assert page_text("<table><tr><th colspan=2>Name<th>Age<tr><td>Al<td>Ost<td>3<tr><td rowspan=2>Bea<td>Li<td>41"
                     "<tr><td>Lu<td>7</table>") == "Name      Age\nAl   Ost  3\nBea  Li   41\n     Lu   7"
    assert page_text("<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d<td colspan=999>e<td>f</table>"
                     ) == "a  b\n   c\nd  e  f"
    assert page_text("<table><tr><td colspan=2>a wide title<tr><td>a<td>b</table>") == "a wide title\na  b"
    assert page_text("<table>note<tr><td>a<td>b</table>") == "note\n\na  b"


def test_fingerprints_of_repetitive_texts(spark):
    rows = []
    for seed in range(20):
        text, other = (f"{' '.join(words(12, s))}\n" * 800 for s in (seed, 100 + seed))
        rows.append((text, text[:300] + "changed" + text[300:], other))
    alike = spark.createDataFrame(rows, "a string, b string, c string").select(
        likeness(fingerprint("a"), fingerprint("b")), likeness(fingerprint("a"), fingerprint("c"))).collect()
    assert all(near > 0.6 and other < 0.3 for near, other in alike)


def test_fingerprints(spark):
    text = " ".join(words(2000, 5))
    rows = [(text, text), (text, text[:5000] + "changed" + text[5000:]), (text, " ".join(words(2000, 6))), (None, "")]
    frame = spark.createDataFrame(rows, "a string, b string")
    same, near, other, empty = [r[0] for r in frame.select(likeness(fingerprint("a"), fingerprint("b"))).collect()]
    assert same == empty == 1 and near > 0.85 and other < 0.1


def test_flow_moves_the_least():
    draw = random.Random(7)
    for _ in range(100):
        supply = {i: draw.randrange(50) for i in range(-1, draw.randrange(1, 5))}
        total = sum(supply.values())
        capacity = {t: total * (t + 1) // 4 - total * t // 4 for t in range(4)}
        flow = min_cost_flow(supply, capacity, lambda s, t: 0 if s == t else 1)
        stays = sum(n for (s, t), n in flow.items() if s == t)
        assert stays == sum(min(supply.get(t, 0), capacity[t]) for t in capacity)
        assert all(sum(n for (_, t), n in flow.items() if t == x) == capacity[x] for x in capacity)


def test_reshard_keeps_all_rows(spark, tmp_path, odd_docs, no_docs):
    rows = [(i, "x" * (i % 97)) for i in range(2000)]
    for name, docs in (("even", spark.createDataFrame(rows, "doc_id long, text string")), ("odd", odd_docs),
                       ("none", no_docs)):
        path = f"{tmp_path}/{name}"
        docs.repartition(3).write.parquet(path)
        placed = reshard(spark, path).collect()
        assert Counter(r.row.text and zlib.crc32(r.row.text.encode()) for r in placed) == Counter(
            r.text and zlib.crc32(r.text.encode()) for r in docs.collect())
        for shard in {r.shard for r in placed}:
            slots = sorted(r.slot for r in placed if r.shard == shard)
            assert slots == list(range(len(slots)))
        if name == "even":
            sizes = Counter()
            for r in placed:
                sizes[r.shard] += len(r.row.text) + 1
            assert len(sizes) == 8 and max(sizes.values()) < 1.02 * min(sizes.values())


def test_texts_reach_python_in_small_batches(spark):
    @F.arrow_udf("long")
    def batch_bytes(text: pa.Array) -> pa.Array:
        return pa.array([text.nbytes] * len(text), pa.int64())

    limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 5000, 1, 1).select(F.repeat(F.lit("word "), 800).alias("text"))
    sizes = stored(docs.select(batch_bytes("text").alias("size")), "batch-sizes")
    assert sizes.count() == 5000
    assert sizes.agg(F.max("size")).first()[0] < 2 * BATCH_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == limit


def test_pipeline_stages_keep_the_columns(spark, odd_docs):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd_docs.columns
