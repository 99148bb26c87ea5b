"""Properties that must hold for any input: numbering, merges, change capture, top-1 per key."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.changes import apply_changes, capture_changes
from tessera.operators.keys import number_rows
from tessera.operators.merge import merge_upsert
from tessera.operators.relational import latest_per_key

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "b", "ß", "NA", ""]))


@SETTINGS
@given(keys=st.lists(st.text(alphabet="abcXYZ09-", min_size=0, max_size=6), unique=True, max_size=40),
       parts=st.integers(1, 7))
def test_numbering_is_dense_ordered_and_partition_independent(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = sorted((r.n, r.k) for r in number_rows(df, ["k"], "n", start=10, partitions=parts).collect())
    assert got == [(10 + i + 1, k) for i, k in enumerate(sorted(keys, key=lambda s: s.encode()))]


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 3)), texts), max_size=30))
def test_latest_per_key_is_the_maximum(spark, rows):
    df = spark.createDataFrame(rows, "k int, o int, v string")
    got = {r.k: (r.o, r.v) for r in latest_per_key(df, ["k"], ["o"]).collect()}
    want = {}
    for k, o, v in rows:
        rank = ((o is not None, o), (v is not None, v.encode() if v is not None else b""))
        if k not in want or rank > want[k][0]:
            want[k] = (rank, (o, v))
    assert got == {k: ov for k, (_, ov) in want.items()}


snapshot = st.dictionaries(st.integers(0, 12), st.tuples(texts, texts), max_size=10)


@SETTINGS
@given(versions=st.lists(snapshot, min_size=1, max_size=4))
def test_change_capture_round_trips(spark, versions):
    rows = [(v + 1, i, n, c) for v, snap in enumerate(versions) for i, (n, c) in snap.items()]
    snaps = spark.createDataFrame(rows, "version long, id int, name string, city string")
    changes = capture_changes(snaps, ["id"], ["name", "city"], versions=list(range(1, len(versions) + 1)))
    changes = changes.cache()
    first = snaps.where("version = 1").select("id", "name", "city")
    rebuilt = apply_changes(first, changes, ["id"], ["name", "city"], after_version=1)
    last = snaps.where(F.col("version") == len(versions)).select("id", "name", "city")
    assert Counter(rebuilt.collect()) == Counter(last.collect())
    per = Counter((r._commit_version, r._change_type) for r in changes.collect())
    assert all(per[(v, "update_preimage")] == per[(v, "update_postimage")] for v in range(1, len(versions) + 1))


@SETTINGS
@given(target=snapshot, source=snapshot)
def test_upsert_touches_each_key_once(spark, target, source):
    t = spark.createDataFrame([(i, n, c) for i, (n, c) in target.items()], "id int, name string, city string")
    s = spark.createDataFrame([(i, n, c) for i, (n, c) in source.items()], "id int, name string, city string")
    differs = ~F.col("t.name").eqNullSafe(F.col("s.name")) | ~F.col("t.city").eqNullSafe(F.col("s.city"))
    out = merge_upsert(t, s, ["id"], differs, {"name": F.col("s.name"), "city": F.col("s.city")},
                       action_column="action").collect()
    assert sorted(r.id for r in out) == sorted(set(target) | set(source))
    for r in out:
        if r.id in source:
            assert (r.name, r.city) == source[r.id]
        else:
            assert (r.name, r.city) == target[r.id] and r.action == "unchanged"
        if r.id not in target:
            assert r.action == "inserted"


def test_clustering_splits_a_hot_value(spark):
    from tessera.operators.layout import zorder_layout
    rows = [("hot", i) for i in range(600)] + [(f"k{i:04d}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, v int")
    for cols in (["k"], ["k", "v"]):
        laid = zorder_layout(df, cols, 4)
        sizes = [r[1] for r in laid.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 1200 and max(sizes) < 600
        assert Counter(laid.collect()) == Counter(df.collect())


@SETTINGS
@given(events=st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.integers(0, 20_000),
                                 st.sampled_from(["page_view", "purchase"])), min_size=1, max_size=40))
def test_gap_sessions_do_not_depend_on_chunk_size(spark, events):
    from datetime import datetime, timedelta, timezone
    from decimal import Decimal
    from tessera.operators.sessions import gap_sessions
    t0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(u, t0 + timedelta(seconds=s), t, Decimal("2.50")) for u, s, t in events]
    df = spark.createDataFrame(rows, "user_id string, event_time timestamp, event_type string, total_value decimal(18,2)")
    results = [Counter(gap_sessions(df, gap_seconds=1800, chunk_seconds=c).collect()) for c in (7, 60, 86_400)]
    assert results[0] == results[1] == results[2]
    assert sum(r.events for r in results[0]) == len(events)
