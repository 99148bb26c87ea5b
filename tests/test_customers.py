"""Customer dimension loads checked against a plain-Python model of the same rules."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from table_checks import assert_same_rows, data_dir, duck
from tessera.plans import customers as C
from tessera.sources.store import TableStore


def _records(root):
    return pq.read_table(f"{root}/customer_records.parquet").to_pylist()


def _rank(values):
    return tuple((v is not None, v) for v in values)


def py_latest(records, load=None):
    best = {}
    for r in records:
        if load is not None and r["batch_id"] > load:
            continue
        k = _rank([r["regis_date"], r["customer_name"], r["email"], r["phone"], r["birthdate"], r["batch_id"]])
        cur = best.get(r["customer_id"])
        if cur is None or k > cur[0]:
            best[r["customer_id"]] = (k, r)
    return {cid: r for cid, (_, r) in best.items()}


def casefold(r):
    parts = [(r[c].lower() if r[c] is not None else "NA") for c in ("customer_name", "email", "phone")]
    return hashlib.sha256("||".join(parts).encode()).hexdigest()


def trimmed(name, email, phone):
    parts = [x.strip(" ").lower() for x in (name, email) if x is not None]
    parts += [phone] if phone is not None else []
    return hashlib.sha256("||".join(parts).encode()).hexdigest()


def py_scd2(records, loads, single_pass=False, start=None):
    """Model: dict of key -> list of version dicts."""
    dim = defaultdict(list) if start is None else start
    for load, as_of in loads:
        for cid, r in py_latest(records, load).items():
            h = casefold(r)
            cur = [v for v in dim[cid] if v["is_current"]]
            if not cur:
                dim[cid].append(dict(r, row_hash=h, is_current=True, effective_from=as_of, end_date=None))
            elif cur[0]["row_hash"] != h:
                cur[0]["is_current"] = False
                cur[0]["end_date"] = as_of
                if not single_pass:
                    dim[cid].append(dict(r, row_hash=h, is_current=True, effective_from=as_of, end_date=None))
    return dim


def _rows(dim):
    cols = ["customer_id", "customer_name", "email", "phone", "birthdate", "row_hash", "is_current",
            "effective_from", "end_date"]
    return [tuple(v[c] for c in cols) for vs in dim.values() for v in vs]


def T(day, hour=0):
    return datetime(2026, 1, day, hour, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    import os
    return data_dir(request.param)


def test_latest_record_matches_sql(spark, root):
    assert_same_rows(C.latest_customer_record(spark, root), duck(root, C.LATEST_RECORD_SQL))


def test_hashes_match_python(spark, root):
    recs = _records(root)
    want = [(r["customer_id"], r["regis_date"], r["batch_id"], casefold(r)) for r in recs]
    assert_same_rows(C.customer_hash_casefold(spark, root), want)
    want = [(r["customer_id"], r["regis_date"], r["batch_id"],
             trimmed(r["customer_name"], r["email"], r["phone"])) for r in recs]
    assert_same_rows(C.customer_hash_trimmed(spark, root), want)


def test_scd2_two_loads(spark, root):
    recs = _records(root)
    got = C.customer_dim_scd2(spark, root)
    assert_same_rows(got, _rows(py_scd2(recs, [(1, T(1)), (2, T(2))])))
    current = C.customer_dim_current(spark, root)
    ids = {r["customer_id"] for r in recs if r["batch_id"] <= 2}
    assert current.count() == len(ids) == current.select("customer_id").distinct().count()


def test_three_loads_and_replay(spark, root):
    recs = _records(root)
    model = py_scd2(recs, [(1, T(1)), (2, T(2)), (3, T(3)), (3, T(4))])
    assert_same_rows(C.customer_dim_three_loads(spark, root), _rows(model))
    as_of = C.customer_dim_as_of(spark, root).drop("is_current", "end_date")
    two = py_scd2(recs, [(1, T(1)), (2, T(2))])
    assert_same_rows(as_of, [r[:6] + r[7:8] for r in _rows(two) if r[6]])


def test_three_loads_keep_type2_laws(spark, root):
    from tessera.operators.scd import integrity_report
    dim = C.customer_dim_three_loads(spark, root)
    assert integrity_report(dim, C.CASEFOLD_SPEC).count() == 0
    assert dim.where("is_current").count() == dim.select("customer_id").distinct().count()


def test_merge_as_written_lags_one_run(spark, root):
    recs = _records(root)
    model = py_scd2(recs, [(1, T(1)), (2, T(2))], single_pass=True)
    got = C.customer_dim_merge_as_written(spark, root)
    assert_same_rows(got, _rows(model))
    closed_keys = {cid for cid, vs in model.items() if not any(v["is_current"] for v in vs)}
    report = C.customer_dim_integrity(spark, root).collect()
    assert Counter(r["problem"] for r in report) == Counter({"no_current": len(closed_keys)})
    assert {r["customer_id"] for r in report} == closed_keys


def test_changed_rows(spark, root):
    recs = _records(root)
    dim1 = py_scd2(recs, [(1, T(1))])
    want = []
    for cid, r in py_latest(recs, 2).items():
        h = casefold(r)
        cur = [v for v in dim1.get(cid, []) if v["is_current"]]
        kind = "new" if not cur else ("changed" if cur[0]["row_hash"] != h else None)
        if kind:
            want.append((cid, r["customer_name"], r["email"], r["phone"], r["birthdate"], r["regis_date"], h, kind))
    assert_same_rows(C.customer_changed_rows(spark, root), want)


def test_surrogate_dimension(spark, root):
    recs = _records(root)
    got = C.customer_dim_surrogate(spark, root).collect()
    keys = [r["customer_sk"] for r in got]
    assert len(keys) == len(set(keys)) and sorted(keys) == list(range(1, len(keys) + 1))
    load1 = sorted(r["customer_id"] for r in got if r["effective_date"] == T(1).replace(tzinfo=None)
                   or r["ingestion_date"].day == 1)
    first = sorted((r["customer_sk"], r["customer_id"]) for r in got if r["ingestion_date"].day == 1)
    assert [cid for _, cid in first] == sorted(load1)
    for r in got:
        assert r["row_hash"] == trimmed(r["customer_name"], r["customer_email"], r["customer_phone"])
    assert sum(1 for r in got if r["is_current"]) == len({r["customer_id"] for r in recs if r["batch_id"] <= 2})


def test_surrogate_keys_match_sql(spark, root):
    assert_same_rows(C.customer_surrogate_keys(spark, root), duck(root, C.SURROGATE_KEYS_SQL))


def test_bootstrap_is_write_once(spark, root):
    from tessera.plans.common import run_store
    from tessera.sources.tables import read_table
    store = run_store(spark, "bootstrap-test")
    recs = read_table(spark, root, "customer_records")
    assert C.bootstrap(store, "dim_customer", recs, T(1))
    first = store.read("dim_customer").collect()
    assert not C.bootstrap(store, "dim_customer", recs, T(5))
    assert Counter(store.read("dim_customer").collect()) == Counter(first)
    assert len(first) == len(py_latest(_records(root), 1))


def test_load_time_must_advance(spark, root):
    from tessera.plans.common import run_store
    from tessera.sources.tables import read_table
    store = run_store(spark, "as-of-test")
    recs = read_table(spark, root, "customer_records")
    C.run_loads(store, "dim", recs, [(1, T(2))], C.CASEFOLD_SPEC)
    with pytest.raises(ValueError):
        C.run_loads(store, "dim", recs, [(2, T(1))], C.CASEFOLD_SPEC)


def test_zorder_rewrite_keeps_rows_and_clusters(spark, root):
    import glob
    before = C.customer_dim_scd2(spark, root)
    after = C.customer_dim_zorder(spark, root)
    assert Counter(before.collect()) == Counter(after.collect())
    path = after.inputFiles()
    assert 1 <= len(path) <= 8
    ranges = []
    for f in path:
        ids = pq.read_table(f.replace("file:", ""), columns=["customer_id"]).column(0).to_pylist()
        ranges.append((min(ids), max(ids)))
    ranges.sort()
    overlaps = sum(1 for a, b in zip(ranges, ranges[1:]) if b[0] < a[1])
    assert overlaps <= len(ranges) // 2
    del glob


def test_surrogate_dimension_matches_model(spark, root):
    recs = _records(root)
    dim, top = {}, 0
    for load, as_of in [(1, T(1)), (2, T(2))]:
        staged = py_latest(recs, load)
        for cid in sorted(staged, key=lambda s: s.encode()):
            r = staged[cid]
            h = trimmed(r["customer_name"], r["email"], r["phone"])
            cur = [v for v in dim.get(cid, []) if v[8]]
            if cur and cur[0][5] == h:
                continue
            if cur:
                i = dim[cid].index(cur[0])
                dim[cid][i] = cur[0][:7] + (as_of, False) + cur[0][9:]
            top += 1
            dim.setdefault(cid, []).append((top, cid, r["customer_name"], r["email"], r["phone"], h, as_of,
                                            None, True, as_of))
    want = [v[:6] + (v[6], v[7], v[8], v[9]) for vs in dim.values() for v in vs]
    assert_same_rows(C.customer_dim_surrogate(spark, root), want)


def test_history_stats_match_model(spark, root):
    recs = _records(root)
    model = py_scd2(recs, [(1, T(1)), (2, T(2)), (3, T(3)), (3, T(4))])
    stats = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for vs in model.values():
        vs = sorted(vs, key=lambda v: v["effective_from"])
        for i, v in enumerate(vs):
            s = stats[v["effective_from"]]
            s[0] += 1
            if i == 0:
                s[1] += 1
                continue
            s[2] += 1
            for j, c in enumerate(("customer_name", "email", "phone")):
                a, b = vs[i - 1][c], v[c]
                s[3 + j] += (a.lower() if a is not None else None) != (b.lower() if b is not None else None)
    assert_same_rows(C.customer_dim_history_stats(spark, root), [(t, *s) for t, s in stats.items()])


def py_history(records):
    """Model: each customer's preferred record per record time, one version per change of hash."""
    best = defaultdict(dict)
    for r in records:
        k = _rank([r["customer_name"], r["email"], r["phone"], r["birthdate"]])
        times = best[r["customer_id"]]
        if r["regis_date"] not in times or k > times[r["regis_date"]][0]:
            times[r["regis_date"]] = (k, r)
    rows = []
    for times in best.values():
        versions = []
        for _, r in (times[t] for t in sorted(times, key=lambda t: (t is not None, t))):
            if not versions or casefold(versions[-1]) != casefold(r):
                versions.append(r)
        for r, following in zip(versions, [*versions[1:], None], strict=True):
            rows.append((r["customer_id"], r["customer_name"], r["email"], r["phone"], r["birthdate"], casefold(r),
                         following is None, r["regis_date"], following and following["regis_date"]))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_orders_late_records_by_their_time(spark, folder):
    root = data_dir(folder)
    assert_same_rows(C.customer_dim_backfill(spark, root), py_history(_records(root)))


def test_backfill_splits_the_interval_of_a_late_record(spark, tmp_path):
    day = lambda d: datetime(2024, 1, d, tzinfo=timezone.utc)
    # Made-up customers: the record of day 5 arrives last; that of day 7 only repeats the state before it.
    rows = [("c", "Ana", "a@x", "1", None, day(1), 1), ("c", "Ana", "b@x", "1", None, day(9), 1),
            ("c", "ANA", "a@x", "2", None, day(5), 3), ("c", "Ana", "a@x", "2", None, day(7), 2),
            ("c", "Ana", "a@x", "0", None, None, 2)]
    records = spark.createDataFrame(rows, "customer_id string, customer_name string, email string, phone string, "
                                          "birthdate date, regis_date timestamp, batch_id int")
    dim = C.rebuild_history(TableStore(spark, str(tmp_path)), "dim", records)
    found = sorted(((r.effective_from, r.end_date, r.phone, r.is_current) for r in dim.collect()), key=str)
    bare = lambda d: datetime(2024, 1, d)
    starts = [(f and f.replace(tzinfo=None), e and e.replace(tzinfo=None), p, c) for f, e, p, c in found]
    assert sorted(starts, key=str) == sorted([(None, bare(1), "0", False), (bare(1), bare(5), "1", False),
                                              (bare(5), bare(9), "2", False), (bare(9), None, "1", True)], key=str)
